"""Tests for tokenizer alignment, using each library's full-text encoding as the reference."""

import hashlib
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from earnmark.llm import alignment, queries, vocabularies
from earnmark.llm.vocabularies import (
    ByteLevelTokenizer,
    PieceTokenizer,
    resolve_tokenizer_path,
)
from earnmark.operators import skew
from earnmark.runtime import stage_as_table
from tests.helpers import to_multiset, configured
from tests.llm.helpers import EDGE_CASE_ROWS, documents, random_text

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0"),
    *map(chr, (0x1680, 0x2003, 0x3000, 0xFEFF)),
    *(
        "'s",
        "'",
        "the",
        "12",
        ".",
        "é",
        "à",
        "😀",
        "漢字",
        "\x00",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ),
]


@pytest.fixture(scope="module")
def pair():
    tokenizer_a = ByteLevelTokenizer.load(resolve_tokenizer_path(A_FILE))
    return tokenizer_a, PieceTokenizer.load(resolve_tokenizer_path(B_FILE))


@pytest.fixture(scope="module")
def by_hand():
    """Reference aligner that links the two tokens covering each byte of a text."""
    tokenizer_a = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(A_FILE))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(B_FILE)
    )

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        if tokenizer_b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return [[]] * 6
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        sizes = [
            list(map(len, encoding.tokens)),
            [len(piece_to_bytes(n)) for n in b_ids],
        ]
        a_ends, b_ends = (
            {end: n + 1 for n, end in enumerate(accumulate(s))} for s in sizes
        )
        boundaries = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
        byte_to_token = (
            [n for n, size in enumerate(side) for _ in range(size)] for side in sizes
        )
        links = sorted(set(zip(*byte_to_token)))
        return [
            encoding.ids,
            b_ids,
            *map(list, zip(*boundaries)),
            *map(list, zip(*links)),
        ]

    return align


def reference_statistics(rows, align):
    alignments = [align(row[1]) for row in rows]
    pairs_per_doc = [
        [(a[i], b[j]) for i, j in zip(*links)] for a, b, _, _, *links in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for row, (a, b, a_boundaries, b_boundaries, _, _), pairs in zip(
        rows, alignments, pairs_per_doc
    ):
        token_groups = (
            [
                ",".join(map(str, ids[start:stop]))
                for start, stop in pairwise([0, *boundaries])
            ]
            for ids, boundaries in ((a, a_boundaries), (b, b_boundaries))
        )
        serialised = ";".join(map("|".join, zip(*token_groups)))
        yield (
            *(row[0], len(a), len(b), len(a_boundaries), len(pairs)),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            serialised and hashlib.sha256(serialised.encode()).hexdigest(),
        )


def make_edge_case_rows(count):
    rng = random.Random(1)
    fragments = [*EDGE_CASE_FRAGMENTS, *" " * 12]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(count)
    ]
    return [
        (-1, "a ▁ b"),
        *rows,
        (-2, "▁"),
        (-3, "x" * 5000),
        (-4, random_text(rng, 400)),
    ]


def test_galloping_search_matches_searchsorted():
    rng = np.random.default_rng(0)
    ends = np.cumsum(rng.integers(1, 4, 5000))
    targets = rng.integers(0, ends[-1] + 1, 2000)
    expected = np.searchsorted(ends, targets)
    low = rng.integers(0, expected + 1)
    high = rng.integers(expected, len(ends))
    assert (
        alignment.galloping_search(ends, targets, low, high).tolist()
        == expected.tolist()
    )


def test_boundary_intersection_handles_either_side_being_shorter():
    a_ends = np.array([3, 6, 7, 8, 9, 10])
    b_ends = np.array([1, 3, 4, 6, 8, 10])
    actual = alignment.intersect_token_boundaries(
        a_ends, b_ends, np.array([2, 0, 4]), np.array([4, 0, 2])
    )
    assert [array.to_pylist() for array in actual] == [
        [[1, 2], [], [2, 4]],
        [[2, 4], [], [1, 2]],
        [[0, 0, 1, 1], [], [0, 1, 2, 3]],
        [[0, 1, 2, 3], [], [0, 0, 1, 1]],
    ]


@pytest.mark.parametrize("by_word", [True, False])
def test_alignment_matches_full_text_reference(spark, pair, by_hand, by_word):
    assert all(tokenizer.by_word for tokenizer in pair)
    rows = make_edge_case_rows(3000)
    aligned_col = alignment.align_tokens(
        F.col("text"), replace(pair[0], by_word=by_word), pair[1]
    )
    actual = dict(
        documents(spark, rows).coalesce(2).select("doc_id", aligned_col).collect()
    )
    for doc_id, text in rows:
        assert list(actual[doc_id]) == by_hand(text), repr(text)


def test_word_cache_eviction_does_not_change_token_ids(pair, monkeypatch):
    texts = pa.array(
        [f" {random_text(random.Random(n), 50)}".encode() for n in range(20)]
    )
    expected = vocabularies.PairEncoder(*pair).encode(texts)
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 1)
    encoder = vocabularies.PairEncoder(*pair)
    batches = [encoder.encode(texts[start : start + 5]) for start in range(0, 20, 5)]
    assert [pa.concat_arrays(side) for side in zip(*batches)] == expected


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_statistics_match_reference_on_edge_cases(
    spark, pair, by_hand, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [*EDGE_CASE_ROWS, *make_edge_case_rows(100)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = alignment.alignment_statistics(documents(spark, rows), *pair).collect()
    assert to_multiset(actual) == to_multiset(reference_statistics(rows, by_hand))


def test_statistics_handle_empty_table_and_null_text(spark, pair):
    assert alignment.alignment_statistics(documents(spark, []), *pair).collect() == []
    actual = alignment.alignment_statistics(
        documents(spark, [(1, None)]), *pair
    ).collect()
    assert actual == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_vocabulary_mapping_is_built_from_stored_alignments(spark, pair, by_hand):
    docs = documents(spark, [(1, "the the"), (2, "the"), (3, "of")]).coalesce(1)
    stored_df = stage_as_table(
        docs.select(alignment.align_tokens(F.col("text"), *pair).alias("aligned"))
    )
    summary_df = stored_df.select(
        alignment.summarise_alignment(F.col("aligned")).alias("s")
    ).select("s.*")
    the_ids, of_ids = ([ids[0] for ids in by_hand(word)[:2]] for word in ("the", "of"))
    assert to_multiset(
        alignment.count_token_pairs(summary_df).collect()
    ) == to_multiset([(*the_ids, 2, True), (*of_ids, 1, True)])


def test_missing_tokenizer_error_includes_file_name(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match=f"TOKENIZER_DIR.*{A_FILE}"):
        resolve_tokenizer_path(A_FILE)


def test_query_matches_reference_on_full_table(spark, data_dir, by_hand):
    folder = data_dir / "sf0.001"
    table = pq.read_table(folder / "documents.parquet", columns=["doc_id", "text"])
    expected = reference_statistics(list(zip(*table.to_pydict().values())), by_hand)
    assert to_multiset(
        queries.tokenizer_alignment(spark, str(folder)).collect()
    ) == to_multiset(expected)
