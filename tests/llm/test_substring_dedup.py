"""Test suffix arrays and substring deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earnmark.llm import fragments, queries, substring_dedup
from earnmark.llm.fragments import FragmentRuns, WindowGeometry
from earnmark.llm.substring_dedup import remove_duplicate_substrings
from earnmark.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.helpers import to_multiset, configured
from tests.llm.helpers import (
    MULTI_PARTITION_CONF,
    EDGE_CASE_ROWS,
    documents,
    random_text,
)


def reference_dedup(rows, length, whole_characters=False):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    ranked = [
        (float("inf") if doc_id is None else doc_id, text) for doc_id, text in texts
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked):
        for start in range(len(text) - length + 1):
            min_rank_by_window.setdefault(text[start : start + length], rank)
    for (doc_id, text), (rank, _) in zip(texts, ranked):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_rank_by_window[text[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        if whole_characters:
            for multibyte in re.finditer(rb"[\xC0-\xFF][\x80-\xBF]+", text):
                if not all(removal_mask[multibyte.start() : multibyte.end()]):
                    removal_mask[multibyte.start() : multibyte.end()] = bytes(
                        len(multibyte[0])
                    )
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def found(result):
    rows = result.collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def make_overlapping_texts(seed, count):
    """Generate rows whose texts mix random slices of a few shared passages with random words."""
    rng = random.Random(seed)
    passages = [random_text(rng, 60) for _ in range(6)] + [
        "ab" * 150,
        "\x00" * 200,
        "é😀" * 40,
    ]

    def make_segment():
        start = rng.randrange(60)
        excerpt = rng.choice(passages)[start : start + rng.randrange(30, 200)]
        return excerpt + random_text(rng, rng.choice([0, 0, 1, 15]))

    return [
        (rng.randrange(-50, 200), "".join(make_segment() for _ in range(n % 5)))
        for n in range(count)
    ]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@pytest.mark.parametrize("alphabet", [b"\x00", b"\x00\x01", b"ab", bytes(range(256))])
def test_concatenated_buckets_equal_suffix_array(alphabet):
    rng = random.Random(1)
    for size in (0, 1, 2, 30, 31, 32, 33, 63, 64, 200, 900):
        motif = bytes(rng.choices(alphabet, k=size // 3))
        text = (motif * 2 + bytes(rng.choices(alphabet, k=3)) + motif)[:size]
        sorter = SuffixSorter(np.frombuffer(text, np.uint8))
        for starts in (np.arange(len(text)), np.arange(0, len(text), 3)):
            buckets = list(sorter.buckets(starts, size=40))
            assert np.concatenate(buckets).tolist() == sorted(
                starts, key=lambda n: text[n:]
            )
    assert len(alphabet) == 1 or max(map(len, buckets)) <= 80


def test_identical_windows_share_an_anchor_across_slices(monkeypatch):
    monkeypatch.setattr(fragments, "_SLICE_WINDOWS", 97)
    texts = [text.encode() for _, text in make_overlapping_texts(2, 40)]
    concatenated = b"".join(texts)
    runs = FragmentRuns.of(
        np.frombuffer(concatenated, np.uint8),
        np.cumsum(list(map(len, texts))),
        WindowGeometry(50),
    )
    anchors = {}
    for start, count, anchor in zip(runs.starts, runs.counts, runs.anchors):
        for offset in range(start, start + count):
            assert (
                anchors.setdefault(concatenated[offset : offset + 50], anchor) == anchor
            )
    assert runs.counts.sum() == sum(max(len(text) - 49, 0) for text in texts)


@pytest.mark.parametrize(
    ("length", "block_bytes", "busy_fragments"),
    [
        (50, 2**22, 2**16),
        (50, 3000, 2**16),
        (50, 3000, 4),
        (16, 5000, 9),
        (101, 2000, 1),
    ],
)
def test_dedup_matches_brute_force_for_any_partitioning(
    spark, length, block_bytes, busy_fragments
):
    rows = make_overlapping_texts(length, 150)
    with configured(spark, MULTI_PARTITION_CONF):
        docs = documents(spark, rows).repartition(3)
        result = found(
            remove_duplicate_substrings(docs, length, block_bytes, busy_fragments)
        )
    assert result == to_multiset(reference_dedup(rows, length))


def test_match_boundaries(spark):
    rng = random.Random(3)
    first, second, third = ("".join(rng.choices("abcdefgh", k=50)) for _ in range(3))
    rows = [
        (1, f"{first}-{first}"),
        (2, first[:49]),
        (3, second[:25]),
        (4, second[25:]),
        (5, second),
        (6, f"<{first}{second}>{third}"),
        (7, first[25:] + second[:25]),
        (0, f"{third}!"),
    ]
    spans = {
        row[0]: row[2]
        for row in found(
            remove_duplicate_substrings(documents(spark, rows).coalesce(1))
        )
    }
    assert spans == {
        **dict.fromkeys(range(6), ()),
        6: ((1, 101), (102, 152)),
        7: ((0, 50),),
    }


def test_whole_character_removal_preserves_valid_utf8(spark):
    # Characters with the same UTF-8 length differ only in their first or last byte.
    characters = "é©è€ガ₭😀😁\U0005f600"
    passage = random_text(random.Random(6), 20)
    rows = [(n, f"{char}{passage}{char}") for n, char in enumerate(characters, 500)]
    rows += [*make_overlapping_texts(6, 60), (600, None), (601, f"{passage}é")]
    result = found(
        remove_duplicate_substrings(
            documents(spark, rows).coalesce(1), whole_characters=True
        )
    )
    assert (
        result
        == to_multiset(reference_dedup(rows, 50, whole_characters=True))
        != to_multiset(reference_dedup(rows, 50))
    )
    assert all(
        retained.decode(errors="ignore").encode() == retained for *_, retained in result
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    passage = random_text(random.Random(4), 30)
    rows = [
        *EDGE_CASE_ROWS,
        (9007, EDGE_CASE_ROWS[-1][1][5000:]),
        (9008, "a" * 300_000),
        (9009, "a" * 50),
    ]
    rows += [(None, passage), (None, passage), (7, passage), (7, passage), (8, passage)]
    assert found(remove_duplicate_substrings(documents(spark, rows))) == to_multiset(
        reference_dedup(rows, 50)
    )
    assert found(
        remove_duplicate_substrings(documents(spark, [(1, None)]))
    ) == to_multiset([(1, 0, (), b"")])
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 16"):
        remove_duplicate_substrings(documents(spark, []), 8)


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    # The texts are deliberately corrupted for this test.
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "string(unhex(repeat(if(id = 1, 'FE', 'FF'), 60))) AS text"
    )
    retained_by_id = {
        row[0]: row[3] for row in found(remove_duplicate_substrings(docs))
    }
    assert retained_by_id == {0: b"\xff" * 60, 1: b"\xfe" * 60, 2: b""}


def test_hot_phrase_is_distributed_across_shards():
    rng = random.Random(5)
    phrase = b"a phrase, shorter than a window, in every text"
    texts = [rng.randbytes(40) + phrase + rng.randbytes(40) for _ in range(2000)]
    batch = pa.record_batch({"doc_id": range(2000), "text": texts})
    (packed,) = substring_dedup._pack_blocks([batch], 2**22)
    block = pa.table(packed).append_column("block", [[0]])

    def get_largest_shard_share(busy_fragments):
        protocol = substring_dedup._ShuffleProtocol(
            WindowGeometry(50), 64, busy_fragments
        )
        messages = pa.Table.from_batches(protocol.announce(block.to_batches()))
        counts = pa.concat_tables(
            protocol.count(messages[n : n + 1]) for n in range(len(messages))
        )
        _, sizes = substring_dedup._open(
            protocol.send(block, counts), protocol.windows.fragment_type
        )
        return sizes.max() / sizes.sum()

    assert get_largest_shard_share(busy_fragments=10**6) > 0.3
    assert get_largest_shard_share(busy_fragments=100) < 0.04


@pytest.mark.parametrize("sizes", [[], [1], [1] * 5000, [500, 1, 2, 13, 12, 700, 1]])
def test_messages_round_trip_and_only_large_ones_are_packed(sizes):
    dtype = WindowGeometry(50).fragment_type
    records = np.frombuffer(
        random.Random(7).randbytes(sum(sizes) * dtype.itemsize), dtype
    )
    messages = substring_dedup._build_messages(
        0, np.arange(len(sizes)).repeat(sizes), records
    )
    assert messages["is_packed"].to_pylist() == [size >= 13 for size in sizes]
    chunked_messages = pa.concat_tables([messages[:2], messages[2:]])
    decoded, decoded_sizes = substring_dedup._open(chunked_messages, dtype)
    assert decoded.tobytes() == records.tobytes() and decoded_sizes.tolist() == sizes


def test_query_matches_brute_force_on_full_table(spark, supplied):
    table = pq.read_table(f"{supplied}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_dedup(
            list(zip(*table.to_pydict().values())), 50
        )
    ]
    assert to_multiset(
        queries.repeated_passages(spark, supplied).collect()
    ) == to_multiset(expected)
