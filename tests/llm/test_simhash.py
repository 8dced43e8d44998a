"""Test SimHash fingerprints, close pairs and connected components against brute force."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from earnmark.llm.queries import near_duplicate_components
from earnmark.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import to_multiset, measured
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    table,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = "".join("01"[2 * votes.count("1") > len(hashes)] for votes in zip(*hashes))
    return int(bits or "0", 2)


def reference_components(rows):
    """Return (doc_id, fingerprint, component_id, component fingerprints) for each row."""
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = {bits: frozenset([bits]) for bits in fingerprints}
    for left, right in combinations(set(fingerprints), 2):
        if (left ^ right).bit_count() <= 2:
            components.update(
                dict.fromkeys(
                    components[left] | components[right],
                    components[left] | components[right],
                )
            )
    component_ids = {}
    for doc_id, bits in sorted(
        (row[0], b) for row, b in zip(rows, fingerprints) if row[0] is not None
    ):
        component_ids.setdefault(components[bits], doc_id)
    return [
        (row[0], b, component_ids.get(components[b]), components[b])
        for row, b in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return successive one-word edits of a text, forming near-duplicate chains, plus other rows."""
    rng = random.Random(1)
    words = random_text(rng, 800).split()
    variants = []
    for _ in range(40):
        words[rng.randrange(len(words))] = random_text(rng, 1)
        variants.append(" ".join(words))
    short_texts = [
        "one",
        "ONE\x0b",
        "one two",
        "one\ttwo",
        "one two three four",
        "É",
        "é",
    ]
    texts = [*variants, *short_texts, *(random_text(rng, 30) for _ in range(20))]
    rng.shuffle(texts)
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)] + EDGE_CASE_ROWS


def test_components_match_brute_force(spark, rows):
    expected = reference_components(rows)
    assert any(
        (a ^ b).bit_count() > 2
        for *_, component in expected
        for a, b in combinations(component, 2)
    )
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset((a, bits % 2**64, b) for a, bits, b in actual) == to_multiset(
        row[:3] for row in expected
    )


def test_keeps_exactly_one_row_per_component(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    representatives = {
        c[3]: row for row, c in zip(rows, reference_components(rows)) if c[0] == c[2]
    }
    assert to_multiset(row[:3] for row in deduplicated_df.collect()) == to_multiset(
        representatives.values()
    )
    assert_columns_preserved(deduplicated_df, docs)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 21), (1, 21), (2, 21), (2, 2), (3, 8), (4, 6)]
)
def test_grid_join_returns_exactly_the_pairs_within_hamming_distance(
    spark, distance, segments
):
    rng, unsigned = random.Random(distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(12))):
        flippable_bits = [0, 1, 63, *rng.sample(range(2, 63), 4)]
        for _ in range(25):
            unsigned.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            )
    fingerprints = sorted(bits - 2**64 * (bits >> 63) for bits in unsigned)
    close_pairs_df = find_close_pairs(
        table(spark, zip(fingerprints), fingerprint=pa.int64()), distance, segments
    )
    pairs = combinations(fingerprints, 2)
    assert to_multiset(close_pairs_df.collect()) == to_multiset(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    )


def test_text_is_not_shuffled_when_few_rows_are_dropped(spark):
    rows = [(n, f"text number {n % 97}") for n in range(100)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    with measured(spark) as metrics:
        assert len(deduplicated_df.collect()) == 97
    assert metrics.rows_shuffled == 0


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, supplied):
    docs = pq.read_table(f"{supplied}/documents.parquet").to_pylist()
    expected = reference_components([(doc["doc_id"], doc["text"]) for doc in docs])
    actual = near_duplicate_components(spark, supplied).collect()
    assert to_multiset(actual) == to_multiset(
        (a, f"{bits:016x}", b) for a, bits, b, _ in expected
    )
