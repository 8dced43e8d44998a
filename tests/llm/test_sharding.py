"""Test that shards are balanced, contiguously numbered, deterministic and stratified by source."""

import zlib
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import xxhash

from earnmark.llm.queries import shard_assignment
from earnmark.llm.sharding import assign_shards, write_shards
from tests.helpers import to_multiset, configured, plain
from tests.llm.helpers import (
    MULTI_PARTITION_CONF,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
)

ROWS = [
    (n, f"text {n}", ["hot", "hot", "hot", None, f"s{n % 4}"][n % 5])
    for n in range(500)
]
ROWS += [*EDGE_CASE_ROWS, *[(1, "a hot repeated row", "hot")] * 200]


def assert_shards_balanced(assignments, num_shards):
    source_counts = Counter(row.source for row in assignments)
    by_shard = [
        [row for row in assignments if row.shard == shard]
        for shard in range(num_shards)
    ]
    assert sum(map(len, by_shard)) == len(assignments)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    for rows in by_shard:
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        shard_source_counts = Counter(row.source for row in rows)
        for source, count in source_counts.items():
            share = count / len(assignments)
            assert abs(
                shard_source_counts[source] - share * len(rows)
            ) <= 1 + share * len(source_counts)


def test_sharding_edge_case_rows_is_independent_of_partitioning(spark):
    docs = documents(spark, ROWS)
    columns = ["doc_id", "text", "source", "shard", "slot"]
    sharded_df = assign_shards(docs, 7)
    assert_shards_balanced(sharded_df.collect(), 7)
    assert to_multiset(row[:3] for row in sharded_df.collect()) == to_multiset(ROWS)
    assert_columns_preserved(sharded_df, docs, replaced=["shard", "slot"])
    with configured(spark, MULTI_PARTITION_CONF):
        repartitioned_rows = plain(
            assign_shards(documents(spark, ROWS[::-1]), 7), *columns
        )
    assert (
        repartitioned_rows
        == plain(sharded_df, *columns)
        != plain(assign_shards(docs, 7, seed=1), *columns)
    )


def test_shards_and_slots_match_reference_interleaving(spark):
    def hash_doc_id(doc_id):
        seed = xxhash.xxh64_intdigest((5).to_bytes(4, "little"), 42)
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), seed)
        return int.from_bytes(digest, "big", signed=True)

    rows, sort_keys = ROWS[:500], []
    for source in {row[2] for row in rows}:
        ids = sorted((row[0] for row in rows if row[2] == source), key=hash_doc_id)
        fractions = (Fraction(2 * rank + 1, 2 * len(ids)) for rank in range(len(ids)))
        sort_keys += [
            (fraction, source is None, source, doc_id)
            for fraction, doc_id in zip(fractions, ids)
        ]
    expected, shard_sizes = [], Counter()
    for position, (*_, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * 7 // len(rows)
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded_df = assign_shards(
        documents(spark, rows).selectExpr("*", "'mine' AS shard"), 7, seed=5
    )
    assert plain(sharded_df, "doc_id", "shard", "slot") == sorted(expected)


def test_fewer_rows_than_shards(spark):
    assert_shards_balanced(assign_shards(documents(spark, ROWS[:3]), 24).collect(), 24)
    assert assign_shards(documents(spark, []), 24).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    with configured(spark, MULTI_PARTITION_CONF):
        write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 2)
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(ROWS) // 2))


def test_query_returns_shard_and_metadata_for_every_document(spark, supplied):
    assignments = shard_assignment(spark, supplied).collect()
    assert_shards_balanced(assignments, 24)
    docs = pq.read_table(f"{supplied}/documents.parquet").to_pylist()
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert to_multiset(row[:4] for row in assignments) == to_multiset(expected)
