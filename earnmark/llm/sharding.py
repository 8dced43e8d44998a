"""Stratified sharding that preserves the corpus's source proportions in every shard.

The rows of each source are shuffled by a seeded hash and spaced evenly between 0 and 1. Sorting
all rows by that fraction interleaves the sources, so any contiguous range of rows contains each
source in proportion. Shards are consecutive ranges of that order. Both sorts are range-partitioned
and exclude the text column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.llm.corpus import join_full_rows, row_key, source_key, add_prefix_sums
from earnmark.operators.skew import lookup
from earnmark.runtime import stage


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a gapless 0-based index in the shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. A null
    source is its own stratum. Every row gets a unique slot, including duplicate rows and rows with
    a null id. The result depends only on the rows and the seed, not on input order or partitioning.
    Empty input gives empty output. Existing ``shard`` and ``slot`` columns are replaced and all
    others are preserved. Rows are never split, regardless of text length.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = stage(
        docs.select(
            source_key().alias("stratum"),
            F.xxhash64(F.lit(seed), "doc_id").alias("luck"),
            row_key(docs).alias("row_key"),
            F.monotonically_increasing_id().alias("repeat"),
        )
    )
    ranked = add_prefix_sums(
        sort_keys, ["stratum"], ["luck", "row_key", "repeat"], rank=F.lit(1)
    )
    fractional_ranks = lookup(
        ranked, sort_keys.groupBy("stratum").count(), "stratum"
    ).selectExpr("(rank + 0.5D) / count AS fraction", "stratum", "row_key")
    interleaved = add_prefix_sums(
        fractional_ranks, [], ["fraction", "stratum"], position=F.lit(1)
    )
    num_rows = sort_keys.count()
    assigned = interleaved.withColumn(
        "shard", F.expr(f"int(position * {num_shards} DIV {num_rows}L)")
    )
    first_position = F.expr(
        f"(shard * {num_rows}L + {num_shards - 1}) DIV {num_shards}"
    )
    slot = (F.col("position") - first_position).cast("long")
    return join_full_rows(docs, assigned.select("row_key", "shard", slot.alias("slot")))


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write Parquet partitions ``path/shard=N`` whose files, sorted by name, are in slot order.

    A large shard is written by multiple tasks. The path must not already exist.
    """
    partitioned = assign_shards(docs, num_shards, seed).repartitionByRange(
        "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
