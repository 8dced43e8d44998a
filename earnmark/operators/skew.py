"""Joins and row expansions that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000
# Only tables of two id columns are broadcast on request, so this limit is a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# A key is hot if it meets both thresholds. The fraction limits this to at most 1,000 keys.
HOT_KEY_MIN_ROWS = 10_000
HOT_KEY_MIN_FRACTION = 0.001
NUM_SALTS = 1024
KEY_SAMPLE_FRACTION = 0.002


def lookup(
    rows: DataFrame, table: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed or null, to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise
    splits skewed partitions. However, it only splits a join that has its own shuffle on both sides
    and whose partitioning is not reused by the next step. That rules out a table just grouped by
    the key, and consecutive joins on the same key. An extra join column, derived from the key and
    specific to this table, prevents partitioning reuse so that the join can always be split.
    """
    join_hash = F.hash(*key, F.lit(",".join(table.columns)))
    hashed_rows = rows.withColumn("lane", join_hash)
    hashed_table = table.withColumn("lane", join_hash)
    return hashed_rows.join(hashed_table, [*key, "lane"], how).drop("lane")


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Perform a left `lookup`, salting hot keys up front to spread them across tasks.

    AQE only splits partitions that are several times the median size. For the largest joins it is
    worth detecting hot keys first, at the cost of scanning the key column twice. Only the hot keys'
    rows in the lookup table are replicated. Sampling affects data distribution, never the result.
    """
    sampled_counts = (
        rows.select(key).sample(KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    relative_threshold = sampled_counts.select(
        F.sum("count") * HOT_KEY_MIN_FRACTION
    ).scalar()
    is_hot = F.col("count") >= F.greatest(
        relative_threshold, F.lit(HOT_KEY_MIN_ROWS * KEY_SAMPLE_FRACTION)
    )
    hot_keys = [row[key] for row in sampled_counts.filter(is_hot).collect()]
    salt_count = F.when(F.isnull(key) | F.col(key).isin(hot_keys), NUM_SALTS).otherwise(
        1
    )
    salted_rows = rows.withColumn("salt", F.pmod(F.hash(row_id), salt_count))
    replicated_table = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return lookup(salted_rows, replicated_table, key, "salt").drop("salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a table of ids and add a broadcast hint if it is small enough.

    AQE only detects a small table after shuffling both sides of the join, and it is disabled for
    stateful streaming queries.
    """
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def expand_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, distributing large counts across tasks in chunks."""
    chunks = rows.withColumn(
        "copied", F.expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}L))")
    )
    exploded = chunks.hint("rebalance").withColumn(
        "copy",
        F.expr(f"explode(sequence(1L, least(copies - copied, {COPIES_PER_CHUNK})))"),
    )
    return exploded.drop("copies", "copied", "copy")
