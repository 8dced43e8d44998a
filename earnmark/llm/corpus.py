"""Helpers for reading a corpus and making per-row decisions without shuffling the text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.operators.sequences import Sequences
from earnmark.operators.skew import lookup
from earnmark.runtime import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HOT_KEY_DECISION_THRESHOLD = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes, which Spark accepts but Arrow rejects, with U+FFFD."""
    return F.make_valid_utf8(text.cast("string"))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def source_key() -> Column:
    """Return a non-null key for ``source`` that sorts by code point, nulls last."""
    name = F.col("source").cast("string")
    return F.struct(name.isNull().alias("is_null"), name.alias("name"))


def row_key(rows: DataFrame) -> Column:
    """Return a 128-bit hash of the full row, identifying rows even with duplicate or null ids."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        value = F.col("`" + name.replace("`", "``") + "`")
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [value.isNull(), value if is_hashable else value.cast("string")]
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), *hash_inputs)) for seed in (1, 2))
    )


def join_full_rows(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each decision to its full row on ``row_key``, shuffling ``rows`` only once.

    The other decision columns are appended, replacing any of the same name. Identical rows are
    interchangeable, so they are deduplicated before the shuffle. Rows with a hot key (one that many
    decisions reference) are selected after the shuffle and joined across many tasks to avoid skew.
    """
    decisions = stage(decisions)
    packed = rows.select(
        row_key(rows).alias("row_key"), F.struct("*").alias("whole_row")
    )
    deduped = packed.dropDuplicates(["row_key"])
    hot_keys = (
        decisions.groupBy("row_key")
        .count()
        .filter(F.col("count") >= HOT_KEY_DECISION_THRESHOLD)
    )
    cold_joined = lookup(decisions, hot_keys, "row_key", how="left_anti").join(
        deduped, "row_key"
    )
    hot_rows = deduped.join(hot_keys, "row_key", "left_semi")
    joined = cold_joined.unionByName(
        lookup(decisions, hot_rows, "row_key", how="inner")
    )
    added_cols = [name for name in decisions.columns if name != "row_key"]
    row_cols = [name for name in rows.columns if name.lower() not in added_cols]
    return joined.select(
        *(F.col("whole_row")[name].alias(name) for name in row_cols), *added_cols
    )


def add_prefix_sums(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each value per ``key``, or globally if ``key`` is empty.

    No task has to hold all rows of a key. The input is read twice, so stage it first if it is
    expensive to compute.
    """
    ordered = Sequences.of(
        rows.withColumn("everything", F.lit(0)), key or ["everything"], order
    )
    return ordered.look_back(sums=values).rows.select(*rows.columns, *values)
