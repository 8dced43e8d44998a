"""Unique key checks. Overlapping feeds can duplicate keys, which would cause double payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnmark.operators.skew import lookup
from earnmark.runtime import stage_as_table
from earnmark.sources.schemas import TABLE_COLUMNS, TABLE_KEYS

MAX_REPORTED_KEYS = 20
DUPLICATES_SCHEMA = "table_name string, key bigint, copies bigint, feeds array<string>, conflicting boolean"


class RepeatedKeys(ValueError):
    """Raised when keys are not unique. ``keys`` holds the lowest duplicate keys of each table."""

    def __init__(self, message: str, keys: dict[str, list[int]]):
        super().__init__(message)
        self.keys = keys


def repeated_keys(rows: DataFrame, table: str) -> DataFrame:
    """Return each duplicate key with its rows' ``feed`` names and whether those rows conflict.

    Null keys are never duplicates, but null values in other columns compare as equal. Only the key
    column is shuffled for the full table.
    """
    key = TABLE_KEYS[table]
    row_struct = F.struct(*TABLE_COLUMNS[table])
    duplicate_keys_df = (
        rows.groupBy(key).count().filter(F.isnotnull(key) & (F.col("count") > 1))
    )
    return (
        lookup(
            rows, stage_as_table(duplicate_keys_df.select(key)), key, how="left_semi"
        )
        .groupBy(F.lit(table).alias("table_name"), F.col(key).alias("key"))
        .agg(
            F.count("*").alias("copies"),
            F.sort_array(F.collect_set("feed")).alias("feeds"),
            (F.min(row_struct) != F.max(row_struct)).alias("conflicting"),
        )
    )


def raise_on_duplicates(
    duplicates_df: DataFrame, counts: dict[str, int] | None = None
) -> None:
    """Raise `RepeatedKeys` if there are any duplicate keys.

    If already computed, pass ``counts``: the number of duplicate keys for each table that has any.
    """
    if counts == {}:
        return
    row_number = F.row_number().over(Window.partitionBy("table_name").orderBy("key"))
    sample_rows = sorted(
        duplicates_df.withColumn("place", row_number)
        .filter(f"place <= {MAX_REPORTED_KEYS}")
        .collect()
    )
    if not sample_rows:
        return
    counts = counts or dict(duplicates_df.groupBy("table_name").count().collect())
    rows_by_table = {
        table: [row for row in sample_rows if row.table_name == table]
        for table in sorted(counts)
    }
    messages = (
        f"{table} repeats {counts[table]} values of {TABLE_KEYS[table]}: "
        + ", ".join(f"{row.key} in {row.feeds}" for row in rows)
        for table, rows in rows_by_table.items()
    )
    keys = {table: [row.key for row in rows] for table, rows in rows_by_table.items()}
    raise RepeatedKeys("; ".join(messages), keys)
