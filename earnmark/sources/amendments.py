"""Merge-on-read changes to a snapshot table, stored separately to avoid rewriting the base data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.operators.id_sets import bitmap_semi_join
from earnmark.operators.skew import lookup
from earnmark.sources.store import Store


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return ``(key, old_rows, new_rows)`` for each key whose rows differ.

    Duplicates are significant and the comparison is null-safe. Identical rows are pre-aggregated,
    so a hot key's rows are never all shuffled to one task.
    """
    count_columns = ("old_rows", "new_rows")
    return (
        old.withColumn("is_new", F.lit(False))
        .unionByName(new.withColumn("is_new", F.lit(True)))
        .groupBy(*old.columns)
        .agg(
            F.expr("count_if(NOT is_new) AS old_rows"),
            F.expr("count_if(is_new) AS new_rows"),
        )
        .groupBy(key)
        .agg(
            *(F.sum(c).alias(c) for c in count_columns),
            F.expr("any(old_rows != new_rows) AS differs"),
        )
        .filter("differs")
        .drop("differs")
    )


class Amendments:
    """An append-only log of replacement rows that supersede all base rows with the same id.

    An amendment has a marker row (``is_heading``) for each id it covers. A marker without data
    rows acts as a tombstone.
    """

    def __init__(self, store: Store, name: str, schema: str, key: str):
        schema = f"{schema}, is_heading boolean, amendment int"
        self._table = store.table("amendments", name, schema=schema, range_by=key)
        self._key = key

    def version(self) -> int:
        return self._table.version()

    def add(self, ids: DataFrame, rows: DataFrame) -> None:
        """Atomically replace the rows of each of the distinct ``ids`` with its matches in ``rows``."""
        ids = ids.select(self._key)
        data_rows = bitmap_semi_join(rows, ids, self._key).withColumn(
            "is_heading", F.lit(False)
        )
        marker_rows = ids.withColumn("is_heading", F.lit(True))
        amendment = data_rows.unionByName(marker_rows, allowMissingColumns=True)
        self._table.append(amendment.withColumn("amendment", F.lit(self.version() + 1)))

    def applied_to(self, base: DataFrame, ids: DataFrame | None = None) -> DataFrame:
        """Apply the latest amendments to ``base``, which holds all base rows or only those for ``ids``."""
        if not self._table.exists():
            return base
        stored = self._table.read() if ids is None else self._table.read_among(ids)
        key = self._key
        latest = (
            stored.filter("is_heading")
            .groupBy(key)
            .agg(F.max("amendment").alias("amendment"))
        )
        amended = lookup(
            stored.filter("NOT is_heading"), latest, key, "amendment", how="left_semi"
        )
        unchanged = lookup(base, latest.select(key), key, how="left_anti")
        return unchanged.select(base.columns).union(amended.select(base.columns))
