"""Skew-resistant window aggregations over the preceding rows of each key.

A regular window partitioned by customer or charge would sort the hottest key in a single task.
Instead, rows are range-partitioned by both the key *and* the sort columns, which splits a hot key
into evenly sized partitions (slices), even if all its rows share a timestamp. The window runs on
each slice independently, and the carry-over from a key's earlier slices is then joined in from a
summary with a few rows per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from earnmark.functions.money import coalesce_zero
from earnmark.runtime import stage

NamedColumns = Mapping[str, Column]


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_exact(left: str, right: str, sum_type: DataType) -> Column:
    """Add two columns, treating nulls as 0.

    Decimal precision is capped at 37 because adding 38-digit decimals loses a digit of scale.
    """
    if isinstance(sum_type, DecimalType):
        sum_type = DecimalType(min(sum_type.precision, 37), sum_type.scale)
    return coalesce_zero(left).cast(sum_type) + coalesce_zero(right).cast(sum_type)


@dataclass(frozen=True)
class Sequences:
    """Rows that form one sequence per non-null ``key``, sorted by an ``order`` with no ties."""

    rows: DataFrame
    # Rows for the first and last key of each slice. Only these keys can span multiple slices.
    border_rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Sequences:
        hashed = rows.withColumn("key_hash", F.xxhash64(*key))
        partitioned = hashed.repartitionByRange("key_hash", *order)
        # Range bounds are sampled, so materialize the slices to keep them stable across reads.
        staged = stage(partitioned.withColumn("slice_no", F.spark_partition_id()))
        hash_bounds = F.array(F.min("key_hash"), F.max("key_hash"))
        # This and later broadcasts hold only two keys per slice, i.e. per shuffle partition.
        boundary_keys = F.broadcast(
            staged.groupBy("slice_no").agg(F.explode(hash_bounds).alias("key_hash"))
        )
        return cls(
            staged,
            staged.join(boundary_keys, boundary_keys.columns, "left_semi"),
            key,
            order,
        )

    def look_back(
        self, latest: NamedColumns | None = None, sums: NamedColumns | None = None
    ) -> Sequences:
        """Add columns that aggregate the rows strictly before each row in its sequence.

        Each expression in ``latest`` yields its last non-null value, or null if there is none.
        Each expression in ``sums`` yields its running total, defaulting to 0.
        """
        latest, sums = latest or {}, sums or {}
        slice_key = ["slice_no", *self.key]
        window = _preceding_rows_window(slice_key, self.order)
        within_slice = {
            **{
                name: F.last(value, ignorenulls=True).over(window)
                for name, value in latest.items()
            },
            **{name: F.sum(value).over(window) for name, value in sums.items()},
        }
        carryover = F.broadcast(self._carried(latest, sums))
        carryover_schema = carryover.schema["carried"].dataType
        across_slices = {
            **{name: F.coalesce(name, f"carried.{name}") for name in latest},
            **{
                name: _add_exact(
                    name, f"carried.{name}", carryover_schema[name].dataType
                )
                for name in sums
            },
        }

        def add_window_columns(rows: DataFrame) -> DataFrame:
            joined = rows.withColumns(within_slice).join(carryover, slice_key, "left")
            return joined.withColumns(across_slices).drop("carried")

        return replace(
            self,
            rows=add_window_columns(self.rows),
            border_rows=add_window_columns(self.border_rows),
        )

    def _carried(self, latest: NamedColumns, sums: NamedColumns) -> DataFrame:
        """Compute the carry-over from earlier slices for each key at a slice boundary."""
        sort_key = F.struct(*self.order)
        slice_aggregates = self.border_rows.groupBy("slice_no", *self.key).agg(
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in latest.items()
            ),
            *(F.sum(value).alias(name) for name, value in sums.items()),
        )
        window = _preceding_rows_window(self.key, ["slice_no"])
        carryover = F.struct(
            *(
                F.last(name, ignorenulls=True).over(window).alias(name)
                for name in latest
            ),
            *(F.sum(name).over(window).alias(name) for name in sums),
        )
        return slice_aggregates.select(
            "slice_no", *self.key, carryover.alias("carried")
        )
