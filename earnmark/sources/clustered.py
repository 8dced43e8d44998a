"""Tables clustered by an id, so that looking up a set of ids does not shuffle the stored rows.

Rows are range-partitioned by the id and bucketed by its hash. A lookup prunes the ranges its ids
do not fall in and moves the ids to the buckets, so no stored row is shuffled only to be discarded.
That holds even if a few late-arriving ids hit every range. Hot keys would skew a bucket, so their
rows are stored in unbucketed files that any number of tasks can read. So are rows with a null id,
unless there are too few to justify the extra scan of the source.

Spark only supports bucketing through its catalog, so each copy is registered as an external table.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.operators.id_sets import bitmap_semi_join
from earnmark.operators.skew import HOT_KEY_MIN_ROWS
from earnmark.runtime import locked_cached_property, to_sql_literal, stage_as_table
from earnmark.sources.files import (
    literal_glob,
    glob_paths,
    qualify_path,
    read_json,
    write_json,
    write_parquet,
)
from earnmark.sources.footers import NULL_COUNT_STATS_OPTIONS

# Quantiles used to summarize the id distribution. This caps the number of ranges and hot keys.
NUM_QUANTILES = 512
# Use one bucket per shuffle partition once each file would reach this fraction of its target size.
MIN_FILE_FRACTION = 1 / 64

_LAYOUT_FILE = "_layout.json"
_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class Layout:
    """How rows are distributed across files. Affects the cost of a lookup, never its result."""

    buckets: int
    range_starts: list[int]
    busy_ids: list[int]
    has_rows_apart: bool = True

    @classmethod
    def of(cls, rows: DataFrame, key: str, rows_per_file: int) -> Layout:
        percentages = ", ".join(
            f"{(n + 0.5) / NUM_QUANTILES}D" for n in range(NUM_QUANTILES)
        )
        quantiles_sql = (
            f"coalesce(percentile_approx({key}, array({percentages})), array())"
        )
        row_count, non_null_count, quantiles = rows.selectExpr(
            "count(*)", f"count({key})", quantiles_sql
        ).first()
        rows_per_quantile = non_null_count / NUM_QUANTILES
        hot_threshold = min(HOT_KEY_MIN_ROWS, rows_per_file)
        hot_keys = [
            q
            for q, n in Counter(quantiles).items()
            if (n - 1) * rows_per_quantile >= hot_threshold
        ]
        regular_quantiles = [q for q in quantiles if q not in hot_keys]
        num_files = len(regular_quantiles) * rows_per_quantile / rows_per_file
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = max(
            min(ceil(num_files / MIN_FILE_FRACTION), shuffle_partitions), 1
        )
        num_ranges = min(ceil(num_files / num_buckets), len(regular_quantiles))
        range_starts = {
            regular_quantiles[len(regular_quantiles) * n // num_ranges]
            for n in range(1, num_ranges)
        }
        # Like any other id, null must span at least two quantiles to count as a hot key.
        null_is_hot = row_count - non_null_count >= max(
            hot_threshold, 2 * rows_per_quantile
        )
        return cls(
            num_buckets, sorted(range_starts), hot_keys, bool(hot_keys) or null_is_hot
        )

    def lies_apart(self, key: str) -> Column:
        """Return whether a row is unbucketed. If none are, a literal lets Spark skip the scan."""
        if not self.has_rows_apart:
            return F.lit(False)
        return F.isnull(key) | F.col(key).isin(self.busy_ids)

    def range_of(self, key: str) -> Column:
        """Return an id's range index, using a binary search unrolled into a SQL expression."""

        def build_search_sql(low: int, high: int) -> str:
            if low == high:
                return str(low)
            mid = (low + high) // 2
            is_below = f"{key} < bigint('{self.range_starts[mid]}')"
            return f"if({is_below}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

        return F.expr(build_search_sql(0, len(self.range_starts)))


@dataclass
class ClusteredTable:
    """A write-once table. The layout file is written last and marks the copy as complete."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        layout_paths = glob_paths(self.spark, self.path, f"copy-*/{_LAYOUT_FILE}")
        self.folder = layout_paths[0].rpartition("/")[0] if layout_paths else None

    def exists(self) -> bool:
        return self.folder is not None

    def current_folders(self) -> list[str]:
        return [self.folder] if self.folder else []

    def write(
        self, rows: DataFrame, rows_per_file: int, is_file_backed: bool = False
    ) -> None:
        """Write the rows. Set ``is_file_backed`` if they are cheap to reread and do not change."""
        if not is_file_backed:
            # The source may be a database, which should be read only once.
            rows = stage_as_table(rows)
        layout = Layout.of(rows, self.key, rows_per_file)
        folder = qualify_path(self.spark, f"{self.path}/copy-{uuid.uuid4().hex}")
        is_unbucketed = layout.lies_apart(self.key)
        # Each task writes one bucket, plus a share of the rows with a null id.
        repartition_key = F.coalesce(self.key, F.xxhash64(*rows.columns))
        write_parquet(
            rows.filter(is_unbucketed), f"{folder}/apart", **NULL_COUNT_STATS_OPTIONS
        )
        (
            rows.filter(~is_unbucketed)
            .withColumn("id_range", layout.range_of(self.key))
            .repartition(layout.buckets, repartition_key)
            .write.partitionBy(*self.partition_by, "id_range")
            .bucketBy(layout.buckets, self.key)
            .sortBy(self.key)
            .options(**NULL_COUNT_STATS_OPTIONS)
            # Spark would otherwise treat the new table's path as a glob pattern when reading it.
            .option("__globPaths__", "false")
            .saveAsTable(_catalog_name(folder), "parquet", path=f"{folder}/buckets")
        )
        write_json(self.spark, f"{folder}/{_LAYOUT_FILE}", asdict(layout))
        self.folder = folder

    def read(self) -> DataFrame:
        return self._apart.unionByName(self._buckets.drop("id_range"))

    def among(self, ids: DataFrame) -> DataFrame:
        """Return rows whose id is in ``ids``, which should be materialized with few duplicates."""
        ids = ids.select(self.key).dropna()
        key_col = F.col(self.key)
        id_ranges_df = ids.withColumn("id_range", self._layout.range_of(self.key))
        ranges, min_id, max_id = id_ranges_df.agg(
            F.collect_set("id_range"), F.min(key_col), F.max(key_col)
        ).first()
        pruned_df = self._buckets.filter(
            F.col("id_range").isin(ranges) & key_col.between(min_id, max_id)
        )
        matched_df = bitmap_semi_join(
            pruned_df.drop("id_range"), ids, self.key, otherwise=_bucketed_semi_join
        )
        if self._layout.busy_ids:
            # Safe to broadcast: there are fewer hot keys than quantiles.
            hot_keys_df = F.broadcast(
                ids.filter(key_col.isin(self._layout.busy_ids)).distinct()
            )
            matched_df = matched_df.unionByName(
                self._apart.join(hot_keys_df, self.key, "left_semi")
            )
        return matched_df.select(self._apart.columns)

    @locked_cached_property
    def _layout(self) -> Layout:
        return Layout(**read_json(self.spark, f"{self.folder}/{_LAYOUT_FILE}"))

    @locked_cached_property
    def _apart(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            literal_glob(f"{self.folder}/apart")
        )

    @locked_cached_property
    def _buckets(self) -> DataFrame:
        table_name = _catalog_name(self.folder)
        location = to_sql_literal(f"{self.folder}/buckets")
        with _catalog_lock:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}, id_range int) USING parquet"
                f" PARTITIONED BY ({', '.join([*self.partition_by, 'id_range'])})"
                f" CLUSTERED BY ({self.key}) SORTED BY ({self.key})"
                f" INTO {self._layout.buckets:d} BUCKETS LOCATION {location}"
            )
            if self.spark.sql(f"SHOW PARTITIONS {table_name}").isEmpty():
                self.spark.catalog.recoverPartitions(table_name)
        return self.spark.table(table_name)


def _bucketed_semi_join(buckets: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return buckets.join(ids, key, "left_semi")


def _catalog_name(folder: str) -> str:
    return f"earnmark_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
