"""Ingest feeds with source-specific schemas into the payout input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import CENTS_TYPE, total
from earnmark.operators.orders import CHANNELS
from earnmark.plans.monthly import monthly_payout_run
from earnmark.runtime import empty_frame, run_concurrently, stage, union_all
from earnmark.settings import DEFAULT_SETTINGS, Settings, TableSource
from earnmark.sources.constraints import (
    DUPLICATES_SCHEMA,
    RepeatedKeys,
    raise_on_duplicates,
    repeated_keys,
)
from earnmark.sources.files import exists, literal_glob, glob_paths, write_parquet
from earnmark.sources.footers import aggregate_from_footers
from earnmark.sources.publishing import (
    publish,
    read_published,
    recover_interrupted_publish,
    replacing,
)
from earnmark.sources.schemas import TABLE_KEYS, get_schema_ddl
from earnmark.sources.store import Store
from earnmark.sources.tables import Tables

_LOAD_RESULT_SCHEMA = (
    "table_name string, row_count bigint, repeated_keys bigint, conflicting_keys bigint,"
    f" accepted boolean, published_final {CENTS_TYPE}"
)
_LISTING_SCHEMA = (
    "table_name string, feed string, row_id bigint, parent_id bigint, label string,"
    " value_text string, amount decimal(18,2), created_at timestamp_ntz, deleted_at timestamp_ntz,"
    " received_at timestamp_ntz"
)
# Each of these listing columns maps to the first candidate in the table. The rest match by name.
_LISTING_COLUMN_SOURCES = {
    "row_id": ("payment_id", "row_seq"),
    "parent_id": ("charge_id", "order_id"),
    "label": ("attr_key", "list_name"),
    "value_text": ("attr_value", "entry_text"),
}


class FeedBatch:
    """The feeds currently configured in ``settings.sources``, accepted or rejected as one batch."""

    def __init__(self, spark: SparkSession, source: str, settings: Settings):
        self._source = source
        self.store = Store(spark, settings.output)
        self._settings = settings.changed(output=self.store.root)
        tables = Tables(spark, source, settings)
        self.tables = {name: tables.by_feed(name) for name in settings.sources}
        self.refusal: RepeatedKeys | None = None

    def load(self) -> FeedBatch:
        """Overwrite ``<output>/loaded``, unless a table has duplicate keys within or across feeds.

        Keys are validated on the staged copy, so feeds that change during the load cannot bypass
        the check. ``<output>/quarantine/repeated_keys`` lists all duplicate keys with their feeds.
        """
        spark = self.store.spark
        try:
            with replacing(self.store, "loaded") as staging_dir:
                copy_tasks = [
                    partial(self._copy, name, staging_dir) for name in self.tables
                ]
                row_counts, duplicates = map(
                    union_all, zip(*run_concurrently(spark, *copy_tasks))
                )
                duplicates = publish(
                    duplicates, self.store, "quarantine", "repeated_keys"
                )
                duplicate_counts = duplicates.groupBy("table_name").agg(
                    F.count("*").alias("repeated_keys"),
                    F.count_if("conflicting").alias("conflicting_keys"),
                )
                self._findings = stage(
                    row_counts.join(duplicate_counts, "table_name", "left").fillna(0)
                )
                invalid_tables = self._findings.filter("repeated_keys > 0").collect()
                raise_on_duplicates(
                    duplicates,
                    {row.table_name: row.repeated_keys for row in invalid_tables},
                )
        except RepeatedKeys as error:
            self.refusal = error
        return self

    def or_raise(self) -> FeedBatch:
        if self.refusal:
            raise self.refusal
        return self

    def pay(self) -> DataFrame:
        """Run the monthly payout if the load was accepted, and return the load result per table."""
        spark = self.store.spark
        reports_location = ("reports", self._settings.month)
        if not self.refusal:
            loaded_settings = with_loaded_sources(self._settings, spark, self._source)
            monthly_payout_run(spark, self._source, loaded_settings)
        commissions = empty_frame(spark, f"commission_final {CENTS_TYPE}")
        recover_interrupted_publish(spark, self.store.path(*reports_location))
        for report_name in (f"{channel}_summary" for channel in CHANNELS):
            if exists(spark, self.store.path(*reports_location, report_name)):
                commissions = commissions.union(
                    read_published(
                        commissions, self.store, *reports_location, report_name
                    )
                )
        published_total = commissions.select(
            total("commission_final", CENTS_TYPE)
        ).first()[0]
        return self._findings.withColumns(
            {
                "accepted": F.lit(not self.refusal),
                "published_final": F.lit(published_total).cast(CENTS_TYPE),
            }
        )

    def _copy(self, name: str, staging_dir: str) -> tuple[DataFrame, DataFrame]:
        """Write a table to the staging directory, and return its row count and duplicate keys."""
        spark = self.store.spark
        path = f"{staging_dir}/{name}.parquet"
        write_parquet(self.tables[name], path)
        staged_df = spark.read.schema(self.tables[name].schema).parquet(
            literal_glob(path)
        )
        duplicates = (
            repeated_keys(staged_df, name)
            if name in TABLE_KEYS
            else empty_frame(spark, DUPLICATES_SCHEMA)
        )
        return (
            aggregate_from_footers(
                spark, partial(_row_count, name), get_schema_ddl(name), path
            ),
            duplicates,
        )


def _row_count(name: str, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")


def feed_delivery_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the feeds in ``settings.sources`` and run the monthly payout on them.

    Tables without feeds are read from ``source``. A batch with duplicate keys raises
    `RepeatedKeys` and leaves the previous load and reports unchanged.
    """
    if not settings.sources:
        return empty_frame(spark, _LOAD_RESULT_SCHEMA)
    return FeedBatch(spark, source, settings).load().or_raise().pay()


def feed_load(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the tables in ``settings.sources`` with their declared schemas, and list their rows.

    The tables in ``<output>/loaded`` are replaced atomically, so a missing column, an invalid value
    or a duplicate key leaves the previous load unchanged. Each row records its source ``feed``.
    """
    listing_df = empty_frame(spark, _LISTING_SCHEMA)
    if not settings.sources:
        return listing_df
    batch = FeedBatch(spark, source, settings).load().or_raise()
    for name, df in batch.tables.items():
        loaded_df = read_published(df, batch.store, "loaded", f"{name}.parquet")
        for target_column, candidates in _LISTING_COLUMN_SOURCES.items():
            if matches := [column for column in candidates if column in df.columns]:
                loaded_df = loaded_df.withColumnRenamed(matches[0], target_column)
        labeled_df = loaded_df.withColumn("table_name", F.lit(name))
        listing_df = listing_df.unionByName(
            labeled_df, allowMissingColumns=True
        ).select(listing_df.columns)
    return listing_df


def with_loaded_sources(
    settings: Settings, spark: SparkSession, source: str
) -> Settings:
    """Return a copy of the settings that reads from the last accepted load instead of the feeds."""
    if Tables(spark, source, settings).is_self_contained:
        raise ValueError(
            f"{source} is a snapshot or an archive, and would outrank the load"
        )
    load_dir = Store(spark, settings.output).path("loaded")
    recover_interrupted_publish(spark, load_dir)
    if not (paths := glob_paths(spark, load_dir, "*.parquet")):
        raise FileNotFoundError(f"nothing has been loaded into {load_dir}")
    options_by_table = {
        path.rpartition("/")[2].removesuffix(".parquet"): {"path": literal_glob(path)}
        for path in paths
    }
    sources = {
        name: TableSource("parquet", options)
        for name, options in options_by_table.items()
    }
    return settings.changed(sources={**settings.sources, **sources})
