"""Load input tables from Parquet, other file formats or JDBC and enforce their declared schemas."""

from __future__ import annotations

import copy
import os
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from earnmark.runtime import locked_cached_property, run_concurrently, union_all
from earnmark.settings import ExchangeRates, Settings, TableSource
from earnmark.sources.constraints import raise_on_duplicates, repeated_keys
from earnmark.sources.files import is_file, literal_glob, glob_paths
from earnmark.sources.publishing import recover_interrupted_publish
from earnmark.sources.rates import ARCHIVED_RATES, CLOSED_RATES, RateTable
from earnmark.sources.schemas import TABLE_COLUMNS, TABLE_KEYS, get_schema_ddl
from earnmark.sources.snapshots import CLUSTER_KEYS, Snapshot

_WIDEST_DECIMAL_TYPE = "decimal(38,18)"
_NARROW_INTEGER_TYPES = ("tinyint", "smallint", "int")


class SchemaMismatchError(ValueError):
    """Raised when a source is missing a column declared in its table's schema."""


class Tables:
    """The twelve input tables, read from a snapshot, an archive or a folder of ``<name>.parquet``.

    With a plain folder, ``settings.sources`` can override the source of each table. A table that
    is missing a declared column is rejected, since reading it as nulls could change payouts.
    A table unioned from multiple sources is also rejected if it has duplicate keys.
    """

    payments: DataFrame
    charges: DataFrame
    order_header: DataFrame
    order_owner: DataFrame
    order_items: DataFrame
    order_attributes: DataFrame
    customers: DataFrame
    samples: DataFrame
    staff: DataFrame
    split_rules: DataFrame
    exclusion_lists: DataFrame
    profit_payloads: DataFrame

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        if unknown_tables := sorted(set(settings.ordered_by_id) - CLUSTER_KEYS.keys()):
            raise ValueError(
                f"ordered_by_id takes {', '.join(CLUSTER_KEYS)}, not {unknown_tables}"
            )
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        recover_interrupted_publish(spark, self._folder)
        self.snapshot = Snapshot(spark, self._folder)
        if self.snapshot.manifest.exists():
            self.snapshot.raise_if_unfinished()
        self._archived_rates = RateTable(spark, self._folder, ARCHIVED_RATES)
        self.is_archive = self._archived_rates.exists()
        self.is_self_contained = self.is_archive or self.snapshot.manifest.exists()
        self._settings, self._sources = settings, (
            {} if self.is_archive else settings.sources
        )
        self._opened: dict[str, DataFrame] = {}
        self._parts: dict[str, Callable[[], DataFrame]] = {}

    def __getattr__(self, name: str) -> DataFrame:
        """Load a table lazily, so that a job depends only on the tables it reads."""
        if name not in TABLE_COLUMNS:
            raise AttributeError(name)
        if name in self._parts:
            return self._parts[name]()
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    @locked_cached_property
    def exchange(self) -> ExchangeRates:
        """The configured exchange rates, overridden by those of closed or archived months."""
        settings = self._settings
        archived_rates = self._archived_rates.fixed()
        if archived_rates and settings.month not in archived_rates:
            raise ValueError(f"{self._folder} is not the archive of {settings.month}")
        closed_rates = (
            settings.output
            and RateTable(self.spark, settings.output, CLOSED_RATES).fixed()
        )
        return settings.exchange.overruled(closed_rates or {}).overruled(archived_rates)

    def is_stacked(self, name: str) -> bool:
        return len(self._sources_of(name)) > 1 and not self.is_self_contained

    def seeks_ids(self, name: str) -> bool:
        """Return whether rows can be fetched by ID without a full table scan."""
        if self.is_self_contained:
            return self.snapshot.is_clustered(name)
        is_jdbc = all(source.format == "jdbc" for source in self._sources_of(name))
        return is_jdbc or name in self._settings.ordered_by_id

    def is_plain_parquet(self, name: str) -> bool:
        """Return whether a table is read directly from Parquet, so staging it has no benefit."""
        sources = self._sources_of(name)
        is_plain = all(
            source.format == "parquet" and not source.columns for source in sources
        )
        return is_plain and not self.snapshot.manifest.exists()

    def verify(self, *names: str) -> None:
        """Open the named tables eagerly and concurrently, to fail fast if any is invalid."""
        run_concurrently(self.spark, *(partial(getattr, self, name) for name in names))

    def narrowed(self, **loaders: Callable[[], DataFrame]) -> Tables:
        """Return a view that replaces each named table with a subset loaded on first access."""
        view = copy.copy(self)
        view._parts = self._parts | {
            name: cache(loader) for name, loader in loaders.items()
        }
        return view

    def by_feed(self, name: str) -> DataFrame:
        """Union a table's sources, adding each row's source name as the ``feed`` column."""
        return union_all(
            self._read_from(source, name).withColumn("feed", F.lit(source.name))
            for source in self._sources_of(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of the files that arrive in its folder."""
        if self.snapshot.manifest.exists():
            return self.snapshot.stream(name, self._stream_reader())
        if name in self._sources:
            return union_all(
                self._stream_from(source, name) for source in self._sources_of(name)
            )
        reader = self._stream_reader()
        pattern = self._pattern(name)
        if is_file(self.spark, f"{self._folder}/{name}.parquet"):
            # The file stream source accepts a single file only as a glob pattern.
            pattern = f"{literal_glob(self._folder)}/{{{name}}}.parquet"
        elif not glob_paths(self.spark, f"{self._folder}/{name}.parquet", "[^_.]*"):
            return reader.schema(get_schema_ddl(name)).parquet(pattern)
        inferred_schema = self.spark.read.parquet(pattern).schema
        return conform_to_schema(reader.schema(inferred_schema).parquet(pattern), name)

    def _open(self, name: str) -> DataFrame:
        if self.snapshot.manifest.exists():
            return self.snapshot.read(name)
        if name in TABLE_KEYS and self.is_stacked(name):
            unioned = self.by_feed(name)
            raise_on_duplicates(repeated_keys(unioned, name))
            return unioned.drop("feed")
        return union_all(
            self._read_from(source, name) for source in self._sources_of(name)
        )

    def _read_from(self, source: TableSource, name: str) -> DataFrame:
        return conform_to_schema(
            _apply_column_mapping(self._load(source), source), name
        )

    def _sources_of(self, name: str) -> Sequence[TableSource]:
        configured = self._sources.get(name) or TableSource(
            "parquet", {"path": self._pattern(name)}
        )
        return [configured] if isinstance(configured, TableSource) else configured

    def _load(self, source: TableSource) -> DataFrame:
        options = resolve_reader_options(source)
        if source.format == "jdbc":
            options = _with_partition_bounds(
                self.spark, {"preferTimestampNTZ": "true", **options}
            )
        return self.spark.read.format(source.format).options(**options).load()

    def _stream_reader(self) -> DataStreamReader:
        files_per_batch = self._settings.stream_files_per_batch
        return self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)

    def _stream_from(self, source: TableSource, name: str) -> DataFrame:
        reader = (
            self._stream_reader()
            .format(source.format)
            .options(**resolve_reader_options(source))
        )
        return conform_to_schema(
            _apply_column_mapping(
                reader.schema(self._load(source).schema).load(), source
            ),
            name,
        )

    def _pattern(self, name: str) -> str:
        return f"{literal_glob(self._folder)}/{name}.parquet"


def resolve_reader_options(source: TableSource) -> dict[str, str]:
    """Return a source's reader options, with secrets resolved from environment variables."""
    if missing_vars := [
        name for name in source.secrets.values() if name not in os.environ
    ]:
        raise KeyError(f"environment variables not set: {', '.join(missing_vars)}")
    secrets = {option: os.environ[name] for option, name in source.secrets.items()}
    return {**source.options, **secrets}


def _apply_column_mapping(rows: DataFrame, source: TableSource) -> DataFrame:
    if not source.columns:
        return rows
    return rows.withColumns({name: F.expr(sql) for name, sql in source.columns.items()})


def _with_partition_bounds(
    spark: SparkSession, options: dict[str, str]
) -> dict[str, str]:
    """Query the database for the bounds of ``partitionColumn`` unless they are configured."""
    column = options.get("partitionColumn")
    if column is None or "lowerBound" in options:
        return options
    query_options = {
        k: v for k, v in options.items() if k not in ("dbtable", "partitionColumn")
    }
    query_options["query"] = (
        f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {options['dbtable']}"
    )
    low, high = spark.read.format("jdbc").options(**query_options).load().first()
    return {**options, "lowerBound": str(low or 0), "upperBound": str(high or 0)}


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's declared columns.

    A missing column raises immediately. A cast that would lose or alter a value fails the job.
    """
    if rows.dtypes == list(TABLE_COLUMNS[table].items()):
        return rows
    source_types = {name.lower(): data_type for name, data_type in rows.dtypes}
    if missing_cols := [
        name for name in TABLE_COLUMNS[table] if name not in source_types
    ]:
        raise SchemaMismatchError(
            f"{table} lacks the columns {', '.join(missing_cols)}"
        )
    return rows.select(
        *(
            _cast_without_loss(table, name, source_types[name], target_type).alias(name)
            for name, target_type in TABLE_COLUMNS[table].items()
        )
    )


def _cast_without_loss(
    table: str, name: str, source_type: str, target_type: str
) -> Column:
    value = F.col(name)
    if source_type == target_type:
        return value
    if source_type in _NARROW_INTEGER_TYPES and target_type == "bigint":
        # Spark can push a filter down through a plain cast, but not through a validation check.
        return value.cast(target_type)
    converted = value.try_cast(target_type)
    if target_type == "string":
        is_lossless = F.is_valid_utf8(converted)
    elif target_type == "timestamp_ntz":
        is_lossless = converted.isNotNull()
    else:
        is_lossless = converted == value.try_cast(_WIDEST_DECIMAL_TYPE)
    error_message = F.concat(
        F.lit(f"{table}.{name} does not fit {target_type}: "), value.cast("string")
    )
    return F.when(value.isNull() | is_lossless, converted).otherwise(
        F.raise_error(error_message)
    )
