"""The partner profit cache table, and the jobs that populate, repair and audit it."""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import REVENUE_TYPE
from earnmark.functions.text import first_matching_label
from earnmark.operators.keys import restrict_to
from earnmark.operators.orders import is_partner, partner_sales
from earnmark.operators.profits import (
    count_orders_by_barcode,
    latest_cache_entries,
    parse_responses,
)
from earnmark.runtime import run_concurrently, stage, stage_as_table
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.cache_files import FolderFiles, PayloadFiles
from earnmark.sources.files import exists, touch
from earnmark.sources.profit_service import (
    CALL_SCHEMA,
    LiveService,
    ProfitService,
    RecordedService,
)
from earnmark.sources.publishing import publish
from earnmark.sources.store import NotRangePartitionedError, Store, StoredTable
from earnmark.sources.tables import Tables

_ENTRY_COLUMNS = ("barcode", "profit", "failed")
_OUTCOME_FIELDS = f"profit: {REVENUE_TYPE}, failed: boolean"
# ``fetched``: the barcode is in no cache file. ``retried``: a failed lookup was retried.
# ``calls``: service calls made for the lookup. ``shelved``: a service result overridden by a file.
# ``before``: the entry's previous values, before this row was written.
_SCHEMA = (
    f"barcode string, profit {REVENUE_TYPE}, failed boolean, fetched boolean, retried boolean,"
    f" calls int, shelved struct<{_OUTCOME_FIELDS}, retried: boolean, calls: int>,"
    f" before struct<{_OUTCOME_FIELDS}, fetched: boolean>"
)
# Labels are printed sequentially, so a month's barcodes fall into a few serial number ranges.
# Hash partitioning would spread every batch across all partitions.
_SERIAL_NUMBER_SQL = (
    "try_cast(right(regexp_replace(barcode, '[^0-9]+', ''), 18) AS bigint)"
)


def cache_files(tables: Tables, settings: Settings) -> FolderFiles | PayloadFiles:
    """Return the JSON cache files from earlier runs, backed by a folder or the payloads table."""
    if settings.cache_files and not tables.is_archive:
        return FolderFiles(tables.spark, settings.cache_files)
    cache_payloads = tables.profit_payloads.filter("origin = 'cache'")
    return PayloadFiles(cache_payloads.selectExpr("payload_id AS file_id", "body"))


def read_file_profits(tables: Tables, settings: Settings) -> DataFrame:
    """Return the latest cache file entry for each barcode."""
    return latest_cache_entries(cache_files(tables, settings).members())


def read_recorded_responses(tables: Tables) -> DataFrame:
    return tables.profit_payloads.filter("origin = 'service'")


def build_profit_service(
    tables: Tables, store: Store, settings: Settings, journal_id: str
) -> ProfitService:
    """Build the configured service. Live calls with the same ``journal_id`` are never repeated."""
    if settings.fetch is None:
        return RecordedService(read_recorded_responses(tables), settings.lookup)
    journal = store.table("profit_calls", journal_id, schema=CALL_SCHEMA)
    return LiveService(settings.fetch, settings.lookup, journal)


def _entry_provenance(entries: DataFrame) -> DataFrame:
    """Split stored entries into their file value (``filed``) and service result (``answer``)."""
    file_value_sql = (
        "struct(if(retried, NULL, profit) AS profit, retried OR failed AS failed)"
    )
    return entries.selectExpr(
        "barcode",
        f"if(fetched, NULL, {file_value_sql}) AS filed",
        "if(fetched OR retried, struct(profit, failed, retried, calls), shelved) AS answer",
        "struct(profit, failed, fetched) AS before",
    )


def _in_force(provenance: DataFrame) -> DataFrame:
    """Resolve each barcode's effective entry, with its merge operation in ``change``."""
    use_service_result = F.expr(
        "filed IS NULL OR (filed.failed AND answer.retried) IS TRUE"
    )
    file_entry = F.expr(
        "struct(filed.profit, filed.failed, false AS retried, 0 AS calls)"
    )
    entry = F.when(use_service_result, F.col("answer")).otherwise(file_entry)
    change_type = first_matching_label(
        {"delete": entry.isNull(), "insert": F.isnull("before")}, "update"
    )
    return provenance.select(
        "barcode",
        *(entry[name].alias(name) for name in ("profit", "failed", "retried", "calls")),
        F.when(entry.isNotNull(), F.isnull("filed")).alias("fetched"),
        F.when(~use_service_result, F.col("answer")).alias("shelved"),
        "before",
        change_type.alias("change"),
    )


def _stored_entries(store: Store) -> StoredTable:
    table = partial(store.table, "profit_cache", schema=_SCHEMA, key=["barcode"])
    try:
        return table(range_by="barcode", range_number=_SERIAL_NUMBER_SQL)
    except NotRangePartitionedError:
        # Backward compatibility: caches written by earlier versions are not range-partitioned.
        return table()


def _read_change_log(table: StoredTable, after_version: int) -> DataFrame:
    """Return the inserts, updates and deletes in each version after ``after_version``."""
    fields = ("profit", "failed", "fetched")
    new_values = F.when(F.isnotnull("fetched"), F.struct(*fields))
    change_type = first_matching_label(
        {"insert": F.isnull("before"), "delete": new_values.isNull()}, "update"
    )
    return (
        table.written_after(after_version)
        .filter(~new_values.eqNullSafe(F.col("before")))
        .select(
            *("version", "barcode", change_type.alias("change_kind")),
            *(F.col("before")[name].alias(f"old_{name}") for name in fields),
            *(F.col(name).alias(f"new_{name}") for name in fields),
        )
    )


class ProfitCache:
    """Cache of each barcode's profit or lookup failure, built from cache files and saved lookups.

    Files take precedence over the service, whose saved result applies again once no file contains
    the barcode. Only a retry overrides a failure recorded in a file. Entries have no TTL.

    Each save is one atomic write of the changed entries and their previous values, so the table
    doubles as its own change log and an interrupted run leaves no partial update. An empty marker
    file then records that the table version is in sync with the files' content fingerprint. If the
    marker is missing, the files and the table are compared again.

    Entries are range-partitioned by barcode. A monthly run or streaming micro-batch reads and
    compacts only the partitions that its orders touch.
    """

    def __init__(self, tables: Tables, store: Store, settings: Settings):
        self._tables = tables
        self._store = store
        self._settings = settings
        self._open_files()
        self._open_table()

    @property
    def version(self) -> int:
        return self._table.version()

    def caught_up(self) -> ProfitCache:
        """Check the file listings for external changes, reload if needed, and return ``self``."""
        files_changed = self.files.stamps() != self._stamps
        if files_changed:
            self._open_files()
        if files_changed or self._table.is_stale():
            self._open_table()
        return self

    def entries(self) -> DataFrame:
        """Return the effective entries, including file changes that have not been saved yet."""
        return self._with_unsaved(self._table.read())

    def entries_for(self, orders: DataFrame) -> DataFrame:
        """Return each order barcode with its ``order_count`` and entry (nulls on a cache miss)."""
        order_counts = stage_as_table(count_orders_by_barcode(orders))
        candidate_entries = self._with_unsaved(self._table.read_near(order_counts))
        return order_counts.join(
            restrict_to(candidate_entries, order_counts, "barcode"), "barcode", "left"
        )

    def lacking(self, orders: DataFrame) -> DataFrame:
        """Return the order barcodes missing from the cache. A cached failure counts as a hit."""
        return (
            self.entries_for(orders)
            .filter("failed IS NULL")
            .select("barcode", "order_count")
        )

    def changes(self, after_version: int) -> DataFrame:
        return _read_change_log(self._table, after_version)

    def saved(self) -> ProfitCache:
        """Save pending inserts, updates and deletes from the cache files, and return ``self``."""
        return self._save(self._unsaved)

    def refresh(self, orders: DataFrame) -> DataFrame:
        """Look up uncached order barcodes and save the results along with pending file changes.

        Returns the entries for all the order barcodes, scanning their partitions only once.
        """
        order_entries = stage(self.entries_for(orders).drop("order_count"))
        start_version = self.version
        cache_misses = order_entries.filter("failed IS NULL").select("barcode")
        if cache_misses.isEmpty():
            self.saved()
            return order_entries
        pending = (
            _entry_provenance(self._table.read()).limit(0)
            if self._unsaved is None
            else self._unsaved
        )
        is_deleted = F.expr("filed IS NULL AND answer IS NULL")
        lookup_results = self._look_up(cache_misses, is_retry=False)
        lookup_changes = (
            pending.filter(is_deleted)
            .drop("answer")
            .join(lookup_results, "barcode", "full")
        )
        self._save(pending.filter(~is_deleted).unionByName(lookup_changes))
        fetched = (
            self._table.written_after(start_version)
            .filter("fetched")
            .select(order_entries.columns)
        )
        return order_entries.filter("failed IS NOT NULL").union(
            fetched.join(cache_misses, "barcode", "semi")
        )

    def retry_failures(self) -> DataFrame:
        """Retry the lookup for every failed entry, save the results, and return all entries."""
        failures = _entry_provenance(self.saved()._table.read().filter("failed")).drop(
            "answer"
        )
        lookup_results = self._look_up(failures, is_retry=True)
        return self._save(failures.join(lookup_results, "barcode")).entries()

    def _with_unsaved(self, entries: DataFrame) -> DataFrame:
        if self._unsaved is not None:
            upserts = (
                _in_force(self._unsaved).filter("change != 'delete'").drop("change")
            )
            entries = entries.join(self._unsaved, "barcode", "left_anti").unionByName(
                upserts
            )
        return entries.drop("shelved", "before")

    def _open_files(self) -> None:
        self.files = cache_files(self._tables, self._settings)
        self._stamps, self._fingerprint = self.files.stamps(), lru_cache(
            self.files.fingerprint
        )

    def _open_table(self) -> None:
        spark, self._table = self._store.spark, _stored_entries(self._store)
        if self._table.exists():
            self._unsaved = (
                None if exists(spark, self._marker()) else self._differences()
            )
        else:
            _, self._unsaved = run_concurrently(
                spark, self._fingerprint, self._differences
            )

    def _differences(self) -> DataFrame | None:
        """Return the provenance of entries that differ between files and table, or ``None``."""
        file_entries = latest_cache_entries(self.files.members())
        differences = stage(
            _entry_provenance(self._table.read())
            .join(
                file_entries.selectExpr("barcode", "struct(profit, failed) AS now"),
                "barcode",
                "full",
            )
            .filter("filed IS DISTINCT FROM now")
            .selectExpr("barcode", "now AS filed", "answer", "before")
        )
        return None if differences.isEmpty() else differences

    def _marker(self) -> str:
        return self._store.path(
            "profit_cache_states", f"{self.version:09d}_{self._fingerprint()}"
        )

    def _save(self, provenance: DataFrame | None) -> ProfitCache:
        if provenance is not None:
            self._table.merge(_in_force(provenance))
        self._unsaved = None
        # Skip the marker if the files changed while being read, as the fingerprint may not match.
        if self.files.stamps() == self._stamps:
            touch(self._store.spark, self._marker())
        return self

    def _look_up(self, barcodes: DataFrame, is_retry: bool) -> DataFrame:
        # A run interrupted before saving restarts at the same cache version and resumes its journal.
        journal_id = f"after-cache-{self.version}"
        tables = self._tables.narrowed(
            profit_payloads=lambda: restrict_to(
                self._tables.profit_payloads, barcodes, "barcode"
            )
        )
        service = build_profit_service(tables, self._store, self._settings, journal_id)
        result_struct = F.struct(
            "profit", "failed", F.lit(is_retry).alias("retried"), "calls"
        )
        return service.look_up(barcodes.select("barcode")).select(
            "barcode", result_struct.alias("answer")
        )


def profit_cache_import(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the JSON cache files into the cache table and quarantine malformed files.

    Returns only the entries from the files, ignoring any lookup results stored in the table.
    """
    store = Store(spark, settings.output)
    cache = ProfitCache(Tables(spark, source, settings), store, settings)
    quarantine_malformed = partial(
        publish, cache.files.malformed(), store, "quarantine", "cache_files"
    )
    run_concurrently(spark, cache.saved, quarantine_malformed)
    return latest_cache_entries(cache.files.members())


def profit_reply_parse(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify the format of each recorded service response and extract its profit."""
    responses = read_recorded_responses(Tables(spark, source, settings))
    return parse_responses(responses.select("payload_id", "barcode", "body"))


def profit_lookup(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Query the service for every partner barcode, bypassing the cache, and store the results."""
    tables = Tables(spark, source, settings)
    store = Store(spark, settings.output)
    results_table = store.table("profit_lookup")
    service = build_profit_service(
        tables, store, settings, f"after-lookup-{results_table.version()}"
    )
    barcodes = count_orders_by_barcode(
        tables.order_header.filter(is_partner(settings))
    ).select("barcode")
    return results_table.replace(service.look_up(barcodes)).read()


def profit_cache_refresh(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the cache for the month's partner orders and return all cache entries."""
    cache, sales = _load_cache_and_sales(spark, source, settings)
    cache.refresh(sales)
    return cache.entries().select(*_ENTRY_COLUMNS, "fetched", "calls")


def profit_cache_sync(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sync the cache with its files and the month's orders, and return the changes."""
    cache, sales = _load_cache_and_sales(spark, source, settings)
    start_version = cache.version
    cache.refresh(sales)
    return cache.changes(start_version)


def profit_cache_log(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    after_version: int = 0,
) -> DataFrame:
    """Return the cache's change log across all jobs, for auditing the profit behind a payout."""
    return _read_change_log(
        _stored_entries(Store(spark, settings.output)), after_version
    )


def _load_cache_and_sales(
    spark: SparkSession, source: str, settings: Settings
) -> tuple[ProfitCache, DataFrame]:
    tables = Tables(spark, source, settings)
    store = Store(spark, settings.output)
    sales = partner_sales(
        tables.order_header, tables.exclusion_lists, settings, [settings.month]
    )
    return ProfitCache(tables, store, settings), sales


def profit_cache_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the cache and count its entries by outcome, as a data quality summary."""
    return profit_cache_refresh(spark, source, settings).selectExpr(
        "count(*) AS entries",
        "count_if(fetched) AS fetched_entries",
        "count_if(failed) AS failed_entries",
        "count_if(profit = 0) AS zero_entries",
        "count_if(profit != 0) AS nonzero_entries",
        "count_if(profit IS NULL AND NOT failed) AS unreadable_entries",
    )


def failed_lookup_retry(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retry cached lookup failures and update the cache. Monthly runs never retry them."""
    tables = Tables(spark, source, settings)
    store = Store(spark, settings.output)
    retried = F.col("retried")
    outcome = F.when(~retried, "untouched").when(F.col("failed"), "still_failed")
    return (
        ProfitCache(tables, store, settings)
        .retry_failures()
        .select(
            *_ENTRY_COLUMNS,
            outcome.otherwise("recovered").alias("outcome"),
            F.when(retried, F.col("calls")).otherwise(0).alias("calls"),
        )
    )
