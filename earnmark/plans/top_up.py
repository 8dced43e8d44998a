"""Incrementally refresh one snapshot for each month's payout without reloading history.

Only payments have change timestamps. However, a payout reads the other large tables only through
its payments and orders, so it is enough to diff the rows they reference and store the few that
changed.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.text import any_order_id, first_matching_label
from earnmark.operators.keys import assignments_of, restrict_to, fetch_referenced_rows
from earnmark.operators.periods import filter_by_months
from earnmark.operators.revenue import live_payments
from earnmark.plans.snapshot import pull_payments, source_snapshot
from earnmark.runtime import run_concurrently, stage_as_table, union_all
from earnmark.settings import DEFAULT_SETTINGS, Month, Settings
from earnmark.sources.amendments import diff_by_key
from earnmark.sources.schemas import TABLE_COLUMNS
from earnmark.sources.snapshots import AMENDMENT_KEYS, Snapshot, add_layout_columns
from earnmark.sources.store import Store
from earnmark.sources.tables import Tables

DEFAULT_SNAPSHOT_NAME = "current"
# Every payout reads these tables in full, so they are diffed and replaced in full.
MANUALLY_MAINTAINED_TABLES = ("staff", "split_rules", "exclusion_lists")


def snapshot_top_up(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    name: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Refresh a snapshot so the month's payout matches the source, storing only changed rows.

    The first run copies the source to ``<output>/snapshots/<name>``, by default 'current'. Later
    runs pull payments incrementally (see `pull_payments` for ``as_of``). They then follow foreign
    keys from those payments, and from the month's payments and orders, through all other tables
    and apply any inserts, updates and deletes. Unreferenced rows are not refreshed.

    Returns ``(table_name, row_key, change_kind, old_rows, new_rows)`` for each id whose rows this
    run changed. If a run is interrupted, jobs reject the snapshot until the next run, for any
    month, has also completed the interrupted run's work.
    """
    store = Store(spark, settings.output)
    name = name or DEFAULT_SNAPSHOT_NAME
    tables = Tables(spark, source, settings)
    folder = store.path("snapshots", name)
    tables.verify(*AMENDMENT_KEYS, *MANUALLY_MAINTAINED_TABLES)
    if not (initial_snapshot := Snapshot(spark, folder)).manifest.exists():
        pull_payments(tables, initial_snapshot.table("payments"), as_of)
        source_snapshot(spark, source, settings.changed(output=store.root), name)

    snapshot = Snapshot(spark, folder)
    with snapshot.topping_up(settings.month) as months:
        pulled = pull_payments(tables, snapshot.table("payments"), as_of)
        payment_changes = pulled.groupBy("payment_id").agg(
            F.expr("count_if(pull_kind != 'new') AS old_rows"),
            F.expr("count(*) AS new_rows"),
        )
        changes = run_concurrently(
            spark,
            partial(_amend_referenced_rows, tables, snapshot, months),
            *(
                partial(_replace_if_changed, tables, snapshot, table)
                for table in MANUALLY_MAINTAINED_TABLES
            ),
        )
    return union_all([_format_changes("payments", payment_changes), *changes])


def _amend_referenced_rows(
    tables: Tables, snapshot: Snapshot, months: list[Month]
) -> DataFrame:
    changes = []

    def sync_by_ids(name: str, ids: DataFrame) -> DataFrame:
        """Sync the snapshot's rows for the staged ``ids`` with the source and return the source rows."""
        source_rows = stage_as_table(
            add_layout_columns(name, _fetch_from_source(tables, name, ids))
        )
        diff = stage_as_table(
            diff_by_key(snapshot.among(name, ids), source_rows, AMENDMENT_KEYS[name])
        )
        if not diff.isEmpty():
            snapshot.amendments(name).add(diff, source_rows)
        changes.append(_format_changes(name, diff))
        return source_rows

    def sync_referenced(name: str, *referencing_dfs: DataFrame) -> DataFrame:
        return sync_by_ids(
            name, _stage_distinct_ids(AMENDMENT_KEYS[name], *referencing_dfs)
        )

    payments = live_payments(snapshot.read("payments"), months)
    charges = sync_referenced("charges", payments, snapshot.payments_since_top_up())
    # Check both the source and the snapshot, as an order may have been moved out of the month.
    headers = (tables.order_header, snapshot.read("order_header"))
    referencing_dfs = [
        charges,
        *(filter_by_months(df, "created_date", months) for df in headers),
    ]
    order_ids = _stage_distinct_ids("order_id", *referencing_dfs)
    orders = sync_by_ids("order_header", order_ids)

    barcodes = orders.select("barcode").distinct()
    payloads = tables.profit_payloads.unionByName(snapshot.read("profit_payloads"))
    cache_payloads = payloads.filter("origin = 'cache'")
    order_payloads = restrict_to(payloads, barcodes, "barcode")
    run_concurrently(
        tables.spark,
        partial(sync_by_ids, "order_owner", order_ids),
        partial(sync_by_ids, "order_items", order_ids),
        partial(sync_by_ids, "order_attributes", order_ids),
        partial(sync_referenced, "customers", orders),
        partial(sync_referenced, "samples", orders),
        partial(sync_referenced, "profit_payloads", cache_payloads, order_payloads),
    )
    return union_all(changes)


def _stage_distinct_ids(key: str, *referencing_dfs: DataFrame) -> DataFrame:
    return stage_as_table(
        union_all(df.select(key) for df in referencing_dfs).dropna().distinct()
    )


def _fetch_from_source(tables: Tables, name: str, ids: DataFrame) -> DataFrame:
    if name == "order_owner":
        return assignments_of(tables, ids, any_order_id)
    if name == "profit_payloads":
        return restrict_to(tables.profit_payloads, ids, "payload_id")
    return fetch_referenced_rows(tables, name, ids)


def _replace_if_changed(tables: Tables, snapshot: Snapshot, name: str) -> DataFrame:
    source_rows = stage_as_table(getattr(tables, name))
    first_column = next(iter(TABLE_COLUMNS[name]))
    diff = stage_as_table(diff_by_key(snapshot.read(name), source_rows, first_column))
    if not diff.isEmpty():
        snapshot.table(name).replace(source_rows)
    return _format_changes(name, diff)


def _format_changes(name: str, diff: DataFrame) -> DataFrame:
    change_conditions = {
        "insert": F.col("old_rows") == 0,
        "delete": F.col("new_rows") == 0,
    }
    return diff.select(
        F.lit(name).alias("table_name"),
        diff[0].cast("string").alias("row_key"),
        first_matching_label(change_conditions, "update").alias("change_kind"),
        *("old_rows", "new_rows"),
    )
