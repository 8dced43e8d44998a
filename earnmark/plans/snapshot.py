"""A validated Parquet snapshot of all source tables, so payout runs do not query the databases.

Payments are by far the largest table and change only through inserts and soft deletes, so they
are fully loaded once and then pulled incrementally from a high-water mark.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.periods import date_literal, timestamp_literal
from earnmark.operators.keys import restrict_to_ids
from earnmark.operators.revenue import payments_as_of
from earnmark.operators.skew import broadcast_if_small, lookup
from earnmark.runtime import run_concurrently, stage_as_table, union_all
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.constraints import raise_on_duplicates, repeated_keys
from earnmark.sources.footers import aggregate_from_footers
from earnmark.sources.schemas import TABLE_COLUMNS, get_schema_ddl
from earnmark.sources.snapshots import Snapshot, add_layout_columns
from earnmark.sources.spans import build_id_range_filter
from earnmark.sources.store import Store, StoredTable
from earnmark.sources.tables import Tables

_WATERMARK_FORMAT = "%Y%m%dT%H%M%S%f"


def control_counts(name: str, rows: DataFrame) -> DataFrame:
    """Return a table's row count and the null count of each declared column."""
    # Footer counts are null for an empty table, and Spark optimizes away a `coalesce` around a count.
    null_exprs = (
        f"'{column}', greatest(count(*) - count({column}), 0)"
        for column in TABLE_COLUMNS[name]
    )
    return (
        rows.selectExpr(
            "greatest(count(*), 0) AS row_count",
            f"map({', '.join(null_exprs)}) AS nulls",
        )
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
        .selectExpr(f"'{name}' AS table_name", "column_name", "row_count", "null_count")
    )


def source_snapshot(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    name: str | None = None,
    base: str | None = None,
) -> DataFrame:
    """Copy the twelve tables to ``<output>/snapshots/<name>`` and return their control counts.

    The name defaults to the month. A rerun copies only the tables that are still missing. Once
    complete, the folder can be used as any job's ``source``. If ``base`` names an earlier snapshot,
    payments are seeded from it and only later changes are read from the source.
    """
    tables = Tables(spark, source, settings)
    store = Store(spark, settings.output)
    snapshot = Snapshot(spark, store.path("snapshots", name or settings.month))
    payments = snapshot.table("payments")
    if base and not payments.exists():
        base_table = Snapshot(spark, store.path("snapshots", base)).table("payments")
        if not base_table.exists():
            raise FileNotFoundError(f"there is no snapshot {base} to build on")
        payments.replace(
            base_table.read(),
            _build_commit_label(payments, high_water_mark(base_table)),
        )

    def copy_table(table: str) -> DataFrame:
        target = snapshot.table(table)
        is_new = not target.exists()
        if target is payments and (base or is_new):
            pull_payments(tables, payments)
        elif is_new:
            is_parquet = tables.is_plain_parquet(table)
            snapshot.write(
                table, getattr(tables, table), settings.rows_per_file, is_parquet
            )
        count_fn = partial(control_counts, table)
        if is_new:
            return aggregate_from_footers(
                spark, count_fn, get_schema_ddl(table), *target.current_folders()
            )
        # Older files may contain superseded rows or have footers without null counts.
        return count_fn(target.read())

    manifest = snapshot.manifest
    top_up_count = snapshot.top_up_count()
    if not manifest.exists():
        counts = run_concurrently(
            spark, *(partial(copy_table, table) for table in TABLE_COLUMNS)
        )
    elif top_up_count:
        counts = [
            control_counts(table, snapshot.read(table)) for table in TABLE_COLUMNS
        ]
    else:
        other_counts = manifest.read().filter("table_name != 'payments'")
        counts = [other_counts, control_counts("payments", payments.read())]
    # The commit label makes this a no-op unless a pull or top-up has run since the last count.
    label = f"top-ups-{top_up_count}-payments-{payments.version()}"
    return manifest.replace(union_all(counts).hint("rebalance"), label).read()


def payment_pull(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    name: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Incrementally load new and soft-deleted payments into a snapshot.

    Returns the pulled rows. The snapshot's other tables are not updated, so a payment on a newer
    charge earns no commission until `snapshot_top_up` has loaded that charge and its order.
    """
    folder = Store(spark, settings.output).path("snapshots", name or settings.month)
    staged = Snapshot(spark, folder).table("payments")
    return pull_payments(Tables(spark, source, settings), staged, as_of)


def pull_payments(
    tables: Tables, staged: StoredTable, as_of: datetime | None = None
) -> DataFrame:
    """Sync ``staged`` with the source and return the pulled rows with their ``pull_kind``.

    Only rows received or deleted at or after the watermark are read, so the source must timestamp
    both events when they become visible. If it can lag, pass an ``as_of`` safely in the past: later
    changes are deferred to the next pull and ``as_of`` becomes the watermark. Otherwise the
    watermark is the latest arrival time. The rows and watermark are committed atomically, so a
    pull is safe to interrupt or retry.

    ``pull_kind`` is 'new', 'deleted', or 'resent' for a row that replaces a staged payment with a
    later arrival time.
    """
    watermark = high_water_mark(staged)
    is_stacked = tables.is_stacked("payments")
    # With multiple feeds, only the pulled rows are checked for duplicates, as the rest are not read.
    source = tables.by_feed("payments") if is_stacked else tables.payments
    delta = _detect_changes(source, staged.read(), watermark, as_of)
    if as_of and not (staged.exists() or is_stacked):
        # The watermark is known and there is nothing to validate, so write the history only once.
        history = add_layout_columns(
            "payments", delta.select(*TABLE_COLUMNS["payments"])
        )
        stored = staged.replace(history, _build_commit_label(staged, as_of)).read()
        return stored.select(
            *TABLE_COLUMNS["payments"], F.lit("new").alias("pull_kind")
        )
    # Ignore future-dated arrival times so that a typo cannot advance the watermark.
    latest_arrival = F.expr(
        "max(if(received_at <= localtimestamp(), received_at, NULL)) AS latest"
    )
    observation = Observation()
    pulled = stage_as_table(
        delta if as_of else delta.observe(observation, latest_arrival)
    )
    if is_stacked:
        raise_on_duplicates(repeated_keys(pulled, "payments"))
    if (
        staged.exists()
        and not (
            redelivered_ids := _find_redelivered_ids(pulled, staged.read())
        ).isEmpty()
    ):
        visible = payments_as_of(source, as_of) if as_of else source
        source_matches = stage_as_table(
            _filter_by_payment_ids(visible, redelivered_ids)
        )
        if is_stacked:
            raise_on_duplicates(repeated_keys(source_matches, "payments"))
        pulled = stage_as_table(_flag_redelivered(pulled, source_matches))
    pulled = pulled.select(*TABLE_COLUMNS["payments"], "pull_kind")

    new_watermark = max(
        filter(None, [watermark, as_of or observation.get["latest"]]), default=None
    )
    rows = add_layout_columns("payments", pulled)
    if not staged.exists():
        staged.replace(
            rows.drop("pull_kind"), _build_commit_label(staged, new_watermark)
        )
    elif new_watermark != watermark or not pulled.isEmpty():
        changes = rows.withColumn(
            "change", F.expr("if(pull_kind = 'new', 'insert', 'update')")
        )
        staged.merge(
            changes.drop("pull_kind"), _build_commit_label(staged, new_watermark)
        )
    return pulled


def _detect_changes(
    source: DataFrame,
    staged: DataFrame,
    watermark: datetime | None,
    as_of: datetime | None,
) -> DataFrame:
    is_recent = _since_watermark(watermark, "received_at") | _since_watermark(
        watermark, "deleted_at"
    )
    recent = source.filter(is_recent)
    visible = payments_as_of(recent, as_of).filter(is_recent) if as_of else recent
    # Rows already staged at or after the watermark are read again. Files without such rows are pruned.
    in_range = F.isnull("changed_on") | (
        F.col("changed_on") >= date_literal((watermark or datetime.min).date())
    )
    existing = staged.filter(in_range & is_recent).selectExpr(
        "payment_id", "struct(deleted_at) had"
    )
    kind = F.when(
        F.isnull("had") & _since_watermark(watermark, "received_at"), "new"
    ).otherwise("deleted")
    joined = visible.join(broadcast_if_small(existing), "payment_id", "left")
    return joined.filter("had IS DISTINCT FROM struct(deleted_at)").withColumn(
        "pull_kind", kind
    )


def _filter_by_payment_ids(payments: DataFrame, rows: DataFrame) -> DataFrame:
    return restrict_to_ids(
        payments.filter(build_id_range_filter(rows, "payment_id")), rows, "payment_id"
    )


def _find_redelivered_ids(pulled: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the ids classified as new that are already staged. Files of older ids are pruned."""
    new_payments = pulled.filter("pull_kind = 'new'")
    return stage_as_table(
        _filter_by_payment_ids(staged.select("payment_id"), new_payments)
    )


def _flag_redelivered(pulled: DataFrame, copies: DataFrame) -> DataFrame:
    """Flag a redelivered id as 'resent' if the source has exactly one row for it.

    That row replaces the staged one. Otherwise the duplicates are kept, as in a full load.
    """
    resent_flags = copies.groupBy("payment_id").agg(
        (F.count("*") == 1).alias("is_resent")
    )
    kind = F.when(F.col("is_resent"), "resent").otherwise(F.col("pull_kind"))
    return lookup(pulled, resent_flags, "payment_id").withColumn("pull_kind", kind)


def high_water_mark(staged: StoredTable) -> datetime | None:
    """Return the time before which all arrivals and deletions are staged, or None if unknown."""
    timestamps = [label.partition("-until-")[2] for label in staged.labels()]
    return max(
        (datetime.strptime(ts, _WATERMARK_FORMAT) for ts in timestamps if ts),
        default=None,
    )


def _build_commit_label(staged: StoredTable, watermark: datetime | None) -> str:
    return f"pull-{staged.version() + 1}-until-{watermark.strftime(_WATERMARK_FORMAT) if watermark else ''}"


def _since_watermark(watermark: datetime | None, time_column: str) -> Column:
    return (
        F.col(time_column) >= timestamp_literal(watermark) if watermark else F.lit(True)
    )
