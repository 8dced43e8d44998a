"""Backfill rep payouts for every month in the data, writing each month separately."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.periods import date_literal
from earnmark.plans.payout import Payout, active_months
from earnmark.runtime import empty_frame, run_concurrently, stage, union_all
from earnmark.settings import DEFAULT_SETTINGS, Month, Settings
from earnmark.sources.files import exists, glob_paths, touch, write_parquet
from earnmark.sources.publishing import read_published, replacing
from earnmark.sources.store import Store
from earnmark.sources.tables import Tables

_SCHEMA = (
    "period_start date, channel string, new_sales_id bigint, sales_id bigint,"
    " senior_sales_id bigint, sales_name string, revenue decimal(18,2),"
    " commission_from_self decimal(18,2), commission_from_others decimal(18,2),"
    " commission_to_others decimal(18,2), commission_final decimal(18,2)"
)
_STORED_MONTHS_GLOB = "payouts/[0-9][0-9][0-9][0-9]-[01][0-9]"


def _write_payouts(payout: Payout, run_marker: str) -> None:
    if payout.settings.strict:
        payout.raise_on_violation()
    summary_df = stage(payout.summary)

    def write_month(month: Month) -> None:
        month_df = summary_df.filter(F.col("period_start") == date_literal(month.start))
        with replacing(payout.store, "payouts", month) as staging_path:
            write_parquet(month_df, staging_path, partition_by=["channel"])
            touch(payout.spark, f"{staging_path}/{run_marker}")

    run_concurrently(
        payout.spark, *(partial(write_month, month) for month in payout.months)
    )


def payout_backfill(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    redo: Collection[Month] = (),
    months_per_pass: int = 12,
) -> DataFrame:
    """Compute, write and return both channels' rep payouts for every month.

    A fresh run recomputes every month. A run that resumes an interrupted one skips the months
    already completed, unless they are listed in ``redo``. Months share one profit cache and are
    processed in batches of ``months_per_pass``, with one scan of the tables per batch.
    """
    tables = Tables(spark, source, settings)
    store = Store(spark, settings.output)
    settings = settings.changed(output=store.root)
    completed_runs = store.table("backfill_runs")
    # A marker file in each month's directory identifies the run that wrote it. A resumed run
    # reuses the marker of the interrupted run.
    run_marker = f"_after-run-{completed_runs.version()}"
    # Include stored months, so that one with no remaining source rows is overwritten as empty.
    stored_months = [
        Month.parse(path[-7:])
        for path in glob_paths(spark, store.root, _STORED_MONTHS_GLOB)
    ]
    months = sorted({*active_months(tables, settings), *stored_months})
    pending_months = [
        m
        for m in months
        if m in redo or not exists(spark, store.path("payouts", m, run_marker))
    ]
    for offset in range(0, len(pending_months), months_per_pass):
        payout = Payout(
            spark, source, settings, pending_months[offset : offset + months_per_pass]
        )
        _write_payouts(payout, run_marker)
    completed_runs.append(spark.sql("SELECT current_timestamp() AS finished_at"))
    empty_df = empty_frame(spark, _SCHEMA)
    return union_all(
        [
            empty_df,
            *(read_published(empty_df, store, "payouts", month) for month in months),
        ]
    )
