"""Export the four reports as sorted CSV for finance. Each job returns the data read back from its files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.operators.orders import CHANNELS, union_channels
from earnmark.operators.reports import DETAIL_COLUMNS
from earnmark.operators.sequences import Sequences
from earnmark.plans.monthly import REPORTS
from earnmark.plans.payout import Payout
from earnmark.runtime import run_concurrently
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.delimited import FILE_ORDER_COLUMNS, read_csv, write_csv


def _export_reports(payout: Payout, report_type: str) -> DataFrame:
    """Overwrite the month's CSV export of one report type for both channels, and read it back."""

    def export_report(name: str, report_df: DataFrame) -> DataFrame:
        location = (payout.store, "exports", payout.settings.month, name)
        write_csv(report_df, *location)
        return read_csv(report_df.schema, *location)

    report_names = [f"{channel}_{report_type}" for channel in CHANNELS]
    report_dfs = payout.screened(
        *(partial(REPORTS[name], payout) for name in report_names)
    )
    export_tasks = [
        partial(export_report, name, df) for name, df in zip(report_names, report_dfs)
    ]
    return union_channels(*run_concurrently(payout.spark, *export_tasks))


def detail_report_export(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export both detail reports as CSV with failed amounts as NA, and return the rows with line numbers."""
    exported_df = _export_reports(Payout(spark, source, settings), "details")
    numbered = Sequences.of(exported_df, ["channel"], FILE_ORDER_COLUMNS).look_back(
        sums={"before": F.lit(1)}
    )
    return numbered.rows.selectExpr("channel", "before + 1 AS line_no", *DETAIL_COLUMNS)


def summary_report_export(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export both summary reports as CSV."""
    exported_df = _export_reports(Payout(spark, source, settings), "summary")
    return exported_df.select(
        "channel", *exported_df.drop("channel", *FILE_ORDER_COLUMNS).columns
    )
