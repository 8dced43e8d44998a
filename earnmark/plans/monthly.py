"""Monthly payout jobs: validate the inputs, then publish a detail and a summary report per channel."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earnmark.operators import checks, reports
from earnmark.operators.ledgers import PARTNER_LEDGER_COLUMNS, STANDARD_LEDGER_COLUMNS
from earnmark.operators.orders import PARTNER, STANDARD
from earnmark.operators.periods import PER_MONTH
from earnmark.plans.payout import Payout
from earnmark.runtime import run_concurrently, stage, union_all
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.files import write_parquet
from earnmark.sources.publishing import publish, read_published, replacing


def detail_report(payout: Payout, channel: str) -> DataFrame:
    """Build a channel's detail report, sorted in output order."""
    ledger = payout.named_ledger(channel)
    if channel == STANDARD:
        return reports.standard_detail_rows(ledger).orderBy("sample_id")
    return reports.partner_detail_rows(ledger).orderBy(*reports.DETAIL_KEY)


def summary_report(payout: Payout, channel: str) -> DataFrame:
    """Build a channel's summary report. The standard summary does not depend on the partner channel."""
    if channel == STANDARD:
        ledger = payout.standard_ledger
        reps = reports.active_reps(payout.standard_claims)
        roster = reports.build_roster(
            reps, payout.tables.staff, payout.terms, payout.settings
        )
    else:
        ledger, roster = payout.gather("partner_ledger", "roster")
    flows = reports.aggregate_commission_flows(ledger)
    return (
        reports.build_payout_summary(flows, roster, payout.settings)
        .drop(*PER_MONTH)
        .orderBy("new_sales_id")
    )


REPORTS = {
    "standard_details": partial(detail_report, channel=STANDARD),
    "standard_summary": partial(summary_report, channel=STANDARD),
    "partner_details": partial(detail_report, channel=PARTNER),
    "partner_summary": partial(summary_report, channel=PARTNER),
}


def _publish_report(payout: Payout, report_name: str) -> DataFrame:
    """Validate the inputs, then overwrite one of the month's reports and read it back."""
    (report_df,) = payout.screened(partial(REPORTS[report_name], payout))
    return publish(
        report_df, payout.store, "reports", payout.settings.month, report_name
    )


def _publish_all_reports(payout: Payout) -> list[DataFrame]:
    """Validate the inputs, then atomically replace the month's four reports."""
    location = (payout.store, "reports", payout.settings.month)
    report_dfs = dict(
        zip(REPORTS, payout.screened(*(partial(f, payout) for f in REPORTS.values())))
    )
    with replacing(*location) as staging_dir:
        write_tasks = [
            partial(write_parquet, df, f"{staging_dir}/{name}")
            for name, df in report_dfs.items()
        ]
        run_concurrently(payout.spark, *write_tasks)
    return [read_published(df, *location, name) for name, df in report_dfs.items()]


def monthly_payout_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the month's payout end to end, and return control totals of the four published reports.

    All checks finish before any report is written. The job is safe to rerun or restart at any
    point: saved lookups are not repeated, and the four reports are published atomically.
    """
    payout = Payout(spark, source, settings, stage_ledgers=True)
    return union_all(map(reports.report_totals, REPORTS, _publish_all_reports(payout)))


def standard_details(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the standard channel's revenue, commission and deductions for each sample."""
    return _publish_report(
        Payout(spark, source, settings, channels=[STANDARD]), "standard_details"
    )


def standard_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each rep's standard payout: own commission, shares received and shares given."""
    return _publish_report(
        Payout(spark, source, settings, channels=[STANDARD]), "standard_summary"
    )


def partner_details(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the partner channel's amounts for each sample, null where a lookup failed."""
    return _publish_report(
        Payout(spark, source, settings, channels=[PARTNER]), "partner_details"
    )


def partner_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the partner payout for reps in either channel. Failed lookups do not count toward totals."""
    return _publish_report(
        Payout(spark, source, settings, channels=[PARTNER]), "partner_summary"
    )


def standard_ledger(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute commission and shares per sample from the month's payments, net of deductions."""
    payout = Payout(spark, source, settings, channels=[STANDARD])
    (ledger,) = payout.screened(partial(payout.named_ledger, STANDARD))
    return ledger.select(*STANDARD_LEDGER_COLUMNS)


def partner_ledger(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute commission and shares from the looked-up profit of the month's partner orders."""
    payout = Payout(spark, source, settings, channels=[PARTNER])
    (ledger,) = payout.screened(partial(payout.named_ledger, PARTNER))
    return ledger.select(*PARTNER_LEDGER_COLUMNS)


def payout_input_violations(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Quarantine the month's orders and split rules that fail validation."""
    return Payout(spark, source, settings).quarantine()


def payout_release_gate(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run all checks, publish the reports only if every one passes, and return the check results.

    With ``settings.strict``, a failed check raises `PayoutBlocked` instead of returning.
    """
    payout = Payout(spark, source, settings, stage_ledgers=True)
    check_results = stage(checks.summarize_checks(payout.violations()))
    if check_results.first().may_publish:
        _publish_all_reports(payout)
    elif settings.strict:
        payout.raise_on_violation()
    return check_results
