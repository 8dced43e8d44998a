"""Tests for the monthly run: hand-calculated results and output state after an interruption."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from earnmark import Kit, Month
from earnmark.catalog import JOBS
from earnmark.operators.checks import PayoutBlocked
from earnmark.plans import monthly
from tests import worked_month
from tests.helpers import plain, stopped_at
from tests.worked_month import ExampleMonth

EXPECTED_REPORTS = {
    "standard_details": worked_month.EXPECTED_STANDARD_DETAILS,
    "standard_summary": worked_month.EXPECTED_STANDARD_SUMMARY,
    "partner_details": worked_month.EXPECTED_PARTNER_DETAILS,
    "partner_summary": worked_month.EXPECTED_PARTNER_SUMMARY,
}
UNCHECKED_COLUMNS = ("patient_id", "customer_id", "order_time")


def read_stored_reports(spark, settings):
    """Read the month's published reports with the standard Parquet reader, keyed by name."""
    return {
        path.name: plain(spark.read.parquet(str(path)).drop(*UNCHECKED_COLUMNS))
        for path in Path(settings.output, "reports", str(settings.month)).glob("*")
    }


def test_reports_are_correct_after_restart_and_next_month_run(spark, worked, settings):
    with stopped_at("partner_summary"):
        monthly.monthly_payout_run(spark, worked, settings)
    assert not read_stored_reports(spark, settings)

    assert plain(monthly.monthly_payout_run(spark, worked, settings)) == [
        ("partner_details", 5, 850, 25.6),
        ("partner_summary", 4, 800, 29.6),
        ("standard_details", 8, 1228, 29.34),
        ("standard_summary", 3, 1478, 49.92),
    ]
    assert read_stored_reports(spark, settings) == EXPECTED_REPORTS

    # March has one payment and no partner orders. An empty channel must not block the other.
    march_settings = settings.changed(month=Month(2026, 3), rates={"usd": Decimal(1)})
    assert plain(monthly.monthly_payout_run(spark, worked, march_settings)) == [
        ("partner_details", 0, 0, 0),
        ("partner_summary", 1, 0, 0),
        ("standard_details", 1, 100, 4),
        ("standard_summary", 1, 100, 4),
    ]
    assert read_stored_reports(spark, settings) == EXPECTED_REPORTS


def test_rerun_replaces_all_reports_atomically(spark, worked, tmp_path, settings):
    monthly.monthly_payout_run(spark, worked, settings)
    month = ExampleMonth()
    month.orders[3].amounts, month.orders[22].users = (500, 1000), [105, 105]
    updated_source = month.write(tmp_path / "changed")
    with stopped_at("standard_summary", after_writing=True):
        monthly.monthly_payout_run(spark, updated_source, settings)
    assert read_stored_reports(spark, settings) == EXPECTED_REPORTS

    monthly.monthly_payout_run(spark, updated_source, settings)
    reports = read_stored_reports(spark, settings)
    for name, old_rows in EXPECTED_REPORTS.items():
        assert reports[name] != old_rows and len(reports[name]) == len(old_rows)
    assert reports["standard_summary"][2] == (103, 21, 7, "Rep C", 1500, 60, 0, -18, 42)


@pytest.mark.parametrize(
    ("job", "folder", "row_count"),
    [
        ("standard_summary", "reports/2026-02/standard_summary", 3),
        ("period_payments_extract", "payment_extracts/2026-02", 13),
        ("summary_report_export", "exports/2026-02/partner_summary", 4),
        ("combined_rep_statement", "exports/2026-02/payroll", 4),
    ],
)
def test_standard_reader_sees_no_duplicates_after_rerun(
    spark, worked, settings, job, folder, row_count
):
    for _ in range(2):
        JOBS[job](spark, worked, settings)
    reader = spark.read.format("csv" if "exports" in folder else "parquet").option(
        "header", True
    )
    assert reader.load(f"{settings.output}/{folder}").count() == row_count


def test_release_gate_publishes_duplicate_assignments_and_masked_samples(
    spark, tmp_path, settings
):
    month = ExampleMonth()
    month.orders[22].users = [105, 105]
    month.orders[1].users = [102, 103, 102]
    month.orders[23].sample_id, month.orders[23].patient_id = 1021, 521

    checks_df = monthly.payout_release_gate(spark, month.write(tmp_path), settings)

    assert (
        plain(checks_df, "violations", "stops_run", "may_publish")
        == [(0, False, True)] * 10
    )
    reports = read_stored_reports(spark, settings)
    assert reports["standard_summary"] == worked_month.EXPECTED_STANDARD_SUMMARY
    assert reports["partner_details"][:2] == [
        (1021, "Clinic One", 20, None, None, None, None, ""),
        (1022, "Clinic Two", 22, 500, 0, 20, 20, ""),
    ]
    assert [row[4] for row in reports["partner_summary"]] == [0, 600, 0, 450]


def test_commission_plan_is_read_from_settings(spark, worked, settings):
    custom_settings = settings.changed(
        rates={"USD": Decimal(1), "eur": Decimal(2), "xxx": Decimal("0.5")},
        commission_rate=Decimal("0.1"),
        kits=(Kit(30003, Decimal("7.50"), "Small kit"),),
        non_earning_types=(0, 0),
        top_roles=(20,),
    )
    summary_df = monthly.standard_summary(spark, worked, custom_settings)
    assert plain(
        summary_df, "new_sales_id", "senior_sales_id", "revenue", "commission_from_self"
    ) == [
        (101, 0, 432.5, 43.25),
        (102, 20, 2792.5, 279.25),
        (103, 7, 500, 50),
    ]


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    month = ExampleMonth()
    month.samples.remove(1010)
    month.orders[21].users = []
    month.orders[3].users = [-1, -1]
    month.orders[4].users = [106]
    month.staff[106] = ("Helper", "support", 30)
    month.rules.append((6, 20, None, None, 7))
    month.attributes += [
        (4, 8, "consultationFee", "waived"),
        (5, 8, "consultationFee", "5"),
    ]
    month.orders[5].customer_id = None
    month.orders[22].users = [-5]
    month.orders[23].users = [999]
    month.orders[24].customer_id = None
    return month.write(tmp_path_factory.mktemp("faulty"))


def test_every_violation_type_is_quarantined(spark, faulty, settings):
    assert plain(monthly.payout_input_violations(spark, faulty, settings)) == [
        ("partner", "null_customer", 24, 1024, 105, None),
        ("partner", "placeholder_owner", 22, 1022, -5, None),
        ("partner", "unowned", 21, 1021, None, None),
        ("partner", "unresolved_role", 23, 1023, 999, None),
        ("rules", "bad_rule", None, None, None, 6),
        ("standard", "bad_fee", 8, 1008, 102, None),
        ("standard", "missing_sample", 10, 1010, None, None),
        ("standard", "null_customer", 5, 1005, 101, None),
        ("standard", "placeholder_owner", 3, 1003, -1, None),
        ("standard", "placeholder_owner", 3, 1003, -1, None),
        ("standard", "unresolved_role", 4, 1004, 106, None),
    ]


def test_failed_release_gate_counts_all_violations_and_writes_no_reports(
    spark, faulty, settings
):
    check_results = plain(monthly.payout_release_gate(spark, faulty, settings))
    assert check_results[0] == (1, "standard", "missing_sample", 1, True, False)
    assert [row[3:] for row in check_results[1:]] == [
        (n, False, False) for n in (1, 2, 1, 1, 1, 1, 1, 1, 1)
    ]
    assert not Path(settings.output, "reports").exists()


def test_strict_mode_raises_on_first_failed_check(spark, faulty, settings):
    with pytest.raises(
        PayoutBlocked, match="standard missing_sample.*1010"
    ) as exc_info:
        monthly.monthly_payout_run(spark, faulty, settings.changed(strict=True))
    assert exc_info.value.orders == [
        (10, None, 1010, None, 1, datetime(2026, 2, 10, 9))
    ]
    assert "customer_id=1, created_date=2026-02-10" in str(exc_info.value)
    assert {path.name for path in Path(settings.output).iterdir()} == {
        "history",
        "quarantine",
    }
