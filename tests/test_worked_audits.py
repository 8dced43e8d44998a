"""Tests for the payout audit jobs against hand-calculated expected values."""

from earnmark.audits import commission, repeats, revenue
from tests.helpers import plain
from tests.worked_month import ExampleMonth


def test_reconciliation_reports_house_share_and_unallocated_credit(spark, worked):
    assert plain(commission.commission_reconciliation(spark, worked)) == [
        ("partner", 32, 2.4, 0, 0, 29.6, 29.6, 0),
        ("standard", 59.12, 3.2, 6, 0, 49.92, 49.92, 0),
    ]


def test_revenue_waterfall_reconciles_to_summary_revenue(spark, worked):
    assert plain(revenue.revenue_waterfall(spark, worked)) == [
        (101, 5, 650, -250, 351, 0, 0, 49),
        (102, 3, 2580, -100, 1051, 100, 400, 929),
        (103, 1, 500, 0, 0, 0, 0, 500),
    ]


def test_payment_disposition_reports_exclusion_reasons(spark, worked):
    excluded_df = revenue.payment_disposition(spark, worked).filter(
        "outcome != 'counted'"
    )
    assert plain(excluded_df, "order_id", "revenue_usd", "outcome") == [
        (7, 999, "repeat_sample"),
        (8, 400, "sandbox"),
        (9, None, "no_value"),
        (10, 100, "unowned"),
        (12, 100, "deleted"),
    ]


def test_excess_clawbacks_are_classified_by_cause(spark, tmp_path):
    month = ExampleMonth()
    refund_timestamps = ("2026-03-05", None, "2026-03-05")
    # Order 3's clawback equals its earned commission, and order 8 belongs to a sandbox customer.
    refunds = {2: -1000, 3: -500, 5: -250, 7: -999, 8: -400}
    month.other_payments = [
        (order_id, amount, *refund_timestamps) for order_id, amount in refunds.items()
    ]
    assert plain(repeats.excess_clawbacks(spark, month.write(tmp_path))) == [
        (2, 102, 5.16, 47.2, 42.04, "deductions"),
        (5, 101, 0, 10, 10, "non_earning"),
        (6, 101, 0, 8, 8, "over_refunded"),
        (7, 102, 0, 39.96, 39.96, "repeat_sample"),
    ]
