"""Tests for the month close journal: expected entries, resuming and consistency with summaries."""

from datetime import date
from decimal import Decimal

import pytest

from earnmark import Month
from earnmark.maintenance.journal import month_close_journal
from earnmark.plans.monthly import standard_summary
from tests.helpers import plain, stopped_at
from tests.worked_month import (
    DEFAULT_TIMESTAMP,
    EXPECTED_STANDARD_SUMMARY,
    ExampleMonth,
)

FEB = date(2026, 2, 1)
MAR = date(2026, 3, 1)
APR = date(2026, 4, 1)


def test_corrections_are_posted_once_at_earned_month_rates(spark, tmp_path, settings):
    month = ExampleMonth()
    month.other_payments = [
        (3, 500, DEFAULT_TIMESTAMP, "2026-04-01", "2026-03-31 23:59:59"),
        (12, 100, "2026-03-05", None, DEFAULT_TIMESTAMP),
    ]
    source = month.write(tmp_path / "tables")
    settings = settings.changed(monthly_rates={Month(2026, 3): {"usd": Decimal(2)}})
    with pytest.raises(ValueError, match="give the exchange rates of 2026-04"):
        month_close_journal(spark, source, settings)
    with stopped_at("append.2026-02", after_writing=True):
        month_close_journal(spark, source, settings, until=APR)

    rates = {**settings.monthly_rates, Month(2026, 4): {"usd": Decimal(3)}}
    for _ in range(2):
        assert plain(
            month_close_journal(spark, source, settings.changed(monthly_rates=rates))
        ) == [
            (FEB, FEB, 101, "original", 49, 12.54),
            (FEB, FEB, 102, "original", 929, 23.38),
            (FEB, FEB, 103, "original", 500, 14),
            (MAR, FEB, 103, "correction", 500, 14),
            (MAR, MAR, 101, "original", 200, 8),
            (APR, FEB, 103, "correction", -500, -14),
        ]


def test_closed_month_ignores_later_rate_changes(spark, tmp_path, settings):
    month = ExampleMonth()
    month.other_payments = [(2, 100, start, None, start) for start in (MAR, APR)]
    source = month.write(tmp_path / "tables")
    february_entries = plain(month_close_journal(spark, source, settings, until=MAR))

    higher_rates = {"usd": Decimal(1), "eur": Decimal(4)}
    april_settings = settings.changed(month=Month(2026, 4), rates=higher_rates)
    with pytest.raises(ValueError, match="give the exchange rates of 2026-03$"):
        month_close_journal(spark, source, april_settings)
    april_settings = april_settings.changed(
        monthly_rates={
            Month(2026, 2): higher_rates,
            Month(2026, 3): {"eur": Decimal(3)},
        }
    )
    journal_df = month_close_journal(spark, source, april_settings)
    assert plain(journal_df.filter("earned_month = '2026-02-01'")) == february_entries
    later_df = journal_df.filter("earned_month > '2026-02-01'")
    assert plain(later_df, "close_month", "revenue_change") == [
        (MAR, 300 - 1051),
        (APR, 400 - 1051),
    ]
    assert (
        plain(standard_summary(spark, source, settings.changed(rates=higher_rates)))
        == EXPECTED_STANDARD_SUMMARY
    )


def test_future_dated_payment_does_not_silently_skip_a_month(spark, tmp_path, settings):
    month = ExampleMonth()
    month.other_payments = [(3, 10, "2062-02-10", None, DEFAULT_TIMESTAMP)]
    initial_source = month.write(tmp_path / "first")
    month.other_payments.append((3, 1000, MAR, None, MAR))
    updated_source = month.write(tmp_path / "later")

    month_close_journal(spark, initial_source, settings, until=MAR)
    march_df = month_close_journal(spark, updated_source, settings, until=APR).filter(
        f"close_month >= '{MAR}'"
    )
    assert plain(march_df) == [(MAR, MAR, 103, "original", 1000, 28)]

    unbounded_settings = settings.changed(output=str(tmp_path / "unbounded"))
    month_close_journal(spark, initial_source, unbounded_settings)
    with pytest.raises(
        ValueError, match="cannot close 2026-03: 2062-02 is closed already"
    ):
        month_close_journal(spark, updated_source, unbounded_settings)


def test_payment_backdated_before_first_close_is_posted_as_correction(
    spark, tmp_path, settings
):
    month = ExampleMonth()
    month_close_journal(spark, month.write(tmp_path / "first"), settings, until=MAR)
    month.other_payments = [(3, 1000, "2025-06-01", None, MAR)]
    updated_source = month.write(tmp_path / "later")
    for until in (MAR, APR):
        journal_df = month_close_journal(spark, updated_source, settings, until=until)
    corrections_df = journal_df.filter("entry_kind = 'correction'")
    assert plain(corrections_df) == [
        (MAR, date(2025, 6, 1), 103, "correction", 1000, 28)
    ]
