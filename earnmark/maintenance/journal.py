"""Month-end close into an append-only journal of standard payouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import CENTS_TYPE, REVENUE_TYPE, total
from earnmark.functions.periods import date_literal, month_start
from earnmark.functions.text import exact_order_id
from earnmark.operators import reports
from earnmark.operators.keys import restrict_tables_to_orders
from earnmark.operators.ledgers import build_standard_ledger, priced_standard_claims
from earnmark.operators.revenue import revenue_by_order
from earnmark.operators.skew import lookup
from earnmark.operators.splits import aggregate_split_rules
from earnmark.runtime import stage, stage_as_table
from earnmark.settings import DEFAULT_SETTINGS, ExchangeRates, Month, Rates, Settings
from earnmark.sources.rates import CLOSED_RATES, RateTable
from earnmark.sources.store import Store
from earnmark.sources.tables import Tables

_SCHEMA = (
    "close_month date, earned_month date, new_sales_id bigint, entry_kind string,"
    f" revenue_change {CENTS_TYPE}, final_change {CENTS_TYPE}"
)
# A view is a snapshot of an earned month as of a given close.
_VIEW_KEYS = ("earned_month", "close_month")


def month_close_journal(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    until: date | None = None,
) -> DataFrame:
    """Close months in order, posting each one's standard payout and corrections to earlier months.

    Only months that have ended by ``until`` are closed, each at most once. Without ``until``, every
    month in the data is closed, even one that appears only because of a mistyped date. Closing a
    month persists its exchange rates, which then override the settings in every job that uses this
    output directory. Raises ValueError if a month has no rates. Returns the full journal.
    """
    tables = Tables(spark, source, settings)
    store = Store(spark, settings.output)
    journal = store.table("journal", schema=_SCHEMA)
    closed_months = sorted(map(Month.parse, journal.labels()))
    has_changes = _get_payment_months(tables.payments)
    unclosed_months = [
        m
        for m in sorted(has_changes.keys() - closed_months)
        if until is None or m < Month.of(until)
    ]
    due_months = [
        month
        for month in unclosed_months
        if not closed_months or month > closed_months[-1]
    ]
    if not due_months:
        # A later close would post these months as corrections, but none is due.
        if skipped_months := ", ".join(
            str(month) for month in unclosed_months if has_changes[month]
        ):
            raise ValueError(
                f"cannot close {skipped_months}: {closed_months[-1]} is closed already"
            )
        return journal.read()

    rate_table = RateTable(spark, store.root, CLOSED_RATES)
    rates = (
        _get_rates_by_month(settings, [*closed_months, *unclosed_months])
        | rate_table.fixed()
    )
    if months_without_rates := [
        str(month)
        for month in sorted([*closed_months, *unclosed_months])
        if not rates[month]
    ]:
        raise ValueError(
            f"give the exchange rates of {', '.join(months_without_rates)}"
        )
    entries_df = stage(
        _build_journal_entries(
            tables, settings, ExchangeRates({}, rates), due_months, journal.read()
        )
    )
    rate_table.fix(rates)
    for month in unclosed_months:
        journal.append(
            entries_df.filter(F.col("close_month") == date_literal(month.start)),
            str(month),
        )
    return journal.read()


def _get_payment_months(payments_df: DataFrame) -> dict[Month, bool]:
    """Map each month in the payment timestamps to whether any payment was received or deleted in it."""
    unpivot_expr = "stack(3, created_at, false, received_at, true, deleted_at, true) AS (time, is_news)"
    by_month = (
        payments_df.selectExpr(unpivot_expr).dropna().groupBy(month_start("time"))
    )
    return {
        Month.of(start): has_changes
        for start, has_changes in by_month.agg(F.bool_or("is_news")).collect()
    }


def _get_rates_by_month(
    settings: Settings, months: Sequence[Month]
) -> dict[Month, Rates | None]:
    """Return the exchange rates for each month, or None where none are configured.

    Only the default rates cover every month: the provisional ones through January, then February's.
    """
    rate_fields = ("month", "rates", "provisional_rates", "monthly_rates")
    if all(
        getattr(settings, name) == getattr(DEFAULT_SETTINGS, name)
        for name in rate_fields
    ):
        provisional_rates = settings.provisional_rates
        final_rates = settings.rates
        return {
            month: provisional_rates if month < settings.month else final_rates
            for month in months
        }
    configured_rates = {**settings.monthly_rates, settings.month: settings.rates}
    return {month: configured_rates.get(month) for month in months}


def _build_journal_entries(
    tables: Tables,
    settings: Settings,
    exchange: ExchangeRates,
    due_months: list[Month],
    posted_df: DataFrame,
) -> DataFrame:
    """Build the journal entries for all due closes in one pass over the tables.

    Each month is computed at the first due close, and recomputed only when its payments change.
    """
    first_close = date_literal(due_months[0].start)
    last_close = date_literal(due_months[-1].start)
    earned_month = month_start("created_at")
    # A payment is valid for the closes from ``since`` (inclusive) to ``until`` (exclusive).
    validity_cols = {
        "earned_month": earned_month,
        "since": F.greatest(earned_month, month_start("received_at"), first_close),
        "until": month_start("deleted_at"),
    }
    valid_payments_df = tables.payments.withColumns(validity_cols).filter(
        earned_month.isNotNull()
        & (F.col("since") <= last_close)
        & F.expr("until IS NULL OR until > since")
    )
    interval_revenue_df = stage(
        revenue_by_order(
            valid_payments_df, tables.charges, exchange, list(validity_cols)
        )
    )
    reversals_df = posted_df.select(
        "earned_month",
        first_close.alias("close_month"),
        "new_sales_id",
        (-F.col("revenue_change")).alias("revenue"),
        (-F.col("final_change")).alias("final"),
    )
    close_window = Window.partitionBy("earned_month").orderBy("close_month")
    views_df = stage_as_table(
        interval_revenue_df.selectExpr(
            "earned_month", "explode(array(since, until)) AS close_month"
        )
        .unionByName(reversals_df.select(*_VIEW_KEYS))
        .filter(F.col("close_month") <= last_close)
        .distinct()
        .withColumn("next", F.lead("close_month").over(close_window))
    )
    revenue_df = (
        lookup(interval_revenue_df, views_df, "earned_month", how="inner")
        .filter("close_month >= since AND (until IS NULL OR close_month < until)")
        .groupBy(*_VIEW_KEYS, "order_id")
        .agg(
            *(
                total(name, REVENUE_TYPE).alias(name)
                for name in ("revenue_payment", "revenue_refund")
            )
        )
    )
    summaries_df = _build_summaries(stage_as_table(revenue_df), tables, settings).join(
        views_df, list(_VIEW_KEYS)
    )
    # Post each summary at its own close, and reverse it at the next close that recomputes its month.
    postings_df = summaries_df.selectExpr(
        "earned_month",
        "new_sales_id",
        "stack(2, close_month, revenue, commission_final, next, -revenue, -commission_final)"
        " AS (close_month, revenue, final)",
    )
    entry_kind = F.expr(
        "if(close_month = earned_month, 'original', 'correction') AS entry_kind"
    )
    return (
        postings_df.unionByName(reversals_df)
        .groupBy("close_month", "earned_month", "new_sales_id", entry_kind)
        .agg(
            *(
                total(name, CENTS_TYPE).alias(f"{name}_change")
                for name in ("revenue", "final")
            )
        )
        .filter(
            "close_month IS NOT NULL AND (revenue_change != 0 OR final_change != 0)"
        )
    )


def _build_summaries(
    revenue_df: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    paid_order_tables = restrict_tables_to_orders(tables, revenue_df, exact_order_id)
    claims_df = stage(priced_standard_claims(revenue_df, paid_order_tables, settings))
    split_terms_df = aggregate_split_rules(tables.split_rules)
    flows_df = reports.aggregate_commission_flows(
        build_standard_ledger(claims_df, split_terms_df, settings, _VIEW_KEYS),
        _VIEW_KEYS,
    )
    roster_df = reports.build_roster(
        reports.active_reps(claims_df, _VIEW_KEYS),
        tables.staff,
        split_terms_df,
        settings,
    )
    return reports.build_payout_summary(flows_df, roster_df, settings, _VIEW_KEYS)
