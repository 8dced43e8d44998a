"""Aggregate payments into USD revenue per order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import (
    CENTS_TYPE,
    REVENUE_TYPE,
    convert_to_usd,
    payment_part,
    refund_part,
    total,
)
from earnmark.functions.periods import date_literal, timestamp_literal, month_start
from earnmark.operators.periods import ALL_MONTHS, PER_MONTH, filter_by_months
from earnmark.operators.skew import salted_lookup
from earnmark.settings import ExchangeRates, Month
from earnmark.sources.rates import build_rates_df


def live_payments(
    payments: DataFrame, months: Sequence[Month] = ALL_MONTHS
) -> DataFrame:
    """Return the non-deleted payments created in ``months``, with ``period_start`` added."""
    return filter_by_months(payments.filter("deleted_at IS NULL"), "created_at", months)


def payments_as_of(payments: DataFrame, as_of: date) -> DataFrame:
    """Return a point-in-time snapshot of payments, ignoring later arrivals and deletions."""
    cutoff = timestamp_literal(as_of)
    received = payments.filter(F.col("received_at") < cutoff)
    deleted_at = F.col("deleted_at")
    return received.withColumn("deleted_at", F.when(deleted_at < cutoff, deleted_at))


def select_charge_columns(charges: DataFrame) -> DataFrame:
    """Select each charge's order and lowercase currency.

    ``has_charge`` is null for unmatched rows after a left join.
    """
    return charges.selectExpr(
        "charge_id", "order_id", "lower(currency) AS currency", "true AS has_charge"
    )


def attach_charges(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Left join each payment to its charge to add the order id and currency."""
    return salted_lookup(
        payments, select_charge_columns(charges), "charge_id", "payment_id"
    )


def _rate_month(exchange_rates: ExchangeRates) -> Column:
    """Return the payment's month if it has month-specific rates, otherwise null.

    The expression is a constant when there are no month-specific rates.
    """
    payment_month = month_start("created_at")
    return F.when(
        payment_month.isin(
            [date_literal(month.start) for month in exchange_rates.by_month]
        ),
        payment_month,
    )


def _attach_rate(rows: DataFrame, exchange_rates: ExchangeRates) -> DataFrame:
    """Add ``rate`` by currency and ``rate_month``. A null month selects the default rates."""
    rate_table = build_rates_df(
        rows.sparkSession, {None: exchange_rates.usual, **exchange_rates.by_month}
    )
    # Safe to broadcast: one row per month and currency, regardless of payment volume.
    rates = F.broadcast(rate_table.toDF("listed_month", "listed_currency", "rate"))
    join_condition = F.expr(
        "currency = listed_currency AND rate_month <=> listed_month"
    )
    return rows.join(rates, join_condition, "left").drop(
        "listed_month", "listed_currency"
    )


def convert_currency(payments: DataFrame, exchange_rates: ExchangeRates) -> DataFrame:
    """Add ``rate`` and ``revenue_usd``, which are null for a currency without a rate."""
    with_rates = _attach_rate(
        payments.withColumn("rate_month", _rate_month(exchange_rates)), exchange_rates
    )
    return with_rates.withColumn("revenue_usd", convert_to_usd("amount", "rate")).drop(
        "rate_month"
    )


def revenue_by_charge(
    payments: DataFrame,
    charges: DataFrame,
    exchange_rates: ExchangeRates,
    per: Sequence[str] = PER_MONTH,
) -> DataFrame:
    """Sum each charge's payments and refunds separately, in the original currency and in USD.

    A charge is aggregated once per applicable set of rates. Rates are positive, so converting the
    totals is equivalent to converting each payment, and hot charge keys are partially aggregated
    before any shuffle.
    """
    totals = payments.groupBy(
        *per, "charge_id", _rate_month(exchange_rates).alias("rate_month")
    ).agg(
        F.count("*").alias("payment_count"),
        F.count("amount").alias("amount_count"),
        total(payment_part("amount"), CENTS_TYPE).alias("paid"),
        total(refund_part("amount"), CENTS_TYPE).alias("refunded"),
    )
    with_charges = totals.join(select_charge_columns(charges), "charge_id", "left")
    return _attach_rate(with_charges, exchange_rates).withColumns(
        {
            "revenue_payment": convert_to_usd("paid", "rate"),
            "revenue_refund": convert_to_usd("refunded", "rate"),
        }
    )


def revenue_by_order(
    payments: DataFrame,
    charges: DataFrame,
    exchange_rates: ExchangeRates,
    per: Sequence[str] = PER_MONTH,
) -> DataFrame:
    """Sum each order's payments and refunds in USD.

    Payments with no USD value contribute 0 but are still included in ``payment_count``.
    """
    return (
        revenue_by_charge(payments, charges, exchange_rates, per)
        .filter("order_id IS NOT NULL")
        .groupBy(*per, "order_id")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            total("revenue_payment", REVENUE_TYPE).alias("revenue_payment"),
            total("revenue_refund", REVENUE_TYPE).alias("revenue_refund"),
        )
    )


def first_payment_by_order(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Return each charged order's earliest positive payment time (``first_paid_at``), or null."""
    first_payments = (
        live_payments(payments)
        .filter("amount > 0")
        .groupBy("charge_id")
        .agg(F.min("created_at").alias("paid_at"))
    )
    return (
        charges.join(first_payments, "charge_id", "left")
        .groupBy("order_id")
        .agg(
            F.min("paid_at").alias("first_paid_at"), F.count("*").alias("charge_count")
        )
    )
