"""Streaming jobs for incoming payments: ingestion, running totals and refund alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import CENTS_TYPE, payment_part, refund_part, total
from earnmark.functions.periods import month_start
from earnmark.functions.text import first_matching_label
from earnmark.operators.keys import prune_table_for_join, fetch_referenced_rows
from earnmark.operators.revenue import (
    attach_charges,
    revenue_by_charge,
    convert_currency,
    live_payments,
    revenue_by_order,
)
from earnmark.runtime import run_concurrently, stage
from earnmark.settings import DEFAULT_SETTINGS, ExchangeRates, Settings
from earnmark.streaming.runner import Stream, add_to_totals

BOOKED_ROUTES = ("accepted", "late")


def route_payments(
    payments: DataFrame, charges: DataFrame, exchange: ExchangeRates
) -> DataFrame:
    """Assign each payment a ``route``, plus its USD revenue if the route is in `BOOKED_ROUTES`."""
    route = first_matching_label(
        {
            "deleted": F.isnotnull("deleted_at"),
            "incomplete": F.expr(
                "charge_id IS NULL OR amount IS NULL OR created_at IS NULL"
            ),
            "no_order": F.isnull("order_id"),
            "unknown_currency": F.isnull("rate"),
            "late": month_start("received_at") > month_start("created_at"),
        },
        "accepted",
    )
    converted = convert_currency(attach_charges(payments, charges), exchange)
    return converted.withColumn("route", route).select(
        "payment_id",
        "order_id",
        month_start("created_at").alias("period_start"),
        "route",
        F.when(F.col("route").isin(*BOOKED_ROUTES), F.col("revenue_usd")).alias(
            "revenue_usd"
        ),
    )


def stream_payment_intake(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate payments, convert them to USD and append to a month-partitioned or quarantine table."""
    stream = Stream(spark, source, settings, "payment_intake")
    schema = (
        "payment_id bigint, order_id bigint, period_start date, route string,"
        " revenue_usd decimal(22,8)"
    )
    accepted = stream.store.table(
        "accepted", schema=schema, partition_by=["period_start"]
    )
    quarantine = stream.store.table("quarantine", schema=schema)

    def process_batch(payments: DataFrame, label: str) -> None:
        charges = fetch_referenced_rows(stream.tables, "charges", payments)
        routed = stage(route_payments(payments, charges, stream.tables.exchange))
        is_booked = F.col("route").isin(*BOOKED_ROUTES)
        run_concurrently(
            spark,
            lambda: accepted.append(routed.filter(is_booked), label),
            lambda: quarantine.append(routed.filter(~is_booked), label),
        )

    stream.run(stream.tables.stream("payments"), process_batch)
    return accepted.read().unionByName(quarantine.read())


ORDER_TOTALS = {
    "schema": (
        "period_start date, order_id bigint, payment_count bigint,"
        " revenue_payment decimal(22,8), revenue_refund decimal(22,8)"
    ),
    "key": ("period_start", "order_id"),
    "range_by": "order_id",
}


def stream_order_revenue(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain running monthly totals of each order's payments and refunds in USD."""
    stream = Stream(spark, source, settings, "order_revenue")
    totals = stream.store.table("totals", **ORDER_TOTALS)

    def process_batch(batch: DataFrame, label: str) -> None:
        payments = live_payments(batch)
        charges = prune_table_for_join(stream.tables, "charges", payments)
        add_to_totals(
            totals, revenue_by_order(payments, charges, stream.tables.exchange), label
        )

    stream.run(stream.tables.stream("payments"), process_batch)
    return totals.read()


def stream_rolling_refund_rate(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    span_days: int = 7,
) -> DataFrame:
    """Track payments and refunds per currency over sliding windows that start at each midnight."""
    stream = Stream(spark, source, settings, f"refund_rate_{span_days}_days")
    window_totals = stream.store.table(
        "spans",
        schema=f"span_start date, currency string, payment_count bigint, paid {CENTS_TYPE},"
        f" refunded {CENTS_TYPE}",
        key=("span_start", "currency"),
    )
    agg_exprs = [
        F.sum("payment_count").alias("payment_count"),
        total("paid", CENTS_TYPE).alias("paid"),
        total("refunded", CENTS_TYPE).alias("refunded"),
    ]

    def process_batch(batch: DataFrame, label: str) -> None:
        payments = live_payments(batch).filter("amount IS NOT NULL")
        dated_payments = payments.withColumn("booked_on", F.to_date("created_at"))
        charges = prune_table_for_join(stream.tables, "charges", payments)
        # Pre-aggregate by day so that daily totals, not individual payments, explode into windows.
        daily_totals = (
            revenue_by_charge(
                dated_payments, charges, stream.tables.exchange, per=["booked_on"]
            )
            .filter("currency IS NOT NULL")
            .groupBy("booked_on", "currency")
            .agg(*agg_exprs)
        )
        exploded = daily_totals.withColumn(
            "days_in", F.explode(F.lit(list(range(span_days))))
        )
        window_start = F.date_sub("booked_on", "days_in").alias("span_start")
        add_to_totals(
            window_totals,
            exploded.groupBy(window_start, "currency").agg(*agg_exprs),
            label,
        )

    stream.run(stream.tables.stream("payments"), process_batch)
    refund_rate = F.expr("try_divide(double(-refunded), double(paid))")
    return window_totals.read().withColumn("refund_rate", refund_rate)


def stream_overrefunded_charges(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alert on charges whose refunds exceed their payments until the balance is non-negative."""
    stream = Stream(spark, source, settings, "overrefunded_charges")
    alerts = stream.store.table(
        "alerts",
        schema=f"charge_id bigint, order_id bigint, paid {CENTS_TYPE}, refunded {CENTS_TYPE},"
        f" balance {CENTS_TYPE}, refund_count bigint",
        key=["charge_id"],
    )
    # Charges without refunds can be skipped: they never raised an alert, so there is none to delete.
    balances = (
        stream.tables.stream("payments")
        .filter("deleted_at IS NULL AND charge_id IS NOT NULL")
        .groupBy("charge_id")
        .agg(
            total(payment_part("amount"), CENTS_TYPE).alias("paid"),
            total(refund_part("amount"), CENTS_TYPE).alias("refunded"),
            total("amount", CENTS_TYPE).alias("balance"),
            F.expr("count_if(amount < 0) AS refund_count"),
        )
        .filter("refund_count > 0")
    )

    def process_batch(updates: DataFrame, label: str) -> None:
        charge_orders = fetch_referenced_rows(stream.tables, "charges", updates).select(
            "charge_id", "order_id"
        )
        alerts.upsert(
            updates.join(charge_orders, "charge_id", "left"),
            label,
            delete_if="balance >= 0",
        )

    stream.run_aggregate(balances, process_batch)
    return alerts.read()
