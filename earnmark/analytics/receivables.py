"""Receivables reports: currency totals, aging, collection lag, cohorts and late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import REVENUE_TYPE, net_revenue, total
from earnmark.functions.periods import timestamp_literal, month_index, month_start
from earnmark.functions.text import first_matching_label
from earnmark.operators.orders import flag_sandbox, filter_standard_orders
from earnmark.operators.owners import attach_sole_owner
from earnmark.operators.periods import ALL_MONTHS, filter_by_months
from earnmark.operators.revenue import (
    revenue_by_charge,
    first_payment_by_order,
    live_payments,
    revenue_by_order,
)
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables


def currency_revenue_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate USD revenue by month and currency, with subtotals.

    Also counts payments with no amount or exchange rate. A null month or currency marks a
    subtotal row. Currencies without a rate are reported as 'unknown'.
    """
    tables = Tables(spark, source, settings)
    charges = revenue_by_charge(
        live_payments(tables.payments), tables.charges, tables.exchange
    )
    charge_metrics = charges.selectExpr(
        "period_start",
        "if(rate IS NULL, 'unknown', currency) AS currency",
        "payment_count",
        "payment_count - if(rate IS NULL, 0, amount_count) AS unvalued_count",
        "revenue_payment",
        "revenue_refund",
    )
    sum_exprs = [
        total(name, data_type).alias(name)
        for name, data_type in charge_metrics.dtypes[2:]
    ]
    # cube() returns no rows for empty input, so union an all-null row to guarantee a grand total.
    return (
        charge_metrics.cube("period_start", "currency")
        .agg(*sum_exprs)
        .unionByName(spark.range(1), allowMissingColumns=True)
        .groupBy("period_start", "currency")
        .agg(*sum_exprs)
    )


def unpaid_order_aging(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    close_date: date | None = None,
) -> DataFrame:
    """Count each rep's standard orders with no payment before ``close_date``, by age band.

    ``close_date`` defaults to the end of the month.
    """
    tables = Tables(spark, source, settings)
    cutoff = timestamp_literal(close_date or settings.month.end)
    unpaid = (
        filter_standard_orders(tables.order_header, settings)
        .filter(F.col("created_date") < cutoff)
        .join(
            first_payment_by_order(tables.payments, tables.charges), "order_id", "left"
        )
        .filter(F.isnull("first_paid_at") | (F.col("first_paid_at") >= cutoff))
    )
    age = F.datediff(cutoff, "created_date")
    age_band = first_matching_label(
        {"0-30": age <= 30, "31-60": age <= 60, "61-90": age <= 90}, "91+"
    )
    return (
        attach_sole_owner(unpaid, tables.order_owner, "left")
        .groupBy("sales_user_id", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("unpaid_orders"),
            F.count_if(F.isnull("charge_count")).alias("uncharged_orders"),
            F.min("created_date").alias("oldest_created"),
        )
    )


def order_collection_lag(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the days from order to first payment, by order month and charge method.

    Percentiles are exact. They are computed from a histogram of orders by lag in days, which
    avoids sorting the individual orders in each group.
    """
    tables = Tables(spark, source, settings)
    group_cols = ["period_start", "charge_method"]
    histogram = (
        filter_by_months(
            filter_standard_orders(tables.order_header, settings),
            "created_date",
            ALL_MONTHS,
        )
        .withColumn("charge_method", F.lower("charge_method"))
        .join(
            first_payment_by_order(tables.payments, tables.charges), "order_id", "left"
        )
        .groupBy(*group_cols, F.datediff("first_paid_at", "created_date").alias("days"))
        .agg(F.count("*").alias("orders"), F.count("first_paid_at").alias("paid"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "paid_by_then": F.sum("paid").over(group_window.orderBy("days")),
            "paid_in_all": F.sum("paid").over(group_window),
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        F.sum("paid").alias("paid_orders"),
        F.expr(
            "min(days) FILTER (WHERE 100 * paid_by_then >= 50 * paid_in_all) AS median_days"
        ),
        F.expr(
            "min(days) FILTER (WHERE 100 * paid_by_then >= 90 * paid_in_all) AS p90_days"
        ),
        F.max("days").alias("max_days"),
    )


def customer_cohort_revenue(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate net revenue by cohort and months since first order, excluding sandbox accounts."""
    tables = Tables(spark, source, settings)
    customers = (
        tables.order_header.select("customer_id", "created_date")
        .dropna()
        .groupBy("customer_id")
        .agg(month_start(F.min("created_date")).alias("cohort_start"))
    )
    cohort_members = flag_sandbox(customers, tables.exclusion_lists).filter(
        "NOT is_sandbox"
    )
    cohort_sizes = cohort_members.groupBy("cohort_start").agg(
        F.count("*").alias("cohort_size")
    )
    customer_revenue = (
        revenue_by_order(
            live_payments(tables.payments), tables.charges, tables.exchange
        )
        .join(tables.order_header.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "period_start")
        .agg(F.sum(net_revenue()).alias("net"))
    )
    months_since = month_index("period_start") - month_index("cohort_start")
    return (
        customer_revenue.join(cohort_members, "customer_id")
        .groupBy("cohort_start", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("paying_customers"),
            total("net", REVENUE_TYPE).alias("net_revenue"),
        )
        .join(cohort_sizes, "cohort_start")
        .select(
            "cohort_start",
            "months_since",
            "cohort_size",
            "paying_customers",
            "net_revenue",
        )
    )


def close_delay_exposure(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_wait_days: int = 30,
) -> DataFrame:
    """Compute each month's restatement exposure for close delays of 0 to ``max_wait_days`` days.

    Payments that arrived after the close count as missed, and those deleted after it as withdrawn.
    Every month has a row for every delay, so its first all-zero row is its earliest safe close.
    """
    tables = Tables(spark, source, settings)

    def days_after_month_end(timestamp_col: str) -> Column:
        """Return days since month end, clamped to [-1, max_wait_days] to limit cardinality."""
        days = F.datediff(timestamp_col, F.add_months("period_start", 1))
        return (
            F.when(days < 0, -1)
            .when(days > max_wait_days, max_wait_days)
            .otherwise(days)
        )

    payments = filter_by_months(tables.payments, "created_at", ALL_MONTHS).withColumns(
        {
            "arrival_day": days_after_month_end("received_at"),
            "deletion_day": days_after_month_end("deleted_at"),
        }
    )
    group_cols = ["period_start", "arrival_day", "deletion_day"]
    totals = (
        revenue_by_charge(payments, tables.charges, tables.exchange, group_cols)
        .groupBy(group_cols)
        .agg(
            F.sum("payment_count").alias("payments"),
            total(net_revenue(), REVENUE_TYPE).alias("usd"),
        )
    )
    is_missed = F.expr("arrival_day >= wait_days AND deletion_day IS NULL")
    is_withdrawn = F.expr("arrival_day < wait_days AND deletion_day >= wait_days")
    return (
        totals.withColumn(
            "wait_days", F.explode(F.sequence(F.lit(0), F.lit(max_wait_days)))
        )
        .groupBy("period_start", "wait_days")
        .agg(
            F.sum(F.when(is_missed, F.col("payments")).otherwise(0)).alias(
                "missed_payments"
            ),
            total(F.when(is_missed, F.col("usd")), REVENUE_TYPE).alias(
                "missed_revenue"
            ),
            F.sum(F.when(is_withdrawn, F.col("payments")).otherwise(0)).alias(
                "withdrawn_payments"
            ),
            total(F.when(is_withdrawn, F.col("usd")), REVENUE_TYPE).alias(
                "withdrawn_revenue"
            ),
        )
    )
