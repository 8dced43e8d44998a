"""Cross-month audits for duplicate commissions, repeated deductions and excess clawbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import COMMISSION_TYPE, REVENUE_TYPE, net_revenue, total
from earnmark.functions.text import first_matching_label
from earnmark.operators.keys import restrict_to
from earnmark.operators.periods import ALL_MONTHS
from earnmark.plans.payout import Payout
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Settings


def repeated_deductions(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find orders paid in instalments whose kit or fees are deducted again in a later month."""
    deduction = F.expr("fees_deducted + if(kit_amount != 0, product_deducted, 0)")
    return (
        Payout(spark, source, settings, ALL_MONTHS)
        .adjusted_revenue.withColumn("deduction", deduction)
        .filter("deduction > 0")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("month_count"),
            F.min("period_start").alias("first_period"),
            F.max("period_start").alias("last_period"),
            total("deduction", REVENUE_TYPE).alias("total_deducted"),
            (F.sum("deduction") - F.max("deduction"))
            .cast(REVENUE_TYPE)
            .alias("excess_deducted"),
        )
        .filter("month_count >= 2")
    )


def samples_paid_twice(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find samples that earned commission on multiple orders, across all months and channels."""
    ledger = Payout(spark, source, settings, ALL_MONTHS).ledger
    count_aliases = {
        "order_id": "order_count",
        "period_start": "month_count",
        "channel": "channel_count",
        "sales_user_id": "rep_count",
    }
    commission = F.col("commission_from_revenue")
    earnings = stage(
        ledger.filter(commission > 0).select("sample_id", *count_aliases, commission)
    )
    # Few samples qualify, so prefilter with a cheap min/max check before the distinct counts.
    sample_flags = earnings.groupBy("sample_id").agg(
        F.expr("min(order_id) < max(order_id) AS several")
    )
    order_window = Window.partitionBy("order_id")
    return (
        restrict_to(earnings, sample_flags.filter("several"), "sample_id")
        .groupBy("sample_id", *count_aliases)
        .agg(F.sum(commission).alias("earned"))
        .withColumn(
            "order_earned", F.sum("earned").over(order_window).cast(COMMISSION_TYPE)
        )
        .groupBy("sample_id")
        .agg(
            *(
                F.count_distinct(column).alias(name)
                for column, name in count_aliases.items()
            ),
            F.min("order_id").alias("first_order_id"),
            total("earned", COMMISSION_TYPE).alias("total_commission"),
            F.min_by("order_earned", "order_id").alias("first_earned"),
        )
        .filter("order_count >= 2")
        .withColumn(
            "excess_commission",
            F.expr("total_commission - first_earned").cast(COMMISSION_TYPE),
        )
        .drop("first_earned")
    )


def excess_clawbacks(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find orders whose refunds clawed back more commission than they earned, with the cause.

    Deductions and the one-order-per-sample rule reduce the commission on a payment, but not the
    clawback when it is refunded in a later month. Amounts are before commission splits.
    """
    payout = Payout(spark, source, settings, ALL_MONTHS)
    ledger = payout.standard_ledger.selectExpr(
        *(
            "period_start",
            "order_id",
            "sales_user_id",
            "commission_from_revenue AS commission",
        ),
        "non_earning AND kit_amount = 0 AS earns_nothing",
    )
    net = net_revenue()
    commission = F.col("commission")
    causes = {
        "over_refunded": F.sum(net) < 0,
        "repeat_sample": F.bool_or((net > 0) & commission.isNull()),
        "non_earning": F.bool_or("earns_nothing"),
    }
    return (
        payout.revenue.join(ledger, ["period_start", "order_id"], "left")
        .groupBy("order_id")
        .agg(
            F.min("sales_user_id").alias("sales_user_id"),
            total(F.when(net >= 0, commission), COMMISSION_TYPE).alias("earned"),
            total(F.when(net < 0, -commission), COMMISSION_TYPE).alias("clawed_back"),
            first_matching_label(causes, "deductions").alias("cause"),
        )
        .withColumn(
            "excess", F.expr("clawed_back - greatest(earned, 0)").cast(COMMISSION_TYPE)
        )
        .filter("excess > 0")
        .select("order_id", "sales_user_id", "earned", "clawed_back", "excess", "cause")
    )
