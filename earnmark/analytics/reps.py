"""Per-rep payout reports: payroll, trends, clawbacks, top customers and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import (
    CENTS_TYPE,
    COMMISSION_TYPE,
    REVENUE_TYPE,
    net_revenue,
    coalesce_zero,
    total,
)
from earnmark.functions.periods import month_index
from earnmark.operators.orders import PARTNER, STANDARD
from earnmark.operators.periods import ALL_MONTHS
from earnmark.plans.payout import Payout
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.delimited import write_csv


def combined_rep_statement(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the month's payroll CSV with each rep's totals and count of orders missing a profit."""
    payout = Payout(spark, source, settings)
    (summary,) = payout.screened(lambda: payout.summary)
    commission = F.col("commission_final")
    rep_totals = summary.groupBy("new_sales_id", "sales_id", "sales_name").agg(
        total("revenue", CENTS_TYPE).alias("total_revenue"),
        total(F.when(F.col("channel") == STANDARD, commission), CENTS_TYPE).alias(
            "standard_final"
        ),
        total(F.when(F.col("channel") == PARTNER, commission), CENTS_TYPE).alias(
            "partner_final"
        ),
        total(commission, CENTS_TYPE).alias("total_final"),
    )
    pending_counts = (
        payout.partner_ledger.filter("failed AND NOT is_sandbox")
        .groupBy(F.col("sales_user_id").alias("new_sales_id"))
        .agg(F.count_distinct("order_id").alias("pending_orders"))
    )
    statement = stage(
        rep_totals.join(pending_counts, "new_sales_id", "left").fillna(
            {"pending_orders": 0}
        )
    )
    write_csv(
        statement.orderBy("new_sales_id"),
        payout.store,
        "exports",
        settings.month,
        "payroll",
    )
    return statement


def _aggregate_monthly_totals(payout: Payout) -> DataFrame:
    """Sum final commission by month and rep, which keeps downstream window partitions small."""
    return payout.summary.groupBy("period_start", "new_sales_id").agg(
        total("commission_final", CENTS_TYPE).alias("total_final")
    )


def rep_payout_trend(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each rep's monthly payout with month-over-month change, YTD total and rank."""
    monthly = _aggregate_monthly_totals(Payout(spark, source, settings, ALL_MONTHS))
    month = month_index("period_start")
    previous_month_window = (
        Window.partitionBy("new_sales_id").orderBy(month).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("new_sales_id", F.year("period_start")).orderBy(
        month
    )
    rank_window = Window.partitionBy("period_start").orderBy(F.desc("total_final"))
    previous_total = F.max("total_final").over(previous_month_window)
    return monthly.withColumns(
        {
            "previous_final": previous_total,
            "final_change": (F.col("total_final") - previous_total).cast(CENTS_TYPE),
            "year_to_date": F.sum("total_final").over(ytd_window).cast(CENTS_TYPE),
            "payout_rank": F.rank().over(rank_window),
        }
    )


def clawback_carry_forward(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly payable amounts, carrying negative balances forward to later months."""
    monthly = _aggregate_monthly_totals(Payout(spark, source, settings, ALL_MONTHS))
    rep_window = Window.partitionBy("new_sales_id").orderBy("period_start")
    # Payouts are never reversed, so cumulative pay is the running maximum of cumulative earnings.
    owed = F.greatest(F.max("earned_to_date").over(rep_window), F.lit(0)) - F.col(
        "earned_to_date"
    )
    return (
        monthly.withColumn("earned_to_date", F.sum("total_final").over(rep_window))
        .withColumn("owed_after", owed.cast(CENTS_TYPE))
        .withColumn("owed_before", coalesce_zero(F.lag("owed_after").over(rep_window)))
        .withColumn(
            "payable", F.expr("total_final - owed_before + owed_after").cast(CENTS_TYPE)
        )
        .select(*monthly.columns, "owed_before", "payable", "owed_after")
    )


def _top_n_per_rep(rows: DataFrame, order_by: list, n: int) -> DataFrame:
    """Rank and keep the top ``n`` rows per rep. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("sales_user_id").orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def top_customers_per_rep(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    top_n: int = 5,
) -> DataFrame:
    """Return each rep's top customers by commissionable revenue, with their revenue share."""
    customer_totals = stage(
        Payout(spark, source, settings)
        .ledger.groupBy("sales_user_id", "customer_id")
        .agg(
            total(net_revenue(), REVENUE_TYPE).alias("revenue"),
            total("commission_final", COMMISSION_TYPE).alias("commission_final"),
        )
        .filter("revenue > 0")
    )
    rep_totals = customer_totals.groupBy("sales_user_id").agg(
        F.sum("revenue").alias("rep_revenue")
    )
    return (
        _top_n_per_rep(customer_totals, [F.desc("revenue"), "customer_id"], top_n)
        .join(rep_totals, "sales_user_id")
        .selectExpr(
            "sales_user_id",
            "place",
            "customer_id",
            "revenue",
            "commission_final",
            "double(revenue) / double(rep_revenue) AS revenue_share",
        )
    )


def ledger_audit_sample(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    sample_size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of each rep's standard ledger rows for manual review.

    Rows are ordered by a seeded hash of ``sample_id``, so selection is independent of input
    partitioning, amount and date. ``weight`` is the number of ledger rows a sampled row represents.
    """
    ledger = Payout(spark, source, settings).standard_ledger
    rows = stage(
        ledger.select("sample_id", "order_id", "sales_user_id", "commission_final")
    )
    rep_counts = rows.groupBy("sales_user_id").agg(F.count("*").alias("rep_rows"))
    weight = F.col("rep_rows") / F.least("rep_rows", F.lit(sample_size))
    return (
        _top_n_per_rep(
            rows, [F.xxhash64(F.lit(seed), "sample_id"), "sample_id"], sample_size
        )
        .join(rep_counts, "sales_user_id")
        .select(*rows.columns, "rep_rows", weight.alias("weight"))
    )
