"""Anomaly detection for ledger rows, based on each sales rep's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import REVENUE_TYPE, net_revenue
from earnmark.functions.periods import date_literal
from earnmark.operators.sequences import Sequences
from earnmark.operators.skew import lookup
from earnmark.plans.payout import Payout, active_months
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables

# Weight, in rows, of the channel-wide prior used to smooth each rep's history.
CHANNEL_WEIGHT = 20

_LEDGER_COLUMNS = (
    "channel",
    "order_id",
    "sample_id",
    "sales_user_id",
    "revenue",
    "commission_final",
)
_REP_ASPECT_KEYS = ("channel", "sales_user_id", "aspect")


def _dollar_bucket(amount: Column) -> Column:
    """Return the amount's signed base-3 logarithmic bucket, or 0 for zero or null."""
    dollars = F.coalesce(amount.cast("double"), F.lit(0.0))
    return (F.signum(dollars) * F.ceil(F.log(3.0, 1 + F.abs(dollars)))).cast("int")


def _buckets_by_aspect() -> Column:
    aspects = {
        "payment": F.coalesce("gross_payment", "revenue_payment"),
        "refund": F.coalesce("gross_refund", "revenue_refund"),
        "deduction": F.expr("product_deducted + fees_deducted"),
    }
    return F.map_from_arrays(
        F.lit(list(aspects)), F.array(*map(_dollar_bucket, aspects.values()))
    )


def _compute_surprisal(observations: DataFrame) -> DataFrame:
    """Compute the negative log of the smoothed historical frequency per rep, aspect and bucket."""
    counts = observations.groupBy(*_REP_ASPECT_KEYS, "band").agg(
        F.expr("count_if(NOT is_current) AS seen")
    )

    def count_over(*columns: str) -> Column:
        return F.sum("seen").over(Window.partitionBy(*columns))

    channel_prob = (count_over("channel", "aspect", "band") + 0.5) / (
        count_over("channel", "aspect") + 1
    )
    rep_prob = (F.col("seen") + CHANNEL_WEIGHT * channel_prob) / (
        count_over(*_REP_ASPECT_KEYS) + CHANNEL_WEIGHT
    )
    return counts.select(
        *_REP_ASPECT_KEYS, "band", (-F.log(rep_prob)).alias("surprise")
    )


def payout_anomaly_scores(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the month's ledger rows by review priority within each channel, highest first.

    Payments, refunds and deductions are bucketed by amount, and each bucket's surprisal is
    estimated from the rep's earlier months. ``anomaly_score`` is the sum of the three surprisals
    and ``main_reason`` names the largest. The rank weights the score by revenue magnitude, so
    high-value anomalies come first. Sandbox rows and rows with null revenue are excluded.
    """
    all_active_months = active_months(Tables(spark, source, settings), settings)
    months = [
        *(month for month in all_active_months if month < settings.month),
        settings.month,
    ]
    ledger = stage(
        Payout(spark, source, settings, months)
        .ledger.withColumn("revenue", net_revenue().cast(REVENUE_TYPE))
        .filter("NOT is_sandbox AND revenue IS NOT NULL")
        .select(
            *_LEDGER_COLUMNS,
            (F.col("period_start") == date_literal(settings.month.start)).alias(
                "is_current"
            ),
            _buckets_by_aspect().alias("bands"),
        )
    )
    observations = ledger.selectExpr("*", "explode(bands) AS (aspect, band)")
    # Duplicate assignments produce duplicate ledger rows. Averaging avoids double counting them.
    scored = (
        lookup(
            observations.filter("is_current"),
            _compute_surprisal(observations),
            *_REP_ASPECT_KEYS,
            "band",
        )
        .groupBy(*_LEDGER_COLUMNS)
        .agg(
            F.expr("round(avg(surprise * size(bands)), 6) AS anomaly_score"),
            F.expr("max_by(aspect, struct(surprise, aspect)) AS main_reason"),
        )
    )
    priority = F.expr("anomaly_score * log10(10 + abs(revenue))")
    review_queue = Sequences.of(
        scored.withColumn("can_wait", -priority),
        ["channel"],
        ["can_wait", "order_id", "sales_user_id"],
    )
    ranked = review_queue.look_back(sums={"ahead": F.lit(1)}).rows
    return ranked.selectExpr(*scored.columns, "ahead + 1 AS review_rank")
