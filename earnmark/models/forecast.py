"""Weekly forecast of standard order revenue per sales rep."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import REVENUE_TYPE, net_revenue, total
from earnmark.functions.periods import date_literal
from earnmark.operators.orders import filter_standard_orders
from earnmark.operators.owners import attach_sole_owner
from earnmark.operators.revenue import live_payments, revenue_by_order
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.85
# Payments in the training data are capped at this multiple of the 95th percentile.
OUTLIER_FACTOR = 4
# Maximum absolute weekly growth rate used in the forecast.
MAX_WEEKLY_GROWTH = 0.02


def _weekly_order_revenue(
    tables: Tables, settings: Settings, first_week: date
) -> DataFrame:
    """Return revenue per owned standard order and ``week``, where ``first_week`` is week 0."""
    week = F.floor(F.datediff("created_at", date_literal(first_week)) / 7).cast("int")
    payments = live_payments(tables.payments).withColumn("week", week)
    revenue = revenue_by_order(payments, tables.charges, tables.exchange, per=["week"])
    orders = filter_standard_orders(tables.order_header, settings).select("order_id")
    return attach_sole_owner(
        revenue.join(orders, "order_id"), tables.order_owner
    ).select("sales_user_id", "week", "payment_count", net_revenue().alias("revenue"))


def _winsorize_weekly_revenue(history: DataFrame) -> DataFrame:
    """Sum revenue per rep and week, clipping outliers to limit the effect of data entry errors."""
    avg_payment = F.expr("double(revenue) / payment_count")
    # Rounded log amounts have low cardinality, so their percentile is cheap and deterministic.
    log_amount = F.round(F.log10(F.abs(avg_payment)), 2)
    limit = F.lit(
        OUTLIER_FACTOR
        * 10 ** (history.agg(F.percentile(log_amount, 0.95)).first()[0] or 0)
    )
    clipped_revenue = F.greatest(-limit, F.least(limit, avg_payment)) * F.col(
        "payment_count"
    )
    return history.groupBy("sales_user_id", "week").agg(
        F.sum(clipped_revenue).alias("revenue")
    )


def _week_weight() -> Column:
    return F.pow(F.lit(WEEKLY_DECAY), -F.col("week"))


def _fit_trend(history: DataFrame) -> tuple[int, float]:
    """Return the earliest week and the overall weekly growth rate, fit by weighted least squares."""

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(value * _week_weight()), F.sum(_week_weight()))

    week = F.col("week").cast("double")
    revenue = F.col("revenue")
    variance = F.round(weighted_mean(week * week) - weighted_mean(week) ** 2, 6)
    slope = F.try_divide(
        weighted_mean(week * revenue) - weighted_mean(week) * weighted_mean(revenue),
        variance,
    )
    weekly_totals = history.groupBy("week").agg(F.sum("revenue").alias("revenue"))
    earliest_week, growth = weekly_totals.select(
        F.min("week"), F.try_divide(slope, weighted_mean(revenue))
    ).first()
    return earliest_week or -1, max(
        -MAX_WEEKLY_GROWTH, min(MAX_WEEKLY_GROWTH, growth or 0.0)
    )


def rep_revenue_forecast(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    weeks: int = 4,
) -> DataFrame:
    """Return forecast and actual weekly revenue per rep, from the first Monday after the month.

    A rep's level is an exponentially weighted mean of all their earlier weeks. Per-rep data is
    too noisy to estimate a trend, so the company-wide growth rate is applied to every level.
    """
    first_week = settings.month.end + timedelta(days=-settings.month.end.weekday() % 7)
    weekly_revenue = stage(
        _weekly_order_revenue(Tables(spark, source, settings), settings, first_week)
    )
    week = F.col("week")
    history = stage(_winsorize_weekly_revenue(weekly_revenue.filter(week < 0)))

    earliest_week, growth = _fit_trend(history)
    # Normalize over all weeks, so that weeks without sales count as zero revenue.
    ratio = WEEKLY_DECAY / (1 + growth)
    total_weight = ratio * (1 - ratio**-earliest_week) / (1 - ratio)
    level = F.sum(F.col("revenue") * _week_weight()) / total_weight
    levels = history.groupBy("sales_user_id").agg(level.alias("level"))

    actuals = (
        weekly_revenue.filter(week >= 0)
        .groupBy("sales_user_id", "week")
        .agg(total("revenue", REVENUE_TYPE).alias("actual_revenue"))
    )
    return (
        levels.withColumn("week", F.explode(F.lit(list(range(weeks)))))
        .join(actuals, ["sales_user_id", "week"], "left")
        .fillna(0)
        .select(
            "sales_user_id",
            F.date_add(date_literal(first_week), week * 7).alias("week_start"),
            "actual_revenue",
            F.round(F.col("level") * F.pow(F.lit(1 + growth), week), 2).alias(
                "forecast_revenue"
            ),
        )
    )
