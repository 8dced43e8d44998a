"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import REVENUE_TYPE, net_revenue
from earnmark.operators.owners import attach_sole_owner
from earnmark.operators.periods import ALL_MONTHS, filter_by_months
from earnmark.operators.revenue import live_payments, revenue_by_order
from earnmark.operators.skew import lookup
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
PERCENTILES = (1, 25, 50, 75, 95, 99)
# The relative rank error of percentile_approx is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def approx_rep_patient_reach(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each rep's distinct patients per month and overall (null ``period_start``)."""
    tables = Tables(spark, source, settings)
    patient_orders = tables.order_header.filter("patient_id IS NOT NULL")
    monthly = (
        attach_sole_owner(
            filter_by_months(patient_orders, "created_date", ALL_MONTHS),
            tables.order_owner,
        )
        .groupBy("sales_user_id", "period_start")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("patient_id", DISTINCT_PRECISION).alias("patients"),
        )
    )
    grouping_sets = [["sales_user_id", "period_start"], ["sales_user_id"]]
    return monthly.groupingSets(grouping_sets, "sales_user_id", "period_start").agg(
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )


def approx_order_revenue_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly percentiles of net revenue per order, for setting review thresholds."""
    tables = Tables(spark, source, settings)
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        net_revenue().cast(REVENUE_TYPE), fractions, RANK_ACCURACY
    )
    return (
        revenue_by_order(
            live_payments(tables.payments), tables.charges, tables.exchange
        )
        .groupBy("period_start")
        .agg(F.count("*").alias("order_count"), quantiles.alias("nets"))
        .select("*", F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "nets")))
        .selectExpr(
            "period_start", "key AS percentile_no", "order_count", "value AS approx_net"
        )
    )


def approx_rep_product_mix(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_share: float = 0.05,
) -> DataFrame:
    """Find the item types that make up at least ``min_share`` of a rep's order lines.

    There are no false negatives. Estimated shares are accurate to within ``min_share / 10``, so
    item types slightly below ``min_share`` may also be returned.
    """
    tables = Tables(spark, source, settings)
    max_error = min_share / 10
    threshold = min_share - max_error
    # The frequent-items sketch's error bound is 3.5 * (the rep's line count) / (number of counters).
    top_k_expr = f"approx_top_k(item_type_id, {math.ceil(2 / threshold)}, {math.ceil(3.5 / max_error)})"
    order_owners = attach_sole_owner(
        tables.order_header.select("order_id"), tables.order_owner
    )
    order_lines = tables.order_items.filter("item_type_id IS NOT NULL")
    return (
        lookup(order_lines, order_owners, "order_id", how="inner")
        .groupBy("sales_user_id")
        .agg(F.count("*").alias("rep_lines"), F.expr(top_k_expr).alias("frequent"))
        .selectExpr("*", "inline(frequent) AS (item_type_id, approx_lines)")
        .filter(F.col("approx_lines") >= threshold * F.col("rep_lines"))
        .select("sales_user_id", "item_type_id", "rep_lines", "approx_lines")
    )
