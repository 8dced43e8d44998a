"""Profit estimates for partner orders whose profit lookup failed or is still pending."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earnmark.functions.periods import timestamp_literal
from earnmark.operators.keys import restrict_to
from earnmark.operators.orders import is_partner
from earnmark.operators.sequences import Sequences
from earnmark.operators.skew import lookup
from earnmark.plans.profit_cache import read_file_profits
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables

REWEIGHTING_ITERATIONS = 2
# Residuals up to this many dollars get full weight. Larger ones are downweighted, as in Huber loss.
TYPICAL_ERROR = 20.0
# Orders with more lines than this are downweighted, so one huge order cannot dominate the fit.
TYPICAL_LINE_COUNT = 20


def _add_item_count_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's ``line_count`` and a ``features`` vector of line counts per item type."""
    # Wrapping the item type in a struct makes null a valid join key with its own coefficient.
    typed_items = items.select("order_id", F.struct("item_type_id").alias("item_type"))
    item_types = typed_items.select("item_type", F.lit(0).alias("catalog")).distinct()
    indexed_types = Sequences.of(item_types, ["catalog"], ["item_type"]).look_back(
        sums={"slot": F.lit(1)}
    )
    feature_indices = indexed_types.rows.select("item_type", "slot")
    # Count lines per type first, so each collected list is bounded by the number of item types.
    line_counts = (
        lookup(
            typed_items.groupBy("order_id", "item_type").count(),
            feature_indices,
            "item_type",
        )
        .groupBy("order_id")
        .agg(
            F.expr("sort_array(collect_list(struct(slot, count))) AS lines"),
            F.sum("count").alias("line_count"),
        )
    )
    counts = F.coalesce("lines", F.array())
    features = _sparse_vector(
        max(feature_indices.count(), 1), counts["slot"], counts["count"]
    )
    with_features = orders.join(line_counts, "order_id", "left").withColumn(
        "features", features
    )
    return with_features.drop("lines")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function for this."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
    ).vector


def _predict_profit(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    """Fit a profit per item type and predict, iteratively downweighting stale and outlier labels."""
    if train_df.isEmpty():
        return predict_df.withColumn("prediction", F.lit(0.0))
    # Spark solves the normal equations in one pass where it can. The L2 penalty is for rare types.
    regression = LinearRegression(
        labelCol="cached_profit", weightCol="weight", regParam=0.01
    )
    size_weight = F.expr(
        f"pow({TYPICAL_LINE_COUNT} / greatest({TYPICAL_LINE_COUNT}, line_count), 2)"
    )
    residual_weight = F.expr(
        f"{TYPICAL_ERROR} / greatest({TYPICAL_ERROR}, abs(cached_profit - prediction))"
    )
    model = regression.fit(train_df.withColumn("weight", size_weight))
    for _ in range(REWEIGHTING_ITERATIONS):
        weighted = model.transform(train_df).withColumn(
            "weight", size_weight * residual_weight
        )
        model = regression.fit(weighted.drop("prediction"))
    return model.transform(predict_df)


def partner_profit_estimate(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the profit of each barcode ordered in or after the month, from its order's items.

    The model is trained only on the cached profits of barcodes ordered before the month.
    """
    tables = Tables(spark, source, settings)
    barcodes = (
        tables.order_header.filter(is_partner(settings) & (F.col("barcode") != ""))
        .groupBy("barcode")
        .agg(
            F.min("order_id").alias("order_id"),
            F.min_by("created_date", "order_id").alias("at"),
        )
        .withColumn("is_new", F.col("at") >= timestamp_literal(settings.month.start))
    )
    profits = read_file_profits(tables, settings).selectExpr(
        "barcode", "profit AS cached_profit"
    )
    with_profit = barcodes.join(profits, "barcode", "left")
    orders = stage(with_profit.filter("is_new OR cached_profit IS NOT NULL"))
    examples = stage(
        _add_item_count_features(
            orders, restrict_to(tables.order_items, orders, "order_id")
        )
    )
    return _predict_profit(
        examples.filter("NOT is_new"), examples.filter("is_new")
    ).selectExpr(
        "barcode",
        "order_id",
        "cached_profit",
        "round(prediction, 2) AS estimated_profit",
    )
