"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import REVENUE_TYPE, total
from earnmark.functions.periods import timestamp_literal
from earnmark.operators.revenue import live_payments, revenue_by_order
from earnmark.runtime import run_concurrently, stage
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables

ACTIVITY_METRICS = ("order_count", "recency_days", "paid_usd")
# K-means can converge to a poor local optimum, so keep the best of several seeded runs.
NUM_INITIALIZATIONS = 3


def compute_customer_activity(
    tables: Tables, settings: Settings, as_of: date
) -> DataFrame:
    """Compute each customer's `ACTIVITY_METRICS` from orders and payments before ``as_of``."""
    cutoff = timestamp_literal(as_of)
    payments = live_payments(tables.payments).filter(F.col("created_at") < cutoff)
    revenue = revenue_by_order(payments, tables.charges, tables.exchange, per=())
    return (
        tables.order_header.filter(
            F.isnotnull("customer_id") & (F.col("created_date") < cutoff)
        )
        .join(revenue, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.datediff(cutoff, F.max("created_date")).alias("recency_days"),
            total("revenue_payment", REVENUE_TYPE).alias("paid_usd"),
        )
    )


def customer_segments(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    as_of: date = date(2026, 4, 1),
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with k-means on standardized log order count, recency and spend."""
    customers = stage(
        compute_customer_activity(Tables(spark, source, settings), settings, as_of)
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    log_features = customers.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, ACTIVITY_METRICS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_features = scaler.fit(log_features).transform(log_features)
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment")
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        spark, *(partial(estimator.fit, scaled_features) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_features).select(*customers.columns, "segment")
