"""Near-term refund probability for new orders, used to size a clawback reserve."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.periods import timestamp_literal, within_days
from earnmark.operators.deductions import aggregate_order_items
from earnmark.operators.orders import is_redraw_order, filter_standard_orders
from earnmark.operators.revenue import attach_charges, live_payments
from earnmark.operators.skew import lookup
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Month, Settings
from earnmark.sources.tables import Tables


def _build_order_features(
    orders: DataFrame, tables: Tables, settings: Settings, days: int
) -> DataFrame:
    """Build each order's ``traits`` features, which use no payment data, and ``refunded`` label."""
    refunds = attach_charges(
        live_payments(tables.payments).filter("amount < 0"), tables.charges
    )
    refund_counts = (
        lookup(
            refunds, orders.select("order_id", "created_date"), "order_id", how="inner"
        )
        .filter(within_days("created_at", "created_date", days))
        .groupBy("order_id")
        .agg(F.count("*").alias("refunds"))
    )
    charge_counts = tables.charges.groupBy("order_id").agg(F.count("*").alias("bills"))
    features = {
        "method": F.lower("charge_method"),
        "redraw": is_redraw_order(settings),
        "kit": F.isnotnull("kit_no"),
        "bills": F.expr("least(coalesce(bills, 0), 3)"),
    }
    tokens = F.array(
        *(
            F.concat(F.lit(f"{name}="), value.cast("string"))
            for name, value in features.items()
        )
    )
    return (
        orders.join(
            aggregate_order_items(tables.order_items, settings), "order_id", "left"
        )
        .join(charge_counts, "order_id", "left")
        .join(refund_counts, "order_id", "left")
        .withColumns({"traits": tokens, "refunded": F.isnotnull("refunds")})
        .select("order_id", "is_new", "traits", "refunded")
    )


def _score_refund_risk(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    """Score orders with a logistic regression fit on the refund rate per feature combination.

    This gives the same coefficients as fitting on individual orders, but iterates over few rows.
    """
    grouped_rates = stage(
        train_df.groupBy("traits").agg(
            F.count("*").alias("orders"),
            F.avg(F.col("refunded").cast("int")).alias("label"),
        )
    )
    refund_rate, max_vocab_size = grouped_rates.selectExpr(
        "coalesce(sum(label * orders) / sum(orders), 0D)", "sum(size(traits))"
    ).first()
    if refund_rate in (0.0, 1.0):
        return predict_df.withColumn("prediction", F.lit(refund_rate))
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=max_vocab_size
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="orders", regParam=0.001, tol=1e-4
    )
    return (
        Pipeline(stages=[encoder, regression]).fit(grouped_rates).transform(predict_df)
    )


def refund_risk_model(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 30,
) -> DataFrame:
    """Predict the probability of a refund within ``days`` for each standard order of the month.

    The model is trained on full months whose refund windows had all closed before the scored month
    began, so later payments and refunds cannot leak into the scores.
    """
    tables = Tables(spark, source, settings)
    month = settings.month
    training_cutoff = Month.of(month.start - timedelta(days=days)).start
    created = F.col("created_date")
    orders = (
        filter_standard_orders(tables.order_header, settings)
        .withColumn(
            "is_new",
            (created >= timestamp_literal(month.start))
            & (created < timestamp_literal(month.end)),
        )
        .filter(F.col("is_new") | (created < timestamp_literal(training_cutoff)))
    )
    examples = stage(_build_order_features(orders, tables, settings, days))
    scored = _score_refund_risk(
        examples.filter("NOT is_new"), examples.filter("is_new")
    )
    return scored.selectExpr(
        "order_id", "refunded", "round(prediction, 6) AS refund_probability"
    )
