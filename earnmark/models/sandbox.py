"""Detection of test accounts that are missing from the sandbox list."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import (
    REVENUE_TYPE,
    calculate_commission,
    net_revenue,
    total,
)
from earnmark.operators.orders import flag_sandbox
from earnmark.operators.revenue import live_payments, revenue_by_order
from earnmark.operators.skew import lookup
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables

# Pseudocount that smooths each feature toward the base rate, so rare features carry little weight.
PRIOR_CUSTOMERS = 10
# A weight must be this many standard errors from 0, as some of the many names correlate by chance.
STANDARD_ERRORS = 3
# A customer is flagged when its features multiply the prior sandbox odds by at least this factor.
SUSPICIOUS_ODDS_THRESHOLD = 5


def _customer_features() -> Column:
    """Return a customer's name tokens and bucketed order and payment behavior as an array."""
    name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    name_tokens = F.array_distinct(F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0))
    behavior_features = F.expr(
        """array(
            concat('orders per patient: ', floor(log2(order_count / greatest(patients, 1)))),
            concat('digits paid per order: ', ceil(log10(1 + abs(net_revenue) / order_count))))"""
    )
    return F.concat(
        F.transform(name_tokens, lambda token: F.concat(F.lit("name: "), token)),
        behavior_features,
    )


def _build_customer_profiles(tables: Tables, settings: Settings) -> DataFrame:
    payments = live_payments(tables.payments)
    revenue = revenue_by_order(payments, tables.charges, tables.exchange, per=())
    activity = (
        tables.order_header.filter("customer_id IS NOT NULL")
        .join(revenue, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("patient_id").alias("patients"),
            total(net_revenue(), REVENUE_TYPE).alias("net_revenue"),
        )
    )
    customers = tables.customers.join(activity, "customer_id", "full")
    return flag_sandbox(customers, tables.exclusion_lists).withColumn(
        "clues", _customer_features()
    )


def unlisted_sandbox_customers(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each unlisted customer with orders by its similarity to the listed test accounts.

    Uses naive Bayes: each feature updates the odds of being listed by its likelihood ratio.
    ``commission_at_stake`` is calculated on the customer's payments, before deductions.
    """
    profiles = stage(
        _build_customer_profiles(Tables(spark, source, settings), settings)
    )
    sandbox_count, customer_count = profiles.selectExpr(
        "count_if(is_sandbox)", "count(*)"
    ).first()
    prior = (sandbox_count + 1) / (customer_count + 2)
    prior_log_odds = math.log(prior / (1 - prior))

    features = profiles.withColumn("clue", F.explode(F.array_compact("clues")))
    positive_count = F.count_if("is_sandbox") + PRIOR_CUSTOMERS * prior
    negative_count = F.count_if(~F.col("is_sandbox")) + PRIOR_CUSTOMERS * (1 - prior)
    weight = F.log(positive_count / negative_count) - prior_log_odds
    is_significant = F.abs(weight) >= STANDARD_ERRORS * F.sqrt(
        1 / positive_count + 1 / negative_count
    )
    weights = features.groupBy("clue").agg(
        F.when(is_significant, weight).otherwise(0).alias("weight")
    )

    log_likelihood_ratio = F.sum("weight")
    top_feature = F.expr("max_by(clue, struct(weight, clue)) FILTER (WHERE weight > 0)")
    return (
        lookup(features.filter("NOT is_sandbox AND order_count > 0"), weights, "clue")
        .groupBy("customer_id", "first_name", "last_name", "order_count", "net_revenue")
        .agg(
            calculate_commission("net_revenue", settings.commission_rate).alias(
                "commission_at_stake"
            ),
            F.round(1 / (1 + F.exp(-prior_log_odds - log_likelihood_ratio)), 6).alias(
                "sandbox_probability"
            ),
            top_feature.alias("strongest_clue"),
            (log_likelihood_ratio >= math.log(SUSPICIOUS_ODDS_THRESHOLD)).alias(
                "suspected"
            ),
        )
    )
