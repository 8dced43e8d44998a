"""The main steps of the monthly payout as standalone jobs, for tracing a figure to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.periods import month_start
from earnmark.functions.text import first_matching_label
from earnmark.operators import ledgers
from earnmark.operators.deductions import attach_deductions, deduction_comment
from earnmark.operators.keys import prune_table_for_join
from earnmark.operators.orders import (
    PARTNER,
    STANDARD,
    attach_customer_name,
    parse_listed_ids,
    partner_sales,
)
from earnmark.operators.periods import ALL_MONTHS
from earnmark.operators.revenue import attach_charges, live_payments, revenue_by_order
from earnmark.operators.skew import expand_copies
from earnmark.operators.splits import aggregate_split_rules, is_complete_rule
from earnmark.plans.payout import Payout
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.publishing import publish
from earnmark.sources.store import Store
from earnmark.sources.tables import Tables


def period_payments_extract(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the month's non-deleted payments and refunds with each charge's order and currency."""
    tables = Tables(spark, source, settings)
    payments = live_payments(tables.payments, [settings.month])
    extract = attach_charges(
        payments, prune_table_for_join(tables, "charges", payments)
    ).select("payment_id", "charge_id", "amount", "currency", "order_id", "created_at")
    return publish(
        extract, Store(spark, settings.output), "payment_extracts", settings.month
    )


def order_revenue(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum the month's payments and refunds separately for each order, in dollars."""
    tables = Tables(spark, source, settings)
    payments = live_payments(tables.payments, [settings.month])
    revenue = revenue_by_order(
        payments, prune_table_for_join(tables, "charges", payments), tables.exchange
    )
    return revenue.select("order_id", "revenue_payment", "revenue_refund")


def exclusion_ids(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the manually maintained lists of sandbox customers and excluded samples into distinct ids."""
    return parse_listed_ids(Tables(spark, source, settings).exclusion_lists).distinct()


def standard_orders(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the standard orders paid in the month, with customer, rep, role and first problem."""
    payout = Payout(spark, source, settings)
    customers = payout.paid_tables.customers
    enriched = attach_customer_name(
        payout.unpriced_standard_claims, customers, STANDARD
    )
    return expand_copies(enriched).select(*ledgers.STANDARD_CLAIM_COLUMNS)


def partner_orders(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the partner orders created in the month, with customer, rep, role and first problem."""
    payout = Payout(spark, source, settings)
    enriched = attach_customer_name(
        payout.partner_claims, payout.sold_tables.customers, PARTNER
    )
    return expand_copies(enriched).select(*ledgers.PARTNER_CLAIM_COLUMNS)


def order_deductions(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each order's kit deduction, markup and fees, with a comment that lists them."""
    tables = Tables(spark, source, settings)
    orders = tables.order_header.select("order_id")
    return attach_deductions(
        orders, tables.order_items, tables.order_attributes, settings
    ).select(
        "order_id",
        "kit_amount",
        "non_earning",
        "markup",
        "consultation_fee",
        "concierge_fee",
        "bad_fee",
        deduction_comment(settings).alias("comment"),
    )


def adjusted_order_revenue(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Subtract product and fee deductions from each order's revenue for the month."""
    return Payout(spark, source, settings).adjusted_revenue.select(
        "order_id",
        "revenue_payment",
        "revenue_refund",
        "product_deducted",
        "fees_deducted",
    )


def split_rule_terms(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the split rules into terms per role and customer, quarantining incomplete rules."""
    rules = Tables(spark, source, settings).split_rules
    rejected = rules.filter(~is_complete_rule())
    publish(rejected, Store(spark, settings.output), "quarantine", "split_rules")
    return aggregate_split_rules(rules)


def rep_roster(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the reps who own one of the month's orders in either channel, with their seniors."""
    return Payout(spark, source, settings, channels=()).roster.select(
        "user_id", "role_id", "user_name", "senior_role_id", "in_standard", "in_partner"
    )


def partner_revenue_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the month's partner orders with null revenue and with non-zero revenue.

    The payment and refund counts treat null revenue as non-zero.
    """
    claims, profits = Payout(spark, source, settings).gather(
        "partner_claims", "profits"
    )
    conditions = {
        "order_rows": "true",
        "null_revenue": "profit IS NULL",
        "nonzero_revenue": "profit != 0",
        "nonzero_payment": "revenue_payment IS DISTINCT FROM 0",
        "nonzero_refund": "revenue_refund IS DISTINCT FROM 0",
    }
    return ledgers.attach_profit(claims, profits).selectExpr(
        *(
            f"coalesce(sum(copies) FILTER (WHERE {cond}), 0) AS {name}"
            for name, cond in conditions.items()
        )
    )


def period_input_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each month has payments, paid orders and partner orders to process."""
    tables = Tables(spark, source, settings)
    counts_by_charge = (
        tables.payments.filter("created_at IS NOT NULL")
        .groupBy(month_start("created_at").alias("period_start"), "charge_id")
        .agg(F.expr("count_if(deleted_at IS NULL) AS live"))
    )
    billing_counts = (
        counts_by_charge.join(tables.charges, "charge_id", "left")
        .groupBy("period_start")
        .agg(
            F.expr("sum(live) AS live_payments"),
            F.expr("count(DISTINCT if(live > 0, order_id, NULL)) AS paid_orders"),
        )
    )
    partner_counts = (
        partner_sales(tables.order_header, tables.exclusion_lists, settings, ALL_MONTHS)
        .groupBy("period_start")
        .agg(F.count("*").alias("partner_order_count"))
    )
    order_months = tables.order_header.select(
        month_start("created_date").alias("period_start")
    )
    status = first_matching_label(
        {
            "no_payments": F.col("live_payments") == 0,
            "no_valid_order": F.col("paid_orders") == 0,
            "no_partner_orders": F.col("partner_order_count") == 0,
        },
        "ready",
    )
    return (
        billing_counts.join(order_months.dropna().distinct(), "period_start", "full")
        .join(partner_counts, "period_start", "left")
        .fillna(0)
        .withColumn("status", status)
    )
