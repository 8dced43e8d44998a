"""Audits that reconcile collected payments with commissionable revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import (
    REVENUE_TYPE,
    calculate_commission,
    net_revenue,
    total,
)
from earnmark.functions.text import first_matching_label
from earnmark.operators.keys import fetch_referenced_rows
from earnmark.operators.ledgers import first_order_per_sample, is_payable
from earnmark.operators.orders import (
    PARTNER,
    STANDARD,
    is_partner,
    is_redraw_order,
    union_channels,
)
from earnmark.operators.periods import filter_by_months
from earnmark.operators.revenue import select_charge_columns, convert_currency
from earnmark.operators.skew import lookup, salted_lookup
from earnmark.plans.payout import Payout
from earnmark.runtime import run_concurrently, stage_as_table
from earnmark.settings import DEFAULT_SETTINGS, Settings


def revenue_waterfall(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the steps from gross payments to commissionable revenue for each rep."""
    steps = {
        "gross_payments": "gross_payment",
        "refunds": "gross_refund",
        "product_deducted": "product_deducted",
        "fees_deducted": "fees_deducted",
        "sandbox_removed": "forgone_revenue",
        "revenue": net_revenue(),
    }
    return (
        Payout(spark, source, settings)
        .standard_ledger.groupBy("sales_user_id")
        .agg(
            F.count("*").alias("order_count"),
            *(
                total(amount, REVENUE_TYPE).alias(step)
                for step, amount in steps.items()
            ),
        )
    )


def sandbox_forgone_revenue(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the revenue zeroed per sandbox customer, to catch misclassified real customers."""
    commission = calculate_commission("forgone_revenue", settings.commission_rate)
    return (
        Payout(spark, source, settings)
        .ledger.filter("is_sandbox")
        .groupBy("channel", "customer_id")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_distinct("sales_user_id").alias("rep_count"),
            total("forgone_revenue", REVENUE_TYPE).alias("forgone_revenue"),
        )
        .withColumn("forgone_commission", commission)
    )


def detail_summary_gap(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report revenue in the summaries that is missing from detail reports, by rep and reason."""
    payout = Payout(spark, source, settings)
    ledgers = run_concurrently(
        spark,
        lambda: payout.named_ledger(STANDARD),
        lambda: payout.named_ledger(PARTNER),
    )
    null_reason = first_matching_label(
        {
            "null_patient": F.isnull("patient_id"),
            "null_name": F.isnull("customer_name"),
            "null_date": F.isnull("created_date"),
        }
    )
    detail_keys = ["channel", "sample_id", "patient_id", "customer_id", "order_day"]
    # Pre-aggregate so each window partition has at most two rows per rep, even for large samples.
    subtotals = (
        union_channels(*ledgers)
        .withColumns({"order_day": F.to_date("created_date"), "lacking": null_reason})
        .filter((F.col("channel") == PARTNER) | F.isnotnull("lacking"))
        .groupBy(*detail_keys, "lacking", "sales_user_id", "failed")
        .agg(F.count("*").alias("row_count"), F.sum(net_revenue()).alias("net"))
    )
    is_masked = ~F.col("failed") & F.bool_or("failed").over(
        Window.partitionBy(*detail_keys)
    )
    return (
        subtotals.withColumn(
            "reason", F.coalesce("lacking", F.when(is_masked, "masked"))
        )
        .filter("reason IS NOT NULL")
        .groupBy("channel", "sales_user_id", "reason")
        .agg(
            F.sum("row_count").alias("ledger_rows"),
            total("net", REVENUE_TYPE).alias("hidden_revenue"),
        )
    )


def _get_order_statuses(payout: Payout, charges: DataFrame) -> DataFrame:
    """Return status flags per charged order. Flags are null for steps the order did not reach."""
    claims = payout.standard_claims
    orders = fetch_referenced_rows(payout.tables, "order_header", charges).select(
        "order_id",
        F.lit(True).alias("has_order"),
        is_partner(payout.settings).alias("is_partner"),
    )
    claim_flags = claims.groupBy("order_id").agg(
        F.expr("bool_and(problem <=> 'unowned') AS unowned"),
        F.bool_or(is_payable()).alias("payable"),
    )
    ledger_orders = first_order_per_sample(claims.filter(is_payable())).select(
        "order_id", "is_sandbox"
    )
    return orders.join(claim_flags, "order_id", "left").join(
        ledger_orders, "order_id", "left"
    )


def payment_disposition(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each payment of the month as counted in the standard ledger, or with why it is not."""
    payout = Payout(spark, source, settings)
    payments = filter_by_months(payout.tables.payments, "created_at", payout.months)
    charges = stage_as_table(
        select_charge_columns(fetch_referenced_rows(payout.tables, "charges", payments))
    )
    # Join orders to charges first, so the large payments table is shuffled only once.
    charge_statuses = lookup(charges, _get_order_statuses(payout, charges), "order_id")
    enriched_payments = salted_lookup(
        payments, charge_statuses, "charge_id", "payment_id"
    )
    outcome = first_matching_label(
        {
            "deleted": F.isnotnull("deleted_at"),
            "no_charge": F.isnull("has_charge"),
            "no_order": F.isnull("has_order"),
            "partner_order": F.col("is_partner"),
            "excluded": F.isnull("payable"),
            "unowned": F.col("unowned"),
            "quarantined": ~F.col("payable"),
            "repeat_sample": F.isnull("is_sandbox"),
            "sandbox": F.col("is_sandbox"),
            "no_value": F.isnull("revenue_usd"),
        },
        "counted",
    )
    usd_payments = convert_currency(enriched_payments, payout.tables.exchange)
    return usd_payments.select(
        "payment_id", "order_id", "revenue_usd", outcome.alias("outcome")
    )


def repeat_sample_orders(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List standard orders that earn no commission because an earlier order has the same sample."""
    payout = Payout(spark, source, settings)
    payable_claims = payout.standard_claims.filter(is_payable())
    first_orders = first_order_per_sample(payable_claims).selectExpr(
        "sample_id", "order_id AS kept_order_id", "sales_user_id AS kept_user_id"
    )
    repeat_orders = (
        lookup(payable_claims, first_orders, "sample_id")
        .filter("order_id != kept_order_id")
        .groupBy("order_id", "sample_id")
        .agg(
            F.min("sales_user_id").alias("sales_user_id"),
            F.min("kept_order_id").alias("kept_order_id"),
            F.min("kept_user_id").alias("kept_user_id"),
            F.min(net_revenue()).cast(REVENUE_TYPE).alias("discarded_revenue"),
        )
    )
    is_redraw = is_redraw_order(settings).alias("noted_redraw")
    return repeat_orders.join(
        payout.paid_tables.order_header.select("order_id", is_redraw), "order_id"
    )
