"""Streaming jobs that keep commission up to date while the month is open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import (
    COMMISSION_TYPE,
    REVENUE_TYPE,
    calculate_commission,
    net_revenue,
    total,
)
from earnmark.functions.text import exact_order_id
from earnmark.operators.keys import (
    restrict_tables_to_orders,
    prune_table_for_join,
    fetch_referenced_rows,
)
from earnmark.operators.ledgers import (
    build_standard_ledger,
    paid_standard_orders,
    priced_standard_claims,
)
from earnmark.operators.orders import STANDARD, exclude_samples, flag_sandbox
from earnmark.operators.owners import attach_sole_owner
from earnmark.operators.revenue import live_payments, revenue_by_order
from earnmark.operators.splits import aggregate_split_rules
from earnmark.runtime import stage_as_table
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.streaming.payments import ORDER_TOTALS
from earnmark.streaming.runner import Stream, add_to_totals


def stream_rep_accrual(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track the commission each rep has accrued on their own sales, before deductions and splits."""
    stream = Stream(spark, source, settings, "rep_accrual")
    accruals = stream.store.table(
        "accruals",
        schema="period_start date, sales_user_id bigint, payment_count bigint,"
        f" revenue {REVENUE_TYPE}, accrued {COMMISSION_TYPE}",
        key=("period_start", "sales_user_id"),
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        payments = live_payments(batch)
        charges = prune_table_for_join(stream.tables, "charges", payments)
        revenue = stage_as_table(
            revenue_by_order(payments, charges, stream.tables.exchange)
        )
        tables = restrict_tables_to_orders(stream.tables, revenue, exact_order_id)
        paid_orders = paid_standard_orders(revenue, tables, settings)
        orders_with_owner = attach_sole_owner(paid_orders, tables.order_owner)
        eligible_orders = exclude_samples(
            orders_with_owner, tables.exclusion_lists, STANDARD
        )
        increments = (
            flag_sandbox(eligible_orders, tables.exclusion_lists)
            .filter("NOT is_sandbox")
            .groupBy(*accruals.key)
            .agg(
                F.sum("payment_count").alias("payment_count"),
                total(net_revenue(), REVENUE_TYPE).alias("revenue"),
            )
            .withColumn(
                "accrued", calculate_commission("revenue", settings.commission_rate)
            )
        )
        add_to_totals(accruals, increments, label)

    stream.run(stream.tables.stream("payments"), process_batch)
    return accruals.read()


def stream_standard_ledger(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain the month's standard ledger, recomputing only orders with payments in each batch.

    A paid order's eligibility depends only on static tables. A sample's row therefore either keeps
    its order or moves to a lower order ID, so the sample's other orders need no reprocessing.
    """
    stream = Stream(spark, source, settings, f"standard_ledger_{settings.month}")
    totals = stream.store.table("order_totals", **ORDER_TOTALS)
    ledger = stream.store.table(
        "ledger",
        schema="sample_id bigint, order_id bigint, sales_user_id bigint,"
        f" revenue_payment {REVENUE_TYPE}, revenue_refund {REVENUE_TYPE},"
        f" commission_from_revenue {COMMISSION_TYPE}, paid_to_senior {COMMISSION_TYPE},"
        f" paid_role_id bigint, commission_final {COMMISSION_TYPE}",
        key=["sample_id"],
        range_by="sample_id",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        payments = live_payments(batch, [settings.month])
        charges = prune_table_for_join(stream.tables, "charges", payments)
        add_to_totals(
            totals, revenue_by_order(payments, charges, stream.tables.exchange), label
        )
        revenue = totals.written_as(label)

        tables = restrict_tables_to_orders(stream.tables, revenue, exact_order_id)
        sample_ids = (
            paid_standard_orders(revenue, tables, settings)
            .select("sample_id")
            .distinct()
        )
        sample_ids = stage_as_table(sample_ids)
        tables = tables.narrowed(
            samples=lambda: fetch_referenced_rows(stream.tables, "samples", sample_ids)
        )
        claims = priced_standard_claims(revenue, tables, settings)
        recomputed = build_standard_ledger(
            claims, aggregate_split_rules(tables.split_rules), settings
        )

        existing = ledger.read_among(sample_ids)
        existing_orders = existing.selectExpr("sample_id", "order_id AS held_by")
        updates = recomputed.join(existing_orders, "sample_id", "left").filter(
            "held_by IS NULL OR order_id <= held_by"
        )
        ledger.upsert(updates.select(*existing.columns), label)

    stream.run(stream.tables.stream("payments"), process_batch)
    return ledger.read()
