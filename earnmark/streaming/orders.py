"""Streaming jobs for incoming orders and their payments and owner assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.periods import within_days
from earnmark.functions.text import first_matching_label, leading_order_id
from earnmark.operators.keys import fetch_referenced_rows
from earnmark.operators.orders import filter_partner_orders, filter_standard_orders
from earnmark.operators.owners import attach_role, owner_problem_conditions
from earnmark.operators.revenue import attach_charges, live_payments
from earnmark.operators.skew import broadcast_if_small, lookup, salted_lookup
from earnmark.plans.profit_cache import ProfitCache
from earnmark.runtime import run_concurrently, stage, union_all
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.streaming.runner import Stream


def stream_partner_profit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich incoming partner orders with profit, calling the service once per new barcode."""
    stream = Stream(spark, source, settings, "partner_profit")
    enriched = stream.store.table(
        "orders",
        schema="order_id bigint, barcode string, profit decimal(22,8), failed boolean,"
        " profit_source string",
    )
    cache = ProfitCache(stream.tables, stream.output, settings)

    def process_batch(batch: DataFrame, label: str) -> None:
        orders = stage(batch)
        profits = cache.caught_up().refresh(orders)
        profit_source = first_matching_label(
            {"none": F.isnull("barcode"), "service": F.col("fetched")}, "cache"
        )
        with_profit = lookup(orders, profits, "barcode").fillna({"failed": False})
        enriched.append(
            with_profit.select(
                "order_id",
                "barcode",
                "profit",
                "failed",
                profit_source.alias("profit_source"),
            ),
            label,
        )

    partner_orders = filter_partner_orders(
        stream.tables.stream("order_header"), settings
    )
    stream.run(partner_orders.select("order_id", "barcode"), process_batch)
    return enriched.read()


def early_payments(orders: DataFrame, payments: DataFrame, days: int) -> DataFrame:
    """Return each order's payment count and earliest payment within its first ``days`` days."""
    payment_stats = (
        salted_lookup(payments, orders, "order_id", "payment_id")
        .filter(within_days("created_at", "created_date", days))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.min_by("payment_id", F.struct("created_at", "payment_id")).alias(
                "first_payment_id"
            ),
            F.min("created_at").alias("first_paid_at"),
        )
    )
    return (
        orders.select("order_id")
        .join(payment_stats, "order_id", "left")
        .fillna({"payment_count": 0})
    )


def stream_order_first_payment(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 7,
) -> DataFrame:
    """Join standard orders to payments in their first ``days`` days, regardless of arrival order.

    Either side can be arbitrarily late, so both are persisted in stored tables. A stream-stream
    join would instead hold all payments for a hot order in the state of a single task.
    """
    stream = Stream(spark, source, settings, f"first_payment_{days}_days")
    seen_orders = stream.store.table("orders", range_by="order_id")
    seen_payments = stream.store.table("payments", range_by="order_id")
    first_payments = stream.store.table(
        "first_payments",
        schema="order_id bigint, payment_count bigint, first_payment_id bigint,"
        " first_paid_at timestamp_ntz",
        key=["order_id"],
        range_by="order_id",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_orders = batch.filter("payment_id IS NULL").select(
            "order_id", "created_date"
        )
        payment_events = batch.filter("payment_id IS NOT NULL").drop("order_id")
        new_payments = attach_charges(
            payment_events,
            fetch_referenced_rows(stream.tables, "charges", payment_events),
        ).select("order_id", "payment_id", "created_at")
        run_concurrently(
            spark,
            lambda: seen_orders.append(new_orders, label),
            lambda: seen_payments.append(new_payments.dropna(), label),
        )
        state_tables = (seen_orders, seen_payments)
        affected_ids = union_all(
            table.written_as(label).select("order_id") for table in state_tables
        )
        orders, payments = (table.read_among(affected_ids) for table in state_tables)
        first_payments.upsert(early_payments(orders, payments, days), label)

    orders = filter_standard_orders(stream.tables.stream("order_header"), settings)
    payments = live_payments(stream.tables.stream("payments")).filter("amount > 0")
    events = (
        orders.select("order_id", "created_date")
        .dropna()
        .unionByName(
            payments.select("payment_id", "charge_id", "created_at"),
            allowMissingColumns=True,
        )
    )
    stream.run(events, process_batch)
    return first_payments.read()


def stream_owner_alerts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alert on partner orders without a payable rep until the missing assignment arrives.

    Orders and assignments feed a single aggregation whose state is a count and a few flags per order.
    """
    stream = Stream(spark, source, settings, "owner_alerts")
    alerts = stream.store.table(
        "alerts",
        schema="order_id bigint, owner_rows bigint, problem string",
        key=["order_id"],
    )
    orders = filter_partner_orders(stream.tables.stream("order_header"), settings)
    problem_conditions = owner_problem_conditions()
    staff = broadcast_if_small(stream.tables.staff)
    assignments = attach_role(stream.tables.stream("order_owner"), staff, settings)
    events = assignments.select(
        leading_order_id("order_ref").alias("order_id"),
        F.lit(False).alias("watched"),
        *(
            condition.alias(problem)
            for problem, condition in problem_conditions.items()
        ),
    ).unionByName(
        orders.selectExpr("order_id", "true AS watched"), allowMissingColumns=True
    )
    owner_status = events.groupBy("order_id").agg(
        F.expr("count_if(NOT watched) AS owner_rows"),
        *(F.bool_or(flag).alias(flag) for flag in ("watched", *problem_conditions)),
    )
    problem = F.when(F.col("owner_rows") == 0, "unowned").otherwise(
        first_matching_label(
            {problem: F.col(problem) for problem in problem_conditions}
        )
    )
    stream.run_aggregate(
        owner_status.filter("watched").select(
            "order_id", "owner_rows", problem.alias("problem")
        ),
        lambda updates, label: alerts.upsert(
            updates, label, delete_if="problem IS NULL"
        ),
    )
    return alerts.read()
