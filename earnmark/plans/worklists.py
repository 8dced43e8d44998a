"""Read-only reports of the data to fix or fetch before the month's payout can run cleanly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.text import first_matching_label
from earnmark.operators.checks import (
    sample_violations,
    standard_failed_check,
    summarize_checks,
)
from earnmark.operators.keys import prune_table_for_join
from earnmark.operators.orders import PARTNER, union_channels
from earnmark.operators.owners import owner_problem_conditions
from earnmark.plans.payout import Payout
from earnmark.plans.profit_cache import ProfitCache
from earnmark.settings import DEFAULT_SETTINGS, Settings


def violation_examples(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the first few violations and the total count for each failed check."""
    return sample_violations(Payout(spark, source, settings).violations())


def blocking_order_worklist(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every order that blocks a strict run with all its faults, so they can be fixed in one pass.

    ``stops_run`` flags the orders that fail the check on which a strict run would currently abort.
    """
    payout = Payout(spark, source, settings)
    standard, partner = payout.gather("standard_claims", "partner_claims")
    blocking_check = summarize_checks(payout.violations()).filter("stops_run")
    check_key = F.concat_ws(" ", "channel", "problem")
    stops_run = check_key.eqNullSafe(
        (blocking_check.select(check_key).first() or [None])[0]
    )
    user_id = F.col("sales_user_id")
    fault_conditions = {
        "missing_sample": ~F.col("sample_is_known"),
        "unowned": user_id.isNull() & (F.col("channel") == PARTNER),
        "placeholder_owner": user_id < 0,
        "unresolved_role": (user_id >= 0) & F.isnull("role_id"),
        "bad_fee": F.col("bad_fee"),
        "null_customer": F.isnull("customer_id"),
    }
    fault_labels = [
        F.when(F.bool_or(condition), name)
        for name, condition in fault_conditions.items()
    ]
    owner_ids = F.sort_array(F.collect_set(user_id)).cast("array<string>")
    blocking = (
        union_channels(standard.withColumn("problem", standard_failed_check()), partner)
        .groupBy("channel", "order_id")
        .agg(
            F.concat_ws(",", owner_ids).alias("owner_ids"),
            F.concat_ws(",", *fault_labels).alias("faults"),
            F.bool_or(stops_run).alias("stops_run"),
            F.count("problem").alias("violations"),
        )
        .filter("violations > 0")
    )
    return blocking.join(
        prune_table_for_join(payout.tables, "order_header", blocking), "order_id"
    ).select(
        *("channel", "order_id", "sample_id", "barcode", "customer_id", "created_date"),
        *("owner_ids", "faults", "stops_run"),
    )


def missing_samples(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the samples on the month's paid standard orders that are missing from the lab's records."""
    return (
        Payout(spark, source, settings)
        .unpriced_standard_claims.filter("NOT sample_is_known")
        .groupBy("sample_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.min("order_id").alias("first_order_id"),
        )
    )


def unpayable_owners(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the missing, placeholder and non-sales owners of the month's orders, grouped by user.

    Includes each user's staff record, as one fix to the staff table often unblocks many orders.
    """
    payout = Payout(spark, source, settings)
    staff = payout.tables.staff.selectExpr(
        "user_id AS sales_user_id", "user_name", "role"
    )
    return (
        union_channels(*payout.gather("unpriced_standard_claims", "partner_claims"))
        .withColumn("problem", first_matching_label(owner_problem_conditions()))
        .filter("problem IS NOT NULL")
        .groupBy("sales_user_id", "channel", "problem")
        .agg(
            F.count("*").alias("order_count"), F.min("order_id").alias("first_order_id")
        )
        .join(staff, "sales_user_id", "left")
    )


def uncached_barcodes(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the barcodes that the month's run would look up, to plan for a rate-limited service."""
    payout = Payout(spark, source, settings)
    return ProfitCache(payout.tables, payout.store, settings).lacking(
        payout.partner_sales
    )
