"""Order and customer ownership audits: assignment issues, attribution and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.text import first_matching_label, leading_order_id
from earnmark.operators.owners import attach_sole_owner
from earnmark.operators.sequences import Sequences
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables


def owner_reference_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find orders with missing, duplicate, conflicting or inexactly matched owner assignments."""
    tables = Tables(spark, source, settings)
    match_counts = (
        tables.order_owner.withColumn("order_id", leading_order_id("order_ref"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("loose_rows"),
            F.expr("count_if(order_ref = CAST(order_id AS string)) AS exact_rows"),
            F.count_distinct("sales_user_id").alias("user_count"),
        )
    )
    finding = first_matching_label(
        {
            "no_row": F.col("loose_rows") == 0,
            "no_user": F.col("user_count") == 0,
            "conflict": F.col("user_count") > 1,
            "repeated": F.col("loose_rows") > 1,
            "loose_only": F.col("exact_rows") == 0,
        }
    )
    return (
        tables.order_header.select("order_id")
        .join(match_counts, "order_id", "left")
        .fillna(0)
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )


def unowned_order_attribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a rep for each unowned order from the customer's latest owned order as of then."""
    tables = Tables(spark, source, settings)
    headers = tables.order_header.select("order_id", "customer_id", "created_date")
    orders = (
        attach_sole_owner(headers, tables.order_owner, "left")
        .withColumn("unowned", F.isnull("sales_user_id"))
        .filter("unowned OR (customer_id IS NOT NULL AND created_date IS NOT NULL)")
    )
    # Sort owned orders first on timestamp ties, so unowned orders at the same time can match them.
    timeline = Sequences.of(
        orders, ["customer_id"], ["created_date", "unowned", "order_id"]
    )
    owned_order = F.when(
        ~F.col("unowned"), F.struct("order_id", "sales_user_id", "created_date")
    )
    return (
        timeline.look_back(latest={"basis": owned_order})
        .rows.filter("unowned")
        .selectExpr(
            "order_id",
            "customer_id",
            "basis.order_id AS basis_order_id",
            "basis.sales_user_id AS suggested_user_id",
            "datediff(created_date, basis.created_date) AS gap_days",
        )
    )


def customer_owner_history(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history of customer ownership.

    Each row is one ownership interval (``spell_no``): a run of consecutive orders with the same rep.
    """
    tables = Tables(spark, source, settings)
    headers = tables.order_header.select(
        "order_id", "customer_id", "created_date"
    ).dropna()
    orders = attach_sole_owner(headers, tables.order_owner)
    owner_changed = F.expr("CAST(previous_owner IS DISTINCT FROM sales_user_id AS int)")
    numbered_orders = (
        Sequences.of(orders, ["customer_id"], ["created_date", "order_id"])
        .look_back(latest={"previous_owner": F.col("sales_user_id")})
        .look_back(sums={"spells_before": owner_changed})
        .rows.withColumn("spell_no", F.col("spells_before") + owner_changed)
    )
    # Duplicate each interval's first order into the previous interval to set its valid_to.
    closing_flags = F.when(
        (owner_changed == 1) & (F.col("spell_no") > 1), F.lit([False, True])
    )
    is_closing = F.col("closes")
    created_date = F.col("created_date")
    return (
        numbered_orders.withColumn(
            "closes", F.explode(closing_flags.otherwise(F.lit([False])))
        )
        .groupBy(
            "customer_id",
            (F.col("spell_no") - is_closing.cast("int")).alias("spell_no"),
        )
        .agg(
            F.min(F.when(~is_closing, F.col("sales_user_id"))).alias("sales_user_id"),
            F.min(created_date).alias("valid_from"),
            F.min(F.when(is_closing, created_date)).alias("valid_to"),
            F.count_if(~is_closing).alias("order_count"),
        )
    )
