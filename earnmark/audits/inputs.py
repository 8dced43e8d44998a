"""Data quality audits for source issues that misallocate commission or silently drop revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import CENTS_TYPE, coalesce_zero
from earnmark.operators.deductions import parse_fee_attributes
from earnmark.operators.keys import flag_members
from earnmark.operators.owners import filter_sales_staff
from earnmark.operators.skew import lookup
from earnmark.operators.splits import (
    HOUSE_ROLE_ID,
    aggregate_split_rules,
    is_complete_rule,
    terms_key,
)
from earnmark.runtime import union_all
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables

# Maps each foreign key column to the key it references.
FOREIGN_KEYS = {
    "payments.charge_id": "charges.charge_id",
    "charges.order_id": "order_header.order_id",
    "order_items.order_id": "order_header.order_id",
    "order_attributes.order_id": "order_header.order_id",
    "order_header.customer_id": "customers.customer_id",
    "order_header.sample_id": "samples.sample_id",
    "order_owner.sales_user_id": "staff.user_id",
}


def orphan_reference_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check referential integrity by counting null and orphaned values for each foreign key."""
    tables = Tables(spark, source, settings)

    def select_ids(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return getattr(tables, table).select(F.col(column).alias("id"))

    def audit_foreign_key(foreign_key: str) -> DataFrame:
        reference_counts = (
            select_ids(foreign_key).groupBy("id").agg(F.count("*").alias("uses"))
        )
        parent_ids = select_ids(FOREIGN_KEYS[foreign_key]).withColumn(
            "known", F.lit(True)
        )
        return (
            reference_counts.join(parent_ids, "id", "left")
            .withColumn("orphan", F.expr("id IS NOT NULL AND known IS NULL"))
            .selectExpr(
                f"'{foreign_key}' AS link",
                "coalesce(sum(uses), 0) AS source_rows",
                "coalesce(sum(uses) FILTER (WHERE id IS NULL), 0) AS null_rows",
                "coalesce(sum(uses) FILTER (WHERE orphan), 0) AS orphan_rows",
                "count_if(orphan) AS orphan_ids",
            )
        )

    return union_all(map(audit_foreign_key, FOREIGN_KEYS))


def split_rule_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per split rule and finding that would misallocate or overpay commission."""
    tables = Tables(spark, source, settings)
    rules = tables.split_rules.select("*", terms_key())
    terms = aggregate_split_rules(tables.split_rules).select(
        terms_key(), "total_ratio", "paid_role_id"
    )
    dedup_keys = ("terms", "ratio", "to_role_id")
    first_occurrences = rules.groupBy(*dedup_keys).agg(
        F.min("rule_seq").alias("first_seq")
    )
    sales_roles = filter_sales_staff(tables.staff, settings).selectExpr(
        "role_id AS to_role_id"
    )

    enriched = lookup(lookup(rules, terms, "terms"), first_occurrences, *dedup_keys)
    enriched = flag_members(enriched, sales_roles, "to_role_id", "recipient_known")
    enriched = flag_members(enriched, tables.customers, "customer_id", "customer_known")
    checks = {
        "bad_ratio": "ratio <= 0 OR ratio > 100",
        "over_100": "total_ratio > 100",
        "repeated": "rule_seq > first_seq",
        "self_recipient": f"to_role_id != {HOUSE_ROLE_ID} AND to_role_id = role_id",
        "unknown_recipient": f"to_role_id != {HOUSE_ROLE_ID} AND NOT recipient_known",
        "unknown_customer": "customer_id IS NOT NULL AND NOT customer_known",
        "diverted": f"to_role_id != {HOUSE_ROLE_ID} AND to_role_id != paid_role_id",
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(F.expr(cond), name) for name, cond in checks.items()))
    )
    finding = F.explode(
        F.when(is_complete_rule(), failed_checks).otherwise(F.lit(["incomplete"]))
    )
    return enriched.select(
        "rule_seq", finding.alias("finding"), "role_id", "customer_id"
    )


def fee_entry_conflicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate fee entries with conflicting values, where the last entry is applied."""
    amount = coalesce_zero("fee")
    return (
        parse_fee_attributes(Tables(spark, source, settings).order_attributes, settings)
        .groupBy("order_id", "fee_kind")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.isnull("fee")).alias("unreadable_entries"),
            F.min_by(amount, "row_seq").alias("first_fee"),
            F.max_by(amount, "row_seq").alias("applied_fee"),
            (F.max(amount) - F.min(amount)).cast(CENTS_TYPE).alias("fee_spread"),
        )
        .filter("fee_spread > 0")
    )
