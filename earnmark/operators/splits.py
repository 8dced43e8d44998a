"""Calculate commission and apply the rules that split it between a rep, a senior and the house."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import (
    CENTS_TYPE,
    COMMISSION_TYPE,
    calculate_commission,
    net_revenue,
    coalesce_zero,
    percent_of,
    total,
)
from earnmark.operators.skew import lookup
from earnmark.settings import Settings

# Recipient id for shares that are deducted from a rep but not credited to anyone.
HOUSE_ROLE_ID = 0
SANDBOX_COMMENT = "sandbox customer - commission forced to $0"
AMOUNT_COLUMNS = (
    "revenue_payment",
    "revenue_refund",
    "commission_from_revenue",
    "paid_total",
    "paid_to_senior",
    "commission_final",
)


def is_complete_rule() -> Column:
    return F.expr(
        "role_id IS NOT NULL AND ratio IS NOT NULL AND to_role_id IS NOT NULL"
    )


def terms_key() -> Column:
    """Return the composite key of a rule's terms, as a struct so null customers also match."""
    return F.struct("role_id", "customer_id").alias("terms")


def applied_terms_key() -> Column:
    """Return the `terms_key` of the terms that were applied to a ledger row."""
    customer_id = F.expr("if(has_customer_terms, customer_id, NULL) AS customer_id")
    return F.struct("role_id", customer_id).alias("terms")


def aggregate_split_rules(rules: DataFrame) -> DataFrame:
    """Aggregate split rules into one row of terms per role and customer.

    The row with a null customer holds the role's default terms. All non-house shares are credited
    to the last recipient in rule order (``paid_role_id``). The first recipient (``first_role_id``)
    is treated as the senior.
    """
    is_senior_share = F.col("to_role_id") != HOUSE_ROLE_ID
    senior_seq = F.when(is_senior_share, F.col("rule_seq"))
    return (
        rules.filter(is_complete_rule())
        .groupBy("role_id", "customer_id")
        .agg(
            total("ratio", CENTS_TYPE).alias("total_ratio"),
            total(F.when(is_senior_share, F.col("ratio")), CENTS_TYPE).alias(
                "senior_ratio"
            ),
            F.max_by("to_role_id", senior_seq).alias("paid_role_id"),
            F.min_by("to_role_id", senior_seq).alias("first_role_id"),
        )
    )


def filter_default_terms(terms: DataFrame) -> DataFrame:
    """Return each role's default terms, which apply when there are no customer-specific terms."""
    return terms.filter("customer_id IS NULL").drop("customer_id")


def attach_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the effective split terms. Customer-specific terms fully override the defaults."""
    terms_struct = F.struct("total_ratio", "senior_ratio", "paid_role_id")
    customer_terms = terms.select("role_id", "customer_id", terms_struct.alias("own"))
    default_terms = filter_default_terms(terms).select(
        "role_id", terms_struct.alias("general")
    )
    joined = lookup(
        lookup(rows, customer_terms, "role_id", "customer_id"), default_terms, "role_id"
    )
    effective_terms = F.coalesce("own", "general")
    return joined.withColumns(
        {
            "has_customer_terms": F.isnotnull("own"),
            "total_ratio": coalesce_zero(effective_terms["total_ratio"]),
            "senior_ratio": coalesce_zero(effective_terms["senior_ratio"]),
            "paid_role_id": effective_terms["paid_role_id"],
        }
    ).drop("own", "general")


def split_commission(rows: DataFrame, settings: Settings) -> DataFrame:
    """Calculate each row's commission and shares. All are null if the revenue is null."""
    gross_commission = F.col("commission_from_revenue")
    shares = {
        "paid_total": percent_of(gross_commission, "total_ratio"),
        "paid_to_senior": percent_of(gross_commission, "senior_ratio"),
        "paid_role_id": F.when(gross_commission.isNotNull(), F.col("paid_role_id")),
    }
    commission = calculate_commission(net_revenue(), settings.commission_rate)
    return (
        rows.withColumn("commission_from_revenue", commission)
        .withColumns(shares)
        .withColumn(
            "commission_final",
            (gross_commission - F.col("paid_total")).cast(COMMISSION_TYPE),
        )
    )


def zero_sandbox_amounts(rows: DataFrame) -> DataFrame:
    """Zero the amounts on test account rows, recording their revenue in ``forgone_revenue``."""
    is_sandbox = F.col("is_sandbox")
    zeroed_columns = {
        name: F.expr(f"if(is_sandbox, 0, {name})")
        for name in (*AMOUNT_COLUMNS, "paid_role_id")
    }
    return rows.withColumns(
        {
            "forgone_revenue": F.when(is_sandbox, net_revenue()),
            "comment": F.when(is_sandbox, SANDBOX_COMMENT).otherwise(F.col("comment")),
            **zeroed_columns,
        }
    )


def allocate_commission(
    rows: DataFrame, terms: DataFrame, settings: Settings
) -> DataFrame:
    """Build ledger rows from rows that have revenue, a role and a customer."""
    return zero_sandbox_amounts(split_commission(attach_terms(rows, terms), settings))


def attach_display_senior(
    reps: DataFrame, terms: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``senior_role_id``.

    A top role is its own senior. Other roles use the first recipient in their default terms, or 0.
    """
    seniors = filter_default_terms(terms).select("role_id", "first_role_id")
    role_id = F.col("role_id")
    senior_role_id = F.when(role_id.isin(*settings.top_roles), role_id).otherwise(
        F.coalesce("first_role_id", F.lit(HOUSE_ROLE_ID))
    )
    joined = lookup(reps, seniors, "role_id")
    return joined.withColumn("senior_role_id", senior_role_id).drop("first_role_id")
