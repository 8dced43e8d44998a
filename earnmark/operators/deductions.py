"""Kit, markup and fee deductions applied to order revenue before commission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import (
    CENTS_TYPE,
    REVENUE_TYPE,
    net_revenue,
    coalesce_zero,
    total,
)
from earnmark.functions.text import (
    fee_amount,
    first_matching_label,
    equals_ignore_case,
    format_itemized_amounts,
)
from earnmark.settings import Settings


def aggregate_order_items(items: DataFrame, settings: Settings) -> DataFrame:
    """Return each order's highest-priority kit number, non-earning item flag and total markup."""
    item_type = F.col("item_type_id")
    kit_types = F.lit([kit.item_type_id for kit in settings.kits]).cast("array<bigint>")
    kit_no = F.nullifzero(F.array_position(kit_types, item_type)).cast("int")
    low, high = settings.non_earning_types
    return items.groupBy("order_id").agg(
        F.min(kit_no).alias("kit_no"),
        F.bool_or(kit_no.isNull() & (item_type > low) & (item_type < high)).alias(
            "non_earning"
        ),
        total("markup", CENTS_TYPE).alias("markup"),
    )


def parse_fee_attributes(attributes: DataFrame, settings: Settings) -> DataFrame:
    """Return the fee attributes with ``fee_kind`` and ``fee`` (null if it cannot be parsed)."""
    fee_kind = first_matching_label(
        {
            "consultation": equals_ignore_case("attr_key", settings.consultation_key),
            "concierge": equals_ignore_case("attr_key", settings.concierge_key),
        }
    )
    parsed = attributes.select(
        "order_id",
        "row_seq",
        fee_kind.alias("fee_kind"),
        fee_amount("attr_value").alias("fee"),
    )
    return parsed.filter("order_id IS NOT NULL AND fee_kind IS NOT NULL")


def aggregate_order_fees(attributes: DataFrame, settings: Settings) -> DataFrame:
    """Return each order's latest fee of each kind, flagging any unparseable consultation fee."""
    is_consultation = F.col("fee_kind") == "consultation"
    row_seq = F.col("row_seq")
    return (
        parse_fee_attributes(attributes, settings)
        .groupBy("order_id")
        .agg(
            F.max_by("fee", F.when(is_consultation, row_seq)).alias("consultation_fee"),
            F.max_by("fee", F.when(~is_consultation, row_seq)).alias("concierge_fee"),
            F.bool_or(is_consultation & F.isnull("fee")).alias("bad_fee"),
        )
    )


def attach_deductions(
    orders: DataFrame, items: DataFrame, attributes: DataFrame, settings: Settings
) -> DataFrame:
    """Add non-null kit amount, markup, fee, ``non_earning`` and ``bad_fee`` columns to orders."""
    joined = orders.join(
        aggregate_order_items(items, settings), "order_id", "left"
    ).join(aggregate_order_fees(attributes, settings), "order_id", "left")
    kit_amounts = F.lit([kit.amount for kit in settings.kits]).cast(
        f"array<{CENTS_TYPE}>"
    )
    return joined.fillna({"non_earning": False, "bad_fee": False}).withColumns(
        {
            "kit_amount": coalesce_zero(F.try_element_at(kit_amounts, "kit_no")),
            "markup": coalesce_zero("markup"),
            "consultation_fee": coalesce_zero("consultation_fee"),
            "concierge_fee": coalesce_zero("concierge_fee"),
        }
    )


def deduction_comment(settings: Settings) -> Column:
    """Format an order's itemized deductions, even if its revenue was too low to apply them."""
    kit_labels = F.lit([kit.label for kit in settings.kits]).cast("array<string>")
    return format_itemized_amounts(
        ("kit_amount", F.try_element_at(kit_labels, "kit_no")),
        ("markup", F.lit("Markup")),
        ("consultation_fee", F.lit("Consultation Fee")),
        ("concierge_fee", F.lit("Concierge Fee")),
    )


def apply_product_deduction(orders: DataFrame) -> DataFrame:
    """Where net revenue is positive, deduct the kit amount, or else zero out a non-earning order.

    The original amounts are preserved in ``gross_payment`` and ``gross_refund``.
    """
    payment = F.col("revenue_payment")
    refund = F.col("revenue_refund")
    kit_amount = F.col("kit_amount")
    net = net_revenue()
    kit_deduction = F.when(net > 0, kit_amount).otherwise(0)
    is_zeroed = (net > 0) & (kit_amount == 0) & F.col("non_earning")
    return orders.withColumns(
        {
            "gross_payment": payment,
            "gross_refund": refund,
            "product_deducted": F.when(is_zeroed, net)
            .otherwise(kit_deduction)
            .cast(REVENUE_TYPE),
            "revenue_payment": F.when(is_zeroed, 0)
            .otherwise(payment - kit_deduction)
            .cast(REVENUE_TYPE),
            "revenue_refund": F.when(is_zeroed, 0).otherwise(refund),
        }
    )


def apply_fee_deductions(orders: DataFrame) -> DataFrame:
    """Where net revenue is positive, deduct markup and both fees. The result may be negative."""
    fees = F.expr("markup + consultation_fee + concierge_fee")
    fee_deduction = F.when(net_revenue() > 0, fees).otherwise(0).cast(REVENUE_TYPE)
    return orders.withColumns(
        {
            "fees_deducted": fee_deduction,
            "revenue_payment": (F.col("revenue_payment") - fee_deduction).cast(
                REVENUE_TYPE
            ),
        }
    )


def apply_deductions(
    revenue: DataFrame, items: DataFrame, attributes: DataFrame, settings: Settings
) -> DataFrame:
    """Apply the product deduction, then the fee deductions if net revenue is still positive."""
    with_deductions = attach_deductions(revenue, items, attributes, settings)
    return apply_fee_deductions(apply_product_deduction(with_deductions))
