"""Build the order-level commission ledger for each channel.

Each channel first produces *claims*: one row per order and assigned user, where ``copies`` counts
duplicate assignments and ``problem`` names the validation failure that blocks payment. The data
quality checks, the roster and the ledger are all derived from the claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnmark.functions.money import payment_part, refund_part
from earnmark.functions.text import (
    exact_order_id,
    first_matching_label,
    leading_order_id,
)
from earnmark.operators.deductions import apply_deductions, deduction_comment
from earnmark.operators.keys import flag_members, add_bloom_filter_hint
from earnmark.operators.orders import (
    STANDARD,
    exclude_samples,
    flag_sandbox,
    filter_standard_orders,
)
from earnmark.operators.owners import (
    attach_owners,
    attach_role,
    owner_problem_conditions,
)
from earnmark.operators.periods import PER_MONTH
from earnmark.operators.skew import expand_copies, lookup
from earnmark.operators.splits import AMOUNT_COLUMNS, allocate_commission
from earnmark.settings import Settings
from earnmark.sources.tables import Tables

_HEADER_COLUMNS = ("order_id", "sample_id", "patient_id", "customer_id", "created_date")
_ORDER_COLUMNS = (
    "order_id",
    "sample_id",
    "patient_id",
    "customer_id",
    "customer_name",
    "created_date",
)
_OWNER_COLUMNS = ("sales_user_id", "role_id", "is_sandbox")
_EARNINGS_COLUMNS = (*AMOUNT_COLUMNS, "paid_role_id", "comment")

STANDARD_CLAIM_COLUMNS = (*_ORDER_COLUMNS, *_OWNER_COLUMNS, "problem")
PARTNER_CLAIM_COLUMNS = (*_ORDER_COLUMNS, "barcode", *_OWNER_COLUMNS, "problem")
STANDARD_LEDGER_COLUMNS = (*_ORDER_COLUMNS, *_OWNER_COLUMNS, *_EARNINGS_COLUMNS)
PARTNER_LEDGER_COLUMNS = (
    *_ORDER_COLUMNS,
    "barcode",
    *_OWNER_COLUMNS,
    "failed",
    *_EARNINGS_COLUMNS,
)


def paid_standard_orders(
    revenue: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Inner join ``revenue`` to the standard orders, regardless of order date."""
    orders = filter_standard_orders(tables.order_header, settings).select(
        *_HEADER_COLUMNS
    )
    return add_bloom_filter_hint(revenue, "order_id").join(orders, "order_id")


def standard_claims(
    paid_orders: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Build claims for standard orders. An assignment must match the order id exactly."""
    with_owners = attach_owners(paid_orders, tables.order_owner, exact_order_id)
    included = exclude_samples(with_owners, tables.exclusion_lists, STANDARD)
    flagged = flag_members(included, tables.samples, "sample_id", "sample_is_known")
    return _validate_claims(
        flagged, tables, settings, {"missing_sample": ~F.col("sample_is_known")}
    )


def priced_standard_claims(
    revenue: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Build standard claims with their revenue after deductions.

    Header, items, fees and owners are joined consecutively on the order id, so the revenue is
    shuffled only once for all four joins.
    """
    paid_orders = paid_standard_orders(revenue, tables, settings)
    priced_orders = apply_deductions(
        paid_orders, tables.order_items, tables.order_attributes, settings
    )
    return standard_claims(priced_orders, tables, settings)


def partner_claims(sales: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Build claims for partner orders. An assignment only needs to start with the order id."""
    orders = sales.select("period_start", *_HEADER_COLUMNS, "barcode")
    with_owners = attach_owners(orders, tables.order_owner, leading_order_id)
    return _validate_claims(with_owners, tables, settings, {})


def _validate_claims(
    with_owners: DataFrame,
    tables: Tables,
    settings: Settings,
    priority_checks: dict[str, Column],
) -> DataFrame:
    checks = {
        **priority_checks,
        **owner_problem_conditions(),
        "null_customer": F.isnull("customer_id"),
    }
    claims = flag_sandbox(
        attach_role(with_owners, tables.staff, settings), tables.exclusion_lists
    )
    return claims.withColumn("problem", first_matching_label(checks))


def is_payable() -> Column:
    """Return whether a priced standard claim passes every check."""
    return F.expr("problem IS NULL AND NOT bad_fee")


def first_order_per_sample(
    claims: DataFrame, per: Sequence[str] = PER_MONTH
) -> DataFrame:
    """Deduplicate claims by sample, keeping the lowest order id and then the lowest user id.

    Spark also applies the rank filter before the shuffle, so each task sends one row per sample.
    """
    sample_window = Window.partitionBy(*per, "sample_id").orderBy(
        "order_id", "sales_user_id"
    )
    ranked = claims.withColumn("place", F.row_number().over(sample_window))
    return ranked.filter("place = 1").drop("place")


def build_standard_ledger(
    claims: DataFrame,
    terms: DataFrame,
    settings: Settings,
    per: Sequence[str] = PER_MONTH,
) -> DataFrame:
    """Build one ledger row per sample from priced standard claims."""
    deduplicated = first_order_per_sample(claims.filter(is_payable()), per)
    return allocate_commission(
        deduplicated.withColumn("comment", deduction_comment(settings)), terms, settings
    )


def attach_profit(orders: DataFrame, profits: DataFrame) -> DataFrame:
    """Use the barcode's full profit as each order's revenue. A null barcode is not a failure."""
    joined = lookup(orders, profits.select("barcode", "profit", "failed"), "barcode")
    return joined.fillna({"failed": False}).withColumns(
        {
            "revenue_payment": payment_part("profit"),
            "revenue_refund": refund_part("profit"),
        }
    )


def build_partner_ledger(
    claims: DataFrame, profits: DataFrame, terms: DataFrame, settings: Settings
) -> DataFrame:
    """Build one ledger row per valid assignment. Duplicate assignments each earn commission."""
    priced_claims = attach_profit(claims.filter("problem IS NULL"), profits)
    ledger = allocate_commission(
        priced_claims.withColumn("comment", F.lit("")), terms, settings
    )
    return expand_copies(ledger)
