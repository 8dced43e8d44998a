"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale of a product that needs more than 38 digits of precision. These
helpers therefore cast their operands to a precision and scale that keep the result exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnmark.functions import ColumnOrName, as_column

CENTS_TYPE = "decimal(18,2)"
REVENUE_TYPE = "decimal(22,8)"
COMMISSION_TYPE = "decimal(32,16)"


def coalesce_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: ColumnOrName, money_type: str) -> Column:
    """Sum the amounts as ``money_type``, ignoring nulls and returning 0 for empty input."""
    return coalesce_zero(F.sum(amount)).cast(money_type)


def payment_part(amount: ColumnOrName) -> Column:
    """Return the amount if it is positive, otherwise 0. Nulls are preserved."""
    amount = as_column(amount)
    return F.when(amount < 0, 0).otherwise(amount)


def refund_part(amount: ColumnOrName) -> Column:
    """Return the amount if it is negative, otherwise 0. Nulls are preserved."""
    amount = as_column(amount)
    return F.when(amount > 0, 0).otherwise(amount)


def net_revenue() -> Column:
    """Return a row's payments plus its refunds, which are stored as negative amounts."""
    return F.expr("revenue_payment + revenue_refund")


def convert_to_usd(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    return (as_column(amount) * as_column(rate)).cast(REVENUE_TYPE)


def multiply_revenue(revenue: ColumnOrName, count: ColumnOrName) -> Column:
    return (as_column(revenue) * as_column(count).cast("decimal(15,0)")).cast(
        REVENUE_TYPE
    )


def calculate_commission(revenue: ColumnOrName, rate: Decimal) -> Column:
    return (as_column(revenue).cast(REVENUE_TYPE) * rate).cast(COMMISSION_TYPE)


def percent_of(commission: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return a percentage of a commission.

    Casting to scale 12 is lossless, as revenue times a rate has at most 12 decimal places.
    """
    fraction = (as_column(percent) * Decimal("0.01")).cast("decimal(12,4)")
    return (as_column(commission).cast("decimal(25,12)") * fraction).cast(
        COMMISSION_TYPE
    )


def round_money(amount: ColumnOrName) -> Column:
    """Round to cents using half-even (banker's) rounding."""
    return F.bround(amount, 2).cast(CENTS_TYPE)
