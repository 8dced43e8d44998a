"""String expressions for parsing ids and fees from free text and formatting report fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnmark.functions import ColumnOrName, as_column
from earnmark.functions.money import CENTS_TYPE


def equals_ignore_case(text: ColumnOrName, expected: str) -> Column:
    """Compare strings case-insensitively, without trimming. Null input returns null."""
    return F.lower(text) == expected.lower()


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    (label, condition), *remaining = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def _extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def listed_id(entry: ColumnOrName) -> Column:
    """Parse the integer part of a list entry like ``' 03 '``, ``'+3'`` or ``'3.7'``, else null."""
    return _extract_or_null(entry, r"\A *([+-]?[0-9]+)(?:\.[0-9]*)? *\z").try_cast(
        "bigint"
    )


def exact_order_id(order_ref: ColumnOrName) -> Column:
    """Parse the order id if the text is exactly its canonical decimal form, else null."""
    order_ref = as_column(order_ref)
    order_id = order_ref.try_cast("bigint")
    return F.when(order_id.cast("string") == order_ref, order_id)


def leading_order_id(order_ref: ColumnOrName) -> Column:
    """Parse the leading digits as an order id, else null. ``' 012'`` and ``'12x'`` both give 12."""
    return _extract_or_null(order_ref, r"\A *\+?([0-9]+)").try_cast("bigint")


def any_order_id(order_ref: ColumnOrName) -> Column:
    """Parse the order id using either channel's rule. The rules agree whenever both match."""
    return F.coalesce(leading_order_id(order_ref), exact_order_id(order_ref))


def fee_amount(value: ColumnOrName) -> Column:
    """Parse a dollar amount from a string or UTF-8 bytes. Invalid input like ``'$45'`` gives null."""
    text = as_column(value).cast("string")
    return _extract_or_null(text, r"\A *([+-]?[0-9]{1,12}(?:\.[0-9]{1,2})?) *\z").cast(
        CENTS_TYPE
    )


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Join the first and last name with a space. Returns null if either is null."""
    return F.concat(first, F.lit(" "), last)


def format_itemized_amounts(*items: tuple[ColumnOrName, Column]) -> Column:
    """List the amounts above 0 with their labels, as in ``$1051.00 Kit A; $7.50 Markup``."""
    parts = [
        F.when(as_column(amount) > 0, F.concat(F.lit("$"), amount, F.lit(" "), label))
        for amount, label in items
    ]
    return F.concat_ws("; ", *parts)
