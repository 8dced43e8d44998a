"""Resolve the sales rep who owns each order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.functions.text import exact_order_id, equals_ignore_case
from earnmark.operators.skew import lookup
from earnmark.settings import Settings


def attach_owners(
    orders: DataFrame, owners: DataFrame, parse_order_id: Callable[[str], Column]
) -> DataFrame:
    """Return one row per order and assigned user, with a null user for unassigned orders.

    ``parse_order_id`` extracts the order id from an assignment's text. Duplicate assignments are
    aggregated into a ``copies`` count before the shuffle.
    """
    assignments = (
        owners.select(parse_order_id("order_ref").alias("order_id"), "sales_user_id")
        .groupBy("order_id", "sales_user_id")
        .agg(F.count("*").alias("copies"))
    )
    return orders.join(assignments, "order_id", "left").fillna({"copies": 1})


def attach_sole_owner(
    orders: DataFrame, owners: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each order's lowest non-placeholder ``sales_user_id``, matching on the exact order id."""
    owner_by_order = (
        owners.filter("sales_user_id >= 0")
        .groupBy(exact_order_id("order_ref").alias("order_id"))
        .agg(F.min("sales_user_id").alias("sales_user_id"))
    )
    return orders.join(owner_by_order, "order_id", how)


def filter_sales_staff(staff: DataFrame, settings: Settings) -> DataFrame:
    """Return the payable users: sales staff with a non-null role id."""
    return staff.filter(
        equals_ignore_case("role", settings.sales_role) & F.isnotnull("role_id")
    )


def attach_role(rows: DataFrame, staff: DataFrame, settings: Settings) -> DataFrame:
    """Add ``role_id``, which is null if the user is not payable.

    Orders reference users, but split rules are keyed by role.
    """
    roles = filter_sales_staff(staff, settings).selectExpr(
        "user_id AS sales_user_id", "role_id"
    )
    return lookup(rows, roles, "sales_user_id")


def owner_problem_conditions() -> dict[str, Column]:
    """Return the conditions that make a row's owner unpayable, most severe first."""
    return {
        "unowned": F.isnull("sales_user_id"),
        "placeholder_owner": F.col("sales_user_id") < 0,
        "unresolved_role": F.isnull("role_id"),
    }
