"""Classify orders by channel and apply the manually maintained exclusion lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.functions.text import full_name, equals_ignore_case, listed_id
from earnmark.operators.keys import flag_members
from earnmark.operators.periods import filter_by_months
from earnmark.operators.skew import lookup
from earnmark.settings import Month, Settings

STANDARD, PARTNER = "standard", "partner"
CHANNELS = (STANDARD, PARTNER)

SANDBOX_LIST = "sandbox_customer"
EXCLUDED_SAMPLE_LISTS = {STANDARD: "standard_sample", PARTNER: "partner_sample"}
# Fallback used in each channel's reports when the customer name is unknown.
UNKNOWN_CUSTOMER_NAMES = {STANDARD: "Direct Order", PARTNER: None}


def is_partner(settings: Settings) -> Column:
    """Test for a partner order. A null charge method gives null, matching neither channel."""
    return equals_ignore_case("charge_method", settings.partner_method)


def is_redraw_order(settings: Settings) -> Column:
    return F.coalesce(equals_ignore_case("note", settings.redraw_note), F.lit(False))


def filter_standard_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the orders whose commission is based on their payments."""
    return orders.filter(~is_partner(settings))


def filter_partner_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the orders whose commission is based on a profit lookup.

    Redraws are excluded because they are not new sales.
    """
    return orders.filter(is_partner(settings) & ~is_redraw_order(settings))


def partner_sales(
    orders: DataFrame,
    exclusion_lists: DataFrame,
    settings: Settings,
    months: Sequence[Month],
) -> DataFrame:
    """Return the eligible partner orders created in ``months``, with ``period_start`` added."""
    period_orders = filter_by_months(
        filter_partner_orders(orders, settings), "created_date", months
    )
    return exclude_samples(period_orders, exclusion_lists, PARTNER)


def parse_listed_ids(exclusion_lists: DataFrame) -> DataFrame:
    """Parse the id from each exclusion list entry, dropping non-numeric entries."""
    entries = exclusion_lists.select(
        "list_name", listed_id("entry_text").alias("listed_id")
    )
    return entries.filter("listed_id IS NOT NULL")


def _flag_listed(
    rows: DataFrame,
    exclusion_lists: DataFrame,
    list_name: str,
    id_column: str,
    flag_column: str,
) -> DataFrame:
    listed_ids = parse_listed_ids(
        exclusion_lists.filter(F.col("list_name") == list_name)
    )
    return flag_members(
        rows,
        listed_ids.withColumnRenamed("listed_id", id_column),
        id_column,
        flag_column,
    )


def exclude_samples(
    orders: DataFrame, exclusion_lists: DataFrame, channel: str
) -> DataFrame:
    """Drop orders whose sample id is null or on the channel's exclusion list."""
    flagged = _flag_listed(
        orders, exclusion_lists, EXCLUDED_SAMPLE_LISTS[channel], "sample_id", "excluded"
    )
    return flagged.filter("sample_id IS NOT NULL AND NOT excluded").drop("excluded")


def flag_sandbox(rows: DataFrame, exclusion_lists: DataFrame) -> DataFrame:
    """Add ``is_sandbox``, which is true for the customers listed as test accounts."""
    return _flag_listed(
        rows, exclusion_lists, SANDBOX_LIST, "customer_id", "is_sandbox"
    )


def attach_customer_name(
    rows: DataFrame, customers: DataFrame, channel: str
) -> DataFrame:
    """Add ``customer_name``. Applied last to keep the names out of all other shuffles."""
    customer_name = full_name("first_name", "last_name").alias("customer_name")
    joined = lookup(rows, customers.select("customer_id", customer_name), "customer_id")
    fallback = F.lit(UNKNOWN_CUSTOMER_NAMES[channel])
    return joined.withColumn("customer_name", F.coalesce("customer_name", fallback))


def union_channels(standard: DataFrame, partner: DataFrame) -> DataFrame:
    """Union the rows of both channels, adding a ``channel`` column to identify each."""
    return standard.withColumn("channel", F.lit(STANDARD)).unionByName(
        partner.withColumn("channel", F.lit(PARTNER)), allowMissingColumns=True
    )
