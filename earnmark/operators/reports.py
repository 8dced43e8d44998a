"""Build the detail and summary reports from the ledgers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import (
    COMMISSION_TYPE,
    REVENUE_TYPE,
    calculate_commission,
    net_revenue,
    round_money,
    total,
)
from earnmark.functions.periods import format_order_date
from earnmark.operators.orders import PARTNER, STANDARD, union_channels
from earnmark.operators.periods import PER_MONTH
from earnmark.operators.splits import attach_display_senior
from earnmark.settings import Settings

DETAIL_KEY = ("sample_id", "patient_id", "customer_id", "customer_name", "order_time")
DETAIL_AMOUNTS = {
    "revenue_payment": REVENUE_TYPE,
    "revenue_refund": REVENUE_TYPE,
    "commission_from_revenue": COMMISSION_TYPE,
    "commission_final": COMMISSION_TYPE,
}
DETAIL_COLUMNS = (*DETAIL_KEY, "sales_id", *DETAIL_AMOUNTS, "comment")


def _filter_reportable(ledger: DataFrame) -> DataFrame:
    """Prepare ledger rows for the detail reports, dropping those with a null key column."""
    with_order_time = ledger.withColumn("order_time", format_order_date("created_date"))
    return with_order_time.dropna(subset=list(DETAIL_KEY)).withColumnRenamed(
        "role_id", "sales_id"
    )


def standard_detail_rows(ledger: DataFrame) -> DataFrame:
    """Select the detail rows without aggregating, as the ledger already has one row per sample."""
    return _filter_reportable(ledger).select(*DETAIL_COLUMNS)


def partner_detail_rows(ledger: DataFrame) -> DataFrame:
    """Aggregate orders by sample and day. Any failed lookup makes all the row's amounts null."""
    sort_key = F.struct("order_id", "sales_user_id")
    all_succeeded = ~F.bool_or("failed")
    amounts = [
        F.when(all_succeeded, total(name, money_type)).alias(name)
        for name, money_type in DETAIL_AMOUNTS.items()
    ]
    return (
        _filter_reportable(ledger)
        .groupBy(*DETAIL_KEY)
        .agg(
            F.min_by("sales_id", sort_key).alias("sales_id"),
            *amounts,
            F.min_by("comment", sort_key).alias("comment"),
        )
    )


def active_reps(claims: DataFrame, per: Sequence[str] = PER_MONTH) -> DataFrame:
    """Return the payable users who own an order, even if it earns no commission."""
    payable = claims.filter("role_id IS NOT NULL")
    return payable.selectExpr(*per, "sales_user_id AS user_id", "role_id").distinct()


def merge_reps(standard: DataFrame, partner: DataFrame) -> DataFrame:
    """Return one row per month and active rep, with an activity flag for each channel."""
    channel = F.col("channel")
    return (
        union_channels(standard, partner)
        .groupBy(*PER_MONTH, "user_id", "role_id")
        .agg(
            F.bool_or(channel == STANDARD).alias("in_standard"),
            F.bool_or(channel == PARTNER).alias("in_partner"),
        )
    )


def build_roster(
    reps: DataFrame, staff: DataFrame, terms: DataFrame, settings: Settings
) -> DataFrame:
    """Add each rep's name and the senior role shown in the summary reports."""
    with_names = reps.join(staff.select("user_id", "user_name"), "user_id")
    return attach_display_senior(with_names, terms, settings)


def roster_by_channel(roster: DataFrame) -> DataFrame:
    """Explode the roster by channel: standard lists only its own reps, partner lists all reps."""
    channels = F.when(F.col("in_standard"), F.lit([STANDARD, PARTNER])).otherwise(
        F.lit([PARTNER])
    )
    return roster.withColumn("channel", F.explode(channels))


def aggregate_commission_flows(
    ledger: DataFrame, per: Sequence[str] = PER_MONTH
) -> DataFrame:
    """Aggregate the ledger by earning user and credited role.

    The result is all a summary needs, and its size scales with headcount, not order volume.
    """
    return ledger.groupBy(*per, "sales_user_id", "paid_role_id").agg(
        F.count("*").alias("ledger_rows"),
        total(net_revenue(), REVENUE_TYPE).alias("revenue"),
        total("commission_from_revenue", COMMISSION_TYPE).alias("earned"),
        total("paid_total", COMMISSION_TYPE).alias("paid_total"),
        total("paid_to_senior", COMMISSION_TYPE).alias("paid_to_senior"),
    )


def build_payout_summary(
    flows: DataFrame,
    roster: DataFrame,
    settings: Settings,
    per: Sequence[str] = PER_MONTH,
) -> DataFrame:
    """Calculate the payout for each rep on the roster.

    Credits are assigned to roles, so users who share a role each receive the full amount, and
    credits to a role that is not on the roster are not paid out. Each amount is rounded to cents
    independently as the last step.
    """
    # Unpivot each flow into postings to the user's account and the credited role's account, then
    # join each rep to both account types. This computes both sides in one pass over the ledger.
    postings = flows.selectExpr(
        *per,
        "stack(2, 'user', sales_user_id, revenue, paid_total, NULL,"
        "         'role', paid_role_id, NULL, NULL, paid_to_senior)"
        " AS (account, holder, revenue, given, received)",
    )
    accounts = roster.selectExpr(
        "*", "stack(2, 'user', user_id, 'role', role_id) AS (account, holder)"
    )
    revenue = total("revenue", REVENUE_TYPE)
    own_commission = calculate_commission(revenue, settings.commission_rate)
    received = total("received", COMMISSION_TYPE)
    paid_out = total("given", COMMISSION_TYPE)
    return (
        accounts.join(postings, [*per, "account", "holder"], "left")
        .groupBy(
            *per,
            F.col("user_id").alias("new_sales_id"),
            F.col("role_id").alias("sales_id"),
            F.col("senior_role_id").alias("senior_sales_id"),
            F.col("user_name").alias("sales_name"),
        )
        .agg(
            round_money(revenue).alias("revenue"),
            round_money(own_commission).alias("commission_from_self"),
            round_money(received).alias("commission_from_others"),
            round_money(-paid_out).alias("commission_to_others"),
            round_money(own_commission + received - paid_out).alias("commission_final"),
        )
    )


def report_totals(name: str, report: DataFrame) -> DataFrame:
    """Return one row of control totals for a detail or summary report."""
    revenue = F.col("revenue") if "revenue" in report.columns else net_revenue()
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        total(revenue, REVENUE_TYPE).alias("revenue"),
        total("commission_final", COMMISSION_TYPE).alias("commission_final"),
    )
