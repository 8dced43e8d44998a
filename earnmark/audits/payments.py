"""Audits that flag suspicious payments based on earlier payments for the same charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import CENTS_TYPE
from earnmark.functions.periods import month_start
from earnmark.operators.keys import restrict_to
from earnmark.operators.revenue import live_payments
from earnmark.operators.sequences import Sequences
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables

_BOOKING_ORDER = ("created_at", "payment_id")


def _get_complete_payments(tables: Tables) -> DataFrame:
    payments = live_payments(tables.payments)
    return payments.select("payment_id", "charge_id", "amount", "created_at").dropna()


def _find_duplicate_charge_candidates(payments: DataFrame, minutes: int) -> DataFrame:
    """Find charges that may have two equal payments within ``minutes``, without sorting.

    Each payment sets two bits in a 64-bit mask: one for its time bucket and one for the next.
    Payments close in time share a bit, so a group with two distinct bits per payment has no
    duplicates. False positives are possible, but false negatives are not.
    """
    # Unlike timestampdiff, subtraction is not affected by DST in the session time zone.
    bucket = (
        f"bigint(created_at - TIMESTAMP_NTZ '1900-01-01') div {60 * max(minutes, 1)}"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, hash({bucket} + {offset}) & 63)" for offset in (0, 1)
    )
    amount_groups = payments.groupBy("charge_id", "amount").agg(
        F.expr(f"bit_count(bit_or({bitmask})) < 2 * count(*) AS may_be_close")
    )
    return amount_groups.filter("may_be_close").select("charge_id").distinct()


def double_posted_payments(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    within_minutes: int = 10,
) -> DataFrame:
    """Flag duplicate payments with the same charge and amount within a few minutes.

    In a run of duplicates, each payment is compared with the previous one, and all of them
    reference the first payment of the run as their original.
    """
    payments = _get_complete_payments(Tables(spark, source, settings)).filter(
        "amount != 0"
    )
    candidate_charges = _find_duplicate_charge_candidates(payments, within_minutes)
    candidate_payments = restrict_to(payments, candidate_charges, "charge_id")
    gap = F.col("created_at") - F.col("previous.created_at")
    is_duplicate = (gap <= F.make_dt_interval(mins=F.lit(within_minutes))).eqNullSafe(
        True
    )
    return (
        Sequences.of(candidate_payments, ["charge_id", "amount"], _BOOKING_ORDER)
        .look_back(latest={"previous": F.struct(*_BOOKING_ORDER)})
        .look_back(
            latest={"original_payment_id": F.when(~is_duplicate, F.col("payment_id"))}
        )
        .rows.filter(is_duplicate)
        .selectExpr(
            *payments.columns,
            "previous.payment_id AS previous_payment_id",
            "original_payment_id",
        )
    )


def refund_origin(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each refund to the preceding payment and compute the charge's remaining balance.

    A refund in a later month claws back commission that has already been paid. A negative
    balance means that more was refunded than paid.
    """
    payments = _get_complete_payments(Tables(spark, source, settings))
    amount = F.col("amount")
    refunded_charges = payments.filter(amount < 0).select("charge_id").distinct()
    charge_payments = restrict_to(payments, refunded_charges, "charge_id")
    history = Sequences.of(charge_payments, ["charge_id"], _BOOKING_ORDER).look_back(
        latest={"origin": F.when(amount > 0, F.struct(*_BOOKING_ORDER))},
        sums={"balance_before": amount},
    )
    return history.rows.filter(amount < 0).select(
        "payment_id",
        "charge_id",
        "amount",
        F.col("origin.payment_id").alias("origin_payment_id"),
        F.datediff("created_at", "origin.created_at").alias("lag_days"),
        (month_start("created_at") != month_start("origin.created_at")).alias(
            "crosses_month"
        ),
        (F.col("balance_before") + amount).cast(CENTS_TYPE).alias("balance_after"),
    )
