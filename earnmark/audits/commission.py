"""Commission audits: reconciliation, split allocation and quarantined amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import (
    CENTS_TYPE,
    COMMISSION_TYPE,
    REVENUE_TYPE,
    calculate_commission,
    net_revenue,
    percent_of,
    total,
)
from earnmark.operators.checks import standard_failed_check
from earnmark.operators.ledgers import attach_profit, is_payable
from earnmark.operators.orders import CHANNELS, union_channels
from earnmark.operators.periods import ALL_MONTHS
from earnmark.operators.reports import roster_by_channel
from earnmark.operators.splits import (
    HOUSE_ROLE_ID,
    applied_terms_key,
    is_complete_rule,
    terms_key,
)
from earnmark.plans.payout import Payout
from earnmark.settings import DEFAULT_SETTINGS, Settings


def _flows_with_recipient_counts(payout: Payout) -> DataFrame:
    """Join each flow to the number of reps in its channel's summary who hold the paid role."""
    flows, roster = payout.gather("flows", "roster")
    recipient_counts = (
        roster_by_channel(roster)
        .groupBy("channel", F.col("role_id").alias("paid_role_id"))
        .agg(F.count("*").alias("recipients"))
    )
    return flows.join(recipient_counts, ["channel", "paid_role_id"], "left").fillna(
        {"recipients": 0}
    )


def commission_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each channel's commission into payable, house, lost and double-paid amounts."""
    payout = Payout(spark, source, settings)
    credit = F.col("paid_to_senior")
    recipients = F.col("recipients")
    # decimal(5,0) keeps the product with a credit within the 38-digit limit, avoiding precision loss.
    extra_recipients = (recipients - 1).cast("decimal(5,0)")
    components = {
        "earned": "earned",
        "house_share": F.col("paid_total") - credit,
        "lost_credit": F.when(recipients == 0, credit),
        "doubled_credit": F.when(recipients > 1, credit * extra_recipients),
    }
    payable = F.expr("earned - house_share - lost_credit + doubled_credit")
    breakdown = (
        _flows_with_recipient_counts(payout)
        .groupBy("channel")
        .agg(
            *(
                total(amount, COMMISSION_TYPE).alias(name)
                for name, amount in components.items()
            )
        )
        .withColumn("payable", payable.cast(COMMISSION_TYPE))
    )
    reported = payout.summary.groupBy("channel").agg(
        total("commission_final", CENTS_TYPE).alias("reported")
    )
    channels = spark.range(1).select(F.explode(F.lit(list(CHANNELS))).alias("channel"))
    return (
        channels.join(breakdown, "channel", "left")
        .join(reported, "channel", "left")
        .fillna(0)
        .withColumn("rounding_gap", F.expr("reported - payable").cast(COMMISSION_TYPE))
    )


def senior_credit_flows(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List credits from each rep to each role, flagging whether it is the rep's listed senior.

    A credit with no recipients is lost, and one with multiple recipients is paid more than once.
    """
    payout = Payout(spark, source, settings)
    credits = _flows_with_recipient_counts(payout).filter(
        F.col("paid_role_id") != HOUSE_ROLE_ID
    )
    rep_seniors = payout.roster.selectExpr("user_id AS sales_user_id", "senior_role_id")
    return credits.join(rep_seniors, "sales_user_id").selectExpr(
        "channel",
        "sales_user_id",
        "paid_role_id",
        "ledger_rows",
        "paid_to_senior AS credit",
        "recipients",
        "paid_role_id = senior_role_id AS is_shown_senior",
    )


def split_recipient_shares(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each recipient's share under the split rules with the amount actually credited.

    The two can differ because the payout credits the entire senior share to the last recipient.
    """
    payout = Payout(spark, source, settings)
    earnings = (
        payout.ledger.filter("NOT is_sandbox AND commission_from_revenue IS NOT NULL")
        .groupBy("channel", applied_terms_key(), "paid_role_id")
        .agg(
            F.sum("commission_from_revenue").alias("earned"),
            F.sum("paid_to_senior").alias("passed_on"),
        )
    )
    recipient_ratios = (
        payout.tables.split_rules.filter(
            is_complete_rule() & (F.col("to_role_id") != HOUSE_ROLE_ID)
        )
        .groupBy(terms_key(), "to_role_id")
        .agg(F.sum("ratio").alias("ratio"))
    )
    credited = F.expr("if(to_role_id = paid_role_id, passed_on, NULL)")
    return (
        earnings.join(recipient_ratios, "terms")
        .groupBy("channel", "to_role_id")
        .agg(
            total(percent_of("earned", "ratio"), COMMISSION_TYPE).alias("promised"),
            total(credited, COMMISSION_TYPE).alias("credited"),
        )
        .withColumn("difference", F.expr("credited - promised").cast(COMMISSION_TYPE))
    )


def split_terms_usage(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the all-time amount paid under each set of split terms and when it last applied.

    Unused terms are either stale or refer to a rep who does not own the customer.
    """
    payout = Payout(spark, source, settings, ALL_MONTHS)
    usage = (
        payout.ledger.filter("NOT is_sandbox")
        .groupBy(applied_terms_key())
        .agg(
            F.count("*").alias("ledger_rows"),
            total("paid_total", COMMISSION_TYPE).alias("paid_total"),
            F.max("period_start").alias("last_used"),
        )
    )
    return (
        payout.terms.select(terms_key(), "role_id", "customer_id", "total_ratio")
        .join(usage, "terms", "left")
        .fillna(0, ["ledger_rows", "paid_total"])
        .drop("terms")
    )


def quarantined_commission(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Total the revenue and commission at stake per failed check, to help prioritize fixes.

    An order is counted once per problem, and sandbox orders contribute no revenue. Orders that
    also have a valid owner are not quarantined and are excluded.
    """
    payout = Payout(spark, source, settings)
    standard, partner, profits = payout.gather(
        "standard_claims", "partner_claims", "profits"
    )
    checked_standard = standard.withColumn("problem", standard_failed_check())
    valid_claims = union_channels(
        standard.filter(is_payable()), partner.filter("problem IS NULL")
    )
    revenue_at_stake = total("net", REVENUE_TYPE)
    return (
        union_channels(checked_standard, attach_profit(partner, profits))
        .filter("problem IS NOT NULL")
        .join(valid_claims, ["channel", "order_id"], "left_anti")
        .groupBy("channel", "problem", "order_id")
        .agg(F.min(F.when(~F.col("is_sandbox"), net_revenue())).alias("net"))
        .groupBy("channel", "problem")
        .agg(
            F.count("*").alias("order_count"),
            revenue_at_stake.alias("revenue_at_stake"),
            calculate_commission(revenue_at_stake, settings.commission_rate).alias(
                "commission_at_stake"
            ),
        )
    )
