"""Multi-level role hierarchy derived from the default split rules (payouts use only one level)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import REVENUE_TYPE, net_revenue, total
from earnmark.functions.text import first_matching_label
from earnmark.operators.graphs import resolve_chains
from earnmark.operators.owners import filter_sales_staff
from earnmark.operators.skew import lookup
from earnmark.operators.splits import (
    HOUSE_ROLE_ID,
    aggregate_split_rules,
    filter_default_terms,
)
from earnmark.plans.payout import Payout
from earnmark.runtime import run_concurrently
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables


def _join_senior_chain(roles: DataFrame, chains: DataFrame) -> DataFrame:
    """Left join each role to its senior chain, defaulting to a chain of just the role itself."""
    joined = roles.join(chains.withColumnRenamed("node", "role_id"), "role_id", "left")
    return joined.withColumn("chain", F.coalesce("chain", F.array("role_id")))


def senior_chain_closure(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the closure table of each sales role's ancestors, including itself at depth 0.

    A chain ends at a top role ('top'), in a cycle ('cycle') or at a role with no senior ('open').
    """
    tables = Tables(spark, source, settings)
    edges = (
        filter_default_terms(aggregate_split_rules(tables.split_rules))
        .filter(~F.col("role_id").isin(*settings.top_roles))
        .selectExpr("role_id AS node", "first_role_id AS next")
        .dropna()
    )
    roles = filter_sales_staff(tables.staff, settings).select("role_id").distinct()
    reaches_top = F.element_at("chain", -1).isin(*settings.top_roles)
    chain_end = first_matching_label(
        {"top": reaches_top, "cycle": F.isnotnull("reenters")}, "open"
    )
    return (
        _join_senior_chain(roles, resolve_chains(edges))
        .select("*", F.posexplode("chain").alias("depth", "ancestor_role_id"))
        .select("role_id", "ancestor_role_id", "depth", chain_end.alias("chain_end"))
    )


def team_revenue_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the month's revenue and distinct customers to team totals for each role."""
    ledger, closure = run_concurrently(
        spark,
        lambda: Payout(spark, source, settings).ledger,
        lambda: senior_chain_closure(spark, source, settings),
    )
    sales = (
        ledger.filter("NOT is_sandbox")
        .groupBy("role_id", "customer_id")
        .agg(F.sum(net_revenue()).alias("revenue"))
    )
    team_sales = lookup(sales, closure, "role_id", how="inner")
    members = closure.withColumn("is_member", F.lit(True))
    return (
        members.unionByName(team_sales, allowMissingColumns=True)
        .groupBy(F.col("ancestor_role_id").alias("role_id"))
        .agg(
            F.count("is_member").alias("team_roles"),
            total(F.when(F.col("depth") == 0, F.col("revenue")), REVENUE_TYPE).alias(
                "own_revenue"
            ),
            total("revenue", REVENUE_TYPE).alias("team_revenue"),
            F.count_distinct("customer_id").alias("team_customers"),
        )
    )


def cascade_credits(
    credits: DataFrame, terms: DataFrame, chains: DataFrame
) -> DataFrame:
    """Propagate each role's ``credit`` up its chain, applying default split terms at each level.

    In a cycle, an amount that returns to an already visited role is not split again.
    """
    hops = _join_senior_chain(credits, chains).selectExpr(
        "role_id AS origin",
        "credit",
        "size(chain) AS splitting_stops",
        "posexplode(array_compact(array_append(chain, reenters))) AS (depth, role_id)",
    )
    hops_with_shares = lookup(hops, terms, "role_id").withColumns(
        {
            share_col: F.expr(
                f"if(depth < splitting_stops, double(coalesce({ratio_col}, 0)) / 100, 0)"
            )
            for share_col, ratio_col in (
                ("given", "total_ratio"),
                ("passed", "senior_ratio"),
            )
        }
    )
    prior_hops_window = (
        Window.partitionBy("origin")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    received = F.col("credit") * F.coalesce(
        F.product("passed").over(prior_hops_window), F.lit(1.0)
    )
    return (
        hops_with_shares.withColumn("received", received)
        .groupBy("role_id")
        .agg(
            F.expr("sum(if(depth = 0, received, 0)) AS direct_credit"),
            F.expr("sum(received * (1 - given)) AS kept_credit"),
            F.expr("sum(received * (given - passed)) AS house_share"),
        )
    )


def cascaded_senior_credits(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the credit each senior role would retain if splits were applied recursively."""
    payout = Payout(spark, source, settings)
    terms = filter_default_terms(payout.terms)
    edges = terms.selectExpr("role_id AS node", "paid_role_id AS next").dropna()
    flows, chains = run_concurrently(
        spark, lambda: payout.flows, lambda: resolve_chains(edges)
    )
    credits = (
        flows.filter(F.col("paid_role_id") != HOUSE_ROLE_ID)
        .groupBy(F.col("paid_role_id").alias("role_id"))
        .agg(total("paid_to_senior", "double").alias("credit"))
    )
    return cascade_credits(credits, terms, chains)
