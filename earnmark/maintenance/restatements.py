"""Restatements of a month's standard payout after its initial calculation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import CENTS_TYPE, COMMISSION_TYPE, coalesce_zero, total
from earnmark.functions.text import exact_order_id, first_matching_label
from earnmark.operators import reports
from earnmark.operators.keys import restrict_tables_to_orders, prune_table_for_join
from earnmark.operators.ledgers import (
    STANDARD_LEDGER_COLUMNS,
    build_standard_ledger,
    priced_standard_claims,
)
from earnmark.operators.orders import STANDARD, attach_customer_name
from earnmark.operators.revenue import live_payments, payments_as_of, revenue_by_order
from earnmark.operators.splits import aggregate_split_rules
from earnmark.runtime import stage, stage_as_table, union_all
from earnmark.settings import DEFAULT_SETTINGS, ExchangeRates, Settings
from earnmark.sources.store import Store
from earnmark.sources.tables import Tables

# Maps each scenario name to the payments to include and the exchange rates to convert them at.
Scenarios = Mapping[str, tuple[DataFrame, ExchangeRates]]
SCENARIO_KEYS = ("scenario",)


def _build_scenario_claims(
    tables: Tables, settings: Settings, scenarios: Scenarios
) -> DataFrame:
    """Build the claims for all scenarios together, so the order tables are read and joined once."""

    def build_scenario_revenue(name: str) -> DataFrame:
        payments_df, rates = scenarios[name]
        live_payments_df = live_payments(payments_df, [settings.month])
        revenue_df = revenue_by_order(
            live_payments_df,
            prune_table_for_join(tables, "charges", live_payments_df),
            rates,
        )
        return revenue_df.withColumn("scenario", F.lit(name))

    revenue_df = stage_as_table(union_all(map(build_scenario_revenue, scenarios)))
    return priced_standard_claims(
        revenue_df,
        restrict_tables_to_orders(tables, revenue_df, exact_order_id),
        settings,
    )


def _build_close_scenarios(
    tables: Tables, settings: Settings, close: date | None
) -> Scenarios:
    payments_at_close_df = payments_as_of(tables.payments, close or settings.month.end)
    return {
        "closed": (payments_at_close_df, tables.exchange),
        "current": (tables.payments, tables.exchange),
    }


def _compare_scenarios(
    tables: Tables, settings: Settings, scenarios: Scenarios
) -> DataFrame:
    """Compare each rep's payout in two scenarios. The adjustment is the second minus the first."""
    claims_df = stage(_build_scenario_claims(tables, settings, scenarios))
    split_terms_df = aggregate_split_rules(tables.split_rules)
    ledger_df = build_standard_ledger(
        claims_df, split_terms_df, settings, SCENARIO_KEYS
    )
    flows_df = reports.aggregate_commission_flows(ledger_df, SCENARIO_KEYS)
    reps_df = reports.active_reps(claims_df, SCENARIO_KEYS)
    roster_df = reports.build_roster(reps_df, tables.staff, split_terms_df, settings)
    scenario_totals = [
        total(F.when(F.col("scenario") == name, F.col(column)), CENTS_TYPE).alias(
            f"{name}_{suffix}"
        )
        for column, suffix in (("revenue", "revenue"), ("commission_final", "final"))
        for name in scenarios
    ]
    before, after = (F.col(f"{name}_final") for name in scenarios)
    return (
        reports.build_payout_summary(flows_df, roster_df, settings, SCENARIO_KEYS)
        .groupBy("new_sales_id")
        .agg(*scenario_totals)
        .withColumn("adjustment", (after - before).cast(CENTS_TYPE))
    )


def payout_restatement(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    close: date | None = None,
) -> DataFrame:
    """Compute each rep's payout adjustment for payments added or deleted since the close.

    ``close`` defaults to the end of the month. A negative adjustment is a clawback.
    """
    tables = Tables(spark, source, settings)
    return _compare_scenarios(
        tables, settings, _build_close_scenarios(tables, settings, close)
    )


def exchange_rate_restatement(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each rep's payout adjustment when month-end rates replace the provisional ones."""
    if not settings.provisional_rates:
        raise ValueError(f"give the provisional rates of {settings.month}")
    tables = Tables(spark, source, settings)
    scenarios = {
        "provisional": (tables.payments, ExchangeRates(settings.provisional_rates)),
        "settled": (tables.payments, settings.exchange),
    }
    return _compare_scenarios(tables, settings, scenarios)


def diff_ledgers(stored_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the inserted, updated and deleted samples, with ``old`` and ``new`` rows as structs."""
    row_struct = F.struct(
        *(name for name in STANDARD_LEDGER_COLUMNS if name != "sample_id")
    )
    change_kind = first_matching_label(
        {"insert": F.isnull("old"), "delete": F.isnull("new")}, "update"
    )
    return (
        stored_df.select("sample_id", row_struct.alias("old"))
        .join(
            current_df.select("sample_id", row_struct.alias("new")), "sample_id", "full"
        )
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_kind", change_kind)
    )


def ledger_correction_merge(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    close: date | None = None,
) -> DataFrame:
    """Merge the recomputed standard ledger into the stored one, and return the changes.

    The first run initializes the stored ledger as of the close. Changes go to a write-ahead log and
    are applied from there, so the log and the ledger stay consistent if a run is interrupted.
    """
    tables = Tables(spark, source, settings)
    store = Store(spark, settings.output)
    ledger_table = store.table("ledgers", settings.month, "standard", key=["sample_id"])
    change_log = store.table("ledgers", settings.month, "standard_changes")

    scenarios = _build_close_scenarios(tables, settings, close)
    if ledger_table.exists():
        scenarios = {"current": scenarios["current"]}
    claims_df = _build_scenario_claims(tables, settings, scenarios)
    split_terms_df = aggregate_split_rules(tables.split_rules)
    base_ledger_df = stage(
        build_standard_ledger(claims_df, split_terms_df, settings, SCENARIO_KEYS)
    )
    enriched_df = attach_customer_name(
        base_ledger_df,
        prune_table_for_join(tables, "customers", base_ledger_df),
        STANDARD,
    )
    ledgers_df = stage(enriched_df.select("scenario", *STANDARD_LEDGER_COLUMNS))
    if not ledger_table.exists():
        ledger_table.replace(ledgers_df.filter("scenario = 'closed'").drop("scenario"))

    label = f"after-{ledger_table.version()}"
    changes_df = diff_ledgers(
        ledger_table.read(), ledgers_df.filter("scenario = 'current'")
    )
    logged_changes_df = change_log.append(changes_df, label).written_as(label)
    ledger_table.upsert(
        logged_changes_df.select("sample_id", "new.*"), delete_if="order_id IS NULL"
    )

    old_final = F.col("old.commission_final")
    new_final = F.col("new.commission_final")
    return logged_changes_df.select(
        "sample_id",
        "change_kind",
        F.col("old.order_id").alias("old_order_id"),
        F.col("new.order_id").alias("new_order_id"),
        old_final.alias("old_final"),
        new_final.alias("new_final"),
        (coalesce_zero(new_final) - coalesce_zero(old_final))
        .cast(COMMISSION_TYPE)
        .alias("final_change"),
    )
