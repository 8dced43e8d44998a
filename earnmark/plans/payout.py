"""Intermediate results of a payout, computed on first access and cached."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earnmark.functions.text import exact_order_id, leading_order_id
from earnmark.operators import checks, ledgers, reports
from earnmark.operators.deductions import apply_deductions
from earnmark.operators.keys import restrict_tables_to_orders, prune_table_for_join
from earnmark.operators.orders import (
    CHANNELS,
    PARTNER,
    STANDARD,
    attach_customer_name,
    is_partner,
    partner_sales,
    union_channels,
)
from earnmark.operators.periods import ALL_MONTHS, PER_MONTH, filter_by_months
from earnmark.operators.revenue import live_payments, revenue_by_order
from earnmark.operators.skew import expand_copies
from earnmark.operators.splits import aggregate_split_rules
from earnmark.plans.profit_cache import ProfitCache
from earnmark.runtime import (
    locked_cached_property,
    run_concurrently,
    stage,
    stage_as_table,
    union_all,
)
from earnmark.settings import Month, Settings
from earnmark.sources.publishing import publish
from earnmark.sources.schemas import TABLE_COLUMNS
from earnmark.sources.store import Store
from earnmark.sources.tables import Tables

PER_CHANNEL = (*PER_MONTH, "channel")
# profit_payloads is optional because cache files and a live service can be used instead.
REQUIRED_TABLES = [name for name in TABLE_COLUMNS if name != "profit_payloads"]


def active_months(tables: Tables, settings: Settings) -> list[Month]:
    """Return the months that have a live payment or a partner order, in ascending order."""
    partner_orders = tables.order_header.filter(is_partner(settings))
    activity_dfs = [
        live_payments(tables.payments),
        filter_by_months(partner_orders, "created_date", ALL_MONTHS),
    ]
    period_starts = union_all(
        df.select("period_start") for df in activity_dfs
    ).distinct()
    return sorted(Month.of(row.period_start) for row in period_starts.collect())


class Payout:
    """The payout for ``settings.month``, or for several ``months`` in one pass over the tables.

    ``channels`` are the channels being paid, whose inputs must therefore pass validation. Jobs that
    build several reports from each ledger set ``stage_ledgers`` to avoid recomputing the ledgers.

    The tables hold the full history and a month needs only a small part of it, so each channel
    first selects its orders and filters the other tables to them. Results with multiple consumers,
    such as the claims used by the checks, the roster and the ledger, are materialized. The rest
    stay lazy.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        settings: Settings,
        months: Sequence[Month] | None = None,
        channels: Sequence[str] = CHANNELS,
        stage_ledgers: bool = False,
    ):
        self.spark = spark
        self.settings = settings
        self.channels = channels
        self.months = [settings.month] if months is None else months
        self.tables = Tables(spark, source, settings)
        self.store = Store(spark, settings.output)
        self._stage_ledgers = stage_ledgers

    def gather(self, *names: str) -> list:
        """Evaluate the named properties concurrently and return their values."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    @locked_cached_property
    def terms(self) -> DataFrame:
        return stage_as_table(aggregate_split_rules(self.tables.split_rules))

    @locked_cached_property
    def revenue(self) -> DataFrame:
        payments = live_payments(self.tables.payments, self.months)
        charges = prune_table_for_join(self.tables, "charges", payments)
        return stage_as_table(revenue_by_order(payments, charges, self.tables.exchange))

    @locked_cached_property
    def paid_tables(self) -> Tables:
        """The input tables, filtered to orders that have revenue."""
        return restrict_tables_to_orders(self.tables, self.revenue, exact_order_id)

    @locked_cached_property
    def adjusted_revenue(self) -> DataFrame:
        """Revenue net of deductions for orders in ``order_header``, regardless of channel or owner."""
        tables = self.paid_tables
        matched_revenue = self.revenue.join(
            tables.order_header.select("order_id"), "order_id"
        )
        return apply_deductions(
            matched_revenue, tables.order_items, tables.order_attributes, self.settings
        )

    @locked_cached_property
    def unpriced_standard_claims(self) -> DataFrame:
        """Standard claims for jobs that do not need amounts and can skip reading items and fees."""
        paid_orders = ledgers.paid_standard_orders(
            self.revenue, self.paid_tables, self.settings
        )
        return ledgers.standard_claims(paid_orders, self.paid_tables, self.settings)

    @locked_cached_property
    def standard_claims(self) -> DataFrame:
        return stage(
            ledgers.priced_standard_claims(
                self.revenue, self.paid_tables, self.settings
            )
        )

    @locked_cached_property
    def standard_ledger(self) -> DataFrame:
        claims, terms = self.gather("standard_claims", "terms")
        ledger = ledgers.build_standard_ledger(claims, terms, self.settings)
        return stage(ledger) if self._stage_ledgers else ledger

    @locked_cached_property
    def partner_sales(self) -> DataFrame:
        orders = self.tables.order_header
        exclusion_lists = self.tables.exclusion_lists
        sales = partner_sales(orders, exclusion_lists, self.settings, self.months)
        return stage_as_table(sales.drop("charge_method", "note"))

    @locked_cached_property
    def sold_tables(self) -> Tables:
        """The input tables, filtered to partner orders."""
        return restrict_tables_to_orders(
            self.tables, self.partner_sales, leading_order_id
        )

    @locked_cached_property
    def partner_claims(self) -> DataFrame:
        return stage(
            ledgers.partner_claims(self.partner_sales, self.sold_tables, self.settings)
        )

    @locked_cached_property
    def profit_cache(self) -> ProfitCache:
        return ProfitCache(self.tables, self.store, self.settings)

    @locked_cached_property
    def profits(self) -> DataFrame:
        """Cache entries for the partner orders, after fetching and saving any cache misses."""
        cache, sales = self.gather("profit_cache", "partner_sales")
        return cache.refresh(sales)

    @locked_cached_property
    def partner_ledger(self) -> DataFrame:
        claims, profits, terms = self.gather("partner_claims", "profits", "terms")
        ledger = ledgers.build_partner_ledger(claims, profits, terms, self.settings)
        return stage(ledger) if self._stage_ledgers else ledger

    @locked_cached_property
    def ledger(self) -> DataFrame:
        """The union of both channels' ledgers, with a ``channel`` column."""
        return union_channels(*self.gather("standard_ledger", "partner_ledger"))

    def named_ledger(self, channel: str) -> DataFrame:
        if channel == STANDARD:
            return attach_customer_name(
                self.standard_ledger, self.paid_tables.customers, channel
            )
        return attach_customer_name(
            self.partner_ledger, self.sold_tables.customers, channel
        )

    @locked_cached_property
    def roster(self) -> DataFrame:
        """The reps of both channels, even if only the partner channel is being paid."""
        standard_claims_attr = (
            "standard_claims"
            if STANDARD in self.channels
            else "unpriced_standard_claims"
        )
        claims = self.gather(standard_claims_attr, "partner_claims")
        reps = reports.merge_reps(*map(reports.active_reps, claims))
        return stage(
            reports.build_roster(reps, self.tables.staff, self.terms, self.settings)
        )

    @locked_cached_property
    def flows(self) -> DataFrame:
        """Both ledgers aggregated by channel, earning user and credited role."""
        return stage(reports.aggregate_commission_flows(self.ledger, PER_CHANNEL))

    @locked_cached_property
    def summary(self) -> DataFrame:
        """Both channels' summaries, with a ``channel`` column."""
        flows, roster = self.gather("flows", "roster")
        return reports.build_payout_summary(
            flows, reports.roster_by_channel(roster), self.settings, PER_CHANNEL
        )

    def violations(self) -> DataFrame:
        """Return violations for the paid channels and split rules, with duplicates counted in ``copies``."""
        return self._for_each_subject(self._violations_of)

    def raise_on_violation(self) -> None:
        checks.raise_on_violation(self.violations(), self.tables.order_header)

    def quarantine(self) -> DataFrame:
        """Overwrite and return the month's quarantined rows for the paid channels and split rules."""

        def write_violations(scope: str) -> DataFrame:
            violations_df = expand_copies(self._violations_of(scope))
            return publish(
                violations_df, self.store, "quarantine", self.settings.month, scope
            )

        return self._for_each_subject(write_violations)

    def screened(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run ``builders`` and return their results only after invalid rows have been quarantined.

        In strict mode, any violation raises before a builder or profit lookup runs.
        """
        self.tables.verify(*REQUIRED_TABLES)
        if not self.settings.strict:
            return run_concurrently(self.spark, self.quarantine, *builders)[1:]
        self.quarantine()
        self.raise_on_violation()
        return run_concurrently(self.spark, *builders)

    def _violations_of(self, scope: str) -> DataFrame:
        if scope == STANDARD:
            return checks.standard_violations(self.standard_claims)
        if scope == PARTNER:
            return checks.partner_violations(self.partner_claims)
        return checks.rule_violations(self.tables.split_rules)

    def _for_each_subject(self, func: Callable[[str], DataFrame]) -> DataFrame:
        tasks = [partial(func, scope) for scope in (*self.channels, checks.RULES)]
        return union_all(run_concurrently(self.spark, *tasks))
