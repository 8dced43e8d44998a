"""Archive a month's inputs and exchange rates for a standalone payout run or audit."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.text import exact_order_id, equals_ignore_case, leading_order_id
from earnmark.operators.keys import assignments_of, restrict_to, fetch_referenced_rows
from earnmark.operators.orders import STANDARD, exclude_samples, filter_standard_orders
from earnmark.operators.profits import FAILED_MARKER, count_orders_by_barcode
from earnmark.operators.revenue import live_payments
from earnmark.plans.payout import Payout
from earnmark.plans.profit_cache import read_recorded_responses
from earnmark.runtime import run_concurrently, stage_as_table, union_all
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.files import literal_glob, write_parquet
from earnmark.sources.publishing import replacing
from earnmark.sources.rates import ARCHIVED_RATES, RateTable
from earnmark.sources.schemas import TABLE_COLUMNS, get_schema_ddl
from earnmark.sources.tables import Tables

# Writes an archive table and reads it back, so that it can be used to filter related tables.
TableWriter = Callable[[str, DataFrame], DataFrame]


def month_input_archive(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive only the rows and rates needed for the month's payout, and return row counts by key.

    ``<output>/archives/<month>`` can then be used as that month's ``source``. It produces the same
    reports and quarantine regardless of the rates, sources or cache files configured later. The
    archive is replaced atomically, so an interrupted run leaves either the old or the new version.
    """
    payout = Payout(spark, source, settings)
    path_parts = ("archives", settings.month)
    rates = {settings.month: payout.tables.exchange.rates_of(settings.month)}
    with replacing(payout.store, *path_parts) as staging_dir:

        def write_table(name: str, rows: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{name}.parquet"
            write_parquet(rows.select(*TABLE_COLUMNS[name]).hint("rebalance"), path)
            return spark.read.schema(get_schema_ddl(name)).parquet(literal_glob(path))

        _extract_month_subset(payout, write_table)
        RateTable(spark, staging_dir, ARCHIVED_RATES).fix(rates)
    archive = Tables(spark, payout.store.path(*path_parts), settings)
    return union_all(
        run_concurrently(
            spark,
            *(partial(_count_archived_rows, archive, name) for name in TABLE_COLUMNS),
        )
    )


def _extract_month_subset(payout: Payout, write_table: TableWriter) -> None:
    """Archive the month's payments and partner orders, following foreign keys to related rows."""
    tables, settings = payout.tables, payout.settings

    def extract_standard_orders() -> DataFrame:
        payments = write_table(
            "payments", live_payments(tables.payments, payout.months)
        )
        charges = write_table(
            "charges", fetch_referenced_rows(tables, "charges", payments)
        )
        paid_orders = filter_standard_orders(
            fetch_referenced_rows(tables, "order_header", charges), settings
        )
        included = exclude_samples(paid_orders, tables.exclusion_lists, STANDARD)
        return stage_as_table(included.select("order_id", "sample_id"))

    standard, partner = run_concurrently(
        payout.spark, extract_standard_orders, lambda: payout.partner_sales
    )

    def write_orders_and_customers() -> None:
        order_ids = standard.select("order_id").union(partner.select("order_id"))
        orders = write_table(
            "order_header", fetch_referenced_rows(tables, "order_header", order_ids)
        )
        write_table("customers", fetch_referenced_rows(tables, "customers", orders))

    def write_owners_and_staff() -> None:
        standard_assignments = assignments_of(tables, standard, exact_order_id)
        owners = write_table(
            "order_owner",
            standard_assignments.union(
                assignments_of(tables, partner, leading_order_id)
            ),
        )
        user_ids = owners.selectExpr("sales_user_id AS user_id").distinct()
        write_table("staff", restrict_to(tables.staff, user_ids, "user_id"))

    is_fee = equals_ignore_case("attr_key", settings.consultation_key)
    is_fee |= equals_ignore_case("attr_key", settings.concierge_key)
    run_concurrently(
        payout.spark,
        write_orders_and_customers,
        write_owners_and_staff,
        lambda: write_table(
            "samples", fetch_referenced_rows(tables, "samples", standard)
        ),
        lambda: write_table(
            "order_items", fetch_referenced_rows(tables, "order_items", standard)
        ),
        lambda: write_table(
            "order_attributes",
            fetch_referenced_rows(tables, "order_attributes", standard)[is_fee],
        ),
        lambda: write_table("profit_payloads", _extract_profit_payloads(payout)),
        lambda: write_table("split_rules", tables.split_rules),
        lambda: write_table("exclusion_lists", tables.exclusion_lists),
    )


def _extract_profit_payloads(payout: Payout) -> DataFrame:
    """Return the cache payloads and the recorded responses for the month's barcodes.

    External cache files and a live service have no source table to filter. In those cases, each of
    the month's cache entries is stored as a single-entry cache payload with a negative id.
    """
    tables = payout.tables
    settings = payout.settings
    sales = payout.partner_sales
    filter_to_month = partial(
        restrict_to, rows=count_orders_by_barcode(sales), key="barcode"
    )
    if tables.is_archive or not (settings.cache_files or settings.fetch):
        cache_payloads = tables.profit_payloads.filter("origin = 'cache'")
        return cache_payloads.unionByName(
            filter_to_month(read_recorded_responses(tables))
        )
    cache_payloads = (
        payout.profit_cache.entries_for(sales)
        .filter("failed IS NOT NULL")
        .selectExpr(
            "-1 - monotonically_increasing_id() AS payload_id",
            *(
                "'cache' AS origin",
                "string(NULL) AS barcode",
                "int(NULL) AS http_status",
            ),
            f"to_json(map(barcode, if(failed, '{FAILED_MARKER}', string(profit)))) AS body",
        )
    )
    return (
        cache_payloads
        if settings.fetch
        else cache_payloads.unionByName(
            filter_to_month(read_recorded_responses(tables))
        )
    )


def _count_archived_rows(archive: Tables, name: str) -> DataFrame:
    row_key = F.col(next(iter(TABLE_COLUMNS[name]))).cast("string").alias("row_key")
    grouped = getattr(archive, name).groupBy(F.lit(name).alias("table_name"), row_key)
    return grouped.agg(F.count("*").alias("row_count"))
