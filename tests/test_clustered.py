"""Tests for tables clustered by ID: exact lookups, file pruning and history-independent cost."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earnmark import Settings, sqlspec
from earnmark.catalog import JOBS
from earnmark.plans.payout import Payout
from earnmark.plans.snapshot import source_snapshot
from earnmark.runtime import stage_as_table
from earnmark.sources.clustered import ClusteredTable
from earnmark.sources.schemas import TABLE_COLUMNS
from tests.helpers import (
    assert_equals_sql,
    to_multiset,
    configured,
    connect_duckdb,
    measured,
    run_cases_concurrently,
)

BLOOM_FILTER_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# ID and timestamp columns to shift in each table for every year of synthetic history.
HISTORY_SHIFT_COLUMNS = {
    "payments": ("payment_id", "charge_id", "created_at", "deleted_at", "received_at"),
    "charges": ("charge_id", "order_id"),
    "order_header": ("order_id", "sample_id", "customer_id", "created_date"),
    "order_owner": ("order_ref",),
    "order_items": ("order_id",),
    "order_attributes": ("row_seq", "order_id"),
    "customers": ("customer_id",),
    "samples": ("sample_id",),
}


def write_with_history(source: str, output_dir: Path, years: int) -> str:
    def shift_column(column: str) -> str:
        if column.endswith(("_at", "_date")):
            return f"{column} - to_years(n::INTEGER) AS {column}"
        if column == "order_ref":
            return "(TRY_CAST(order_ref AS INTEGER) + n * 10000000000)::VARCHAR AS order_ref"
        return f"{column} + n * 10000000000 AS {column}"

    output_dir.mkdir()
    for table in TABLE_COLUMNS:
        query = f"SELECT * FROM {table}"
        if table in HISTORY_SHIFT_COLUMNS:
            query += f" UNION ALL SELECT t.* REPLACE ({', '.join(map(shift_column, HISTORY_SHIFT_COLUMNS[table]))})"
            query += f" FROM {table} t, range(1, {years + 1}) years(n)"
        connect_duckdb(source).execute(
            f"COPY ({query}) TO '{output_dir}/{table}.parquet'"
        )
    return str(output_dir)


def create_snapshot(spark, source: str, output: Path, rows_per_file: int) -> str:
    source_snapshot(
        spark, source, Settings(output=str(output), rows_per_file=rows_per_file)
    )
    return str(output / "snapshots" / "2026-02")


@pytest.fixture(scope="module")
def lines(spark):
    """Return skewed rows: a third share one hot key, and a tenth of the rest have a null key."""
    return (
        spark.range(60_000)
        .selectExpr(
            "CASE WHEN id % 3 = 0 THEN 77 WHEN id % 10 != 1 THEN id - 500 END AS key",
            "id AS value",
        )
        .union(spark.sql(f"VALUES (-{2**63}L, 0L), ({2**63 - 1}L, 0L)"))
    )


@pytest.fixture(scope="module")
def table(spark, lines, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("clustered") / "it's an odd [name] 100%")
    ClusteredTable(spark, path, "key bigint, value bigint", "key").write(
        lines, rows_per_file=500
    )
    # Drop the catalog entries to simulate a new session that only has the table's path.
    for catalog_table in spark.catalog.listTables(pattern="earnmark_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    return ClusteredTable(spark, path, "key bigint, value bigint", "key")


def ids(spark, values):
    id_array = F.lit(values).cast("array<bigint>")
    return stage_as_table(spark.range(1).select(F.explode(id_array).alias("key")))


@pytest.mark.parametrize(
    "wanted",
    [[], [None], [77], [-(2**63), -498, 0, 2, 2, 77, 31_000, 10**9, 2**63 - 1, None]],
)
def test_lookup_returns_exactly_the_matching_rows(spark, lines, table, wanted):
    with configured(spark, NO_BROADCAST_CONF):
        actual = table.among(ids(spark, wanted)).collect()
    assert to_multiset(actual) == to_multiset(
        lines.filter(F.col("key").isin(wanted)).collect()
    )


def test_table_round_trips_and_buckets_exclude_hot_key(lines, table):
    assert to_multiset(table.read().collect()) == to_multiset(lines.collect())
    file_counts_df = (
        table.read().withColumn("file", F.input_file_name()).groupBy("file").count()
    )
    assert max(n for file, n in file_counts_df.collect() if "/buckets/" in file) < 1000


def test_nearby_ids_prune_files_and_scattered_ids_avoid_table_shuffle(spark, table):
    nearby = ids(spark, [1002, 1010, 59_000])
    scattered = ids(spark, list(range(2, 59_000, 300)))
    with configured(spark, NO_BROADCAST_CONF):
        with measured(spark) as nearby_metrics:
            table.among(nearby).collect()
        with measured(spark) as scattered_metrics:
            table.among(scattered).collect()
    assert nearby_metrics.rows_read < 9000 and scattered_metrics.rows_read > 35_000
    assert scattered_metrics.rows_shuffled < 250


@pytest.fixture(scope="module")
def paid_from_snapshots(request, spark, rough, tangled, tmp_path_factory):
    sources = {"rough": rough, "tangled": tangled}
    snapshots = {
        dataset: create_snapshot(
            spark, source, tmp_path_factory.mktemp("output"), rows_per_file=400
        )
        for dataset, source in sources.items()
    }

    def assert_matches_source(tables, name):
        actual_df = JOBS[name](spark, snapshots[tables])
        assert_equals_sql(actual_df, sqlspec.render_statement(name), sources[tables])

    yield from run_cases_concurrently(
        request, "test_snapshot_gives_the_results_of_its_source", assert_matches_source
    )


def test_bloom_filters_prune_history_before_shuffle_on_unclustered_source(
    spark, data_dir, tmp_path
):
    conf = {
        **NO_BROADCAST_CONF,
        f"{BLOOM_FILTER_CONF_PREFIX}.applicationSideScanSizeThreshold": "0",
    }
    source = write_with_history(
        str(data_dir / "sf0.001"), tmp_path / "tables", years=10
    )
    payout = Payout(spark, source, Settings())
    for name in ("order_items", "order_attributes"):
        filtered_df = getattr(payout.paid_tables, name)
        with configured(spark, conf), measured(spark) as metrics:
            filtered_df.collect()
        assert metrics.rows_shuffled < 0.2 * getattr(payout.tables, name).count(), name
