"""Tests for schema enforcement, non-Parquet sources, snapshots and CSV exports."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from earnmark import Settings, TableSource, sqlspec
from earnmark.catalog import JOBS
from earnmark.operators.revenue import live_payments
from earnmark.plans.feeds import feed_load, with_loaded_sources
from earnmark.plans.snapshot import source_snapshot
from earnmark.plans.steps import order_revenue
from earnmark.sources.delimited import read_csv, write_csv
from earnmark.sources.schemas import TABLE_COLUMNS
from earnmark.sources.store import Store
from earnmark.sources.tables import SchemaMismatchError, Tables, resolve_reader_options
from tests.helpers import (
    arrow_table,
    assert_equals_sql,
    to_multiset,
    configured,
    plain,
    stopped_at,
    write_tables,
)


def load_order_items_from_csv(spark, source_dir, csv_text):
    (source_dir / "items.csv").write_text(csv_text)
    source = TableSource(
        "csv", {"path": str(source_dir / "items.csv"), "header": "true"}
    )
    return Tables(
        spark, source_dir, Settings(sources={"order_items": source})
    ).order_items


def test_csv_source_is_cast_to_declared_schema(spark, tmp_path):
    items_df = load_order_items_from_csv(
        spark, tmp_path, "MARKUP,extra,order_id,item_type_id\n1.5,x,7,\n"
    )
    assert dict(items_df.dtypes) == TABLE_COLUMNS["order_items"]
    assert plain(items_df) == [(7, None, 1.5)]


def test_missing_csv_column_raises_schema_mismatch(spark, tmp_path):
    with pytest.raises(
        SchemaMismatchError, match="order_items lacks the columns markup"
    ):
        load_order_items_from_csv(spark, tmp_path, "order_id,item_type_id\n7,1\n")


@pytest.mark.parametrize("line", ["7,1,1.555", "7,1,n/a", "7.5,1,1", f"{2**63},1,1"])
def test_invalid_or_lossy_cast_fails_on_read(spark, tmp_path, line):
    items_df = load_order_items_from_csv(
        spark, tmp_path, f"order_id,item_type_id,markup\n{line}\n"
    )
    with pytest.raises(Exception, match="does not fit"):
        items_df.collect()


def test_secrets_are_resolved_from_environment_variables(monkeypatch):
    source = TableSource(
        "jdbc", {"dbtable": "payments"}, {"password": "TEST_BILLING_PASSWORD"}
    )
    with pytest.raises(KeyError, match="TEST_BILLING_PASSWORD"):
        resolve_reader_options(source)
    # Dummy password, used only in this test.
    monkeypatch.setenv("TEST_BILLING_PASSWORD", "not-a-secret")
    assert resolve_reader_options(source) == {
        "dbtable": "payments",
        "password": "not-a-secret",
    }


@pytest.mark.parametrize(
    "job",
    [
        *("monthly_payout_run", "payout_backfill", "combined_rep_statement"),
        *("standard_details", "standard_summary", "standard_ledger"),
        *("partner_details", "partner_summary", "partner_ledger"),
        *("order_revenue", "stream_order_revenue"),
    ],
)
def test_missing_parquet_column_raises_schema_mismatch(spark, tmp_path, job):
    source = write_tables(tmp_path)
    pq.write_table(
        arrow_table("payments", []).drop(["deleted_at"]), tmp_path / "payments.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="payments lacks the columns deleted_at"
    ):
        JOBS[job](spark, source)


def test_table_unions_sources_with_different_schemas(spark, tmp_path, settings):
    (tmp_path / "fees.csv").write_text("id,order,total\n1,7,12.50\n")
    column_exprs = {
        "row_seq": "id + 1000",
        "order_id": "`order`",
        "attr_key": "'conciergeFee'",
        "attr_value": "total",
    }
    source_dir = write_tables(
        tmp_path, order_attributes=[(1, 7, "consultationFee", "30")]
    )
    sources = [
        TableSource("parquet", {"path": f"{source_dir}/order_attributes.parquet"}),
        TableSource(
            "csv",
            {"path": f"{source_dir}/fees.csv", "header": "true"},
            {},
            column_exprs,
            "fees",
        ),
    ]
    settings = settings.changed(sources={"order_attributes": sources})
    expected = [(1, 7, "consultationFee", "30"), (1001, 7, "conciergeFee", "12.50")]
    assert plain(Tables(spark, source_dir, settings).order_attributes) == expected
    for _ in range(2):
        loaded_df = feed_load(spark, source_dir, settings)
        assert plain(loaded_df, "row_id", "feed") == [(1, ""), (1001, "fees")]

    (tmp_path / "fees.csv").write_text("id,order,total\n1,seven,12.50\n")
    with pytest.raises(Exception, match="does not fit"):
        feed_load(spark, source_dir, settings)
    loaded_tables = Tables(
        spark, source_dir, with_loaded_sources(settings, spark, source_dir)
    )
    assert plain(loaded_tables.order_attributes) == expected


def test_jdbc_read_is_partitioned_by_key_range(spark, tmp_path, monkeypatch):
    # The reader is stubbed, so this checks the JDBC options without needing a database.
    option_calls = []
    stub_results = iter([spark.sql("SELECT 3, 90"), spark.sql("SELECT 7 AS SAMPLE_ID")])
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **kwargs: option_calls.append(kwargs) or self,
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda self: next(stub_results))
    options = {
        "dbtable": "lab.samples",
        "partitionColumn": "sample_id",
        "numPartitions": "4",
    }
    settings = Settings(sources={"samples": TableSource("jdbc", options)})

    assert plain(Tables(spark, tmp_path, settings).samples) == [(7,)]
    assert option_calls[0]["query"].endswith("MAX(sample_id) AS high FROM lab.samples")
    assert not option_calls[0].keys() & {"dbtable", "partitionColumn"}
    bounds = {"lowerBound": "3", "upperBound": "90"}
    assert option_calls[1] == {"preferTimestampNTZ": "true", **options, **bounds}


def test_snapshot_resumes_after_failure_and_is_readable_as_source(
    spark, data_dir, settings
):
    source = str(data_dir / "sf0.001")
    snapshot_dir = Path(settings.output, "snapshots", "2026-02")
    with stopped_at("charges"):
        source_snapshot(spark, source, settings)
    assert not (snapshot_dir / "manifest").exists()

    counts_df = source_snapshot(spark, source, settings)

    assert_equals_sql(counts_df, sqlspec.render_statement("source_snapshot"), source)
    snapshot_tables = Tables(spark, snapshot_dir, settings)
    for name, columns in TABLE_COLUMNS.items():
        assert len(list((snapshot_dir / name).iterdir())) == 1
        source_rows = pq.read_table(f"{source}/{name}.parquet").to_pylist()
        snapshot_rows = getattr(snapshot_tables, name).select(*columns).collect()
        assert to_multiset(snapshot_rows) == to_multiset(
            row.values() for row in source_rows
        )
    # Both runs share the same settings, so the snapshot must take precedence over its source.
    unreachable_settings = settings.changed(sources={"payments": TableSource("jdbc")})
    revenue_df = order_revenue(spark, snapshot_dir, unreachable_settings)
    assert_equals_sql(revenue_df, sqlspec.render_statement("order_revenue"), source)
    for stream in ("stream_order_revenue", "stream_owner_alerts"):
        assert_equals_sql(
            JOBS[stream](spark, snapshot_dir), sqlspec.render_statement(stream), source
        )

    plan = (
        live_payments(snapshot_tables.payments, [settings.month])
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert "2026-02-01" in plan.collectLeaves().head().partitionFilters().toString()


def test_csv_export_preserves_row_order_strings_and_decimal_precision(spark, settings):
    # Synthetic names that cover CSV parsing edge cases.
    names = [
        "a, b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        " x ",
        "NA",
        "",
    ]
    names += ["Zoë ヌ", "#hash", "name", '""', "null", "lone\rreturn", " ", "\t", None]
    amounts = ["0", "1234567890123456.1234567890123456", "-0.0000000000000001", None]
    rows = [(n, names[n % len(names)], amounts[n % 4]) for n in range(120)]
    report_df = spark.createDataFrame(
        rows, "id long, name string, amount string"
    ).selectExpr("id", "name", "CAST(amount AS decimal(32,16)) AS amount")
    store = Store(spark, settings.output)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv(report_df.orderBy("id"), store, "export")

    files = sorted(Path(store.path("export")).glob("*.csv"))
    assert len(files) > 1
    records = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    written_rows = [(int(record["id"]), record["name"]) for record in records]
    assert written_rows == [(n, name or "") for n, name, _ in rows]
    assert [record["amount"] for record in records[:4]] == [
        "0.0000000000000000",
        *amounts[1:3],
        "NA",
    ]

    round_trip_df = read_csv(report_df.schema, store, "export").orderBy(
        "file_no", "file_place"
    )
    assert round_trip_df.select(*report_df.columns).collect() == report_df.collect()
