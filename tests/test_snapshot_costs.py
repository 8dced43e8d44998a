"""Tests for the read, shuffle and write volume of snapshots and incremental loads at scale."""

from datetime import datetime

from earnmark import sqlspec
from earnmark.functions.text import any_order_id
from earnmark.operators.keys import assignments_of, fetch_referenced_rows
from earnmark.plans.snapshot import high_water_mark, payment_pull, source_snapshot
from earnmark.runtime import stage_as_table
from earnmark.sources.snapshots import Snapshot
from earnmark.sources.tables import Tables
from tests.helpers import assert_equals_sql, configured, measured, plain, write_tables

JAN = datetime(2026, 1, 1)
FEB = datetime(2026, 2, 1)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_large_order_lookup_does_not_shuffle_source(spark, tmp_path, settings):
    rows = [(n, 7) for n in range(120_000)]
    expected_ids = range(0, 120_000, 2)
    source = write_tables(tmp_path / "tables", order_items=rows, order_owner=rows)
    tables = Tables(spark, source, settings)
    orders_df = stage_as_table(spark.range(0, 120_000, 2).toDF("order_id"))
    with configured(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        items = plain(fetch_referenced_rows(tables, "order_items", orders_df))
        owners = plain(assignments_of(tables, orders_df, any_order_id))
    assert items == [(n, 7, None) for n in expected_ids]
    assert owners == sorted((str(n), 7) for n in expected_ids)
    assert metrics.rows_shuffled < 1000


def test_payment_pull_writes_history_once_and_shuffles_each_payment_once(
    spark, tmp_path, settings
):
    payments = [(n, 7, 1, JAN, None, JAN if n < 2000 else FEB) for n in range(62_000)]
    source = write_tables(tmp_path / "tables", payments=payments)
    with configured(spark, NO_BROADCAST_CONF):
        with measured(spark) as initial_metrics:
            initial_df = payment_pull(spark, source, settings, as_of=FEB)
        with measured(spark) as incremental_metrics:
            incremental_df = payment_pull(spark, source, settings)
    assert plain(initial_df, "payment_id", "pull_kind") == [
        (n, "new") for n in range(2000)
    ]
    assert plain(incremental_df, "payment_id", "pull_kind") == [
        (n, "new") for n in range(2000, 62_000)
    ]
    assert initial_metrics.rows_written == 2000
    assert incremental_metrics.rows_shuffled < 61_000


def test_parquet_snapshot_writes_each_row_once(spark, tmp_path, settings):
    source = write_tables(
        tmp_path / "tables", charges=[(n, n, "usd") for n in range(2000)]
    )
    with measured(spark) as metrics:
        counts_df = source_snapshot(spark, source, settings)
    assert dict(plain(counts_df, "table_name", "row_count"))["charges"] == 2000
    assert metrics.rows_written == 2000 + counts_df.count()


def test_snapshot_counts_do_not_rescan_written_rows(spark, tmp_path, settings):
    source = write_tables(
        tmp_path / "tables", staff=[(n, None, "sales") for n in range(2000)]
    )
    with measured(spark) as metrics:
        counts_df = source_snapshot(spark, source, settings)
    assert ("staff", "user_name", 2000, 2000) in plain(counts_df)
    assert metrics.rows_read < 2000 + 50
    assert counts_df.sparkSession is spark
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_counts_handle_nulls_duplicates_long_strings_and_empty_tables(
    spark, tmp_path, settings
):
    long_text = "x" * 10_000
    source = write_tables(
        tmp_path / "tables",
        payments=[(1, None, 5, None, None, JAN)] * 2
        + [(2, 7, None, JAN, FEB, JAN), (None,)],
        charges=[
            (None, 1, long_text),
            (None,),
            (1, None, long_text),
            (1, 2, None),
            (2, 2, ""),
        ],
        order_header=[
            (1, 2, None, 4, JAN, None, "", long_text),
            (1, None, None, None, JAN),
            (None,),
        ],
        order_owner=[("7", None)] * 300
        + [(None, 1), (long_text, 2), ("", 3), ("8", 4)],
        profit_payloads=[
            (1, "service", None, 200, long_text),
            (2, "service", "", None, None),
        ],
    )
    settings = settings.changed(
        output=str(tmp_path / "odd [name] {x}"), rows_per_file=50
    )
    counts_df = source_snapshot(spark, source, settings)
    assert_equals_sql(counts_df, sqlspec.render_statement("source_snapshot"), source)


def test_payment_pull_computes_high_water_mark_while_staging(spark, tmp_path, settings):
    received_times = [JAN] * 2000 + [
        FEB.replace(microsecond=7),
        datetime(2999, 1, 1),
        None,
    ]
    payments = [
        (n, 7, 1, JAN, None, received_at)
        for n, received_at in enumerate(received_times)
    ]
    source = write_tables(tmp_path / "tables", payments=payments)
    with measured(spark) as metrics:
        payment_pull(spark, source, settings)
    assert metrics.rows_read <= 2 * len(payments)
    staged_table = Snapshot(spark, f"{settings.output}/snapshots/2026-02").table(
        "payments"
    )
    assert high_water_mark(staged_table) == FEB.replace(microsecond=7)
    assert staged_table.read().count() == len(payments)


def test_few_null_key_rows_are_written_without_extra_scan(spark, tmp_path, settings):
    items = (
        [(n // 2, 7, None) for n in range(2000)]
        + [(None, 7, None)] * 2
        + [(None, 8, 1)]
    )
    source = write_tables(tmp_path / "tables", order_items=items)
    with measured(spark) as metrics:
        counts_df = source_snapshot(spark, source, settings.changed(rows_per_file=100))
    assert metrics.rows_read < 2 * len(items) + 100
    assert_equals_sql(counts_df, sqlspec.render_statement("source_snapshot"), source)
    snapshot = Snapshot(spark, f"{settings.output}/snapshots/2026-02")
    assert plain(snapshot.read("order_items")) == items[2000:] + items[:2000]
    ids_df = spark.createDataFrame([(0,), (999,), (None,)], "order_id bigint")
    assert plain(snapshot.among("order_items", ids_df)) == items[:2] + items[1998:2000]


def test_many_null_key_rows_are_stored_outside_buckets(spark, tmp_path, settings):
    items = [(n, 7) for n in range(2000)] + [(None, 7)] * 500
    source = write_tables(tmp_path / "tables", order_items=items)
    source_snapshot(spark, source, settings.changed(rows_per_file=100))
    table = Snapshot(spark, f"{settings.output}/snapshots/2026-02").table("order_items")
    assert plain(spark.read.parquet(f"{table.folder}/apart")) == [(None, 7, None)] * 500
    assert table.read().count() == 2500
