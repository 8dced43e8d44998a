"""Tests for backfills and merges: recovery after an interruption, and idempotency."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from earnmark import Month, sqlspec
from earnmark.maintenance.backfill import payout_backfill
from earnmark.maintenance.payment_copy import (
    CHANGE_SCHEMA,
    PaymentReplica,
    payment_feed_merge,
)
from earnmark.maintenance.restatements import ledger_correction_merge
from earnmark.operators.ledgers import STANDARD_LEDGER_COLUMNS
from earnmark.sources.store import IDS_PER_RANGE, Store
from tests.helpers import assert_equals_sql, measured, plain, stopped_at
from tests.worked_month import DEFAULT_TIMESTAMP, ExampleMonth

AFTER_CLOSE = "2026-03-01 00:00:00"


def test_rerunning_completed_backfill_recomputes_every_month(
    spark, worked, tmp_path, settings
):
    def collect_revenue(payouts_df):
        standard_df = payouts_df.filter("channel = 'standard'")
        return plain(
            standard_df.selectExpr("month(period_start)", "new_sales_id", "revenue")
        )

    settings = settings.changed(monthly_rates={Month(2026, 3): {"usd": Decimal(2)}})
    before = collect_revenue(payout_backfill(spark, worked, settings))
    assert before == [(2, 101, 49), (2, 102, 929), (2, 103, 500), (3, 101, 200)]

    month = ExampleMonth()
    month.other_payments = [(3, 1000, DEFAULT_TIMESTAMP, None, AFTER_CLOSE)]
    after = collect_revenue(
        payout_backfill(spark, month.write(tmp_path / "later"), settings)
    )
    assert after == [(2, 101, 49), (2, 102, 929), (2, 103, 1500)]


def test_ledger_merge_logs_each_change_once(spark, tmp_path, settings):
    month = ExampleMonth()
    month.orders[1].amounts = month.orders[3].amounts = ()
    month.other_payments = [
        (1, 1000, DEFAULT_TIMESTAMP, None, AFTER_CLOSE),
        (3, 500, DEFAULT_TIMESTAMP, AFTER_CLOSE, DEFAULT_TIMESTAMP),
        (12, 100, DEFAULT_TIMESTAMP, None, AFTER_CLOSE),
    ]
    source = month.write(tmp_path)

    with stopped_at("standard_changes", after_writing=True):
        ledger_correction_merge(spark, source, settings)
    assert plain(ledger_correction_merge(spark, source, settings)) == [
        (1001, "update", 7, 1, 25.974, 23.4, -2.574),
        (1003, "delete", 3, None, 14, None, -14),
        (1012, "insert", None, 12, None, 4, 4),
    ]
    assert ledger_correction_merge(spark, source, settings).isEmpty()

    store = Store(spark, f"{settings.output}/ledgers/2026-02")
    assert store.table("standard_changes").read().count() == 3
    merged_df = (
        store.table("standard", key=["sample_id"])
        .read()
        .select(*STANDARD_LEDGER_COLUMNS)
    )
    assert_equals_sql(merged_df, sqlspec.render_statement("standard_ledger"), source)


def test_replica_handles_interruptions_replays_and_out_of_order_deletes(
    spark, tmp_path, settings
):
    january = datetime(2026, 1, 31, 23, 59)
    february = datetime(2026, 2, 1)
    feed_path = str(tmp_path / "feed")

    def append_changes(*changes):
        rows = [
            (
                *change,
                *((7, Decimal(5), january) if change[1] == "insert" else (None,) * 3),
            )
            for change in changes
        ]
        df = spark.createDataFrame(rows, CHANGE_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(feed_path)
        return df

    january_df = append_changes(
        (1, "insert", january), (2, "insert", january), (3, "delete", january)
    )
    append_changes((2, "delete", february), (3, "insert", february))
    with stopped_at("output/payment_copy", after_writing=True):
        payment_feed_merge(spark, feed_path, settings)
    assert payment_feed_merge(spark, feed_path, settings).count() == 3

    append_changes((4, "insert", february), (4, "delete", february))
    PaymentReplica(Store(spark, settings.output)).apply(january_df, "january-again")
    merged_df = payment_feed_merge(spark, feed_path, settings).drop(
        "charge_id", "created_at"
    )
    assert plain(merged_df) == [
        (1, 5, False, january, 1),
        (2, 5, True, february, 2),
        (3, 5, True, february, 2),
        (4, 5, True, february, 1),
    ]


def write_feed(spark, path, changes):
    """Write (payment ID, change type, month of 2026, charge ID) tuples as a change feed."""
    rows = [
        (n, op, datetime(2026, m, 1), charge_id, None, None)
        for n, op, m, charge_id in changes
    ]
    spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.parquet(str(path))
    return str(path)


def test_replica_is_scanned_once_per_batch_and_once_for_result(
    spark, tmp_path, settings
):
    op_by_month = {1: "insert", 2: "delete", 3: "delete"}
    changes = [
        (n, op, month, None) for n in range(500) for month, op in op_by_month.items()
    ]
    feed_path = write_feed(spark, tmp_path / "feed", changes)
    with measured(spark) as metrics:
        assert len(payment_feed_merge(spark, feed_path, settings).collect()) == 500
    feed_rows_read = 3 * 1500
    lookup_rows_read = 1000
    replica_rows_read = 500 + 1000 + 1500
    assert metrics.rows_read <= feed_rows_read + lookup_rows_read + replica_rows_read


def test_replica_handles_null_duplicate_and_sparse_ids(spark, tmp_path, settings):
    assert payment_feed_merge(
        spark, write_feed(spark, tmp_path / "none", []), settings
    ).isEmpty()
    large_id = 5 * IDS_PER_RANGE
    changes = [(n, "insert", 1, 7) for n in (None, None, -large_id, 1, 1, large_id)]
    changes += [
        (None, "insert", 2, 8),
        (1, "insert", 2, 9),
        (large_id, "delete", 2, None),
    ]
    changes += [(n, "delete", 3, None) for n in (-large_id, 1, 1)]
    merged_df = payment_feed_merge(
        spark, write_feed(spark, tmp_path / "feed", changes), settings
    )
    assert plain(merged_df, "payment_id", "charge_id", "is_deleted", "batch_count") == [
        (None, 7, False, 1),
        (None, 8, False, 1),
        (-large_id, 7, True, 2),
        (1, 9, True, 2),
        (large_id, 7, True, 2),
    ]
