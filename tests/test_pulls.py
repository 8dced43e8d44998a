"""Tests for incrementally pulling payments into a snapshot using its high-water mark."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from earnmark.plans import snapshot
from earnmark.plans.snapshot import high_water_mark, payment_pull, source_snapshot
from earnmark.runtime import stage_as_table
from earnmark.sources import store
from earnmark.sources.constraints import RepeatedKeys
from earnmark.sources.schemas import TABLE_COLUMNS
from earnmark.sources.snapshots import Snapshot
from earnmark.sources.tables import Tables
from tests.helpers import (
    arrow_table,
    to_multiset,
    feeds,
    measured,
    plain,
    stopped_at,
    write_tables,
)

JAN, FEB, MAR, APR = (datetime(2026, month, 1) for month in (1, 2, 3, 4))
# Columns: payment_id, charge_id, amount, created_at, deleted_at, received_at
PAYMENTS = [
    (1, 7, 10, JAN, None, JAN),
    (2, 7, 20, JAN, FEB, JAN),
    (3, None, None, None, MAR, JAN),
    (4, 7, 40, JAN, None, FEB),
    (5, 7, 50, FEB, JAN, FEB),
    (6, 7, 60, JAN, APR, MAR),
]


def read_staged_payments(spark, settings, name="2026-02"):
    return Snapshot(spark, f"{settings.output}/snapshots/{name}").table("payments")


def assert_staged_payments_match_source(spark, settings, source, name="2026-02"):
    staged_df = (
        read_staged_payments(spark, settings, name)
        .read()
        .select(*TABLE_COLUMNS["payments"])
    )
    assert to_multiset(staged_df.collect()) == to_multiset(
        Tables(spark, source, settings).payments.collect()
    )


@pytest.mark.parametrize("compact_after", [1, 32])
def test_interrupted_and_repeated_pulls_load_rows_exactly_once(
    spark, tmp_path, settings, monkeypatch, compact_after
):
    monkeypatch.setattr(store, "COMPACT_AFTER", compact_after)
    source = write_tables(tmp_path / "tables", payments=PAYMENTS)

    def pull(as_of=None):
        return plain(
            payment_pull(spark, source, settings, as_of=as_of),
            "payment_id",
            "pull_kind",
        )

    assert pull(FEB) == [(1, "new"), (2, "new"), (3, "new")]
    assert (
        plain(read_staged_payments(spark, settings).read(), "deleted_at")
        == [(None,)] * 3
    )
    with stopped_at("payments/commit"):
        pull(MAR)
    assert high_water_mark(read_staged_payments(spark, settings)) == FEB
    assert pull(MAR) == [(2, "deleted"), (4, "new"), (5, "new")]
    assert pull(MAR) == pull(FEB) == []
    with stopped_at("payments/commit", after_writing=True):
        pull()
    version = read_staged_payments(spark, settings).version()
    assert pull() == [] and read_staged_payments(spark, settings).version() == version
    assert_staged_payments_match_source(spark, settings, source)


def test_boundary_and_future_timestamps_do_not_cause_missed_changes(
    spark, tmp_path, settings
):
    rows = [(1, 7, 10, JAN, None, FEB), (2, 7, 20, JAN, None, "2962-02-01")]
    payment_pull(spark, write_tables(tmp_path / "first", payments=rows), settings)
    rows = [rows[0], (2, 7, 20, JAN, MAR, "2962-02-01"), (3, 7, 30, JAN, None, FEB)]
    updated_source = write_tables(tmp_path / "later", payments=rows)
    changes_df = payment_pull(spark, updated_source, settings)
    assert plain(changes_df, "payment_id", "pull_kind") == [(2, "deleted"), (3, "new")]
    assert_staged_payments_match_source(spark, settings, updated_source)


def test_pull_pushes_down_incremental_filter_and_skips_old_staged_files(
    spark, tmp_path, settings, monkeypatch
):
    payments_dir = tmp_path / "payments.parquet"
    payments_dir.mkdir()
    old_rows = [(n, 7, 1, JAN, None, JAN) for n in range(5000)]
    pq.write_table(arrow_table("payments", old_rows), payments_dir / "old.parquet")
    payment_pull(spark, tmp_path, settings, as_of=FEB)
    pq.write_table(
        arrow_table("payments", [(-1, 7, 1, JAN, None, FEB)]),
        payments_dir / "new.parquet",
    )
    scans = []

    def capture_scan_and_stage(df):
        scans.append(df._jdf.queryExecution().sparkPlan().collectLeaves().head())
        return stage_as_table(df)

    monkeypatch.setattr(snapshot, "stage_as_table", capture_scan_and_stage)
    with measured(spark) as metrics:
        assert plain(payment_pull(spark, tmp_path, settings), "payment_id") == [(-1,)]
    format_filter = "GreaterThanOrEqual({},2026-02-01T00:00)".format
    assert (
        f"Or({format_filter('received_at')},{format_filter('deleted_at')})"
        in scans[0].metadata().toString()
    )
    # A database would apply the pushed filter at the source. Parquet cannot, so the source
    # rows count toward rows_read here.
    assert metrics.rows_read < len(old_rows) + 10


def test_pull_rejects_duplicate_keys_across_feeds(spark, tmp_path, settings):
    payments = arrow_table("payments", PAYMENTS)
    settings = settings.changed(
        sources=feeds(tmp_path, "payments", old=payments[:4], new=payments[3:])
    )
    assert payment_pull(spark, tmp_path, settings, as_of=FEB).count() == 3
    with pytest.raises(RepeatedKeys, match="payment_id: 4 in"):
        payment_pull(spark, tmp_path, settings)
    assert high_water_mark(read_staged_payments(spark, settings)) == FEB


def test_pull_upserts_resent_payment(spark, tmp_path, settings):
    payment_pull(spark, write_tables(tmp_path / "first", payments=PAYMENTS), settings)
    rows = [(1, 7, 11, FEB, None, APR), *PAYMENTS[1:], (7, 7, 70, APR, None, APR)]
    updated_source = write_tables(tmp_path / "later", payments=rows)
    changes_df = payment_pull(spark, updated_source, settings)
    assert plain(changes_df, "payment_id", "pull_kind") == [(1, "resent"), (7, "new")]
    assert payment_pull(spark, updated_source, settings).isEmpty()
    assert_staged_payments_match_source(spark, settings, updated_source)


def test_pull_rejects_key_already_staged_from_another_feed(spark, tmp_path, settings):
    old_feed = arrow_table("payments", PAYMENTS)
    new_feed = arrow_table("payments", [(1, 7, 10, JAN, None, APR)])
    settings = settings.changed(
        sources=feeds(tmp_path, "payments", old=old_feed, new=new_feed)
    )
    payment_pull(spark, tmp_path, settings, as_of=MAR)
    with pytest.raises(RepeatedKeys, match=r"payment_id: 1 in \['new', 'old'\]"):
        payment_pull(spark, tmp_path, settings)
    assert high_water_mark(read_staged_payments(spark, settings)) == MAR


def test_pull_from_single_source_with_duplicate_id_matches_full_load(
    spark, tmp_path, settings
):
    source = write_tables(
        tmp_path / "tables", payments=[*PAYMENTS, (1, 7, 11, JAN, None, APR)]
    )
    for as_of in (MAR, None):
        payment_pull(spark, source, settings, as_of=as_of)
    assert_staged_payments_match_source(spark, settings, source)
