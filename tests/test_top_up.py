"""Tests that an incrementally refreshed snapshot gives the same monthly payout as its source."""

import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from earnmark import Month, sqlspec
from earnmark.catalog import JOBS
from earnmark.plans.snapshot import source_snapshot
from earnmark.plans.top_up import snapshot_top_up
from earnmark.runtime import run_concurrently
from earnmark.sources.amendments import Amendments, diff_by_key
from earnmark.sources.store import Store
from tests.helpers import assert_equals_sql, to_multiset, feeds, plain, stopped_at
from tests.worked_month import EXPECTED_STANDARD_SUMMARY, Order, ExampleMonth

FEB = datetime(2026, 2, 1)
MAR = datetime(2026, 3, 1)


def get_snapshot_dir(settings):
    return f"{settings.output}/snapshots/current"


def assert_snapshot_matches_source(spark, settings, source, *job_names):
    def assert_job_matches_sql(name):
        assert_equals_sql(
            JOBS[name](spark, get_snapshot_dir(settings)),
            sqlspec.render_statement(name),
            source,
        )

    run_concurrently(
        spark, *(partial(assert_job_matches_sql, name) for name in job_names)
    )


def list_data_files(settings):
    return set(Path(get_snapshot_dir(settings)).rglob("*.parquet"))


def test_amendments_capture_inserts_updates_duplicates_and_deletes(spark, tmp_path):
    def create_df(values):
        return spark.sql(
            f"SELECT bigint(col1) AS id, string(col2) AS value FROM VALUES {values}"
        )

    snapshot_df = create_df("(1, 'a'), (1, 'a'), (2, NULL), (3, 'c'), (NULL, 'n')")
    amendments = Amendments(
        Store(spark, tmp_path), "lines", "id bigint, value string", "id"
    )
    for values, expected in [
        ("(1, 'a'), (2, NULL), (4, 'd')", [(1, 2, 1), (3, 1, 0), (4, 0, 1)]),
        ("(1, 'a'), (2, ''), (3, 'c')", [(2, 1, 1), (3, 0, 1), (4, 1, 0)]),
    ]:
        current_df = create_df(f"{values}, (NULL, 'n')")
        diff_df = diff_by_key(amendments.applied_to(snapshot_df), current_df, "id")
        assert plain(diff_df) == expected
        amendments.add(diff_df, current_df)
        assert to_multiset(amendments.applied_to(snapshot_df).collect()) == to_multiset(
            current_df.collect()
        )
        subset_df = amendments.applied_to(
            snapshot_df.filter("id > 2"), spark.range(3, 5)
        )
        assert plain(subset_df) == plain(current_df.filter("id > 2"))


def test_next_month_run_completes_interrupted_refresh(spark, tmp_path, settings):
    month = ExampleMonth()
    source_snapshot(spark, month.write(tmp_path / "first"), settings, "current")
    month.orders[28] = Order(28, 2, [105], method="partner", barcode="B21")
    updated_source = month.write(tmp_path / "later")
    march_settings = settings.changed(month=Month.of(MAR), rates={})
    with stopped_at("amendments/order_header", after_writing=True):
        snapshot_top_up(spark, updated_source, settings)
    assert plain(snapshot_top_up(spark, updated_source, march_settings)) == [
        ("order_owner", "28", "insert", 0, 1)
    ]
