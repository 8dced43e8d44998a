"""Tests that streaming jobs match the batch result despite out-of-order data and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from earnmark import Settings, sqlspec
from earnmark.catalog import JOBS
from earnmark.plans import profit_cache
from earnmark.sources.cache_files import PayloadFiles
from earnmark.sources.schemas import TABLE_COLUMNS
from earnmark.streaming.commission import stream_standard_ledger
from tests.helpers import assert_equals_sql, run_cases_concurrently, stopped_at

INPUT_TABLES_BY_STREAM = {
    "stream_payment_intake": ["payments"],
    "stream_order_revenue": ["payments"],
    "stream_rolling_refund_rate": ["payments"],
    "stream_overrefunded_charges": ["payments"],
    "stream_rep_accrual": ["payments"],
    "stream_standard_ledger": ["payments"],
    "stream_partner_profit": ["order_header"],
    "stream_order_first_payment": ["order_header", "payments"],
    "stream_owner_alerts": ["order_header", "order_owner"],
}


def write_micro_batch(source: str, input_dir: Path, table: str, batch_id: int) -> None:
    """Write a random third of a table's rows as a new file in the stream's input directory."""
    rows = pq.read_table(f"{source}/{table}.parquet")
    row_batch_ids = np.random.default_rng(len(table)).integers(3, size=len(rows))
    (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        rows.filter(row_batch_ids == batch_id),
        input_dir / f"{table}.parquet" / f"{batch_id}.parquet",
    )


@pytest.fixture(scope="module")
def runs(request, spark, rough, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def assert_stream_matches_sql(name):
        input_dir = base_dir / name
        input_dir.mkdir()
        for table in TABLE_COLUMNS.keys() - INPUT_TABLES_BY_STREAM[name]:
            shutil.copy(f"{rough}/{table}.parquet", input_dir)
        settings = Settings(output=str(input_dir / "output"), stream_files_per_batch=1)
        for batch_ids in ([0, 1], [2]):
            for table in INPUT_TABLES_BY_STREAM[name]:
                for batch_id in batch_ids:
                    write_micro_batch(rough, input_dir, table, batch_id)
            assert_equals_sql(
                JOBS[name](spark, input_dir, settings),
                sqlspec.render_statement(name),
                input_dir,
            )
            # Simulate a crash just before the checkpoint commit, so Spark replays the batch.
            for commit_file in input_dir.glob(
                f"output/streams/*/checkpoint/commits/*{batch_ids[-1]}*"
            ):
                commit_file.unlink()

    yield from run_cases_concurrently(
        request, "test_shuffled_batches_with_a_replay", assert_stream_matches_sql
    )


def test_ledger_stream_recovers_from_failure_between_table_writes(
    spark, worked, settings
):
    with stopped_at("order_totals", after_writing=True):
        stream_standard_ledger(spark, worked, settings)
    ledger_df = stream_standard_ledger(spark, worked, settings)
    assert_equals_sql(
        ledger_df, sqlspec.render_statement("stream_standard_ledger"), worked
    )


def test_profit_stream_loads_cache_and_fingerprints_files_once(
    spark, worked, tmp_path, settings, monkeypatch
):
    calls = []

    def spy_on(target, name):
        original = getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(name) or original(*args)
        )

    spy_on(PayloadFiles, "fingerprint")
    spy_on(profit_cache, "_stored_entries")
    shutil.copy(f"{worked}/profit_payloads.parquet", tmp_path)
    for batch_id in range(3):
        write_micro_batch(worked, tmp_path, "order_header", batch_id)
    single_file_settings = settings.changed(stream_files_per_batch=1)
    assert (
        JOBS["stream_partner_profit"](spark, tmp_path, single_file_settings).count()
        == 6
    )
    assert sorted(calls) == ["_stored_entries", "fingerprint"]
