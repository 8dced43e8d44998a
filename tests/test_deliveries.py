"""Tests for feed batches: duplicate keys are rejected, and accepted batches drive the payout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earnmark.cli import EXIT_BLOCKED, main
from earnmark.plans.archive import month_input_archive
from earnmark.plans.feeds import FeedBatch, feed_delivery_run, feed_load
from earnmark.plans.monthly import standard_summary
from earnmark.sources import publishing
from earnmark.sources.constraints import MAX_REPORTED_KEYS, RepeatedKeys
from tests.helpers import arrow_table, feeds, measured, plain
from tests.test_monthly_run import EXPECTED_REPORTS, read_stored_reports
from tests.worked_month import DEFAULT_TIMESTAMP


def test_overlapping_feeds_leave_load_and_reports_unchanged(
    spark, worked, tmp_path, settings
):
    payments, charges = (
        pq.read_table(f"{worked}/{n}.parquet") for n in ("payments", "charges")
    )
    sources = feeds(tmp_path, "payments", early=payments[:5], late=payments[5:])
    sources |= feeds(tmp_path, "charges", early=charges[:3], late=charges[3:])
    settings = settings.changed(sources=sources)
    assert plain(feed_delivery_run(spark, worked, settings)) == [
        ("charges", 19, 0, 0, True, 79.52),
        ("payments", 15, 0, 0, True, 79.52),
    ]
    assert read_stored_reports(spark, settings) == EXPECTED_REPORTS
    loaded_paths = set(Path(settings.output, "loaded").rglob("*"))

    deleted_payment = arrow_table(
        "payments",
        [(0, 1, 1000, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP)],
    )
    feeds(tmp_path, "payments", early=payments, late=deleted_payment)
    feeds(tmp_path, "charges", early=charges[:3], late=charges[2:])
    assert plain(FeedBatch(spark, worked, settings).load().pay()) == [
        ("charges", 20, 1, 0, False, 79.52),
        ("payments", 16, 1, 1, False, 79.52),
    ]
    assert plain(spark.read.parquet(f"{settings.output}/quarantine/repeated_keys")) == [
        ("charges", 3, 2, ["early", "late"], False),
        ("payments", 0, 2, ["early", "late"], True),
    ]
    with pytest.raises(
        RepeatedKeys, match=r"charge_id: 3 in \['early', 'late'\]"
    ) as excinfo:
        feed_delivery_run(spark, worked, settings)
    assert excinfo.value.keys == {"charges": [3], "payments": [0]}
    # Reading the feeds directly, without loading them, must not bypass the duplicate key check.
    with pytest.raises(RepeatedKeys):
        standard_summary(spark, worked, settings)
    assert set(Path(settings.output, "loaded").rglob("*")) == loaded_paths
    assert read_stored_reports(spark, settings) == EXPECTED_REPORTS


def test_single_feed_quarantines_all_duplicate_keys_and_reports_lowest(
    spark, tmp_path, settings
):
    samples = arrow_table("samples", [(n % 50,) for n in range(100)] + [(None,)] * 2)
    owners = arrow_table("order_owner", [("1", 101)] * 2)
    sources = feeds(tmp_path, "samples", lab=samples) | feeds(
        tmp_path, "order_owner", crm=owners
    )
    with pytest.raises(RepeatedKeys, match="samples repeats 50 values") as excinfo:
        feed_load(spark, tmp_path, settings.changed(sources=sources))
    assert excinfo.value.keys == {"samples": list(range(MAX_REPORTED_KEYS))}
    assert (
        spark.read.parquet(f"{settings.output}/quarantine/repeated_keys").count() == 50
    )
    assert not Path(settings.output, "loaded").exists()


def test_load_scans_feeds_and_staged_copy_once_each(spark, tmp_path, settings):
    charges = arrow_table("charges", [(n, n, "usd") for n in range(3000)])
    sources = feeds(tmp_path, "charges", early=charges[:1000], late=charges[1000:])
    with measured(spark) as metrics:
        FeedBatch(spark, tmp_path, settings.changed(sources=sources)).load().or_raise()
    assert (
        spark.read.parquet(f"{settings.output}/loaded/charges.parquet").count() == 3000
    )
    assert metrics.rows_read < 2 * 3000 + 20


def test_counts_handle_null_keys_hot_keys_and_empty_or_keyless_tables(
    spark, tmp_path, settings
):
    rows_by_table = {
        "charges": [(None, 1), (None, 2), (1, 1), (2, None), (2, 5), *[(3, None)] * 40],
        "samples": [(None,), (1,)],
        "customers": [],
        "order_owner": [("1", 101)] * 2,
        "order_items": [],
    }
    sources = {}
    for name, rows in rows_by_table.items():
        sources |= feeds(tmp_path, name, only=arrow_table(name, rows))
    batch = FeedBatch(spark, tmp_path, settings.changed(sources=sources)).load()
    assert batch.refusal.keys == {"charges": [2, 3]}
    assert plain(batch.pay()) == [
        ("charges", 45, 2, 1, False, 0),
        ("customers", 0, 0, 0, False, 0),
        ("order_items", 0, 0, 0, False, 0),
        ("order_owner", 2, 0, 0, False, 0),
        ("samples", 2, 0, 0, False, 0),
    ]


def test_cli_payout_uses_last_accepted_load(spark, worked, tmp_path, settings, capsys):
    charges = pq.read_table(f"{worked}/charges.parquet")
    (feed,) = feeds(tmp_path, "charges", billing=charges)["charges"]
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        f'[sources.charges]\nformat = "parquet"\noptions.path = "{feed.options["path"]}"\n'
    )
    common_args = [
        "--source",
        worked,
        "--output",
        settings.output,
        "--config",
        str(config_path),
    ]
    assert main(["run", "feed_load", *common_args], spark) == 0

    feeds(tmp_path, "charges", billing=charges.take([0, 0]))
    assert main(["run", "feed_delivery_run", *common_args], spark) == EXIT_BLOCKED
    assert "charges repeats 1 values of charge_id: 1 " in capsys.readouterr().err
    assert not read_stored_reports(spark, settings)

    assert main(["run", "monthly_payout_run", "--loaded", *common_args], spark) == 0
    assert read_stored_reports(spark, settings) == EXPECTED_REPORTS


def test_reports_are_recovered_without_rerun_after_interrupted_publish(
    spark, worked, tmp_path, settings, monkeypatch
):
    charges = pq.read_table(f"{worked}/charges.parquet")
    original_move = publishing.move
    settings = settings.changed(sources=feeds(tmp_path, "charges", billing=charges))

    def failing_move(spark, path, new_path):
        if new_path == f"{settings.output}/reports/2026-02":
            raise KeyboardInterrupt
        original_move(spark, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publishing, "move", failing_move)
        feed_delivery_run(spark, worked, settings)
    assert not read_stored_reports(spark, settings)
    assert (
        main(["locate", f"{settings.output}/reports/2026-02/partner_summary"], spark)
        == 0
    )
    assert read_stored_reports(spark, settings) == EXPECTED_REPORTS


def test_rejects_archive_source_that_would_override_load(
    spark, worked, tmp_path, settings
):
    month_input_archive(spark, worked, settings)
    sources = feeds(tmp_path, "charges", billing=arrow_table("charges", []))
    archive_path = f"{settings.output}/archives/2026-02"
    with pytest.raises(ValueError, match="would outrank the load"):
        feed_delivery_run(spark, archive_path, settings.changed(sources=sources))
