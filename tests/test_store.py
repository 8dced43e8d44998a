"""Tests for stored table read consistency after committed, replayed and failed writes."""

from pathlib import Path

import pytest

from earnmark.sources import publishing, store
from earnmark.sources.publishing import publish, read_published
from earnmark.sources.store import Store
from earnmark.streaming.runner import add_to_totals
from tests.helpers import measured, plain


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **table_options: Store(spark, tmp_path / "odd [name] {x}").table(
        "prices", **table_options
    )


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS prices(id, price)"
    )


def test_unwritten_table_is_empty_with_schema_and_raises_without(open_table):
    assert open_table(schema="id int").read().collect() == []
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_uncommitted_write_is_not_visible(open_table, rows):
    open_table().replace(rows("(1, 10)"))
    uncommitted_dir = open_table().replace(rows("(1, 20)")).current_folders()[0]
    Path(uncommitted_dir, "_SUCCESS").unlink()
    assert plain(open_table().read()) == [(1, 10)]

    open_table().replace(rows("(2, 30)"))
    assert plain(open_table().read()) == [(2, 30)]


def test_stale_writer_raises_concurrent_write_error(open_table, rows):
    stale_table = open_table()
    open_table().append(rows("(1, 10)"), "theirs")
    with pytest.raises(store.ConcurrentWriteError):
        stale_table.append(rows("(1, 10)"), "mine")


def test_upsert_inserts_updates_and_deletes_across_compaction(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    steps = [
        ("(1, 10), (2, 20), (3, 30)", [(1, 10), (2, 20), (3, 30)]),
        ("(1, 11), (2, NULL)", [(1, 11), (3, 30)]),
        ("(2, 22), (9, NULL), (3, NULL)", [(1, 11), (2, 22)]),
        ("(4, 40)", [(1, 11), (2, 22), (4, 40)]),
        ("(1, NULL), (4, 41)", [(2, 22), (4, 41)]),
    ]
    for batch_id, (values, expected) in enumerate(steps):
        open_table(key=["id"]).upsert(
            rows(values), f"batch-{batch_id}", delete_if="price IS NULL"
        )
        assert plain(open_table(key=["id"]).read()) == expected
    assert len(open_table().current_folders()) == 2

    replayed_table = open_table(key=["id"]).upsert(rows(steps[0][0]), "batch-0")
    assert plain(replayed_table.read()) == steps[-1][1]


def test_batches_read_and_rewrite_only_affected_range_partitions(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 8)
    distant_id = 5 * store.IDS_PER_RANGE
    totals_table = open_table(key=["id"], range_by="id")
    add_to_totals(totals_table, rows(f"(1, 10), ({distant_id}, 70)"), "first")
    unaffected_files = totals_table.read_among(rows(f"({distant_id}, 0)")).inputFiles()
    for batch_id in range(40):
        add_to_totals(totals_table, rows(f"({batch_id % 2}, 1)"), f"batch-{batch_id}")
        assert len(totals_table.current_folders()) <= 8 + 1

    reopened_table = open_table(key=["id"], range_by="id")
    assert plain(reopened_table.read()) == [(0, 20), (1, 30), (distant_id, 70)]
    assert (
        reopened_table.read_among(rows(f"({distant_id}, 0)")).inputFiles()
        == unaffected_files
        != []
    )
    lookup_df = reopened_table.read_among(rows("(1, 0)"))
    assert plain(lookup_df) == [(1, 30)] and all(
        "id_range=0/" in path for path in lookup_df.inputFiles()
    )


def test_key_lookup_uses_single_scan(spark, open_table, rows):
    prices_table = open_table(key=["id"], range_by="id")
    initial_df = spark.range(1000).selectExpr("int(id) AS id", "10 AS price")
    prices_table.upsert(initial_df).upsert(
        initial_df.withColumn("price", initial_df.price + 1)
    )
    with measured(spark) as metrics:
        assert plain(prices_table.read_among(rows("(7, 0)"))) == [(7, 11)]
    assert metrics.rows_read <= 2000


def test_single_scan_matches_default_read_for_null_duplicate_and_deleted_keys(
    open_table, rows
):
    prices_table = open_table(key=["id"], range_by="id")
    prices_table.append(
        rows("(1, 10), (1, 10), (2, 20), (2, 21), (3, 30), (4, 40), (NULL, 1)")
    )
    prices_table.upsert(rows("(2, 22), (3, 31), (5, 50), (NULL, 2)"))
    prices_table.upsert(
        rows("(3, NULL), (4, NULL), (5, 51), (NULL, 3)"), delete_if="price IS NULL"
    )
    prices_table.append(rows("(4, 41), (NULL, 4)"))
    non_null_key_rows = [(1, 10), (1, 10), (2, 22), (4, 41), (5, 51)]
    expected = [(None, 1), (None, 3), (None, 4), *non_null_key_rows]
    assert (
        plain(prices_table.read(in_one_scan=True))
        == plain(prices_table.read())
        == expected
    )
    keys_df = rows("(1, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, 0), (NULL, 0)")
    assert plain(prices_table.read_among(keys_df)) == non_null_key_rows
    assert plain(prices_table.read_among(keys_df.limit(0))) == []


def test_appended_rows_are_compacted(open_table, rows, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    for batch_id in range(5):
        log_table = open_table(range_by="id").append(
            rows(f"(-1, {batch_id})"), f"batch-{batch_id}"
        )
    assert len(log_table.current_folders()) == 1
    assert plain(log_table.read()) == [(-1, batch_id) for batch_id in range(5)]
    assert plain(log_table.written_as("batch-4")) == [(-1, 4)]


def test_publish_rolls_back_to_previous_version_when_rename_fails(
    spark, tmp_path, rows, monkeypatch
):
    output_store = Store(spark, tmp_path / "odd [name] {x}")
    original_move = publishing.move
    published_df = publish(rows("(1, 10)"), output_store, "prices")

    def failing_move(spark, path, new_path):
        if path.endswith("-draft"):
            raise OSError("stopped by the test")
        original_move(spark, path, new_path)

    monkeypatch.setattr(publishing, "move", failing_move)
    with pytest.raises(OSError):
        publish(rows("(2, 20)"), output_store, "prices")
    assert plain(published_df) == [(1, 10)]


def test_deleted_key_can_be_reinserted(open_table, rows):
    prices_table = open_table(key=["id"]).append(rows("(1, 10), (2, 20)"))
    prices_table.upsert(rows("(1, 11)")).upsert(
        rows("(1, 0)"), delete_if="true"
    ).append(rows("(1, 12)"))
    assert plain(prices_table.read()) == [(1, 12), (2, 20)]
    assert plain(prices_table.written_after(2)) == [(1, 0, 3), (1, 12, 4)]


@pytest.mark.parametrize("renames_made", [0, 1, 2])
def test_publish_is_atomic_when_interrupted_between_renames(
    spark, tmp_path, rows, monkeypatch, renames_made
):
    output_store = Store(spark, tmp_path)
    original_move = publishing.move
    completed_moves = []

    def publish_reports(price):
        with publishing.replacing(output_store, "reports", "may") as staging_dir:
            for name in ("first", "second"):
                rows(f"(1, {price})").write.parquet(f"{staging_dir}/{name}")

    def read_prices():
        read_args = (rows("(1, 0)"), output_store, "reports", "may")
        return [
            read_published(*read_args, name).first().price
            for name in ("second", "first")
        ]

    def interrupted_move(*args):
        if len(completed_moves) == renames_made:
            raise KeyboardInterrupt
        completed_moves.append(original_move(*args))

    publish_reports(10)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publishing, "move", interrupted_move)
        publish_reports(20)
    assert read_prices() == ([20, 20] if renames_made == 2 else [10, 10])
    publish_reports(30)
    assert read_prices() == [30, 30]
    assert [path.name for path in (tmp_path / "reports").iterdir()] == ["may"]
