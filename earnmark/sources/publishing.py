"""Atomic publishing for downstream consumers: plain folders that always hold exactly one version.

A new version is written in full under ``<output>/history``, then renamed to a pending path next to
the target folder. The old version is moved to the history, as nothing is ever deleted, and the new
one is renamed into place. If the process is killed just before that final rename, the next reader
or writer completes it. This requires atomic folder renames and one writer per folder at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from earnmark.sources.files import (
    exists,
    literal_glob,
    list_missing_folders,
    move,
    write_parquet,
)
from earnmark.sources.store import Store


@contextmanager
def replacing(store: Store, *names: object) -> Iterator[str]:
    """Yield a staging path that replaces the named folder if the block exits without error."""
    spark, folder = store.spark, store.path(*names)
    history_prefix = store.path(
        "history", *names, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    )
    yield f"{history_prefix}-draft"
    recover_interrupted_publish(spark, folder)
    if exists(spark, _pending_path(folder)):
        move(spark, _pending_path(folder), f"{history_prefix}-overtaken")
    has_previous_version = exists(spark, folder)
    move(spark, f"{history_prefix}-draft", _pending_path(folder))
    if has_previous_version:
        move(spark, folder, f"{history_prefix}-replaced")
    recover_interrupted_publish(spark, folder)


def recover_interrupted_publish(spark: SparkSession, path: str) -> None:
    """Complete any interrupted publish that left the path or one of its ancestors missing."""
    for folder in list_missing_folders(spark, path):
        if exists(spark, _pending_path(folder)):
            try:
                move(spark, _pending_path(folder), folder)
            except OSError:
                # The writer and a reader may race here, and only one rename needs to succeed.
                if not exists(spark, folder):
                    raise


def _pending_path(folder: str) -> str:
    """Return the path for a complete, unpublished version. Parquet readers ignore such names."""
    parent, separator, name = folder.rpartition("/")
    return f"{parent}{separator}_{name}.next"


def publish(rows: DataFrame, store: Store, *names: object) -> DataFrame:
    """Replace the named Parquet folder and return the rows read back from it."""
    with replacing(store, *names) as staging_path:
        write_parquet(rows, staging_path)
    return read_published(rows, store, *names)


def read_published(template_df: DataFrame, store: Store, *names: object) -> DataFrame:
    """Read a published folder with the schema of ``template_df``, even if it has no rows."""
    recover_interrupted_publish(store.spark, store.path(*names))
    df = store.spark.read.schema(template_df.schema).parquet(
        literal_glob(store.path(*names))
    )
    # Spark puts partition columns last, so restore the column order.
    return df if df.columns == template_df.columns else df.select(template_df.columns)
