"""Structured Streaming runner with exactly-once writes to stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import coalesce_zero
from earnmark.runtime import stage
from earnmark.session import STATE_STORE_CONF
from earnmark.settings import Settings
from earnmark.sources.store import Store, StoredTable
from earnmark.sources.tables import Tables

# Processes one micro-batch. Its label is stable across replays, so tables can skip duplicates.
BatchHandler = Callable[[DataFrame, str], None]

_session_lock = threading.Lock()


@contextmanager
def _use_off_heap_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs so that a starting query inherits them."""
    with _session_lock:
        missing_keys = [
            name for name in STATE_STORE_CONF if spark.conf.get(name, None) is None
        ]
        for name in missing_keys:
            spark.conf.set(name, STATE_STORE_CONF[name])
        try:
            yield
        finally:
            for name in missing_keys:
                spark.conf.unset(name)


class Stream:
    """A streaming job's input tables and the directory for its checkpoint and stored tables."""

    def __init__(self, spark: SparkSession, source: str, settings: Settings, name: str):
        self.tables = Tables(spark, source, settings)
        self.output = Store(spark, settings.output)
        self.store = Store(spark, self.output.path("streams", name))
        self._interval = settings.stream_interval

    def run(self, rows: DataFrame, handler: BatchHandler) -> None:
        """Run the stream in append mode, passing each micro-batch to ``handler``."""
        self._run(rows, handler, "append")

    def run_aggregate(self, aggregate_df: DataFrame, handler: BatchHandler) -> None:
        """Run the stream in update mode, passing each micro-batch's updated groups to ``handler``.

        Spark commits aggregation state while the groups are computed. Staging them makes that
        happen exactly once, even if the handler skips a batch that it has already written.
        """
        self._run(
            aggregate_df,
            lambda batch_df, label: handler(stage(batch_df), label),
            "update",
        )

    def _run(self, rows: DataFrame, handler: BatchHandler, output_mode: str) -> None:
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode(output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", self.store.path("checkpoint"))
            .trigger(**trigger)
        )
        with _use_off_heap_state_store(rows.sparkSession):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def add_to_totals(totals: StoredTable, delta_df: DataFrame, batch_label: str) -> None:
    """Add a micro-batch's sums (one row per key) to the stored totals and upsert the result."""
    if totals.holds(batch_label):
        return
    if totals.exists():
        delta_df = stage(delta_df)
        sum_cols = [
            (name, dtype) for name, dtype in delta_df.dtypes if name not in totals.key
        ]
        stored_df = totals.read_among(delta_df) if totals.range_by else totals.read()
        previous_df = stored_df.select(
            *totals.key, F.struct(*(name for name, _ in sum_cols)).alias("before")
        )
        delta_df = delta_df.join(previous_df, list(totals.key), "left").select(
            *totals.key,
            *(
                (F.col(c) + coalesce_zero(f"before.{c}")).cast(dtype).alias(c)
                for c, dtype in sum_cols
            ),
        )
    totals.upsert(delta_df, batch_label)
