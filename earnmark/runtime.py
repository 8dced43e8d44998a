"""Helpers for materializing intermediate results and running Spark actions concurrently."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a session that runs in one JVM may leave the setting out, and gets a temporary folder.
    """
    context = spark.sparkContext
    with _folder_lock:
        if context.getCheckpointDir() is None:
            folder = spark.conf.get("spark.checkpoint.dir", None)
            if not folder and not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by the cluster"
                )
            context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="earnmark-"))
        return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/earnmark-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like `stage`, but as Parquet, so Spark has size statistics for join planning."""
    path = new_scratch_folder(rows.sparkSession)
    rows.write.save(path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer knows is empty and that needs no Python worker."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions in a thread pool to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
