"""Helpers for any file system that Spark can access. None of them delete or overwrite data."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_glob(path: str) -> str:
    """Escape a path for readers that treat their argument as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the same form as directory listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_missing_folders(spark: SparkSession, path: str) -> list[str]:
    """Return whichever of a path and its ancestors do not exist, topmost first."""
    (fs, hadoop_path), missing = _resolve_hadoop_path(spark, path), []
    while hadoop_path is not None and not fs.exists(hadoop_path):
        missing.insert(0, hadoop_path.toString())
        hadoop_path = hadoop_path.getParent()
    return missing


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder to a path that must not exist yet."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {path} to {new_path}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file."""
    fs, staging_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    move(spark, f"{path}.draft", path)


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write a new Parquet folder, rebalancing any partitions to avoid small files."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.save(path, "parquet", partitionBy=list(partition_by) or None, **options)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern. A missing folder yields none."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def list_file_metadata(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, int, int]]:
    """Return the name, size and modification time of each matching file."""
    return sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in _glob_status(spark, folder, pattern)
    )


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{literal_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or ()
