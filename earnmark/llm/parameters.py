"""Read and write a fitted model's arrays as one Parquet row, on any Spark-supported file system."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from earnmark.llm.batches import list_array
from earnmark.sources.files import literal_glob


def write_parameters(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    row = {name: list_array(values, [len(values)]) for name, values in arrays.items()}
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def read_parameters(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    row = spark.read.parquet(literal_glob(path)).toArrow()
    return {name: pc.list_flatten(row[name]).to_numpy() for name in row.column_names}
