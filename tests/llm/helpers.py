"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
LONG_TEXT = " ".join(f"word{n * n % 9973}" for n in range(60_000))
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\n", "a"),
    (None, "a row without an id", "b"),
    (None, None, None),
    (9004, "the very same row twice", "b"),
    (9004, "the very same row twice", "b"),
    (9004, "one id with another text", "b"),
    (-9005, "Ünï 😀 ヌ\x00 İ ß", ""),
    (9006, LONG_TEXT, "c"),
]
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    component content content_hash copies count features fingerprint fold label lane luck preference
    prediction probability rank rest row_key score size slot stratum whole_row a.b
""".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples, padding missing trailing values with nulls."""
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create ``(doc_id, text, source)`` rows with extra columns that operators must tolerate."""
    colliding_columns = {name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES}
    tags = F.create_map(F.lit("k"), F.lit(1))
    return table(spark, rows, **DOCUMENT_TYPES).withColumns(
        {**colliding_columns, "tags": tags}
    )


def assert_columns_preserved(
    result_df: DataFrame, docs: DataFrame, replaced: Iterable[str] = ()
) -> None:
    assert result_df.drop(*replaced).dtypes == docs.drop(*replaced).dtypes
    preserved_columns = [
        f"`{name}`" for name in COLLIDING_COLUMN_NAMES if name not in replaced
    ]
    assert {
        value for row in result_df.select(preserved_columns).collect() for value in row
    } == {"mine"}


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ren", "sta", "the", "on", "é", "ber", "ti"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
