"""Row and value counts from Parquet footer statistics, without scanning the data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earnmark.runtime import empty_frame
from earnmark.sources.files import literal_glob

# Without these write options, Parquet omits the null count for columns that contain long strings.
NULL_COUNT_STATS_OPTIONS = {
    "parquet.column.statistics.enabled": "true",
    "parquet.statistics.truncate.length": "1024",
}


def aggregate_from_footers(
    spark: SparkSession,
    agg_fn: Callable[[DataFrame], DataFrame],
    schema: str,
    *folders: str,
) -> DataFrame:
    """Apply ``agg_fn`` to all files under the given folders, using Parquet aggregate pushdown.

    Footers are read by position, so ``schema`` must list the files' leading columns in order.
    Counting a column requires files written with `NULL_COUNT_STATS_OPTIONS`. A pushed-down count is
    null if there are no rows.
    """
    empty_result_df = agg_fn(empty_frame(spark, schema))
    if not folders:
        return empty_result_df
    # Read in a cloned session so that these settings do not affect other reads.
    pushdown_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
    pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    reader = pushdown_session.read.schema(schema).option("recursiveFileLookup", True)
    counts_df = agg_fn(reader.parquet(*map(literal_glob, folders)))
    # A union takes the session of its left side, so the result belongs to the caller's session.
    return empty_result_df.limit(0).union(counts_df)
