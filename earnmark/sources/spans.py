"""Build ID range filters so that a job reads only the relevant part of a source.

Spark does not push join keys down to a database or Parquet reader, but it does push comparisons.
The required IDs are therefore covered by a few ranges that can use an index or file statistics.
IDs are assigned sequentially, so one month's IDs are clustered, apart from a few outliers.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limit the number of ranges, since every scanned row is checked against each one.
MAX_ID_RANGES = 16
# Histogram buckets (cells) widen with distance from the median ID, so there are at most 3,500.
CELLS_PER_DOUBLING = 32
NEARBY_ID_DISTANCE = 1024


def compute_id_ranges(
    rows: DataFrame, key: str, max_spans: int = MAX_ID_RANGES
) -> list[tuple[int, int]]:
    """Return ascending ``(first, last)`` ranges that cover every ID in ``rows``.

    Ranges are split at the longest runs of empty buckets, so a few outliers, however distant,
    neither widen the main range nor exhaust ``max_spans``. Nulls are ignored, and the result is
    empty if there are no IDs. Scans ``rows`` twice.
    """
    ids = rows.select(key).dropna()
    offset = (
        F.col(key).cast("double") - ids.select(F.percentile_approx(key, 0.5)).scalar()
    )
    log_distance = F.floor(
        F.log2(1 + F.abs("offset") / NEARBY_ID_DISTANCE) * CELLS_PER_DOUBLING
    )
    bucket = F.when(F.col("offset") < 0, -log_distance).otherwise(log_distance)
    grouped = ids.withColumn("offset", offset).groupBy(bucket.alias("cell"))
    buckets = sorted(
        grouped.agg(F.min(key).alias("first"), F.max(key).alias("last")).collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].cell - buckets[i].cell
    )
    split_points = [
        i for i in indices_by_gap if buckets[i].cell > buckets[i - 1].cell + 1
    ][: max_spans - 1]
    boundaries = sorted({0, *split_points, len(buckets)})
    return [
        (buckets[start].first, buckets[stop - 1].last)
        for start, stop in pairwise(boundaries)
    ]


def build_id_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ID in ``rows`` and can be pushed down to the source."""
    predicates = (
        f"{key} >= {first:d}L AND {key} <= {last:d}L"
        for first, last in compute_id_ranges(rows, key)
    )
    return F.expr(" OR ".join(predicates) or "false")
