"""Filter rows by calendar month."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.functions.periods import date_literal, timestamp_literal, month_start
from earnmark.settings import Month
from earnmark.sources.schemas import STORED_MONTH

# Sentinel meaning "no month filter" wherever a list of months is expected.
ALL_MONTHS: Sequence[Month] = ()
# Default grouping columns for payouts, which are calculated separately for each group.
PER_MONTH = ("period_start",)


def filter_by_months(
    rows: DataFrame, time_column: str, months: Sequence[Month]
) -> DataFrame:
    """Filter to rows in ``months`` and add ``period_start``, the first day of the row's month.

    Rows with a null timestamp are always dropped. The filters are simple range predicates that
    can be pushed down to a database, and tables partitioned by month get partition pruning.
    """
    event_time = F.col(time_column)
    if not months:
        return rows.filter(event_time.isNotNull()).withColumn(
            "period_start", month_start(event_time)
        )
    if STORED_MONTH in rows.columns:
        rows = rows.filter(
            F.col(STORED_MONTH).isin([date_literal(month.start) for month in months])
        )
    month_starts = [timestamp_literal(month.start) for month in months]
    predicates = [
        (event_time >= start) & (event_time < start + F.expr("INTERVAL 1 MONTH"))
        for start in month_starts
    ]
    # A literal period adds no overhead because the optimizer removes it from every grouping key.
    period_start = (
        date_literal(months[0].start) if len(months) == 1 else month_start(event_time)
    )
    return rows.filter(reduce(or_, predicates)).withColumn("period_start", period_start)
