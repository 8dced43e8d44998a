"""Parse partner profit cache files and service responses, and resolve lookup outcomes."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.functions.profit_json import (
    extract_bare_number,
    parse_json_amount,
    parse_json_members,
    get_member_value,
)
from earnmark.functions.text import first_matching_label
from earnmark.settings import LookupPolicy

# JSON keys the service is known to use for the profit, in priority order.
PROFIT_KEYS = ("data", "profit", "labProfit", "result")
# Marks a failed lookup in cache files and exported reports.
FAILED_MARKER = "NA"


def latest_cache_entries(members: DataFrame) -> DataFrame:
    """Deduplicate by barcode, keeping the last entry in the file with the highest ``file_id``."""
    latest = members.groupBy(F.col("member.key").alias("barcode")).agg(
        F.max_by("member.value", F.struct("file_id", "place")).alias("value")
    )
    return latest.select(
        "barcode",
        parse_json_amount("value").alias("profit"),
        F.col("value").eqNullSafe(FAILED_MARKER).alias("failed"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with its parsed ``shape`` and ``profit``.

    In order of precedence, the profit is a bare number, the first non-null value among
    `PROFIT_KEYS`, the value of a single-key object, or an object's only numeric value. If the
    selected value is not numeric, the profit is null and the remaining shapes are not tried.
    """

    def get_values(keys):
        return F.transform(keys, lambda key: get_member_value("members", key))

    parsed = responses.withColumns(
        {"bare": extract_bare_number("body"), "members": parse_json_members("body")}
    )
    with_candidates = parsed.withColumns(
        {
            "named": F.get(F.array_compact(get_values(F.lit(list(PROFIT_KEYS)))), 0),
            "values": get_values(F.array_distinct("members.key")),
        }
    ).withColumn(
        "numbers",
        F.filter("values", lambda value: parse_json_amount(value).isNotNull()),
    )
    has_single_number = F.size("numbers") == 1
    shape_conditions = {
        "bare": F.isnotnull("bare"),
        "named": F.isnotnull("named"),
        "single": F.size("values") == 1,
        "only_numeric": has_single_number,
    }
    raw_profit = F.coalesce(
        "bare", "named", F.when(has_single_number, F.get("numbers", 0))
    )
    return with_candidates.select(
        *responses.drop("body").columns,
        first_matching_label(shape_conditions, "unknown").alias("shape"),
        parse_json_amount(raw_profit).alias("profit"),
    )


def summarize_call_history(calls: DataFrame) -> DataFrame:
    """Reduce each barcode's numbered calls to the one that determines the lookup result.

    A client error or a response with a profit is ``final``. Timeouts, server errors and bodies
    without a profit are retryable. The first final call is used, or else the latest call.
    """
    status = F.col("http_status")
    call_no = F.col("call_no")
    is_success = ~status.between(400, 599)
    parsed = parse_responses(
        calls.withColumn("body", F.when(is_success, F.col("body")))
    )
    classified = parsed.withColumn(
        "final",
        F.isnotnull("profit") | F.coalesce(status.between(400, 499), F.lit(False)),
    )
    # Final calls rank highest, earliest first. Retryable calls follow, latest first.
    rank = F.when(F.col("final"), 1 / call_no).otherwise(-1 / call_no)
    return classified.groupBy("barcode").agg(
        F.max_by("profit", rank).alias("profit"),
        F.max_by("call_no", rank).alias("calls"),
        F.max_by("http_status", rank).alias("last_status"),
        F.bool_or("final").alias("final"),
    )


def lookup_outcomes(histories: DataFrame, policy: LookupPolicy) -> DataFrame:
    """Return the outcome and total backoff of each completed lookup, including failed ones."""
    cumulative_backoff = list(
        accumulate(policy.wait_before(n) for n in range(policy.max_calls + 1))
    )
    return histories.select(
        "barcode",
        "profit",
        F.isnull("profit").alias("failed"),
        "calls",
        "last_status",
        F.get(F.lit(cumulative_backoff), "calls").alias("backoff_seconds"),
    )


def count_orders_by_barcode(orders: DataFrame) -> DataFrame:
    """Return the ``order_count`` for each distinct non-null barcode."""
    with_barcode = orders.filter("barcode IS NOT NULL")
    return with_barcode.groupBy("barcode").agg(F.count("*").alias("order_count"))
