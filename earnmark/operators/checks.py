"""The checks that stand between the inputs and the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from earnmark.functions.money import coalesce_zero
from earnmark.operators.orders import PARTNER, STANDARD
from earnmark.operators.splits import is_complete_rule

RULES = "rules"

# In the order in which they stop a strict run.
CHECKS = (
    (STANDARD, "missing_sample"),
    (PARTNER, "unowned"),
    (STANDARD, "placeholder_owner"),
    (STANDARD, "unresolved_role"),
    (RULES, "bad_rule"),
    (STANDARD, "bad_fee"),
    (STANDARD, "null_customer"),
    (PARTNER, "placeholder_owner"),
    (PARTNER, "unresolved_role"),
    (PARTNER, "null_customer"),
)
# How many offenders of one check are shown to the person who must fix them.
MAX_EXAMPLES_SHOWN = 50
MAX_MISSING_SAMPLES_SHOWN = 100


class PayoutBlocked(RuntimeError):
    """A check failed in a run that may not pay around bad data.

    ``orders`` are the first offending orders, with what it takes to trace and mend them.
    """

    def __init__(
        self,
        channel: str,
        problem: str,
        rows: int,
        offender_ids: list[int],
        orders: list[Row],
    ):
        headline = (
            f"check '{channel} {problem}' failed on {rows} rows; "
            f"offending ids: {', '.join(map(str, offender_ids))}"
        )
        lines = [
            ", ".join(f"{k}={v}" for k, v in order.asDict().items()) for order in orders
        ]
        super().__init__("\n  ".join([headline, *lines]))
        self.channel, self.problem = channel, problem
        self.offender_ids = offender_ids
        self.orders = orders


def _find_violations(rows: DataFrame, channel: str, problem: Column) -> DataFrame:
    ids = [
        name if name in rows.columns else F.lit(None).cast("bigint").alias(name)
        for name in ("order_id", "sample_id", "sales_user_id", "rule_seq")
    ]
    found = rows.select(
        F.lit(channel).alias("channel"), problem.alias("problem"), *ids, "copies"
    )
    return found.filter("problem IS NOT NULL")


def standard_failed_check() -> Column:
    """The check that a priced standard claim fails. Having no rep is none: it just pays nobody."""
    return F.expr("nullif(coalesce(problem, if(bad_fee, 'bad_fee', NULL)), 'unowned')")


def standard_violations(priced_claims: DataFrame) -> DataFrame:
    return _find_violations(priced_claims, STANDARD, standard_failed_check())


def partner_violations(claims: DataFrame) -> DataFrame:
    return _find_violations(claims, PARTNER, F.col("problem"))


def rule_violations(rules: DataFrame) -> DataFrame:
    incomplete = rules.filter(~is_complete_rule()).selectExpr(
        "rule_seq", "1L AS copies"
    )
    return _find_violations(incomplete, RULES, F.lit("bad_rule"))


def summarize_checks(violations: DataFrame) -> DataFrame:
    """One row per check, passed or not, marking the one that stops a strict run."""
    counts = [
        coalesce_zero(
            F.expr(f"sum(copies) FILTER (WHERE channel = '{c}' AND problem = '{p}')")
        )
        for c, p in CHECKS
    ]
    channels, problems = (F.lit(list(names)) for names in zip(*CHECKS))
    tally = violations.agg(F.array(*counts).alias("counts")).selectExpr(
        "posexplode(counts) AS (place, violations)",
        "array_position(transform(counts, n -> n > 0), true) AS first_failed",
    )
    check_no = F.col("place") + 1
    return tally.select(
        check_no.alias("check_no"),
        F.get(channels, "place").alias("channel"),
        F.get(problems, "place").alias("problem"),
        "violations",
        (check_no == F.col("first_failed")).alias("stops_run"),
        (F.col("first_failed") == 0).alias("may_publish"),
    )


def sample_violations(violations: DataFrame) -> DataFrame:
    """The lowest distinct offenders of each failed check, with its full number of rows."""
    check = ["channel", "problem"]
    about_sample = F.col("problem") == "missing_sample"
    offenders = violations.select(
        *check,
        F.when(about_sample, F.col("sample_id"))
        .otherwise(F.coalesce("order_id", "rule_seq"))
        .alias("offender_id"),
        F.when(~about_sample, F.col("sales_user_id")).alias("sales_user_id"),
    ).distinct()
    lowest_first = Window.partitionBy(*check).orderBy("offender_id", "sales_user_id")
    example_no = F.col("example_no")
    examples = (
        offenders.withColumn("example_no", F.row_number().over(lowest_first))
        # A constant bound lets every task cut its own rows before the shuffle.
        .filter(example_no <= MAX_MISSING_SAMPLES_SHOWN).filter(
            about_sample | (example_no <= MAX_EXAMPLES_SHOWN)
        )
    )
    totals = violations.groupBy(*check).agg(F.sum("copies").alias("total_rows"))
    return examples.join(totals, check).select(
        *check, "example_no", "offender_id", "sales_user_id", "total_rows"
    )


def raise_on_violation(violations: DataFrame, orders: DataFrame) -> None:
    """Raise `PayoutBlocked` for the first check that fails, if any does."""
    failed = summarize_checks(violations).filter("stops_run").first()
    if failed is None:
        return
    of_check = (F.col("channel") == failed.channel) & (
        F.col("problem") == failed.problem
    )
    examples = sample_violations(violations.filter(of_check)).take(
        MAX_MISSING_SAMPLES_SHOWN
    )
    offender_ids = sorted({example.offender_id for example in examples})
    claims = violations.filter(of_check).select("order_id", "sales_user_id").distinct()
    headers = orders.select(
        "order_id", "sample_id", "barcode", "customer_id", "created_date"
    )
    first_claims = claims.orderBy(claims.columns).limit(MAX_EXAMPLES_SHOWN)
    shown = (
        first_claims.join(headers, "order_id")
        .orderBy(claims.columns)
        .take(MAX_EXAMPLES_SHOWN)
    )
    raise PayoutBlocked(
        failed.channel, failed.problem, failed.violations, offender_ids, shown
    )
