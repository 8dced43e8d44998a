"""Mix sources to target weights by entropy balancing (Hainmueller, Political Analysis 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimise relative
entropy to sampling every document once, subject to each source meeting its token target and no rate
exceeding a cap. They have the form ``min(cap, exp(tilt * size))``, with one tilt per source, and
the tilts minimise the convex dual. Long documents therefore gain most when a source is upsampled
and lose most when it is downsampled.

Rates are rounded to copy counts by rejective sampling (Fuller, Biometrika 2009): out of many seeded
random roundings, each source uses the one closest to its target. A row's copy count then depends
only on the row and a few per-source parameters, so texts are neither sorted nor shuffled.

Only scalar aggregates are collected to the driver, so there is no limit on the number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.llm.corpus import row_key, source_key, add_prefix_sums, word_count
from earnmark.operators.skew import expand_copies, lookup
from earnmark.runtime import stage, stage_as_table, union_all

# A source is balanced once its expected token count is within this relative error of its target.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100
# Rates are rounded in fixed point at this resolution, so sums do not depend on partitioning.
STEPS_PER_COPY = 2**24
# Random roundings per half of a source, giving NUM_DRAWS**2 combinations to choose from.
NUM_DRAWS = 32

_BALANCED_COLUMNS = ("stratum", "source_size", "target", "tilt")
_HALF_INDEX_SQL = "int(luck & 1)"


@dataclass(frozen=True)
class Mixture:
    """How many times each row of a table is sampled, as computed by `balance_sources`."""

    # Each ``whole_row`` with ``doc_id``, ``stratum``, ``size``, ``row_key`` and ``luck`` (a hash).
    rows: DataFrame
    # Materialised ``rows`` without ``whole_row``, with identical rows counted in ``repeats``.
    keys: DataFrame
    # Per source: ``source_size``, ``target``, ``tilt`` and the ``draws`` chosen for its two halves.
    sources: DataFrame
    max_copies: int

    def plan(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, rate, copies)`` per row.

        Identical rows are reported separately, with their copies split as evenly as possible.
        """
        quotient = "copies DIV repeats"
        remainder = "copies % repeats"
        shares = self._rounded(self.keys).selectExpr(
            *(
                "doc_id",
                "size",
                "source_size",
                "target",
                "stratum.name AS source",
                "rate",
            ),
            f"stack(2, {quotient}, repeats - {remainder}, {quotient} + 1, {remainder}) AS (share, copies)",
        )
        return expand_copies(shares.filter("copies > 0")).selectExpr(
            *("doc_id", "size", "source_size", "target", "share * size AS taken"),
            *("source", "rate", "int(share) AS copies"),
        )

    def documents(self) -> DataFrame:
        """Return each row, unmodified, repeated as many times as `plan` specifies.

        Rows are replicated map-side. Only duplicate rows are shuffled, unless their keys or the
        sources are too large to broadcast, which Spark decides from their size.
        """
        duplicate_keys = stage_as_table(
            self.keys.filter("repeats > 1").select("row_key", "repeats")
        )
        unique_rows = lookup(self.rows, duplicate_keys, "row_key", how="left_anti")
        unique_copies = self._rounded(
            unique_rows.withColumn("repeats", F.lit(1))
        ).selectExpr("whole_row", "explode(array_repeat(0, int(copies)))")
        deduped = lookup(
            self.rows, duplicate_keys, "row_key", how="inner"
        ).dropDuplicates(["row_key"])
        duplicate_copies = expand_copies(
            self._rounded(deduped)[["whole_row", "copies"]].filter("copies > 0")
        )
        return (
            unique_copies.select("whole_row")
            .union(duplicate_copies)
            .select("whole_row.*")
        )

    def _rounded(self, rows: DataFrame) -> DataFrame:
        with_rates = _add_sampling_rates(rows, self.sources, self.max_copies)
        return with_rates.withColumn(
            "copies", F.expr(_copy_count_sql(f"draws[{_HALF_INDEX_SQL}]"))
        )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``pattern`` over sources by code point, nulls last."""
    sources = docs.select(source_key().alias("stratum")).distinct()
    ranked = add_prefix_sums(sources, [], ["stratum"], rank=F.lit(1))
    weight = F.lit(list(map(float, pattern)))[
        (F.col("rank") % len(pattern)).cast("int")
    ]
    return ranked.select(F.col("stratum.name").alias("source"), weight.alias("weight"))


def balance_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Compute how many times each row is sampled into the mixture.

    A token budget of ``scale`` times the corpus size is split by ``weights(source, weight)``. Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed to
    the other sources. ``size`` is a document's token count and defaults to its word count. A row's
    copy count is its rate rounded up or down. For a source with many documents, the deviation from
    its target is about a thousandth of that of a single random rounding.

    Duplicate rows and rows with a null id are all counted. Null is treated as a regular source.
    Sources without a positive weight are excluded, and multiple weights for a source are summed.
    Null and empty texts have size 0 and are sampled once, unless their source's target is 0. Empty
    input gives no rows. Other columns are preserved regardless of name, and each text is loaded
    fully into memory.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError("scale cannot be negative, and max_copies must be at least 1")
    token_count = (
        word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    rows = docs.select(
        "doc_id",
        source_key().alias("stratum"),
        token_count.alias("size"),
        row_key(docs).alias("row_key"),
        F.struct("*").alias("whole_row"),
    ).withColumn("luck", F.xxhash64(F.lit(seed), "row_key"))
    metadata = rows.drop("whole_row")
    keys = stage(metadata.groupBy(metadata.columns).agg(F.count("*").alias("repeats")))
    histogram = stage(
        keys.groupBy("stratum", "size").agg(F.sum("repeats").alias("count"))
    )
    targets = _allocate_token_budget(_sources(histogram, weights), scale, max_copies)
    balanced = _solve_tilts(histogram, targets, max_copies)
    sources = stage_as_table(
        _select_best_draws(_add_sampling_rates(keys, balanced, max_copies))
    )
    return Mixture(rows, keys, sources, max_copies)


def _sources(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    size_stats = histogram.groupBy("stratum").agg(
        F.expr("sum(size * count) AS source_size"),
        F.expr(
            "try_divide(sum(double(size) * size * count), sum(size * count)) AS typical"
        ),
        F.expr("min(nullif(size, 0)) AS shortest"),
        F.expr("max(size) AS longest"),
    )
    source_weights = weights.groupBy(source_key().alias("stratum")).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    return stage(
        size_stats.join(source_weights, "stratum", "left").withColumn("weight", weight)
    )


def _allocate_token_budget(
    sources: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until the budget is spent."""
    capacity = F.col("source_size") * float(max_copies)
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= capacity
        remaining_budget, uncapped_weight = sources.select(
            F.sum("source_size") * scale
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * tokens_per_weight)
            )
        tokens_per_weight = remaining_budget / uncapped_weight


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("target") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` by Newton's method, with one aggregation per step.

    The gradient of the dual is the expected token count minus the target. The Hessian is diagonal
    because each document has one source. The cap makes the gradient non-smooth, so a step that
    leaves the current bracket falls back to bisection.
    """
    is_at_bound = F.expr(f"target = 0 OR target >= source_size * {max_copies}")
    # This tilt puts every document at the cap, as required for a source at full capacity.
    solved = [targets.filter(is_at_bound).withColumn("tilt", F.lit(float(max_copies)))]
    log_ratio = "ln(target / source_size)"
    unsolved = targets.filter(~is_at_bound).selectExpr(
        *("stratum", "source_size", "target", f"{log_ratio} / typical AS tilt"),
        f"least({log_ratio} / shortest, {log_ratio} / longest) AS low",
        f"greatest({log_ratio} / shortest, {log_ratio} / longest) AS high",
    )
    rate = _sampling_rate(max_copies)
    expected_tokens = rate * F.col("size") * F.col("count")
    is_converged = F.abs("surplus") <= TOLERANCE * F.col("target")
    newton_tilt = "tilt - try_divide(surplus, curvature)"
    for _ in range(MAX_NEWTON_STEPS):
        residuals = stage(
            lookup(histogram, unsolved, "stratum", how="inner")
            .groupBy(*_BALANCED_COLUMNS, "low", "high")
            .agg(
                (F.sum(expected_tokens) - F.col("target")).alias("surplus"),
                F.sum(F.when(rate < max_copies, expected_tokens * F.col("size"))).alias(
                    "curvature"
                ),
            )
        )
        solved.append(residuals.filter(is_converged))
        if residuals.filter(~is_converged).isEmpty():
            tilts = union_all(df.select(*_BALANCED_COLUMNS) for df in solved)
            return stage_as_table(tilts.hint("rebalance"))
        bracketed = residuals.filter(~is_converged).withColumns(
            {
                "low": F.expr("if(surplus < 0, tilt, low)"),
                "high": F.expr("if(surplus > 0, tilt, high)"),
            }
        )
        next_tilt = f"if({newton_tilt} > low AND {newton_tilt} < high, {newton_tilt}, sign(low) * sqrt(low * high))"
        unsolved = bracketed.withColumn("tilt", F.expr(next_tilt)).select(
            *_BALANCED_COLUMNS, "low", "high"
        )
    raise ArithmeticError(f"the tilts did not converge in {MAX_NEWTON_STEPS} steps")


def _add_sampling_rates(
    rows: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Join the source columns, then add ``rate`` and its fixed-point form, ``steps``."""
    with_rates = lookup(rows, sources, "stratum").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return with_rates.withColumn(
        "steps", F.round(F.col("rate") * STEPS_PER_COPY).cast("long")
    )


def _select_best_draws(with_rates: DataFrame) -> DataFrame:
    """For each source, select the ``draws`` (one per half) whose total is closest to the target."""

    def sum_tokens_per_draw(half: int) -> Column:
        sums = (
            f"sum(if({_HALF_INDEX_SQL} = {half}, {_copy_count_sql(draw)} * size, 0))"
            for draw in range(NUM_DRAWS)
        )
        return F.expr(f"array({', '.join(sums)}) AS half_{half}")

    pair_error = "(abs(a + b - target) AS miss, array(i, j) AS draws)"
    errors = f"flatten(transform(half_0, (a, i) -> transform(half_1, (b, j) -> {pair_error})))"
    draw_totals = with_rates.groupBy(*_BALANCED_COLUMNS).agg(
        sum_tokens_per_draw(0), sum_tokens_per_draw(1)
    )
    return draw_totals.selectExpr(
        *_BALANCED_COLUMNS, f"array_min({errors}).draws AS draws"
    )


def _copy_count_sql(draw: int | str) -> str:
    """Return SQL for the total copies of a row and its duplicates, using stochastic rounding."""
    random_offset = f"pmod(xxhash64(luck, {draw}), {STEPS_PER_COPY})"
    return f"((steps * repeats + {random_offset}) DIV {STEPS_PER_COPY})"
