"""Token statistics from an exact histogram of encoded lengths.

The corpus is scanned once. Suffix sums over the histogram then give totals, quantiles and the
number of tokens retained after truncation at any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.llm.corpus import add_prefix_sums
from earnmark.runtime import stage


def length_histogram(docs: DataFrame, encoded_length: Column) -> DataFrame:
    """Return one row per distinct ``length``, with its ``documents`` count and these aggregates:

    - ``documents_at_least``, ``tokens_at_least``: totals over documents of at least this length.
    - ``truncated_tokens``: tokens retained if every document is truncated to this length.
    - ``share_at_most``: the fraction of documents of at most this length.
    - ``total_documents``, ``total_tokens``: corpus totals, the same in every row.

    Duplicate rows are each counted. A null length is treated as 0. Empty input gives no rows, and
    only the columns referenced by ``encoded_length`` are read.
    """
    lengths = docs.select(
        F.coalesce(encoded_length.cast("long"), F.lit(0)).alias("length")
    )
    bins = stage(lengths.groupBy("length").agg(F.count("*").alias("documents")))
    tokens = F.col("length") * F.col("documents")
    total_documents, total_tokens = bins.select(
        F.sum("documents"), F.sum(tokens)
    ).first()
    keyed_bins = bins.withColumn("place", -F.col("length"))
    suffix_sums = add_prefix_sums(
        keyed_bins, [], ["place"], longer=F.col("documents"), beyond=tokens
    )
    totals = {"total_documents": total_documents, "total_tokens": total_tokens}
    total_cols = {name: F.lit(total).cast("long") for name, total in totals.items()}
    return suffix_sums.withColumns(total_cols).selectExpr(
        "length",
        "documents",
        "longer + documents AS documents_at_least",
        "beyond + length * documents AS tokens_at_least",
        "total_tokens - beyond + length * longer AS truncated_tokens",
        "(total_documents - longer) / total_documents AS share_at_most",
        *totals,
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, documents_cut, tokens_lost, tokens_kept)`` per distinct limit."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limits_array = F.lit(sorted(set(limits))).cast("array<bigint>")
    over_limit_totals = (
        histogram.withColumn("context_limit", F.explode(limits_array))
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.expr(
                "max(if(length > context_limit, documents_at_least, 0)) AS documents_cut"
            ),
            F.expr(
                "max(if(length > context_limit, tokens_at_least, 0)) AS their_tokens"
            ),
        )
    )
    return over_limit_totals.selectExpr(
        "context_limit",
        "documents_cut",
        "their_tokens - context_limit * documents_cut AS tokens_lost",
        "total_tokens - tokens_lost AS tokens_kept",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return ``(share, length)``: the smallest length covering at least that share of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share must lie between 0 and 1")
    probabilities_array = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(16,15)>"
    )
    return (
        histogram.withColumn("share", F.explode(probabilities_array))
        .filter(
            "total_documents - documents_at_least + documents >= share * total_documents"
        )
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )
