"""Test source targets, tilted sampling rates and rounding against non-Spark reference values."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from earnmark.llm.corpus import read_table
from earnmark.llm.mixing import NUM_DRAWS, STEPS_PER_COPY, balance_sources
from earnmark.llm.queries import source_mixture, build_training_mixture
from tests.helpers import to_multiset, configured
from tests.llm.helpers import (
    MULTI_PARTITION_CONF,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    table,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_balanced(plan, targets, cap):
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        size, rate, copies = np.array(
            [(row.size, row.rate, row.copies) for row in rows]
        ).T
        assert all(row.target == pytest.approx(target) for row in rows)
        assert {row.source_size for row in rows} == {size.sum()}
        assert size @ rate == pytest.approx(target, rel=1e-5)
        assert abs(sum(row.taken for row in rows) - target) <= size.max()
        assert np.all(abs(copies - rate) < 1) and copies.max() <= cap
        is_unclamped = (size > 0) & (rate > 0) & (rate < cap)
        tilts = np.log(rate[is_unclamped]) / size[is_unclamped]
        assert np.allclose(tilts, tilts[:1])


def test_query_meets_every_target(spark, supplied):
    docs_table = pq.read_table(
        f"{supplied}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = [tuple(row.values()) for row in docs_table.to_pylist()]
    plan = source_mixture(spark, supplied).collect()
    assert to_multiset(row[:2] for row in plan) == to_multiset(
        (row[0], count_words(row[1])) for row in rows
    )
    assert_balanced(plan, reference_targets(rows), cap=2)


def test_small_sources_with_long_documents_meet_targets_within_tolerance(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.lognormvariate(5.5, 0.9)), f"s{n % 12}") for n in range(480)
    ]
    sampled_words = Counter()
    for row in build_training_mixture(documents(spark, rows)).plan().collect():
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(reference_targets(rows), rel=0.01)


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    # The last two sources sort in opposite orders by code point and by UTF-16 code unit.
    sources = ["a", "a", "a", "B", None, "～", "😀"]
    rows = [(n, "w " * rng.randrange(2000), rng.choice(sources)) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        *[(7, "a hot repeated row", "a")] * 100,
        (8, None, "wordless"),
    ]
    docs = documents(spark, rows)
    mixture = build_training_mixture(docs)
    plan_rows = mixture.plan().collect()
    assert_balanced(plan_rows, reference_targets(rows), cap=2)
    with configured(spark, MULTI_PARTITION_CONF):
        repartitioned_plan = build_training_mixture(documents(spark, rows[::-1])).plan()
        assert to_multiset(repartitioned_plan.collect()) == to_multiset(plan_rows)

    mixed_df = mixture.documents()
    expected = to_multiset(
        (r.doc_id, r.size, r.source) for r in plan_rows for _ in range(r.copies)
    )
    assert (
        to_multiset(
            (row.doc_id, count_words(row.text), row.source)
            for row in mixed_df.collect()
        )
        == expected
    )
    assert_columns_preserved(mixed_df, docs)


def test_custom_weights_and_sizes_meet_extreme_targets(spark):
    sizes = [1, 2, 7, 90, 900, 9000]
    rows = [
        (size, None, source)
        for source in ("most", "least", "unlisted")
        for size in sizes
    ]
    weight_rows = [("most", 39_998), ("least", 1), ("least", 1), ("absent", 5)]
    weights = table(spark, weight_rows, source=pa.string(), weight=pa.int64())
    plan = balance_sources(
        documents(spark, rows), weights, 4 / 3, 4, size=F.col("doc_id")
    ).plan()
    assert_balanced(plan.collect(), {"most": 39_998, "least": 2, "unlisted": 0}, cap=4)


def test_source_of_identical_rows_meets_target(spark):
    column_exprs = ("1L AS doc_id", "'the same row' AS text", "'a' AS source")
    mixture = build_training_mixture(spark.range(30_000).selectExpr(*column_exprs))
    assert to_multiset(mixture.plan().select("copies").collect()) == {
        (1,): 15_000,
        (2,): 15_000,
    }
    assert mixture.documents().count() == 45_000


def test_texts_are_read_once_and_not_shuffled(spark, supplied):
    mixture = build_training_mixture(read_table(spark, supplied, "documents"))
    # The sources fit under this broadcast threshold, but the documents do not.
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "64k",
        "spark.sql.maxPlanStringLength": "1m",
    }
    with configured(spark, conf):
        mixed_df = mixture.documents()
        copy_counts = Counter(row.doc_id for row in mixed_df.collect())
        plan = mixed_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert copy_counts == Counter(
        dict(mixture.plan().select("doc_id", "copies").collect())
    )
    assert (
        plan.count("FileScan parquet [doc_id") == 1 and "ShuffleQueryStage" not in plan
    ), plan


def test_empty_table_returns_no_rows(spark):
    mixture = build_training_mixture(documents(spark, []))
    assert mixture.plan().isEmpty() and mixture.documents().isEmpty()


def test_selected_rounding_pair_minimizes_target_error(spark):
    rows = [(n, "word " * (n * n % 37 + 1), "abc"[n % 3]) for n in range(60)]
    mixture = build_training_mixture(documents(spark, rows))
    row_hashes = dict(mixture.keys.select("doc_id", "luck").collect())
    plan = mixture.plan().collect()

    def count_sampled_words(row, draw):
        seed = xxhash.xxh64_intdigest(
            row_hashes[row.doc_id].to_bytes(8, "little", signed=True), 42
        )
        offset = (
            xxhash.xxh64_intdigest(draw.to_bytes(4, "little"), seed) % STEPS_PER_COPY
        )
        return row.size * int(row.rate + offset / STEPS_PER_COPY)

    for source in "abc":
        source_rows = [row for row in plan if row.source == source]
        halves = [
            [row for row in source_rows if row_hashes[row.doc_id] % 2 == half]
            for half in (0, 1)
        ]
        totals = [
            [
                sum(count_sampled_words(row, draw) for row in h)
                for draw in range(NUM_DRAWS)
            ]
            for h in halves
        ]
        min_error = min(
            abs(a + b - source_rows[0].target) for a in totals[0] for b in totals[1]
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            == min_error
        )
