"""Tests for ID range pushdown on sorted sources: ranges cover every ID and skip unrelated data."""

import random
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earnmark import Settings, TableSource, sqlspec
from earnmark.catalog import JOBS
from earnmark.operators.keys import fetch_referenced_rows
from earnmark.sources.snapshots import CLUSTER_KEYS
from earnmark.sources.spans import compute_id_ranges, build_id_range_filter
from earnmark.sources.tables import Tables
from tests.helpers import assert_equals_sql, measured, plain, run_cases_concurrently

ORDERED_BY_ID_SETTINGS = Settings(ordered_by_id=tuple(CLUSTER_KEYS))


def ids(spark, values, key="id"):
    return spark.createDataFrame(pa.table({key: pa.array(values, pa.int64())}))


@pytest.mark.parametrize("max_spans", [1, 5, 64])
def test_id_ranges_cover_all_ids_within_range_limit(spark, max_spans):
    rng = random.Random(max_spans)
    values = [
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(64)) for _ in range(3000)
    ]
    id_ranges = compute_id_ranges(ids(spark, [*values, None]), "id", max_spans)
    assert len(id_ranges) == max_spans
    assert all(
        prev_range[1] < next_range[0] for prev_range, next_range in pairwise(id_ranges)
    )
    assert all(
        any(lower <= value <= upper for lower, upper in id_ranges) for value in values
    )


def test_outlier_ids_do_not_widen_dense_range(spark):
    dense_ids = range(900_000, 905_000)
    outlier_ids = range(10**15, 10**15 + 10**13, 10**10)
    id_ranges = compute_id_ranges(
        ids(spark, [1, *dense_ids, *outlier_ids]), "id", max_spans=3
    )
    assert id_ranges == [
        (1, 1),
        (dense_ids[0], dense_ids[-1]),
        (outlier_ids[0], outlier_ids[-1]),
    ]


@pytest.mark.parametrize("values", [[], [None], [5, 5], [-(2**63), None, 0, 2**63 - 1]])
def test_range_filter_keeps_requested_ids_and_excludes_distant_ids(spark, values):
    candidates_df = ids(spark, [None, -(2**63), -(2**40), 0, 5, 2**40, 2**63 - 1])
    matched_df = candidates_df.filter(build_id_range_filter(ids(spark, values), "id"))
    assert {row.id for row in matched_df.collect()} == set(values) - {None}


@pytest.mark.parametrize("id_type", [pa.int64(), pa.int32()])
def test_sorted_parquet_lookup_skips_unrelated_row_groups(spark, tmp_path, id_type):
    id_array = pa.array(range(100_000), id_type)
    charges = pa.table(
        {"charge_id": id_array, "order_id": id_array, "currency": ["usd"] * 100_000}
    )
    pq.write_table(charges, tmp_path / "charges.parquet", row_group_size=1000)
    lookup_ids = [3, *range(99_100, 99_200)]
    for settings, expect_pushdown in (
        (Settings(), False),
        (ORDERED_BY_ID_SETTINGS, True),
    ):
        tables = Tables(spark, tmp_path, settings)
        with measured(spark) as metrics:
            matched_rows = plain(
                fetch_referenced_rows(
                    tables, "charges", ids(spark, [*lookup_ids, 10**12], "charge_id")
                )
            )
        assert matched_rows == [(n, n, "usd") for n in lookup_ids]
        assert (metrics.rows_read < 3000) == expect_pushdown


def test_jdbc_uses_id_pushdown_by_default_and_unknown_tables_are_rejected(
    spark, tmp_path
):
    tables = Tables(spark, tmp_path, Settings(sources={"charges": TableSource("jdbc")}))
    assert tables.seeks_ids("charges") and not tables.seeks_ids("samples")
    with pytest.raises(ValueError, match="not \\['charge'\\]"):
        Tables(spark, tmp_path, Settings(ordered_by_id=("charge",)))


@pytest.fixture(scope="module")
def paid_by_spans(request, spark, rough, tangled):
    def assert_job_matches_sql(tables, name):
        source = {"rough": rough, "tangled": tangled}[tables]
        assert_equals_sql(
            JOBS[name](spark, source, ORDERED_BY_ID_SETTINGS),
            sqlspec.render_statement(name),
            source,
        )

    yield from run_cases_concurrently(
        request, "test_spans_change_no_result_in_any_file_order", assert_job_matches_sql
    )
