"""Tests that the bitmap semi join is exact for any IDs and avoids shuffling the table."""

import pytest

from earnmark.operators import id_sets
from earnmark.operators.id_sets import bitmap_semi_join
from tests.helpers import to_multiset, configured, measured

BOUNDARY_IDS = [
    -(2**63),
    -1025,
    -1024,
    -65,
    -64,
    -1,
    0,
    63,
    64,
    1023,
    1024,
    2**40,
    2**63 - 1,
]


@pytest.mark.parametrize("max_blocks, is_packed", [(100, True), (3, False)])
def test_bitmap_semi_join_is_exact_and_broadcasts_only_within_block_limit(
    spark, monkeypatch, max_blocks, is_packed
):
    monkeypatch.setattr(id_sets, "MIN_PACKED_IDS", 1)
    monkeypatch.setattr(id_sets, "MAX_BLOCKS", max_blocks)
    boundary_df = spark.sql(
        f"SELECT explode(array({', '.join(f'{n}L' for n in BOUNDARY_IDS)}, NULL)) AS id"
    )
    df = (
        spark.range(-3000, 3000)
        .union(boundary_df)
        .selectExpr("string(id) AS value", "id")
    )
    ids_df = spark.range(-2000, 2000, 7).union(boundary_df).union(boundary_df)
    expected_ids = {*range(-2000, 2000, 7), *BOUNDARY_IDS}
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        actual = bitmap_semi_join(df, ids_df, "id").collect()
    assert to_multiset(actual) == to_multiset(
        row for row in df.collect() if row.id in expected_ids
    )
    assert (metrics.rows_shuffled < 200) == is_packed
    assert bitmap_semi_join(df, ids_df.filter("id IS NULL"), "id").isEmpty()
