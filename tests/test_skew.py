"""Tests that skew-handling operators spread hot keys across tasks and return exact results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from earnmark import sqlspec
from earnmark.catalog import JOBS
from earnmark.operators import skew
from earnmark.operators.keys import restrict_to
from earnmark.operators.sequences import Sequences
from tests.helpers import assert_equals_sql, to_multiset, configured, plain

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    **NO_COALESCE_CONF,
}


def get_largest_partition_share(rows, partition_col=None):
    partition_col = F.spark_partition_id() if partition_col is None else partition_col
    tagged_df = rows.withColumn("part", partition_col)
    sizes = (
        tagged_df.groupBy("part")
        .agg(F.count("*"), F.max(F.hash(*rows.columns)))
        .collect()
    )
    return max(size[1] for size in sizes) / sum(size[1] for size in sizes)


def test_chained_lookups_split_hot_key_unlike_regular_joins(spark):
    ids_df = spark.range(0, 40_000, 1, 16)
    skewed_df = ids_df.selectExpr("xxhash64(id) AS id", "if(id % 2 = 0, 1, id) AS key")
    first_df, second_df = (
        spark.range(40_000)
        .groupBy(F.col("id").cast("string").cast("long").alias("key"))
        .agg(F.count("*").alias(name))
        for name in ("first", "second")
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert (
            get_largest_partition_share(
                skewed_df.join(first_df, "key", "left").join(second_df, "key", "left")
            )
            > 0.5
        )
        assert (
            get_largest_partition_share(
                skew.lookup(skew.lookup(skewed_df, first_df, "key"), second_df, "key")
            )
            < 0.2
        )


def test_salting_distributes_hot_and_null_keys_without_aqe(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "nullif(if(id % 3 = 2, id, id % 3), 0) AS key"
    )
    lookup_df = spark.range(50_000).selectExpr("id AS key", "-id AS value")
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = skew.salted_lookup(skewed_df, lookup_df, "key", "id")
        assert get_largest_partition_share(joined_df) < 0.2
        assert to_multiset(joined_df.collect()) == to_multiset(
            skewed_df.join(lookup_df, "key", "left").collect()
        )


def test_expand_copies_distributes_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 10)
    df = spark.sql(
        "SELECT n, n AS copies FROM VALUES (1L), (10L), (11L), (999L) AS t(n)"
    )
    with configured(spark, NO_COALESCE_CONF):
        expanded_df = skew.expand_copies(df)
        assert plain(expanded_df.groupBy("n").count()) == [
            (1, 1),
            (10, 10),
            (11, 11),
            (999, 999),
        ]
        assert get_largest_partition_share(expanded_df) < 0.2


def test_sequences_match_window_functions_across_slices(spark):
    df = spark.range(4000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 ELSE id % 200 END AS key",
        "if(id % 2 = 0, 5, id % 7) AS time",
        "if(id % 1301 < 3, id, NULL) AS rare",
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id",
        F.last("rare", True).over(preceding_window),
        F.coalesce(F.sum("id").over(preceding_window), F.lit(0)),
    )
    with configured(spark, NO_COALESCE_CONF):
        sequences = Sequences.of(df, ["key"], ["time", "id"])
        assert get_largest_partition_share(sequences.rows, F.col("slice_no")) < 0.25
        actual_df = sequences.look_back(
            latest={"seen": F.col("rare")}, sums={"sum": F.col("id")}
        ).rows
        assert plain(actual_df, "id", "seen", "sum") == plain(expected_df)


@pytest.mark.parametrize(
    "name",
    [
        "customer_owner_history",
        "unowned_order_attribution",
        "double_posted_payments",
        "refund_origin",
    ],
)
def test_ordered_jobs_match_sql_when_keys_span_slices(spark, rough, name):
    with configured(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "64"}):
        assert_equals_sql(
            JOBS[name](spark, rough), sqlspec.render_statement(name), rough
        )


def test_restrict_to_keeps_only_matching_keys(spark):
    def create_ids_df(values):
        return spark.range(1).select(
            F.explode(F.lit(values).cast("array<long>")).alias("id")
        )

    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    df = create_ids_df([*boundary_ids, -66, -2, 1, 62, 65, 5000, None])
    keys_df = create_ids_df([*boundary_ids, *boundary_ids, None])
    assert plain(restrict_to(df, keys_df, "id")) == [(n,) for n in boundary_ids]
    assert plain(restrict_to(df, create_ids_df([None]), "id")) == []
