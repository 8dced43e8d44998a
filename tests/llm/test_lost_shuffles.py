"""Tests that results are recomputed identically after all executors lose their shuffle files."""

import pytest

from earnmark.llm import queries
from tests.helpers import configured
from tests.llm.helpers import MULTI_PARTITION_CONF


def simulate_shuffle_loss(spark):
    """Unregister all map outputs on this host, as the scheduler does when a node is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)


def collect_with_task_count(rows, job_group):
    sc = rows.sparkSession.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        collected = sorted(map(repr, rows.collect()))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        n
        for job_id in tracker.getJobIdsForGroup(job_group)
        for n in tracker.getJobInfo(job_id).stageIds
    }
    retained_stages = filter(None, map(tracker.getStageInfo, stage_ids))
    return collected, sum(stage.numCompletedTasks for stage in retained_stages)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.near_duplicate_components,
        queries.embedding_neighbours,
        queries.source_mixture,
        queries.shard_assignment,
        queries.token_length_histogram,
        queries.repeated_passages,
        queries.tokenizer_alignment,
        queries.document_manifest,
    ],
)
def test_result_is_unchanged_after_shuffle_loss(spark, data_dir, query):
    with configured(
        spark, MULTI_PARTITION_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = query(spark, data_dir / "sf0.001")
        before = sorted(map(repr, result_df.collect()))
        _, baseline_tasks = collect_with_task_count(
            result_df, f"{query.__name__} intact"
        )
        simulate_shuffle_loss(spark)
        after, recovery_tasks = collect_with_task_count(
            result_df, f"{query.__name__} lost"
        )
    assert before and after == before
    assert recovery_tasks > baseline_tasks
