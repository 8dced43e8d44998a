"""Test which rows each corpus pipeline stage retains from the previous stage."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from earnmark.llm import queries
from earnmark.llm.corpus import read_table, join_full_rows, row_key
from tests.helpers import to_multiset, configured, plain, stopped_at
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    table,
)


def write_corpus(spark, folder, rows, label_rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [(n, random_text(rng, 60), "abc"[n % 3]) for n in range(150)]
    # The toxic terms are synthetic, and a third of the texts containing them are unlabelled.
    toxic = [
        (n, random_text(rng, 60) + " you zorkan zorkel", "a") for n in range(200, 260)
    ]
    exact_duplicate = (301, clean[1][1], "b")
    near_duplicate = (302, clean[2][1].replace(" ", "\n"), "c")
    rows = [*clean, *toxic, exact_duplicate, near_duplicate, *EDGE_CASE_ROWS]
    labels = [(row[0], 0) for row in clean[:100]] + [(row[0], 1) for row in toxic[:40]]
    source = write_corpus(spark, tmp_path, rows, labels)

    encoded = corpus_pipeline.run(spark, source, f"{tmp_path}/out").collect()

    def read_stage(stage):
        stage_table = pq.read_table(
            f"{tmp_path}/out/{stage}", columns=["doc_id", "text", "source"]
        )
        return to_multiset(row.values() for row in stage_table.to_pylist())

    assert read_stage("toxicity") == to_multiset(rows) - to_multiset(toxic)
    duplicates = [clean[1], (9001, None, "a"), (None, None, None), EDGE_CASE_ROWS[5]]
    assert read_stage("exact_dedup") == read_stage("toxicity") - to_multiset(duplicates)
    assert read_stage("simhash_near_dedup") == read_stage("exact_dedup") - to_multiset(
        [near_duplicate, EDGE_CASE_ROWS[2]]
    )
    mixed = read_stage("source_mixing")
    assert (
        mixed.keys() <= read_stage("simhash_near_dedup").keys()
        and max(mixed.values()) == 2
    )
    assert_columns_preserved(
        spark.read.parquet(f"{tmp_path}/out/source_mixing"), documents(spark, [])
    )
    assert to_multiset(row[:1] for row in encoded) == to_multiset(
        row[:1] for row in mixed.elements()
    )
    assert all(row.decodes_exactly for row in encoded)

    with pytest.MonkeyPatch.context() as patch:
        completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
        patch.setattr(corpus_pipeline, "STAGES", completed_stages)
        assert corpus_pipeline.run(
            spark, source, f"{tmp_path}/out", True
        ).count() == len(encoded)


def test_resume_does_not_reuse_output_from_different_corpus(
    spark, tmp_path, monkeypatch
):
    executed_stages = []

    def make_passthrough_stage(name):
        return name, lambda spark, docs, folder: executed_stages.append(name) or docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        list(map(make_passthrough_stage, ["one", "two", "three"])),
    )
    first_corpus, second_corpus = (
        write_corpus(spark, tmp_path / str(n), [(n, "text")], []) for n in (1, 2)
    )
    output = f"{tmp_path}/out"
    corpus_pipeline.run(spark, first_corpus, output)
    with stopped_at("history/two"):
        corpus_pipeline.run(spark, second_corpus, output)

    executed_stages.clear()
    assert plain(
        corpus_pipeline.run(spark, second_corpus, output, resume=True), "doc_id"
    ) == [(2,)]
    assert executed_stages == ["two", "three"]
    documents(spark, [(3, "more")]).write.parquet(
        f"{second_corpus}/documents.parquet", "append"
    )
    assert plain(
        corpus_pipeline.run(spark, second_corpus, output, resume=True), "doc_id"
    ) == [(2,), (3,)]


def test_missing_tokenizer_raises_before_first_stage(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "nowhere")


def test_full_rows_are_shuffled_only_once(spark, supplied):
    docs = read_table(spark, supplied, "documents")
    # Repeat the key of doc_id 0 enough times that this hot key is split across tasks.
    repeated_keys = F.array_repeat(row_key(docs), F.expr("if(doc_id = 0, 5000, 1)"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxPlanStringLength": "10m",
    }
    with configured(spark, conf):
        joined_df = join_full_rows(
            docs, docs.select(F.explode(repeated_keys).alias("row_key"))
        )
        assert len(joined_df.collect()) == docs.count() + 4999
        plan = joined_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.source_mixture, queries.personal_data]
)
def test_native_operators_use_no_python_udfs_and_only_equi_joins(
    spark, data_dir, monkeypatch, query
):
    plans, checkpoint = [], DataFrame.checkpoint

    def spy_checkpoint(rows):
        plans.append(rows._jdf.queryExecution().sparkPlan().toJSON())
        return checkpoint(rows)

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    query(spark, data_dir / "sf0.001").checkpoint()
    assert not re.search(
        r"execution\.python|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
