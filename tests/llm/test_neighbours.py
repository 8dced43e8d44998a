"""Test nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earnmark.llm import neighbours
from earnmark.llm.kdtree import KdTree
from earnmark.llm.neighbours import VectorIndex, SearchConfig, find_nearest_neighbours
from earnmark.llm.queries import embedding_neighbours
from tests.helpers import measured, plain
from tests.llm.helpers import table


def embeddings(spark, rows):
    vectors = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    return vectors.selectExpr(
        "*", "'mine' AS region", "'mine' AS point", "'mine' AS score"
    )


def compute_recall(result_df, vectors, query_stride):
    """Return recall@10, asserting that each query has ten sorted rows with exact distances."""
    rows, hits = plain(result_df), []
    for query_id in range(0, len(vectors), query_stride):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], abs=1e-12)
        hits.append(np.isin(np.argsort(distances, kind="stable")[:10], ids))
    assert len(rows) == np.size(hits)
    return np.mean(hits)


def test_query_meets_recall_threshold(spark, data_dir):
    embeddings_table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    assert (
        compute_recall(embedding_neighbours(spark, data_dir / "sf0.1"), vectors, 100)
        >= 0.95
    )


def test_clustered_queries_prune_most_regions_and_maintain_recall(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=3000)]
    vectors = np.float32(vectors + 0.03 * rng.normal(size=vectors.shape))
    vectors[rng.random(3000) < 1 / 3] = vectors[0]
    probe_counts = []
    search_regions = neighbours._search_regions

    def spy_search_regions(points, probes, config):
        probe_counts.append(probes.count())
        return search_regions(points, probes, config)

    monkeypatch.setattr(neighbours, "_search_regions", spy_search_regions)
    df = embeddings(spark, enumerate(vectors))
    # This sample size allows 16 regions, each searched in several parts and blocks.
    config = SearchConfig(sample_rows=256, task_rows=50, task_queries=8)
    result_df = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), config)
    assert compute_recall(result_df, vectors, 20) > 0.95
    assert probe_counts[0] == 150 and 0 < probe_counts[1] < 150 * 4


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_rows = [
        (None, [1, 1]),
        (20, None),
        (21, []),
        (22, [0, -0.0]),
        (23, [1, None]),
    ]
    invalid_rows += [(24, [1, math.nan]), (25, [-math.inf, 1])]
    valid_rows = [(1, [1, 0]), (2, [1, 0]), (2, [1, 0]), (2, [9, 9])]
    valid_rows += [(4, [1, 3]), (3, [4]), (5, [1, 0, 4])]
    df = embeddings(spark, valid_rows + invalid_rows)
    queries = df.filter("vec_id IS NULL OR vec_id NOT BETWEEN 2 AND 5")
    assert plain(find_nearest_neighbours(df, queries)) == [
        (1, 1, 2, 0),
        (1, 2, 3, 3),
        (1, 3, 4, 3),
        (1, 4, 5, 4),
    ]


def test_index_is_reusable_for_unindexed_query_vectors(spark):
    index = VectorIndex.build(
        embeddings(spark, [(n, [n]) for n in range(1, 30)]), SearchConfig(neighbours=1)
    )
    assert plain(index.nearest(embeddings(spark, [(100, [7.25])]))) == [
        (100, 1, 7, 0.25)
    ]
    assert plain(index.nearest(embeddings(spark, [(101, [-2.0])]))) == [(101, 1, 1, 3)]


def test_empty_tables_return_no_rows(spark):
    nonempty_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        find_nearest_neighbours(empty_df, nonempty_df).isEmpty()
        and find_nearest_neighbours(nonempty_df, empty_df).isEmpty()
    )


@pytest.mark.parametrize("leaves", [0, 2, 40, 1000])
def test_kdtree_visits_each_point_once_and_nearest_leaves_first(leaves):
    points = np.random.default_rng(0).integers(5, size=(300, 3)).astype(float)
    tree, members = KdTree.build(points, leaves)
    queries = np.array([[1.5, -2, 3.5], [0.5, 0.5, 0.5]])
    visits = list(tree.nearest_first(queries, lambda: np.array([np.inf, 1.0])))
    all_leaves, nearby_leaves = (
        [leaf for leaf, query_ids in visits if n in query_ids] for n in (0, 1)
    )
    assert sorted(row for leaf in all_leaves for row in members[leaf]) == list(
        range(300)
    )
    assert sorted(nearby_leaves) == tree.leaves_within(queries[1], 1.0).tolist()
    assert all_leaves[0] == tree.leaf_of(queries)[0]
    leaf_distances = tree._gaps(slice(len(tree.axes), None), queries[0])[all_leaves]
    for num_visited in (1, 3, 7, 15, 31):
        assert leaf_distances[:num_visited].max() <= leaf_distances[num_visited:].min(
            initial=np.inf
        )


def test_indexed_row_shuffle_does_not_grow_with_query_count(spark):
    df = embeddings(
        spark, enumerate(np.float32(np.random.default_rng(0).normal(size=(3000, 8))))
    )
    index = VectorIndex.build(df, SearchConfig(neighbours=1, task_queries=2))
    with measured(spark) as metrics:
        assert len(index.nearest(df.filter("vec_id < 200")).collect()) == 200
    assert metrics.rows_shuffled < 3000 + 10 * 200


def test_stopping_criterion_uses_chi_square_quantile():
    assert SearchConfig(projections=12, confidence=0.99).stretch == pytest.approx(
        26.217, abs=1e-3
    )
    assert SearchConfig(projections=2, confidence=0.5).stretch == pytest.approx(
        2 * math.log(2)
    )
