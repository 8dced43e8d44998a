"""Approximate nearest neighbour search with stable random projections (SRS; Sun et al., VLDB 2014).

Vectors are projected onto a few Gaussian directions. For any pair, the ratio of squared projected
distance to squared true distance follows a chi-square distribution. A query verifies candidates in
order of projected distance, and terminates early once any point closer than its current k-th
neighbour would already have been seen with probability ``confidence``. Each true neighbour is
therefore found with at least that probability, regardless of the data distribution.

The kd-tree has two levels. The top level is built on a sample and partitions the projected space
into regions, and each task builds a local tree over its own rows. A query searches its home region
first, and is then routed only to regions that the early termination test cannot prune. Each pass
shuffles the rows once, builds their local trees once, and streams the queries through in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnmark.llm.batches import list_array
from earnmark.llm.kdtree import KdTree, squared_norms
from earnmark.runtime import stage

LEAF_ROWS = 256
SAMPLE_ROWS_PER_REGION = 16
# Error tolerance for distances computed by matrix product, relative to the squared norms.
DOT_PRODUCT_TOLERANCE = 1e-10
CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchConfig:
    neighbours: int = 10
    confidence: float = 0.99
    projections: int = 12
    seed: int = 0
    # Maximum sample size for building the top-level tree. All rows are still indexed.
    sample_rows: int = 65_536
    # Approximate number of rows and queries a task holds at a time. Larger regions are split.
    task_rows: int = 16_384
    task_queries: int = 1_024

    def __post_init__(self):
        if self.neighbours < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "neighbours must be positive, and confidence strictly between 0 and 1"
            )
        if self.projections < 2 or self.projections % 2:
            raise ValueError("projections must be a positive even number")

    @property
    def stretch(self) -> float:
        """The chi-square quantile bounding the ratio of projected to true squared distance."""

        def tail_probability(x: float) -> float:
            terms = range(self.projections // 2)
            return sum(
                math.exp(n * math.log(x / 2) - x / 2 - math.lgamma(n + 1))
                for n in terms
            )

        low, high = 0.0, 100.0 * self.projections
        for _ in range(60):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if tail_probability(mid) > 1 - self.confidence
                else (low, mid)
            )
        return high


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index of vectors, stored with their projections and region assignments."""

    points: DataFrame
    top: KdTree
    search: SearchConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, search: SearchConfig = SearchConfig()
    ) -> VectorIndex:
        points = stage(
            _project_vectors(
                _drop_excess_duplicates(_clean_vectors(vectors), search), search
            )
        )
        top = _build_region_tree(points, search)
        return cls(stage(points.withColumn("region", _assign_region(top))), top, search)

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return each query's nearest indexed vectors. See `find_nearest_neighbours`."""
        points = self.points
        top = self.top
        search = self.search
        unbounded = F.lit(math.inf)
        query_df = _project_vectors(_clean_vectors(queries), search).withColumnRenamed(
            "vec_id", "query_id"
        )
        query_df = stage(query_df.withColumn("region", _assign_region(top)))

        home_matches = _search_regions(
            points, query_df.withColumn("reach", unbounded), search
        )
        home_matches = stage(_select_top_k(home_matches, search))
        kth_matches = home_matches.filter(F.col("rank") == search.neighbours)
        routed_queries = (
            query_df.join(
                kth_matches.selectExpr("query_id", "score AS reach"), "query_id", "left"
            )
            .withColumns(
                {"home": F.col("region"), "reach": F.coalesce("reach", unbounded)}
            )
            .withColumn(
                "region", F.explode_outer(_find_candidate_regions(top, search.stretch))
            )
            .filter("region != home")
        )
        other_matches = _search_regions(points, routed_queries.drop("home"), search)
        return _select_top_k(
            home_matches.drop("rank").unionByName(other_matches), search
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate nearest neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs have ``(vec_id, embedding)``, and a query never matches its own id. ``score`` is the
    double-precision Euclidean distance between the original vectors, with ties broken by smaller
    id. Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or
    non-finite component. Duplicate ids keep their lexicographically smallest vector, and shorter
    vectors are zero-padded. A query with too few candidates returns all of them, and empty inputs
    return no rows. Other columns are ignored.
    """
    return VectorIndex.build(vectors, search).nearest(queries)


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    by_id = rows.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _drop_excess_duplicates(rows: DataFrame, search: SearchConfig) -> DataFrame:
    """Keep the k + 1 smallest ids per vector: only k can win a tie, plus one for a self-match."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        rows.withColumn("place", row_number)
        .filter(f"place <= {search.neighbours + 1}")
        .drop("place")
    )


def _project_vectors(rows: DataFrame, search: SearchConfig) -> DataFrame:
    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        matrix = _lists_to_matrix(embeddings, _max_list_length(embeddings))
        shape = (matrix.shape[1], search.projections)
        directions = np.random.default_rng(search.seed).standard_normal(shape)
        # Unlike a BLAS product, einsum gives identical vectors exactly the same projection.
        points = np.einsum("ij,jk->ik", matrix, directions)
        return list_array(points.ravel(), np.full(len(points), search.projections))

    return rows.withColumn("point", project("embedding"))


def _build_region_tree(points: DataFrame, search: SearchConfig) -> KdTree:
    shuffled = points.select("vec_id", "point").orderBy(F.xxhash64("vec_id"))
    sample = _lists_to_matrix(
        shuffled.limit(search.sample_rows).toArrow()["point"], search.projections
    )
    num_regions = 2 * points.count() // search.task_rows
    return KdTree.build(
        sample, min(num_regions, len(sample) // SAMPLE_ROWS_PER_REGION)
    )[0]


def _assign_region(top: KdTree) -> Column:
    @F.arrow_udf("bigint")
    def find_home_region(points: pa.Array) -> pa.Array:
        return pa.array(top.leaf_of(_lists_to_matrix(points, _max_list_length(points))))

    return find_home_region("point")


def _find_candidate_regions(top: KdTree, chi2_quantile: float) -> Column:
    @F.arrow_udf("array<bigint>")
    def find_regions_in_radius(points: pa.Array, radii: pa.Array) -> pa.Array:
        squared_radii = chi2_quantile * np.square(radii)
        regions = map(
            top.leaves_within,
            _lists_to_matrix(points, _max_list_length(points)),
            squared_radii,
        )
        return pa.array(regions, pa.list_(pa.int64()))

    return find_regions_in_radius("point", "reach")


def _search_regions(
    points: DataFrame, visits: DataFrame, search: SearchConfig
) -> DataFrame:
    """Search each salted partition of a region, sorting its rows ahead of the region's queries."""
    part_counts = points.groupBy("region").agg(
        F.ceil(F.count("*") / search.task_rows).alias("parts")
    )
    # Safe to broadcast: one row per region, and the sample size bounds the number of regions.
    region_parts = F.broadcast(
        stage(part_counts.join(visits.select("region").distinct(), "region"))
    )
    salted_points = points.join(region_parts, "region").withColumn(
        "part", F.expr("pmod(xxhash64(vec_id), parts)")
    )
    all_parts = F.expr("explode(sequence(0L, parts - 1))")
    replicated_queries = visits.join(region_parts, "region").withColumn(
        "part", all_parts
    )
    return (
        salted_points.unionByName(replicated_queries, allowMissingColumns=True)
        .repartition("region", "part")
        .sortWithinPartitions("region", "part", "query_id", "vec_id")
        .mapInArrow(
            lambda batches: _search_partitions(batches, search), CANDIDATE_SCHEMA
        )
    )


def _select_top_k(candidates: DataFrame, search: SearchConfig) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= search.neighbours)


def _search_partitions(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        keys = np.c_[batch["region"], batch["part"], batch["query_id"].is_valid()]
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        return (
            (tuple(keys[a]), batch[a:b])
            for a, b in pairwise([0, *boundaries, len(batch)])
        )

    index_key, index = None, None
    keyed_runs = (run for batch in batches for run in split_by_key(batch))
    for (*partition_key, is_query), group in groupby(keyed_runs, itemgetter(0)):
        if not is_query:
            index_key = partition_key
            index = _IndexPartition(
                pa.Table.from_batches([run for _, run in group]), search
            )
        elif partition_key == index_key:
            for _, run in group:
                for start in range(0, len(run), search.task_queries):
                    yield index.nearest(run[start : start + search.task_queries])


class _IndexPartition:
    """One partition's rows, sorted by id, with a kd-tree over their projections."""

    def __init__(self, rows: pa.Table, search: SearchConfig):
        self._ids = rows["vec_id"].to_numpy()
        self._search = search
        self._stretch = search.stretch
        self._vectors = _lists_to_matrix(
            rows["embedding"], _max_list_length(rows["embedding"])
        )
        self._points = _lists_to_matrix(rows["point"], search.projections)
        self._tree, self._leaves = KdTree.build(self._points, len(rows) // LEAF_ROWS)

    def nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's nearest rows in this partition within its search radius, ``reach``."""
        if (
            pad_width := _max_list_length(queries["embedding"]) - self._vectors.shape[1]
        ) > 0:
            self._vectors = np.pad(self._vectors, [(0, 0), (0, pad_width)])
        vectors = _lists_to_matrix(queries["embedding"], self._vectors.shape[1])
        points = _lists_to_matrix(queries["point"], self._search.projections)
        k = self._search.neighbours
        query_ids = queries["query_id"].to_numpy()
        top_k = _TopKNeighbours(queries["reach"].to_numpy(), k)

        def get_squared_radii() -> np.ndarray:
            """Return the squared projected distances beyond which candidates are pruned."""
            return self._stretch * top_k.reach**2

        for leaf, leaf_queries in self._tree.nearest_first(points, get_squared_radii):
            leaf_rows = self._leaves[leaf]
            projected_lower, _ = _squared_distance_bounds(
                points[leaf_queries], self._points[leaf_rows]
            )
            is_pruned = projected_lower > get_squared_radii()[leaf_queries, None]
            is_pruned |= query_ids[leaf_queries, None] == self._ids[leaf_rows]
            lower, upper = _squared_distance_bounds(
                vectors[leaf_queries], self._vectors[leaf_rows]
            )
            is_pruned |= lower > top_k.reach[leaf_queries, None] ** 2
            # Compute exact distances only for rows that could be in the leaf's top k.
            if len(over_k := np.flatnonzero((~is_pruned).sum(axis=1) > k)):
                ranked = np.partition(
                    np.where(is_pruned[over_k], np.inf, upper[over_k]), k - 1
                )
                is_pruned[over_k] |= lower[over_k] > ranked[:, [k - 1]]
            leaf_query_idx, row_idx = np.nonzero(~is_pruned)
            query_idx = leaf_queries[leaf_query_idx]
            row_idx = leaf_rows[row_idx]
            top_k.offer(
                query_idx,
                row_idx,
                np.sqrt(squared_norms(self._vectors[row_idx] - vectors[query_idx])),
            )
        query_idx, rank = np.nonzero(top_k.rows != _TopKNeighbours.NO_ROW)
        columns = [
            query_ids[query_idx],
            self._ids[top_k.rows[query_idx, rank]],
            top_k.scores[query_idx, rank],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


class _TopKNeighbours:
    """Track each query's k nearest verified rows and the resulting search radius, ``reach``."""

    NO_ROW = np.iinfo(np.int64).max

    def __init__(self, reach: np.ndarray, k: int):
        self.reach = reach.copy()
        self._k = k
        shape = (len(reach), k)
        self.rows = np.full(shape, self.NO_ROW)
        self.scores = np.full(shape, np.inf)

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        in_radius = scores <= self.reach[queries]
        affected = np.unique(queries[in_radius])
        queries = np.concatenate([affected.repeat(self._k), queries[in_radius]])
        rows = np.concatenate([self.rows[affected].ravel(), rows[in_radius]])
        scores = np.concatenate([self.scores[affected].ravel(), scores[in_radius]])
        order = np.lexsort([rows, scores, queries])
        top_k_idx = order[
            np.searchsorted(queries[order], affected)[:, None] + np.arange(self._k)
        ]
        self.rows[affected], self.scores[affected] = rows[top_k_idx], scores[top_k_idx]
        self.reach[affected] = np.minimum(
            self.reach[affected], self.scores[affected, -1]
        )


def _squared_distance_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on pairwise squared distances, using one matrix product."""
    norm_sums = np.add.outer(squared_norms(left), squared_norms(right))
    distances = norm_sums - 2 * left @ right.T
    error = DOT_PRODUCT_TOLERANCE * norm_sums
    return distances - error, distances + error


def _max_list_length(lists: pa.Array) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(lists), width))
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(lists).cast(pa.float64()).to_numpy()
    return matrix
