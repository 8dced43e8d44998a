"""Merkle manifest of a dataset with per-row inclusion proofs, using only Spark expressions.

Each group of rows has its own tree, and the group roots (*subroots*) are the leaves of a top-level
tree. Each level is split into aligned blocks of a few dozen nodes, and a block stores each of its
levels as one string of concatenated hex digests. Parents are hashes of fixed-width substrings, and
a node's siblings are the substrings on either side of it. The block roots form the next tier in the
same way. Proofs are then propagated top-down from block to block, so no task ever holds more than
one block of any group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.llm.corpus import add_prefix_sums
from earnmark.operators.skew import lookup
from earnmark.runtime import stage, stage_as_table

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_NODES = 64
DIGEST_WIDTH = 64

_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return a row's hex SHA-256, encoding each value as ``<bytes>:<text>``, or ``-`` if null."""
    texts = [F.col(name).cast("string") for name in columns]
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in encoded)), 256)


def fold(leaf_hash: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf hash and its proof. Returns null for a null leaf."""
    return F.aggregate(
        proof,
        leaf_hash,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    group_by: str = "lang",
    arity: int = 2,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return one ``(doc_id, leaf, subroot, root, proof)`` entry for every row of ``docs``.

    Leaves are sorted by ``doc_id`` within each group. Each run of ``arity`` nodes, including a
    shorter final run, is hashed into a parent until one node remains. Subroots are sorted by the
    bytes of their group key, nulls first. A proof lists the siblings ``before`` and ``after`` the
    node at each level.

    Null ids sort first, and ties on id are broken by leaf hash. Duplicate rows each get their own
    position and proof. Null and empty values hash differently. Empty input gives no entries, and
    other columns are ignored. Each text is hashed fully in memory and is never shuffled.
    """
    forest = _MerkleForest.of(arity, block_nodes)
    tiers, top_tiers = forest.grow_over(docs, columns, group_by)
    root = top_tiers[-1].selectExpr(
        "tree",
        "block",
        "element_at(levels, -1) AS root",
        f"{_EMPTY_PROOF_SQL} AS proof",
    )
    subroot_proofs = forest.prove(top_tiers, root).selectExpr(
        "name AS tree", "0L AS block", "node AS subroot", "root", "proof"
    )
    return forest.prove(tiers, subroot_proofs).selectExpr(
        "name AS doc_id", "node AS leaf", "subroot", "root", "proof"
    )


def compute_dataset_root(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    group_by: str = "lang",
    arity: int = 2,
) -> str | None:
    """Return the root that `build_manifest` would compute for ``docs``, or None if it is empty.

    A proof shows inclusion, not completeness. A copy of the dataset is complete only if this value
    matches the published root, which also detects an added or removed duplicate row.
    """
    _, top_tiers = _MerkleForest.of(arity, BLOCK_NODES).grow_over(
        docs, columns, group_by
    )
    return top_tiers[-1].selectExpr("max(element_at(levels, -1))").first()[0]


def verify(
    docs: DataFrame,
    manifest: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify rows against a manifest, returning each entry with ``folded_root`` and ``verified``.

    Each entry's proof is applied to the leaf hash of the current row with that id, and ``verified``
    is true if the result matches the root. If several rows share the id, one that still matches the
    entry's leaf is used, or else the smallest unlisted leaf. If there is none, ``folded_root`` is
    null. Null ids match each other, and one copy of a duplicated row satisfies all of its entries.
    See also `unlisted`.

    Anyone who can tamper with the rows may also have rewritten their entries. If ``trusted_root``
    is given, proofs are checked against it instead of ``root``. It should be obtained separately
    from the manifest.
    """
    root = F.col("root") if trusted_root is None else F.lit(trusted_root.lower())
    actual = stage_as_table(_distinct_leaves(docs, columns))
    expected = manifest.select("doc_id", "leaf").distinct()
    id_key = F.struct("doc_id").alias("id")
    unexpected = (
        actual.join(expected, "leaf", "left_anti")
        .groupBy(id_key)
        .agg(F.min("leaf").alias("now"))
    )
    missing = expected.join(actual, "leaf", "left_anti").select(id_key, "leaf")
    changes = lookup(missing, unexpected, "id").select(
        "leaf", "now", F.lit(True).alias("is_changed")
    )
    current_leaf = F.when(F.col("is_changed"), F.col("now")).otherwise(F.col("leaf"))
    return (
        lookup(manifest, stage_as_table(changes), "leaf")
        .select(
            *manifest.columns, fold(current_leaf, F.col("proof")).alias("folded_root")
        )
        .withColumn("verified", F.col("folded_root").eqNullSafe(root))
    )


def unlisted(
    docs: DataFrame, manifest: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Return ``(doc_id, leaf)`` for distinct rows added or changed since the manifest was built."""
    actual = _distinct_leaves(docs, columns)
    expected = manifest.select("leaf").distinct()
    return actual.join(expected, "leaf", "left_anti").select("doc_id", "leaf")


def find_count_mismatches(
    docs: DataFrame, manifest: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Return ``(doc_id, leaf, listed, found)`` for rows whose count differs from the manifest.

    Use this to trace a `compute_dataset_root` mismatch to missing, added or duplicated rows.
    A modified row appears twice, once with its old leaf and once with its new one.
    """
    actual = docs.select(
        "doc_id", leaf(columns).alias("leaf"), F.lit(False).alias("is_entry")
    )
    return (
        actual.unionByName(manifest.selectExpr("doc_id", "leaf", "true AS is_entry"))
        .groupBy("doc_id", "leaf")
        .agg(
            F.expr("count_if(is_entry) AS listed"),
            F.expr("count_if(NOT is_entry) AS found"),
        )
        .filter("listed != found")
    )


def _distinct_leaves(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return docs.select("doc_id", leaf(columns).alias("leaf")).distinct()


@dataclass(frozen=True)
class _MerkleForest:
    """Builds multiple Merkle trees in parallel, in blocks that span ``height`` levels."""

    arity: int
    height: int

    @classmethod
    def of(cls, arity: int, block_nodes: int) -> _MerkleForest:
        if arity < 2:
            raise ValueError("a parent needs at least two children")
        return cls(
            arity, max([1, *(h for h in range(1, 32) if arity**h <= block_nodes)])
        )

    def grow_over(
        self, docs: DataFrame, columns: Sequence[str], group_by: str
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Build the tiers of the per-group trees and of the top-level tree over their subroots."""
        tree_key = F.coalesce(
            F.concat(F.lit("+"), F.col(group_by).cast("string")), F.lit("")
        )
        leaves = docs.select(
            tree_key.alias("tree"), "doc_id", leaf(columns).alias("node")
        )
        tiers = self.grow(leaves.withColumnRenamed("doc_id", "name"))
        subroot_exprs = ("'' AS tree", "tree AS name", "element_at(levels, -1) AS node")
        return tiers, self.grow(tiers[-1].selectExpr(*subroot_exprs))

    def grow(self, leaves: DataFrame) -> list[DataFrame]:
        """Build tiers of blocks from ``(tree, name, node)`` until each tree has a single block."""
        # Add a unique tiebreaker so that heavily duplicated leaves can be split across tasks.
        leaves = stage(leaves.withColumn("copy", F.monotonically_increasing_id()))
        max_leaves = (
            leaves.groupBy("tree").count().select(F.max("count")).first()[0] or 0
        )
        nodes = add_prefix_sums(
            leaves, ["tree"], ["name", "node", "copy"], position=F.lit(1)
        )
        tiers = [stage(self._blocks(nodes))]
        while max_leaves > self.arity ** (self.height * len(tiers)):
            root_exprs = (
                "block AS position",
                "block AS name",
                "element_at(levels, -1) AS node",
            )
            tiers.append(stage(self._blocks(tiers[-1].selectExpr("tree", *root_exprs))))
        return tiers

    def prove(self, tiers: list[DataFrame], parents: DataFrame) -> DataFrame:
        """Propagate each top block's columns to its leaves, extending ``proof`` at every tier."""
        inherited_cols = [
            name for name in parents.columns if name not in ("block", "proof")
        ]

        def attach_proof(member: Column, index: Column) -> Column:
            proof = F.concat(self._steps(index), "proof").alias("proof")
            return F.struct(
                member["name"].alias("name"), member["node"].alias("node"), proof
            )

        for tier in reversed(tiers):
            blocks = tier.join(parents, ["tree", "block"])
            nodes = blocks.select(
                *inherited_cols, F.inline(F.transform("members", attach_proof))
            )
            parents = nodes.withColumnRenamed("name", "block").drop("node")
        return nodes

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        block = F.expr(f"position DIV {self.arity**self.height} AS block")
        members = F.sort_array(F.collect_list(F.struct("position", "name", "node")))

        def add_parent_level(levels: Column, _: Column) -> Column:
            top = F.element_at(levels, -1)
            # A single node in a later block is not the only one in its level, so it needs a parent.
            has_parent = (F.col("block") > 0) | (F.octet_length(top) > DIGEST_WIDTH)
            return F.when(
                has_parent, F.array_append(levels, self._parents(top))
            ).otherwise(levels)

        base_level = F.array(F.array_join("members.node", "")).cast("array<string>")
        levels = F.aggregate(
            F.sequence(F.lit(1), F.lit(self.height)), base_level, add_parent_level
        )
        blocks = nodes.groupBy("tree", block).agg(members.alias("members"))
        return blocks.withColumn("levels", levels)

    def _parents(self, level: Column) -> Column:
        stride = self.arity * DIGEST_WIDTH
        starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(stride))
        parents = F.transform(
            starts, lambda start: F.sha2(F.substring(level, start, stride), 256)
        )
        return F.array_join(parents, "")

    def _steps(self, index: Column) -> Column:
        """Return the siblings of a block member and of its ancestors below the block root."""
        subtree_sizes = F.lit(
            [self.arity**level_idx for level_idx in range(self.height)]
        )
        stride = self.arity * DIGEST_WIDTH

        def get_siblings(level: Column, level_idx: Column) -> Column:
            start = (
                F.floor(index / F.get(subtree_sizes, level_idx)).cast("int")
                * DIGEST_WIDTH
            )
            before_len = start % stride
            end = start + DIGEST_WIDTH
            return F.struct(
                F.substring(level, start - before_len + 1, before_len).alias("before"),
                F.substring(level, end + 1, stride - before_len - DIGEST_WIDTH).alias(
                    "after"
                ),
            )

        return F.transform(F.slice("levels", 1, F.size("levels") - 1), get_siblings)
