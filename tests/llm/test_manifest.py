"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import hashlib
import random
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earnmark.llm import queries
from earnmark.llm.manifest import (
    LEAF_COLUMNS,
    build_manifest,
    compute_dataset_root,
    find_count_mismatches,
    unlisted,
    verify,
)
from earnmark.runtime import stage_as_table
from tests.helpers import to_multiset, configured, plain
from tests.llm.helpers import MULTI_PARTITION_CONF, EDGE_CASE_ROWS, table

LEAF_TYPES = dict(
    zip(LEAF_COLUMNS, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()])
)
INTERNAL_COLUMN_NAMES = (
    "tree name node copy position block members levels leaf root proof id now".split()
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes, arity):
    """Return the root hash and each leaf's inclusion proof (its sibling hashes at each level)."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % arity
            proof.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
            )
        nodes = [
            digest("".join(nodes[n : n + arity])) for n in range(0, len(nodes), arity)
        ]
        indices = [index // arity for index in indices]
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    def sort_key(row):
        lang_key = (row[2] is not None, (row[2] or "").encode())
        return lang_key, row[0] is not None, row[0] or 0, leaf_of(row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row[0], leaf_of(row), subroot, root, (*proof, *subroot_proof)


def make_leaf_df(spark, rows):
    return table(spark, rows, **LEAF_TYPES).selectExpr(
        "*", *(f"'mine' AS {n}" for n in INTERNAL_COLUMN_NAMES)
    )


def entries(manifest):
    return to_multiset(
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.collect()
    )


def make_corpus(sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = random.Random(1).sample(range(-500, 500), len(langs))
    return [(n, "web", lang, 7, f"text {n}") for n, lang in zip(ids, langs)]


@pytest.mark.parametrize(("arity", "block_nodes"), [(2, 64), (2, 4), (3, 9), (5, 2)])
def test_manifest_matches_reference_at_block_boundaries(spark, arity, block_nodes):
    # The last two languages would sort in the opposite order under UTF-16.
    sizes = {
        None: 3,
        "": 1,
        "a": 2,
        "B": 4,
        "c": 5,
        "d": 9,
        "e": 17,
        "Ａ": 64,
        "😀": 65,
    }
    with configured(spark, MULTI_PARTITION_CONF):
        docs = make_leaf_df(spark, make_corpus(sizes))
        actual = entries(build_manifest(docs, arity=arity, block_nodes=block_nodes))
    assert actual == to_multiset(reference_manifest(make_corpus(sizes), arity))


def test_handles_edge_cases_single_row_and_empty_table(spark):
    rows = [
        (n, source, source, n and n % 3, text) for n, text, source in EDGE_CASE_ROWS
    ]
    for input_rows in (rows, rows[:1]):
        docs = make_leaf_df(spark, input_rows)
        manifest = stage_as_table(build_manifest(docs))
        assert entries(manifest) == to_multiset(reference_manifest(input_rows))
        assert plain(verify(docs, manifest), "verified") == [(True,)] * len(input_rows)
    empty_df = make_leaf_df(spark, [])
    assert verify(empty_df, build_manifest(empty_df)).collect() == []


def test_distinguishes_modified_deleted_and_added_rows(spark):
    rows = [(n, "web", "en", 4, f"row {n}") for n in (None, 1, 2, 3, 4)]
    manifest = stage_as_table(
        build_manifest(make_leaf_df(spark, [*rows, (4, "web", "en", 4, "twin")]))
    )
    modified_df = make_leaf_df(
        spark, [(None, "web"), rows[1], (2, "web", "de", 4, "row 2"), rows[4], (5,)]
    )
    result_df = verify(modified_df, manifest).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    assert plain(result_df) == [
        (None, False, False),
        (1, True, False),
        (2, False, False),
        (3, False, True),
        (4, False, True),
        (4, True, False),
    ]
    assert plain(unlisted(modified_df, manifest), "doc_id") == [(None,), (2,), (5,)]


def test_tampered_manifest_fails_against_trusted_root(spark):
    rows = make_corpus({"en": 3, "de": 2})
    # Deliberately alter the text of the first row.
    tampered_rows = [(*rows[0][:4], "another text"), *rows[1:]]
    tampered_df = make_leaf_df(spark, tampered_rows)
    tampered_manifest = stage_as_table(build_manifest(tampered_df))
    for published_rows, expected in ((rows, False), (tampered_rows, True)):
        result_df = verify(
            tampered_df,
            tampered_manifest,
            trusted_root=next(reference_manifest(published_rows))[3].upper(),
        )
        assert plain(result_df, "verified") == [(expected,)] * 5


def test_root_and_counts_detect_added_or_removed_duplicates(spark):
    row_a, row_b, row_c = ((n, "web", "en", 4, "same") for n in (None, 2, 3))
    rows = [row_a, row_a, row_b, row_c]
    modified_rows = [row_a, row_b, row_b, row_c]
    manifest = stage_as_table(build_manifest(make_leaf_df(spark, rows)))
    modified_df = make_leaf_df(spark, modified_rows)
    assert (
        compute_dataset_root(modified_df)
        == next(reference_manifest(modified_rows))[3]
        != manifest.first().root
    )
    expected = [(None, leaf_of(row_a), 2, 1), (2, leaf_of(row_b), 1, 2)]
    assert plain(find_count_mismatches(modified_df, manifest)) == expected
    assert find_count_mismatches(make_leaf_df(spark, rows), manifest).isEmpty()
    assert compute_dataset_root(make_leaf_df(spark, [])) is None


def test_query_matches_reference_on_full_table(spark, supplied):
    docs_table = pq.read_table(
        f"{supplied}/documents.parquet", columns=list(LEAF_COLUMNS)
    )
    expected = reference_manifest(list(zip(*docs_table.to_pydict().values())))
    assert entries(queries.document_manifest(spark, supplied)) == to_multiset(expected)
