"""Tests for exact deduplication against a group-by-text reference, including hash collisions."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from earnmark import sqlspec
from earnmark.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_digest,
)
from earnmark.llm.queries import exact_duplicates
from tests.helpers import to_multiset
from tests.llm.helpers import EDGE_CASE_ROWS, assert_columns_preserved, documents

ROWS = [
    (1, "abc", "x"),
    (3, "abc", "y"),
    (None, "abc", "z"),
    (2, "ABC", "x"),
    (4, "abc ", "x"),
]
ROWS += EDGE_CASE_ROWS
# F.length acts as a weak hash function to force collisions between different texts.
CASES = [
    ("smallest", min, md5_digest),
    ("largest", max, md5_digest),
    ("smallest", min, F.length),
]


def rows_with_text(text):
    return [row for row in ROWS if (row[1] or "") == (text or "")]


def expected_kept_id(text, choose):
    return choose(
        (row[0] for row in rows_with_text(text) if row[0] is not None), default=None
    )


@pytest.mark.parametrize(("keep", "choose", "digest"), CASES)
def test_flags_duplicates_by_exact_text(spark, keep, choose, digest):
    def expected_row(doc_id, text, _):
        sha256 = hashlib.sha256((text or "").encode()).hexdigest()
        keep_id = expected_kept_id(text, choose)
        return doc_id, keep_id, len(rows_with_text(text)), doc_id == keep_id, sha256

    result_df = find_exact_duplicates(documents(spark, ROWS), keep, digest)
    assert to_multiset(result_df.collect()) == to_multiset(
        expected_row(*row) for row in ROWS
    )


@pytest.mark.parametrize(("keep", "choose", "digest"), CASES)
def test_keeps_one_unmodified_row_per_text(spark, keep, choose, digest):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs, keep, digest)
    expected = {row for row in ROWS if row[0] == expected_kept_id(row[1], choose)}
    assert to_multiset(row[:3] for row in deduplicated_df.collect()) == to_multiset(
        expected
    )
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, supplied):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{supplied}/documents.parquet'")
    expected = connection.sql(sqlspec.render_statement("exact_duplicates"))
    result_df = exact_duplicates(spark, supplied)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df.collect()) == to_multiset(expected.fetchall())
