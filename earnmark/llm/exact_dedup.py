"""Exact deduplication: group texts by a 128-bit hash, then compare bytes within each group.

Both functions group by the hash followed by the text itself. Partial aggregation merges duplicates
before the shuffle, so even a text that makes up a third of the corpus is shuffled once per task.

Null text is treated as empty. A null id is kept only if its group has no other id. Empty input
gives an empty result. Other columns may have any name, and each text is loaded fully into memory.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.llm.corpus import row_key, text_or_empty
from earnmark.operators.skew import lookup
from earnmark.runtime import stage, stage_as_table

KeepStrategy = Literal["smallest", "largest"]
DigestFunction = Callable[[Column], Column]


def md5_digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    digest: DigestFunction = md5_digest,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Rows with the same id and text each count toward ``group_size`` and get the same ``kept`` value.
    """

    def aggregate_groups(df: DataFrame) -> DataFrame:
        return df.groupBy("content_hash", "content").agg(
            {"smallest": F.min, "largest": F.max}[keep]("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            F.sha2("content", 256).alias("text_sha256"),
        )

    hashed = docs.select("doc_id", *_content_key_columns(digest))
    groups = stage(aggregate_groups(hashed).drop("content"))
    collisions = groups.groupBy("content_hash").count().filter("count > 1")
    # Hashes confirmed to be collision-free can be joined on without shuffling the text again.
    if collisions.isEmpty():
        joined = lookup(hashed.drop("content"), groups, "content_hash")
    else:
        collisions = stage_as_table(collisions)
        colliding_rows = lookup(hashed, collisions, "content_hash", how="left_semi")
        collision_free = groups.join(collisions, "content_hash", "left_anti")
        joined = lookup(
            hashed.drop("content"), collision_free, "content_hash", how="inner"
        ).unionByName(
            lookup(
                colliding_rows,
                aggregate_groups(colliding_rows),
                "content_hash",
                "content",
            ).drop("content")
        )
    return joined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    digest: DigestFunction = md5_digest,
) -> DataFrame:
    """Return exactly one unmodified row per distinct text, even if entire rows are duplicated."""
    doc_id = F.col("doc_id").cast("long")
    id_order = {"smallest": doc_id, "largest": F.bitwise_not(doc_id)}[keep]
    sort_key = F.struct(doc_id.isNull(), id_order, row_key(docs))
    # The text is already in the grouping key, so the payload only records whether it was null.
    payload = F.struct("*").withField("text", F.isnotnull("text"))
    hashed = docs.select(
        *_content_key_columns(digest),
        payload.alias("rest"),
        sort_key.alias("preference"),
    )
    deduped = hashed.groupBy("content_hash", "content").agg(
        F.min_by("rest", "preference").alias("rest")
    )
    full_row = F.col("rest").withField(
        "text", F.when(F.col("rest.text"), F.col("content"))
    )
    return deduped.select(full_row.alias("whole")).select("whole.*")


def _content_key_columns(digest: DigestFunction) -> list[Column]:
    return [
        digest(text_or_empty()).alias("content_hash"),
        text_or_empty().alias("content"),
    ]
