"""Near-duplicate detection with SimHash and a grid join on per-segment popcounts.

Each fingerprint is split into segments, whose popcounts form a point on a grid. Flipping a bit
changes one popcount by one, so the Manhattan distance between two points never exceeds the Hamming
distance between their fingerprints. A range join on the grid therefore finds every matching pair,
and an exact Hamming distance check removes the false positives.

Fingerprints are deduplicated before the join, so any number of exact copies costs one point.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.llm.batches import iter_text_chunks
from earnmark.llm.corpus import row_key, text_or_empty
from earnmark.operators.graphs import connected_components
from earnmark.operators.skew import lookup
from earnmark.runtime import stage, stage_as_table

HASH_SEED = 42
# With this many segments and a distance of 2, about one in a hundred million unrelated pairs is a
# candidate. Each extra segment lowers that rate but adds three join rows per fingerprint.
NUM_SEGMENTS = 21
# Unpacking uses one byte per hash bit, so hashes are processed in blocks to bound memory.
HASHES_PER_BLOCK = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is a single shingle. A null text, or one without
    words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text: bytes | None) -> int:
        words = (text or b"").lower().split()
        starts = range(min(shingle_words, len(words)))
        shingles = map(
            b" ".join, zip(*(islice(words, start, None) for start in starts))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), HASHES_PER_BLOCK):
            bits = np.unpackbits(
                hashes[start : start + HASHES_PER_BLOCK].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                map(compute_simhash, texts.cast(pa.binary()).to_pylist()), pa.int64()
            )

    return simhash(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the connected component of matches. Texts without words all have
    fingerprint 0, so they match each other. Duplicate rows are each reported. Rows with a null id
    are matched as usual, but ``component_id`` is null only if every id in the component is null.
    Empty input gives no rows, other columns are ignored, and each text is fully loaded into memory.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    fingerprints = stage(fingerprints)
    components = _assign_components(
        fingerprints, F.col("doc_id"), max_distance, num_segments
    )
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled = lookup(components, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest id, nulls last.

    Rows are filtered without a shuffle unless Spark's size statistics show that the keys to drop
    are too large to broadcast. All columns are preserved, regardless of their names.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", row_key(docs).alias("row_key"))
    fingerprints = stage(
        docs.select(
            sort_key.alias("preference"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    components = _assign_components(
        fingerprints, F.col("preference"), max_distance, num_segments
    )
    canonical_keys = components.groupBy("component").agg(
        F.min("first")["row_key"].alias("row_key")
    )
    key_counts = fingerprints.groupBy(
        F.col("preference.row_key").alias("row_key")
    ).count()
    flagged = key_counts.join(canonical_keys, "row_key", "left").withColumn(
        "stays", F.isnotnull("component")
    )
    duplicate_keys = stage_as_table(
        flagged.filter("NOT stays OR count > 1").select("row_key", "stays")
    )

    keyed_rows = docs.select(
        row_key(docs).alias("row_key"), F.struct("*").alias("whole_row")
    )
    deduplicated = lookup(keyed_rows, duplicate_keys, "row_key", how="left_anti")
    if not (repeated_canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        copies = lookup(keyed_rows, repeated_canonical_keys, "row_key", how="left_semi")
        deduplicated = deduplicated.unionByName(copies.dropDuplicates(["row_key"]))
    return deduplicated.select("whole_row.*")


def find_close_pairs(
    points: DataFrame, max_distance: int, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return ``(node, peer)`` pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    Each point is expanded to the grid cells within half the distance, and points that share a cell
    are candidates. The point with the higher popcount only ever needs negative steps, which saves
    a quarter of the join rows.
    """
    if max_distance < 0 or not 2 <= num_segments <= 64:
        raise ValueError(
            "max_distance cannot be negative, and segments must be from 2 to 64"
        )
    # Cell ids are a random linear combination of the coordinates, so each axis has a fixed stride.
    strides = random.Random(0).sample(range(2**55), num_segments)
    popcounts = segment_popcounts(F.col("fingerprint"), num_segments)
    base_cell = sum(
        count.cast("long") * stride for count, stride in zip(popcounts, strides)
    )

    # Repartition first: each point explodes into dozens of rows, so input size understates the work.
    points = points.repartition(
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def explode_cells(name: str, steps: Sequence[int], radius: int) -> DataFrame:
        offsets = sorted(
            {sum(path) for path in combinations_with_replacement([0, *steps], radius)}
        )
        offset_col = F.explode(
            F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
        )
        base_cells = points.select(
            F.col("fingerprint").alias(name), base_cell.alias("home")
        )
        return base_cells.withColumn("walk", offset_col).selectExpr(
            name, "home + walk AS cell"
        )

    negative_strides = [-stride for stride in strides]
    low_popcount_cells = explode_cells(
        "lighter", [*strides, *negative_strides], max_distance - max_distance // 2
    )
    high_popcount_cells = explode_cells("heavier", negative_strides, max_distance // 2)
    return (
        low_popcount_cells.join(high_popcount_cells, "cell")
        .filter(f"bit_count(lighter ^ heavier) BETWEEN 1 AND {max_distance}")
        .selectExpr(
            "least(lighter, heavier) AS node", "greatest(lighter, heavier) AS peer"
        )
        .distinct()
    )


def segment_popcounts(bits: Column, num_segments: int) -> list[Column]:
    """Split a 64-bit value into nearly equal segments and return the popcount of each."""
    boundaries = [64 * segment // num_segments for segment in range(num_segments + 1)]
    return [
        F.bit_count(
            F.shiftrightunsigned(bits, start).bitwiseAND(2 ** (end - start) - 1)
        )
        for start, end in pairwise(boundaries)
    ]


def _assign_components(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum sort key (``first``) and ``component``."""
    points = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_close_pairs(points, max_distance, num_segments)
    )
    joined = points.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))
