"""Token alignment between two tokenizers applied to the same texts.

Each tokenizer produces a sorted list of token end offsets, in bytes, for each text. Offsets from the
shorter list are located in the longer one by galloping search. An offset in both lists ends a
*group*: a run of tokens on each side that covers the same bytes. The positions of two consecutive
offsets bound the range of tokens that a token overlaps on the other side, and each overlapping pair
is a *link*.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnmark.llm.batches import (
    iter_chunk_slices,
    concat_bytes,
    list_array,
    expand_group_indices,
)
from earnmark.llm.corpus import sanitize_utf8
from earnmark.llm.vocabularies import PairEncoder, Tokenizer
from earnmark.operators.skew import broadcast_if_small, lookup
from earnmark.runtime import stage_as_table

# Alignment needs on the order of 100 bytes per token, so texts are processed in small chunks.
CHUNK_BYTES = 512 * 1024
# Offsets per search block. The search is vectorised across blocks, so one long text needs no more
# iterations than many short ones.
GALLOP_STRIDE = 32

_ALIGNMENT_FIELDS = ("a_ids", "b_ids", "a_cuts", "b_cuts", "a_links", "b_links")
_SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string,"
    " pairs array<bigint>, repeats array<int>"
)


def align_tokens(text: Column, a: Tokenizer, b: Tokenizer) -> Column:
    """Align two tokenisations of the space-prefixed text, returning a struct of integer arrays.

    ``a_ids`` and ``b_ids`` are the token ids. Group *n* ends before token ``a_cuts[n]`` of A and
    ``b_cuts[n]`` of B. Link *n* pairs token ``a_links[n]`` of A with ``b_links[n]`` of B.

    All arrays are empty if the text is null or empty, or if either tokenizer does not round-trip it
    exactly. Invalid UTF-8 bytes are replaced with U+FFFD. Each text is aligned in one piece, which
    takes about 100 times its size in memory.
    """

    @F.arrow_udf(", ".join(f"{name} array<int>" for name in _ALIGNMENT_FIELDS))
    def align_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PairEncoder(a, b)
        for texts in batches:
            for chunk in iter_chunk_slices(pc.binary_length(texts), CHUNK_BYTES):
                yield _align_batch(texts[chunk].cast(pa.binary()), encoder)

    return align_udf(F.concat(F.lit(" "), F.coalesce(sanitize_utf8(text), F.lit(""))))


def _align_batch(texts: pa.Array, encoder: PairEncoder) -> pa.StructArray:
    tokens = encoder.encode(texts)
    ids_and_sizes = zip(tokens, encoder.token_sizes)
    ends = (np.cumsum(sizes[ids.values.to_numpy()]) for ids, sizes in ids_and_sizes)
    counts = (np.int64(ids.value_lengths().to_numpy()) for ids in tokens)
    return pa.StructArray.from_arrays(
        [*tokens, *intersect_token_boundaries(*ends, *counts)], _ALIGNMENT_FIELDS
    )


def intersect_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
) -> list[pa.ListArray]:
    """Compute ``a_cuts, b_cuts, a_links, b_links`` from flattened token end offsets.

    ``n_a`` and ``n_b`` are the token counts per text. Both offset lists of a text must end at the
    same offset.
    """
    # Tokens are indexed across A and then B, so the lower index of any pair belongs to A.
    ends = np.r_[a_ends, b_ends]
    a_first = np.cumsum(n_a) - n_a
    b_first = len(a_ends) + np.cumsum(n_b) - n_b
    short_first = np.where(n_a <= n_b, a_first, b_first)
    long_first = a_first + b_first - short_first
    long_last = long_first + np.maximum(n_a, n_b) - 1
    text_idx, position = expand_group_indices(np.minimum(n_a, n_b))
    short_idx = short_first[text_idx] + position

    # For each token in the shorter list, find the first and last overlapping token in the longer.
    first = long_first[text_idx]
    last = np.empty_like(short_idx)
    targets = ends[short_idx]
    is_block_start = np.r_[position % GALLOP_STRIDE == 0, True]
    active = np.flatnonzero(is_block_start[:-1])
    cursors = first[active]
    while len(active):
        last[active] = found = galloping_search(
            ends, targets[active], cursors, long_last[text_idx[active]]
        )
        has_next = ~is_block_start[active + 1]
        active, cursors = (
            active[has_next] + 1,
            (found + (ends[found] == targets[active]))[has_next],
        )
    is_shared = ends[last] == targets
    first[1:] = np.where(position[1:] > 0, (last + is_shared)[:-1], first[1:])

    def split_by_side(
        row_idx: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> list[pa.ListArray]:
        lengths = np.diff(np.searchsorted(row_idx, np.arange(len(n_a) + 1)))
        sides = (
            np.minimum(left, right) - a_first[row_idx],
            np.maximum(left, right) - b_first[row_idx],
        )
        return [list_array(indices.astype(np.int32), lengths) for indices in sides]

    shared_idx = np.flatnonzero(is_shared)
    token_idx, link_offset = expand_group_indices(last - first + 1)
    return [
        *split_by_side(
            text_idx[shared_idx], short_idx[shared_idx] + 1, last[shared_idx] + 1
        ),
        *split_by_side(
            text_idx[token_idx], short_idx[token_idx], first[token_idx] + link_offset
        ),
    ]


def galloping_search(
    ends: np.ndarray, targets: np.ndarray, low: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return, for each target, the first index at or after ``low`` where ``ends >= target``.

    Requires ``ends[last] >= targets``.
    """
    low, high, stride = low.copy(), low.copy(), 1
    galloping = searching = np.flatnonzero(ends[high] < targets)
    while len(galloping):
        low[galloping] = high[galloping] + 1
        high[galloping] = probes = np.minimum(high[galloping] + stride, last[galloping])
        galloping = galloping[ends[probes] < targets[galloping]]
        stride = 2 * stride
    while len(searching := searching[low[searching] < high[searching]]):
        mid = (low[searching] + high[searching]) >> 1
        is_below_target = ends[mid] < targets[searching]
        low[searching[is_below_target]] = mid[is_below_target] + 1
        high[searching[~is_below_target]] = mid[~is_below_target]
    return high


def summarise_alignment(alignment: Column) -> Column:
    """Summarise an alignment as counts, a digest of its groups and linked id pair frequencies.

    The digest is the SHA-256 of the groups serialised as ``a1,a2|b1;a3|b2,b3``, or an empty string
    if there are no tokens. ``pairs`` holds the distinct id pairs, with the A id in the upper 32
    bits, and ``repeats`` holds their link counts. When applied directly to `align_tokens`, both
    UDFs run in the same Python call.
    """

    @F.arrow_udf(_SUMMARY_SCHEMA)
    def summarise_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                batch.field("a_links").value_lengths(), CHUNK_BYTES
            ):
                yield _summarise_batch(*batch[chunk].flatten())

    return summarise_udf(alignment)


def _summarise_batch(*fields: pa.ListArray) -> pa.StructArray:
    a_ids, b_ids, a_cuts, b_cuts, a_links, b_links = (
        f.flatten().to_numpy() for f in fields
    )
    n_a, n_b, n_groups, _, n_links, _ = (
        np.int64(f.value_lengths().to_numpy()) for f in fields
    )
    a_first = np.cumsum(n_a) - n_a
    b_first = np.cumsum(n_b) - n_b
    cuts = (a_cuts + a_first.repeat(n_groups), b_cuts + b_first.repeat(n_groups))
    digests = _compute_group_digests(a_ids, b_ids, *cuts, n_a + n_b)

    linked_a_ids = a_ids[a_links + a_first.repeat(n_links)].astype(np.int64)
    pairs = linked_a_ids << 32 | b_ids[b_links + b_first.repeat(n_links)]
    link_offsets = np.r_[0, np.cumsum(n_links)]
    for start, stop in pairwise(link_offsets.tolist()):
        pairs[start:stop].sort()
    is_run_start = np.diff(pairs, prepend=-1, append=-1) != 0
    is_run_start[link_offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    n_pairs = np.diff(np.searchsorted(run_starts, link_offsets))
    pairs_and_counts = (pairs[run_starts[:-1]], np.diff(run_starts).astype(np.int32))
    return pa.StructArray.from_arrays(
        [
            n_a,
            n_b,
            n_groups,
            n_links,
            digests,
            *(list_array(values, n_pairs) for values in pairs_and_counts),
        ],
        [column.split()[0] for column in _SUMMARY_SCHEMA.split(",")],
    )


def _compute_group_digests(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    a_cuts: np.ndarray,
    b_cuts: np.ndarray,
    token_counts: np.ndarray,
) -> pa.StringArray:
    """Compute each text's group digest. Cuts are indices into the batch's flattened id arrays."""
    group_sizes = np.c_[np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)].ravel()
    is_a = np.repeat(np.arange(len(group_sizes)) % 2 == 0, group_sizes)
    ids = np.empty(len(is_a), np.int32)
    ids[is_a], ids[~is_a] = a_ids, b_ids
    id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
    items = pc.binary_join_element_wise(id_strings, "", ",").take(ids)
    buffer = concat_bytes(items).copy()
    offsets = np.r_[0, np.cumsum(pc.binary_length(items).to_numpy())]
    separator_idx = offsets[np.cumsum(group_sizes)] - 1
    buffer[separator_idx[0::2]], buffer[separator_idx[1::2]] = ord("|"), ord(";")
    spans = pairwise(offsets[np.r_[0, np.cumsum(token_counts)]].tolist())
    return pa.array(
        [
            hashlib.sha256(buffer[start : stop - 1]).hexdigest() if start < stop else ""
            for start, stop in spans
        ],
        pa.string(),
    )


def count_token_pairs(summaries: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: ``(a_id, b_id, documents, is_best)`` for every linked pair.

    ``documents`` is the number of rows that link the pair. ``is_best`` marks the most frequent pairs
    for each A id, including ties. Each window partition holds at most one row per B id.
    """
    packed_counts = (
        summaries.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    )
    pairs = packed_counts.selectExpr(
        "int(pair >> 32) AS a_id",
        "int(pair & 4294967295) AS b_id",
        "count AS documents",
    )
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return pairs.withColumn("is_best", F.col("documents") == max_documents)


def alignment_statistics(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Compute alignment statistics for each row, including the corpus frequency of its links.

    Returns ``doc_id``, the counts and digest from `summarise_alignment`, ``n_best`` (the number of
    links whose pair is the most frequent for its A id) and ``count_sum`` (the document frequency of
    each link's pair, summed over all links).

    Texts without tokens (see `align_tokens`) have zero counts. Every row counts as a document,
    including duplicates and rows with a null id. Empty input returns no rows, and other columns
    are ignored.
    """
    doc_summaries = docs.select(
        "doc_id",
        summarise_alignment(align_tokens(F.col("text"), a, b)).alias("summary"),
    )
    # Materialise the summaries to keep row numbers stable and avoid re-tokenising in the second pass.
    row_no = F.monotonically_increasing_id().alias("row_no")
    summaries = stage_as_table(doc_summaries.select(row_no, "doc_id", "summary.*"))
    pair_counts = count_token_pairs(summaries).selectExpr(
        "shiftleft(bigint(a_id), 32) | b_id AS pair", "documents", "is_best"
    )
    links = summaries.selectExpr(
        "row_no", "inline(arrays_zip(pairs, repeats)) AS (pair, repeats)"
    )
    link_stats = (
        lookup(links, broadcast_if_small(stage_as_table(pair_counts)), "pair")
        .groupBy("row_no")
        .agg(
            F.expr("sum(if(is_best, repeats, 0)) AS n_best"),
            F.expr("sum(documents * repeats) AS count_sum"),
        )
    )
    doc_stats = summaries.join(link_stats, "row_no", "left").fillna(
        0, ["n_best", "count_sum"]
    )
    return doc_stats.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
