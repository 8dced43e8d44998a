"""Exact substring deduplication across documents using suffix arrays.

The corpus is packed into *blocks* of a few megabytes, and its suffixes are partitioned into
*shards* of bounded size so that suffixes with the same first window are co-located (see
`fragments`). Blocks and shards then exchange messages in two request/reply rounds:

1. Blocks send their anchors and shards count them. A suffix whose anchor occurs once cannot be a
   duplicate, so its text is never sent to a shard.
2. Blocks send their remaining suffixes. Each shard builds a suffix array (see `suffix_array`), in
   which equal windows are adjacent, and replies with the windows that also occur under a smaller id.

Hashes are only used for partitioning; every removal is verified by byte comparison. Fragments are
deduplicated before they are sent, and the suffixes of a hot anchor are partitioned by their full
window to avoid skew, so even a passage present in every document reaches a shard only once per
block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.llm.batches import (
    binary_array,
    iter_chunk_slices,
    hash_strings,
    concat_bytes,
    list_array,
    expand_group_indices,
)
from earnmark.llm.corpus import text_or_empty
from earnmark.llm.fragments import DeduplicatedFragments, FragmentRuns, WindowGeometry
from earnmark.llm.suffix_array import SuffixSorter
from earnmark.runtime import stage

BLOCK_BYTES = 4 * 1024**2
HOT_ANCHOR_THRESHOLD = 2**16 - 1
# An anchor is much smaller than its fragment, so only one in this many shards counts anchors.
SHARDS_PER_COUNTER = 8
# Messages shrink as the shard count grows. Those below this size rely on Spark's shuffle
# compression, which bounds the compressor calls per block regardless of corpus size.
COMPRESSION_THRESHOLD_BYTES = 1024

_MAX_UTF8_CHAR_BYTES = 4
_LONE, _SHARED, _BUSY = 0, 1, 2
_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("fragments", "<u2")])
_BLOCK_SCHEMA = "doc_ids array<bigint>, sizes array<int>, total bigint, texts binary"
# In both requests and replies, records keep the order in which the block originally sent them.
_MESSAGE_SCHEMA = "block bigint, shard bigint, is_packed boolean, records binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)`` for every row.

    A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs in the input
    text of a smaller ``doc_id``. ``spans`` are the maximal removed ranges, as end-exclusive byte
    offsets. ``kept`` is the remaining bytes, which may include a partial character at a span
    boundary. With ``whole_characters``, a character is removed only if all of its bytes are
    duplicated, so valid UTF-8 stays valid.

    Null text is treated as empty. Repeats within one text are kept, as are repeats between rows
    with the same id, including duplicate rows. A null id is treated as the largest possible id.
    Empty input gives no rows, and other columns are ignored regardless of their names. Texts are
    never split, so a task needs memory of about twenty times its longest text. ``block_bytes`` and
    ``hot_anchor_threshold`` do not affect the result.
    """
    windows = WindowGeometry(min_bytes)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    packed = texts.mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    blocks = stage(packed.withColumn("block", F.monotonically_increasing_id()))
    total_bytes = blocks.select(F.sum("total")).first()[0] or 0
    job = _ShuffleProtocol(
        windows, total_bytes // block_bytes + 1, hot_anchor_threshold, whole_characters
    )

    def cogroup_by_block(messages: DataFrame):
        return blocks.groupBy("block").cogroup(messages.groupBy("block"))

    def group_by_shard(messages: DataFrame):
        # Shards are few and equally sized, so round-robin balances better than hash partitioning.
        num_tasks = min(
            job.shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        assigned = messages.withColumn("task", (F.col("shard") % num_tasks).cast("int"))
        return assigned.repartitionById(num_tasks, "task").groupBy("task", "shard")

    anchors = blocks.mapInArrow(lambda batches: job.announce(batches), _MESSAGE_SCHEMA)
    anchor_replies = stage(
        group_by_shard(anchors).applyInArrow(
            lambda msgs: job.count(msgs), _MESSAGE_SCHEMA
        )
    )
    fragments = cogroup_by_block(anchor_replies).applyInArrow(
        lambda block, msgs: job.send(block, msgs), _MESSAGE_SCHEMA
    )
    match_replies = group_by_shard(fragments).applyInArrow(
        lambda msgs: job.search(msgs), _MESSAGE_SCHEMA
    )
    replies = anchor_replies.withColumn("is_answer", F.lit(False)).unionByName(
        match_replies.withColumn("is_answer", F.lit(True))
    )
    return cogroup_by_block(replies).applyInArrow(
        lambda block, msgs: job.remove(block, msgs), _RESULT_SCHEMA
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).cast(pa.int32())
        for rows in iter_chunk_slices(sizes, block_bytes):
            text = concat_bytes(batch["text"][rows])
            row_counts = [rows.stop - rows.start]
            yield pa.record_batch(
                {
                    "doc_ids": list_array(batch["doc_id"][rows], row_counts),
                    "sizes": list_array(sizes[rows], row_counts),
                    "total": [len(text)],
                    "texts": [zstandard.compress(text)],
                }
            )


def mark_duplicate_windows(
    fragments: np.ndarray, windows: WindowGeometry
) -> np.ndarray:
    """Return a (fragment, offset) mask of the windows that also occur under a smaller owner id."""
    rows, offsets = np.nonzero(windows.held(fragments))
    sorter = SuffixSorter(fragments["body"].ravel())
    owners = np.ascontiguousarray(fragments["owner"])
    is_duplicate = np.zeros(fragments["body"].shape, bool)
    for suffixes in sorter.buckets(rows * windows.width + offsets):
        group_starts = np.flatnonzero(
            ~sorter.agrees_with_previous(suffixes, windows.length)
        )
        owner = owners[suffixes // windows.width]
        min_owner = np.minimum.reduceat(owner, group_starts).repeat(
            np.diff(group_starts, append=len(owner))
        )
        is_duplicate.flat[suffixes[min_owner < owner]] = True
    return is_duplicate[:, : windows.per_fragment]


@dataclass(frozen=True)
class _ShuffleProtocol:
    """Handlers for each step of the exchange between blocks and shards, in execution order."""

    windows: WindowGeometry
    shards: int
    busy_fragments: int
    whole_characters: bool = False

    def announce(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = _TextBlock(batch[i : i + 1], self)
                keys, counts = np.unique(block.anchor_keys, return_counts=True)
                anchors = np.empty(len(keys), _ANCHOR_DTYPE)
                anchors["tag"], anchors["fragments"] = keys, np.minimum(
                    counts, 2**16 - 1
                )
                yield from _build_messages(
                    block.number, keys >> 32, anchors
                ).to_batches()

    def count(self, messages: pa.Table) -> pa.Table:
        anchors, record_counts = _open(messages, _ANCHOR_DTYPE)
        _, codes = np.unique(anchors["tag"], return_inverse=True)
        counts = np.bincount(codes, anchors["fragments"])
        kinds = np.select(
            [counts == 1, counts < self.busy_fragments], [_LONE, _SHARED], _BUSY
        )
        return _build_replies(messages, kinds.astype(np.uint8)[codes], record_counts)

    def send(self, packed: pa.Table, anchor_replies: pa.Table) -> pa.Table:
        block = _TextBlock(packed, self)
        outgoing = _OutgoingFragments(block, anchor_replies, self)
        return _build_messages(
            block.number,
            outgoing.shards[outgoing.order],
            outgoing.sent.distinct[outgoing.order],
        )

    def search(self, messages: pa.Table) -> pa.Table:
        fragments, record_counts = _open(messages, self.windows.fragment_type)
        deduplicated = DeduplicatedFragments(fragments)
        is_duplicate = deduplicated.spread(
            mark_duplicate_windows(deduplicated.distinct, self.windows)
        )
        return _build_replies(
            messages, np.packbits(is_duplicate, axis=1), record_counts
        )

    def remove(self, packed: pa.Table, replies: pa.Table) -> pa.Table:
        block = _TextBlock(packed, self)
        num_offsets = self.windows.per_fragment
        outgoing = _OutgoingFragments(
            block, replies.filter(pc.invert(replies["is_answer"])), self
        )
        match_replies = replies.filter(replies["is_answer"]).sort_by("shard")
        bits = _open(match_replies, np.uint8)[0].reshape(-1, -(-num_offsets // 8))
        is_duplicate = np.unpackbits(bits, axis=1, count=num_offsets).view(bool)
        return block.without(
            outgoing.positions(is_duplicate), self.windows.length, self.whole_characters
        )


class _TextBlock:
    """A decompressed block: its concatenated texts and their runs of windows."""

    def __init__(self, packed: pa.Table | pa.RecordBatch, job: _ShuffleProtocol):
        self.number = packed["block"][0].as_py()
        self.doc_ids = packed["doc_ids"][0].values
        self.owners = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.sizes = packed["sizes"][0].values.to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.text = np.frombuffer(
            zstandard.decompress(packed["texts"][0].as_py()), np.uint8
        )
        self.runs = FragmentRuns.of(self.text, self.ends, job.windows)
        self.shards = (self.runs.anchors >> np.uint64(32)).view(np.int64) % job.shards
        # Key layout: the counting shard in the high 32 bits, the anchor's tag in the low 32 bits.
        tags = self.runs.anchors.astype(np.uint32)
        self.anchor_keys = self.shards // SHARDS_PER_COUNTER << 32 | tags

    def without(
        self, window_starts: np.ndarray, length: int, whole_characters: bool
    ) -> pa.Table:
        """Remove the windows at ``window_starts`` (sorted ascending) and return the result rows."""
        text_indices = np.searchsorted(self.ends, window_starts, "right")
        is_span_start = (np.diff(text_indices, prepend=-1) > 0) | (
            np.diff(window_starts, prepend=0) > length
        )
        starts = window_starts[is_span_start]
        ends = window_starts[np.roll(is_span_start, -1)] + length
        text_indices = text_indices[is_span_start]
        if whole_characters:
            text_ends = self.ends[text_indices]
            for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
                starts = starts + self._continues_character(starts)
                ends = ends - (self._continues_character(ends) & (ends < text_ends))
        segment_lengths = np.diff(np.r_[0, np.c_[starts, ends].ravel(), len(self.text)])
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_bytes = np.bincount(
            text_indices, ends - starts, len(self.sizes)
        ).astype(np.int64)
        text_starts = (self.ends - self.sizes)[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": self.sizes,
                "spans": list_array(
                    spans, np.bincount(text_indices, minlength=len(self.sizes))
                ),
                "kept": binary_array(self.text[keep_mask], self.sizes - removed_bytes),
            }
        )

    def _continues_character(self, positions: np.ndarray) -> np.ndarray:
        return self.text.take(positions, mode="clip") >> 6 == 0b10


class _OutgoingFragments:
    """The fragments that a block sends, and the mapping from replies back to block offsets.

    This depends only on the block and the anchor counts, so it is recomputed to process replies.
    """

    def __init__(
        self, block: _TextBlock, anchor_replies: pa.Table, job: _ShuffleProtocol
    ):
        windows, runs = job.windows, block.runs
        _, codes = np.unique(block.anchor_keys, return_inverse=True)
        kinds = _open(anchor_replies.sort_by("shard"), np.uint8)[0][codes]
        shared_runs = np.flatnonzero(kinds != _LONE)
        self._starts = runs.starts[shared_runs]
        owners = block.owners[runs.text_nos[shared_runs]]
        fragments = windows.cut(
            block.text, self._starts, runs.counts[shared_runs], owners
        )
        self._held = windows.held(fragments)
        self._whole = DeduplicatedFragments(fragments)

        # Route each fragment to its anchor's shard. If the anchor is hot, route each window separately.
        distinct_fragments = self._whole.distinct
        run_indices = shared_runs[self._whole.example]
        is_hot = kinds[run_indices] == _BUSY
        window_counts = distinct_fragments["body"][:, -1]
        self._parent, self._offset = expand_group_indices(
            np.where(is_hot, window_counts, 1)
        )
        parts = windows.cut(
            distinct_fragments["body"].ravel(),
            self._parent * windows.width + self._offset,
            np.where(is_hot, 1, window_counts)[self._parent],
            distinct_fragments["owner"][self._parent],
        )
        self.sent = DeduplicatedFragments(parts)
        parent = self._parent[self.sent.example]
        self.shards = block.shards[run_indices[parent]]
        hot_indices = np.flatnonzero(is_hot[parent])
        self.shards[hot_indices] = hash_strings(
            self.sent.bodies.take(hot_indices)
        ) % np.uint64(job.shards)
        self.order = np.argsort(self.shards, kind="stable")

    def positions(self, is_duplicate: np.ndarray) -> np.ndarray:
        """Return the sorted start offsets of the windows that also occur under a smaller id."""
        sent_mask = np.empty_like(is_duplicate)
        sent_mask[self.order] = is_duplicate
        part_mask = self.sent.spread(sent_mask)
        fragment_mask = part_mask[self._offset == 0]
        fragment_mask[self._parent, self._offset] = part_mask[:, 0]
        fragment_indices, offsets = np.nonzero(
            self._whole.spread(fragment_mask) & self._held
        )
        return self._starts[fragment_indices] + offsets


def _build_messages(block: int, shards: np.ndarray, records: np.ndarray) -> pa.Table:
    """Build one message per destination shard. ``records`` must be sorted by shard."""
    destinations, record_counts = np.unique(shards, return_counts=True)
    return _build_replies(
        pa.table({"block": np.full(len(destinations), block), "shard": destinations}),
        records,
        record_counts,
    )


def _build_replies(
    messages: pa.Table, records: np.ndarray, record_counts: np.ndarray
) -> pa.Table:
    byte_lengths = record_counts * records[:1].nbytes
    payloads = binary_array(
        np.ascontiguousarray(records).ravel().view(np.uint8), byte_lengths
    )
    is_compressed = pa.array(byte_lengths >= COMPRESSION_THRESHOLD_BYTES)
    return pa.table(
        {
            "block": messages["block"],
            "shard": messages["shard"],
            "is_packed": is_compressed,
            "records": _transcode_masked(
                payloads, is_compressed, zstandard.ZstdCompressor().compress
            ),
        }
    )


def _open(
    messages: pa.Table, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages and return their concatenated records and the record count of each."""
    encoded, is_compressed = (
        messages[name].combine_chunks() for name in ("records", "is_packed")
    )
    payloads = _transcode_masked(
        encoded, is_compressed, zstandard.ZstdDecompressor().decompress
    )
    records = np.frombuffer(concat_bytes(payloads), dtype)
    return (
        records,
        pc.binary_length(payloads).to_numpy().astype(np.int64) // records.itemsize,
    )


def _transcode_masked(
    payloads: pa.Array, mask: pa.Array, transcode: Callable[[bytes], bytes]
) -> pa.Array:
    transcoded = pa.array(
        map(transcode, payloads.filter(mask).to_pylist()), payloads.type
    )
    return pc.replace_with_mask(payloads, mask, transcoded)
