"""Utilities for processing Arrow text batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 1024**2


def iter_chunk_slices(sizes: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole rows whose total size exceeds ``limit`` by at most one row."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for chunk in iter_chunk_slices(pc.binary_length(texts)):
            yield texts[chunk]


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` into values of the given lengths."""
    offsets = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of ``values``, which must not contain nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the group sizes, return each item's group index and its offset within the group."""
    counts = counts.astype(np.int64)
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class WordBatch:
    """A batch's words in text order, dictionary-encoded so each distinct word is processed once."""

    distinct: pa.Array
    # Per word occurrence: its index into ``distinct`` and the index of the text containing it.
    code: np.ndarray
    owner: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        text_ids = pc.list_parent_indices(tokens).filter(is_word)
        return cls(
            words.dictionary, words.indices.to_numpy(), text_ids.to_numpy(), len(texts)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-occurrence values for each text."""
        return np.bincount(self.owner, values, self.text_count)

    def buckets(
        self,
        features: Iterable[tuple[np.ndarray, np.ndarray]],
        bits: int,
        max_repeats: int = 1,
    ) -> pa.ListArray:
        """Bucket ``(text_ids, hashes)`` per text, listing a bucket up to ``max_repeats`` times."""
        keys = np.concatenate(
            [
                text_ids << bits | hash_to_bucket(hashes, bits)
                for text_ids, hashes in features
            ]
        )
        keys.sort()
        keys = keys[keys != np.r_[np.full(max_repeats, -1), keys][: len(keys)]]
        lengths = np.bincount(keys >> bits, minlength=self.text_count)
        return list_array((keys & (1 << bits) - 1).astype(np.int32), lengths)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
