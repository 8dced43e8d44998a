"""Split a block of texts into fragments so that identical windows are routed to the same shard.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash
over its substrings of about half that length, so identical windows always share an anchor and
adjacent windows usually do. A *fragment* is a run of adjacent windows with the same anchor, whose
overlapping bytes are shuffled only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from earnmark.llm.batches import expand_group_indices

MIN_WINDOW_BYTES = 16
# Anchors are computed in slices that fit in the CPU cache, regardless of text length.
_SLICE_WINDOWS = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowGeometry:
    """Sizes and layout of ``length``-byte windows and the fragments that contain them."""

    length: int

    def __post_init__(self) -> None:
        if self.length < MIN_WINDOW_BYTES:
            raise ValueError(f"repeats must be at least {MIN_WINDOW_BYTES} bytes long")

    @property
    def anchor_bytes(self) -> int:
        return self.length // 16 * 8

    @property
    def per_fragment(self) -> int:
        return min(self.length - self.anchor_bytes + 1, 255)

    @property
    def width(self) -> int:
        """Size of a fragment body in bytes: the zero-padded text followed by the window count."""
        return self.length + self.per_fragment

    @property
    def fragment_type(self) -> np.dtype:
        return np.dtype([("body", np.uint8, self.width), ("owner", "<i8")])

    def anchors(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets where the anchor changes, starting at 0, and the anchor at each."""
        change_points = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(text) - self.length + 1, _SLICE_WINDOWS):
            min_hashes = self._least_hashes(
                text[start : start + _SLICE_WINDOWS + self.length]
            )
            changed = np.flatnonzero(
                np.r_[start == 0, min_hashes[1:] != min_hashes[:-1]]
            )
            change_points.append(start + changed)
            anchors.append(min_hashes[changed])
        # Minimum hashes are biased toward small values, so rehash them to distribute evenly.
        return np.concatenate(change_points), _mix_hashes(np.concatenate(anchors))

    def cut(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        owners: np.ndarray,
    ) -> np.ndarray:
        """Extract a fragment of ``counts`` windows at each start offset."""
        padded = np.r_[text, np.zeros(self.width, np.uint8)]
        ends = np.arange(self.per_fragment + 1) + self.length - 1
        bodies = sliding_window_view(padded, self.width)[starts]
        bodies *= np.greater.outer(ends, np.arange(self.width)).view(np.uint8)[counts]
        bodies[:, -1] = counts
        fragments = np.empty(len(starts), self.fragment_type)
        fragments["body"], fragments["owner"] = bodies, owners
        return fragments

    def held(self, fragments: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets at which a window starts in each fragment."""
        return np.arange(self.per_fragment, dtype=np.uint8) < fragments["body"][:, -1:]

    def _least_hashes(self, text: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
        hashes = np.full(len(text) - self.anchor_bytes + 1, _HASH_MULTIPLIER)
        for offset in range(0, self.anchor_bytes, 8):
            hashes = _mix_hashes(hashes + words[offset : offset + len(hashes)])
        span = 1
        num_candidates = self.length - self.anchor_bytes + 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)


class DeduplicatedFragments:
    """Fragments deduplicated by exact body, keeping the smallest owner of each."""

    def __init__(self, fragments: np.ndarray):
        bodies = np.ascontiguousarray(fragments["body"])
        arrow_type = pa.binary(bodies.shape[1])
        buffer = pa.py_buffer(bodies.ravel())
        encoded = pa.Array.from_buffers(
            arrow_type, len(bodies), [None, buffer]
        ).dictionary_encode()
        self.bodies = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        # For each distinct fragment, the input index of one of its occurrences.
        self.example = np.empty(len(self.bodies), np.int64)
        self.example[self._codes] = np.arange(len(fragments))
        owners = np.ascontiguousarray(fragments["owner"])
        min_owners = owners[self.example]
        np.minimum.at(min_owners, self._codes, owners)
        self.distinct = fragments[self.example]
        self.distinct["owner"] = min_owners
        self._is_later = owners > min_owners[self._codes]

    def spread(self, duplicate_mask: np.ndarray) -> np.ndarray:
        """Expand the distinct fragments' mask of windows seen in a smaller owner to all inputs."""
        return duplicate_mask[self._codes] | self._is_later[:, None]


@dataclass(frozen=True)
class FragmentRuns:
    """Fragment positions within concatenated texts. Windows never cross a text boundary."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    text_nos: np.ndarray

    @classmethod
    def of(
        cls, text_bytes: np.ndarray, ends: np.ndarray, geometry: WindowGeometry
    ) -> FragmentRuns:
        change_points, anchors = geometry.anchors(text_bytes)
        stops = np.maximum(ends - geometry.length + 1, 0)
        boundaries = np.sort(np.r_[change_points, ends, stops], kind="stable")
        text_ids = np.searchsorted(ends[:-1], boundaries[:-1], "right")
        counts = np.where(boundaries[:-1] < stops[text_ids], np.diff(boundaries), 0)
        # Split long runs. Only repetitive text keeps the same anchor for more than one fragment.
        run_ids, part_ids = expand_group_indices(-(-counts // geometry.per_fragment))
        starts = boundaries[run_ids] + part_ids * geometry.per_fragment
        return cls(
            starts,
            np.minimum(boundaries[run_ids + 1] - starts, geometry.per_fragment),
            anchors[np.searchsorted(change_points, starts, "right") - 1],
            text_ids[run_ids],
        )
