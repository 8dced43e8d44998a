"""Blockwise suffix sorting for a single shard, using a difference cover.

Only the suffixes that start in the cover are ranked up front. For any two positions, a common
shift of less than `COVER_PERIOD` moves both into the cover. Suffixes that share their first
`COVER_PERIOD` bytes can therefore be ordered by comparing two of those ranks, regardless of the
length of their common prefix (Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting",
2007). Only the text, the ranks and a single bucket are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A perfect difference set: every residue modulo the period is a difference of two members.
COVER_PERIOD = 31
DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])
BUCKET_SUFFIXES = 2**16

_IN_COVER = np.isin(
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
# For each pair of residues, the smallest shift that moves both into the cover.
_COVER_SHIFT = np.argmax(_IN_COVER[:, None] & _IN_COVER[None], axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))


class _PartialSuffixOrder:
    """Partially sorted suffixes, partitioned into groups whose members are still tied."""

    def __init__(self, starts: np.ndarray):
        self.starts = starts.astype(np.int64)
        self.opens_group = np.arange(len(starts)) == 0
        # Indices of the suffixes in groups with more than one member.
        self.tied = np.arange(len(starts))

    def split(self, keys: np.ndarray) -> None:
        """Sort each group by ``keys`` (one 32-bit key per tied suffix) and split where they differ."""
        group_ids = np.cumsum(self.opens_group[self.tied], dtype=np.uint64)
        keys = group_ids << np.uint64(32) | keys.astype(np.uint64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        self.starts[self.tied] = self.starts[self.tied[order]]
        self.opens_group[self.tied] = is_boundary[:-1]
        self.tied = self.tied[~(is_boundary[:-1] & is_boundary[1:])]


class SuffixSorter:
    """Sorts the suffixes of a text using the ranks of its difference cover sample.

    A suffix that is a prefix of another sorts first.
    """

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        padded = np.r_[text, np.zeros(2 * COVER_PERIOD, np.uint8)]
        self._four, self._eight = (
            np.ndarray(len(padded) - 7, dtype, padded, strides=(1,))
            for dtype in (">u4", ">u8")
        )
        self._rank_sample()

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in buckets. Equal 8-byte prefixes share a bucket."""
        prefixes = self._eight[starts].astype(np.uint64)
        step = max(size // 64, 1)
        splitters = np.unique(np.sort(prefixes[::step])[:: size // step][1:])
        bucket_ids = np.searchsorted(splitters, prefixes, "right").astype(np.int32)
        for bucket in range(len(splitters) + 1):
            order = self._by_first_period(starts[bucket_ids == bucket])
            self._break_long_ties(order)
            yield order.starts

    def agrees_with_previous(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first ``length`` (>= 8) bytes with the previous one."""
        candidates = np.arange(1, len(suffixes))
        for depth in (length - 8, *range(0, length - 8, 8)):
            words = self._eight[depth:]
            candidates = candidates[
                words[suffixes[candidates]] == words[suffixes[candidates - 1]]
            ]
        matches = np.zeros(len(suffixes), bool)
        matches[candidates] = True
        return matches

    def _by_first_period(self, starts: np.ndarray) -> _PartialSuffixOrder:
        order = _PartialSuffixOrder(starts)
        for depth in range(0, COVER_PERIOD, 4):
            if len(order.tied):
                order.split(self._four[order.starts[order.tied] + depth])
        return order

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. Offsets are whole periods, so they stay in the sample."""
        sample = np.add.outer(
            np.arange(0, self._size + 2 * COVER_PERIOD, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        in_bounds = sample[sample < self._size]
        # Positions past the end of the text rank lowest, with rank decreasing as position increases.
        self._ranks = np.arange(len(sample), dtype=np.uint32)[::-1].copy()
        base_rank = len(sample) - len(in_bounds)
        order = self._by_first_period(in_bounds)
        unranked = np.arange(len(in_bounds))
        prefix_length = COVER_PERIOD
        while len(unranked):
            group_starts = np.maximum.accumulate(
                np.where(order.opens_group[unranked], unranked, 0)
            )
            self._ranks[_sample_index(order.starts[unranked])] = (
                base_rank + group_starts
            )
            unranked = order.tied
            if len(unranked):
                next_positions = np.minimum(
                    order.starts[unranked] + prefix_length, sample[-1]
                )
                order.split(self._ranks[_sample_index(next_positions)])
            prefix_length *= 2

    def _break_long_ties(self, order: _PartialSuffixOrder) -> None:
        """Quicksort all tied groups at once. Each pivot comparison reads two sample ranks."""
        while len(order.tied):
            starts = order.starts[order.tied]
            group_starts = np.flatnonzero(order.opens_group[order.tied])
            group_sizes = np.diff(group_starts, append=len(starts))
            pivots = np.repeat(starts[group_starts + group_sizes // 2], group_sizes)
            shift = _COVER_SHIFT[starts % COVER_PERIOD, pivots % COVER_PERIOD]
            ranks, pivot_ranks = (
                self._ranks[_sample_index(pos + shift)] for pos in (starts, pivots)
            )
            order.split((ranks >= pivot_ranks).astype(np.uint8) + (ranks > pivot_ranks))


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // COVER_PERIOD
    return (
        periods * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions - periods * COVER_PERIOD]
    )
