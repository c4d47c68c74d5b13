"""Sliding-window SimHash fingerprints (Charikar, 2002) and exact Hamming-distance search over them."""

from itertools import combinations

import numpy as np

from backshop.llm.hashing import bounds_of, expand_ranges

_BLOCKS, _BLOCK_BITS = 4, 16


class WindowHashes:
    """Prefix sums of per-bit votes over weighted hashes, so any window's SimHash takes a single subtraction."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_window_size: int):
        self._lane = np.min_scalar_type(max_window_size * int(weights.max(initial=1)))
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._lane, copy=False)
            .view(np.uint64)
        )
        # Several counters are packed into each 64-bit word. Overflows cancel out when the difference fits each lane.
        self._votes = np.zeros((len(hashes) + 1, bits.shape[1]), np.uint64)
        np.cumsum(
            bits * weights.astype(np.uint64)[:, None], axis=0, out=self._votes[1:]
        )
        self._weights = bounds_of(weights)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each window's fingerprint, setting the bits that get more than half of the window's weight."""
        votes = (
            self._votes.take(ends, axis=0) - self._votes.take(starts, axis=0)
        ).view(self._lane)
        thresholds = ((self._weights[ends] - self._weights[starts]) >> 1).astype(
            self._lane
        )
        return np.packbits(votes > thresholds[:, None]).view(np.uint64)

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of the given size."""
        starts = np.arange(len(self._weights) - size)
        return self.between(starts, starts + size)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for finding all fingerprints within a Hamming radius.

    Two fingerprints that differ in at most `radius` bits differ in at most `radius // 4` bits in one of their
    four blocks. Each block therefore has a table that indexes a fingerprint under every value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self._tables = []
        bit_sets = (
            bits
            for count in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), count)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint16
        )
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=1 << _BLOCK_BITS)
            entries = (np.argsort(keys, stable=True) // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (bucket_sizes > 0, bounds_of(bucket_sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of each pair within the radius, once per matching block."""
        pairs = []
        for block, (occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(occupied.take(block))
            keys = block[query_idx].astype(np.intp)
            range_idx, entry_idx = expand_ranges(
                offsets[keys], offsets[keys + 1] - offsets[keys]
            )
            query_idx = query_idx[range_idx]
            candidate_idx = entries[entry_idx]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self.fingerprints[candidate_idx])
                <= self.radius
            )
            pairs.append((query_idx[in_radius], candidate_idx[in_radius]))
        return tuple(map(np.concatenate, zip(*pairs)))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
