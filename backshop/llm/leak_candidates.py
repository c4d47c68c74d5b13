"""Two candidate generation strategies for locating possible benchmark leaks in text.

Both yield pairs of arrays: the ids of *targets* (benchmark items or their passages) and, for each, a word
position in the texts where one of its shingles may start.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from backshop.llm.hashing import (
    bounds_of,
    find,
    lookup_sorted,
    hash_spans,
    expand_ranges,
)
from backshop.llm.simhash import HammingIndex, WindowHashes
from backshop.llm.words import Words

# Number of window start positions searched at a time.
SEGMENT_LENGTH = 8192

# The stride is a tenth of the window size, because a fingerprint barely changes over that distance.
_STRIDES_PER_WINDOW = 10
_PREFILTER_MASK = 2**22 - 1
# Prefix filtering: an item's most frequent shingles are assumed to match without a lookup, up to this fraction
# of the weight required for a leak. Any value below 1 finds the same leaks.
_PRESUMED = 0.75

# Word or shingle hashes and their weights.
WeightedHashes = tuple[np.ndarray, np.ndarray]
CandidateBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class HashIndex:
    """Inverted index from each hash to its entries in the concatenated input arrays."""

    def __init__(self, arrays: list[np.ndarray]):
        hashes = np.concatenate([np.zeros(0, np.uint64), *arrays])
        self.owners = np.repeat(
            np.arange(len(arrays)), [len(array) for array in arrays]
        )
        self.hashes, self.counts = np.unique(hashes, return_counts=True)
        self._entries, self._bounds = np.argsort(hashes), bounds_of(self.counts)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and entry index of every hash match, in query order."""
        positions = find(self.hashes, queries)
        matched_queries = np.flatnonzero(positions >= 0)
        range_ids, offsets = expand_ranges(
            self._bounds[positions[matched_queries]],
            self.counts[positions[matched_queries]],
        )
        return matched_queries[range_ids], self._entries[offsets]


class SimHashIndex:
    """Generates a candidate at the midpoint of each window within Hamming distance `radius` of a target's SimHash.

    Each target is indexed by the fingerprints of its first and last windows, sized by `window_size`. Fingerprints
    can also be close by chance; a prefilter on the targets' shingles removes most of these false positives.
    """

    def __init__(
        self,
        targets: Sequence[WeightedHashes],
        shingle_sets: Sequence[WeightedHashes],
        threshold: float,
        window_size: Callable[[int], int],
        radius: int,
    ):
        self._lengths = np.array([len(hashes) for hashes, _ in targets], int)
        self._needs = np.array(
            [threshold * weights.sum() for _, weights in shingle_sets]
        )
        self._sieve = np.zeros(_PREFILTER_MASK + 1, bool)
        for shingles, _ in shingle_sets:
            self._sieve[shingles.view(np.int64) & _PREFILTER_MASK] = True

        sizes = np.array(list(map(window_size, self._lengths)), int)
        self._indexes = {}
        for size in np.unique(sizes).tolist():
            target_ids = np.flatnonzero(sizes == size)
            fingerprints = [
                np.unique(WindowHashes(*targets[i], size).of_size(size)[[0, -1]])
                for i in target_ids
            ]
            self._indexes[size] = HammingIndex(
                np.concatenate(fingerprints), radius
            ), target_ids.repeat(list(map(len, fingerprints)))

    def propose(
        self, words: Words, weights: np.ndarray, shingles: WeightedHashes
    ) -> CandidateBatches:
        """Yield candidates. Windows align to each text's start and stop at its end, independent of other texts."""
        cumulative_weights = bounds_of(
            shingles[1] * self._sieve[shingles[0].view(np.int64) & _PREFILTER_MASK]
        )
        max_window = max(self._indexes, default=0)

        def sum_weights_around(
            positions: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            return cumulative_weights.take(
                positions + lengths, mode="clip"
            ) - cumulative_weights.take(positions - lengths, mode="clip")

        for offset in range(0, len(weights), SEGMENT_LENGTH):
            segment, text_ids = (
                slice(offset, offset + SEGMENT_LENGTH + max_window),
                words.owners[offset : offset + SEGMENT_LENGTH],
            )
            windows = WindowHashes(words.hashes[segment], weights[segment], max_window)
            word_positions, words_remaining = (
                np.abs(
                    words.bounds[text_ids + side] - offset - np.arange(len(text_ids))
                )
                for side in (0, 1)
            )
            for size, (index, target_ids) in self._indexes.items():
                stride = max(1, size // _STRIDES_PER_WINDOW)
                starts = np.flatnonzero(
                    (word_positions // stride * stride == word_positions)
                    & (2 * words_remaining > size)
                )
                # Skip the search for windows that would fail the prefilter for every target.
                upper_bounds = sum_weights_around(
                    offset + starts + size // 2, self._lengths[target_ids].max()
                )
                if not len(
                    starts := starts[upper_bounds >= self._needs[target_ids].min()]
                ):
                    continue
                matched_windows, entries = index.search(
                    windows.between(
                        starts, starts + np.minimum(size, words_remaining[starts])
                    )
                )
                matched_targets = target_ids[entries]
                midpoints = offset + starts[matched_windows] + size // 2
                is_candidate = (
                    sum_weights_around(midpoints, self._lengths[matched_targets])
                    >= self._needs[matched_targets]
                )
                yield matched_targets[is_candidate], midpoints[is_candidate]


class ShingleIndex:
    """Generates a candidate wherever a window contains `threshold` of a target's weight, which every leak must."""

    def __init__(
        self,
        shingle_sets: Sequence[WeightedHashes],
        widths: np.ndarray,
        threshold: float,
    ):
        full_index = HashIndex([shingles for shingles, _ in shingle_sets])
        indexed_shingles = []
        indexed_weights = [np.zeros(0, int)]
        min_weights = []
        for shingles, weights in shingle_sets:
            order = np.lexsort(
                (
                    weights,
                    -lookup_sorted(full_index.hashes, full_index.counts, shingles),
                )
            )
            required_weight = threshold * weights.sum()
            assumed_matches, to_index = np.split(
                order,
                [
                    np.searchsorted(
                        np.cumsum(weights[order]), _PRESUMED * required_weight
                    )
                ],
            )
            indexed_shingles.append(shingles[to_index])
            indexed_weights.append(weights[to_index])
            min_weights.append(
                math.floor(required_weight) - weights[assumed_matches].sum()
            )
        self._index = HashIndex(indexed_shingles)
        self._gains = np.concatenate(indexed_weights)
        self._needs = np.array(min_weights, int)
        self._widths = widths

    def propose(
        self, words: Words, weights: np.ndarray, shingles: WeightedHashes
    ) -> CandidateBatches:
        """Yield candidates from `shingles` alone. Shingles spanning two texts can add candidates but not remove any."""
        max_window = int(self._widths.max(initial=0))
        for offset in range(0, len(shingles[0]), SEGMENT_LENGTH):
            hits, entries = self._index.search(
                shingles[0][offset : offset + SEGMENT_LENGTH + max_window]
            )
            order = np.argsort(self._index.owners[entries], stable=True)
            hits, entries = hits[order], entries[order]
            target_ids = self._index.owners[entries]
            cumulative_weights = bounds_of(self._gains[entries])
            # Encode (target, position) as one sort key, padded so that no window spans two targets' hits.
            sort_keys = target_ids * (SEGMENT_LENGTH + 2 * max_window) + hits
            window_weights = (
                cumulative_weights[
                    np.searchsorted(sort_keys, sort_keys + self._widths[target_ids])
                ]
                - cumulative_weights[:-1]
            )
            is_candidate = (window_weights >= self._needs[target_ids]) & (
                hits < SEGMENT_LENGTH
            )
            yield target_ids[is_candidate], offset + hits[is_candidate]


def hash_word_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of each n-gram of `size` consecutive words."""
    starts = np.arange(len(hashes) - size + 1)
    return hash_spans(hashes, starts, starts + size)
