"""Align two tokenizations of the same texts by merging overlapping token byte intervals."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from backshop.llm.hashing import bounds_of, mark_run_starts
from backshop.llm.tasks import memoized
from backshop.llm.vocabularies import Vocabulary, concat_by_bounds

# A pair of token ids is packed into one integer, with A's id shifted left by this many bits.
ID_BITS = 21


class Side(NamedTuple):
    """One tokenizer's output for a batch of texts, where text `t` has the tokens `ids[bounds[t]:bounds[t + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: Vocabulary

    @classmethod
    def unpack(cls, packed_ids: list[bytes], vocabulary: Vocabulary) -> "Side":
        """Build a `Side` from each text's packed token ids."""
        ids = np.frombuffer(b"".join(packed_ids), vocabulary.id_type).astype(np.int32)
        return cls(
            ids,
            bounds_of(list(map(len, packed_ids))) // vocabulary.id_type.itemsize,
            vocabulary,
        )


class Alignment:
    """The tokens from tokenizers A and B for a batch of texts, aligned into groups that cover the same bytes.

    The texts are concatenated, so a single sort handles the whole batch.
    """

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        lengths = [side.vocabulary.lengths[side.ids] for side in (a, b)]
        ends = np.concatenate([np.cumsum(side_lengths) for side_lengths in lengths])
        starts = ends - np.concatenate(lengths)

        # The sort is stable, so A's token comes first when two tokens share a start offset.
        order = np.lexsort([starts])
        running_max_end = np.maximum.accumulate(ends[order])
        self._opens = np.ones(len(order), bool)
        self._opens[1:] = starts[order[1:]] >= running_max_end[:-1]
        self._is_a = order < len(self.a.ids)
        self._a_so_far = np.cumsum(self._is_a)
        self._openings = np.flatnonzero(self._opens)
        self.group_bounds = np.searchsorted(
            self._openings, self.a.bounds + self.b.bounds
        )
        self.link_bounds = self.a.bounds + self.b.bounds - self.group_bounds

    def group_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for A and for B, the index of each group's first token, followed by the total token count."""
        a_starts = self._a_so_far[self._openings] - 1
        return np.append(a_starts, len(self.a.ids)), np.append(
            self._openings - a_starts, len(self.b.ids)
        )

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B indices of every pair of overlapping tokens.

        Each side covers its group without gaps, so every token except a group's first starts inside the
        most recent token of the other side, and this accounts for every overlap.
        """
        positions = np.flatnonzero(~self._opens)
        a_counts = self._a_so_far[positions]
        return a_counts - 1, positions - a_counts

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count links per token id pair and text. Return the packed pairs, text indices and counts, sorted by pair."""
        a_idx, b_idx = self.links()
        text_idx = np.repeat(
            np.arange(len(self.link_bounds) - 1), np.diff(self.link_bounds)
        )
        keys = (
            self.a.ids[a_idx].astype(np.int64) << ID_BITS | self.b.ids[b_idx]
        ) << ID_BITS | text_idx
        keys.sort()
        run_starts = np.flatnonzero(mark_run_starts(keys))
        unique_keys = keys[run_starts]
        return (
            unique_keys >> ID_BITS,
            unique_keys & (2**ID_BITS - 1),
            np.diff(run_starts, append=len(keys)),
        )

    def written(self) -> pa.Array:
        """Serialize each text's groups in the format `a1,a2|b1;a3|b2,b3`."""
        a_idx, b_idx = self.group_starts()
        is_a = np.repeat(
            np.tile([True, False], len(a_idx) - 1),
            np.column_stack([np.diff(a_idx), np.diff(b_idx)]).ravel(),
        )
        label_idx = np.empty(len(is_a), np.int32)
        label_idx[is_a], label_idx[~is_a] = 3 * self.a.ids, 3 * self.b.ids
        label_idx[a_idx[1:] + b_idx[:-1] - 1] += 1
        label_idx[a_idx[1:] + b_idx[1:] - 1] += 2
        labels = _labels(
            max(len(side.vocabulary.lengths) for side in (self.a, self.b))
        ).take(label_idx)
        return pc.binary_slice(
            concat_by_bounds(labels, self.a.bounds + self.b.bounds), 0, -1
        )


@memoized
def _labels(ids: int) -> pa.Array:
    """Build a lookup table of every token id below `ids`, suffixed with each of the three separators."""
    return pa.array(
        [f"{token_id}{separator}" for token_id in range(ids) for separator in ",|;"],
        pa.binary(),
    )
