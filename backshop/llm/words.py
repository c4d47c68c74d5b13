"""Vectorized word tokenization and shingling for batches of texts.

An *alphabet* is a lookup table that maps each code point below 65,536 to its case-folded form, or to 0
for a word separator. Higher code points are left unchanged, and are separators only if U+FFFF is one.
"""

from collections.abc import Callable, Sequence

import numpy as np

from backshop.llm.hashing import bounds_of, mark_run_starts, hash_spans

_UNICODE_PLANE_SIZE = 0x10000
# Start and end code points of Thai and Lao, Burmese, Khmer, kana and Han ideographs.
_UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
)


def unicode_alphabet(is_word_char: Callable[[str], bool] = str.isalnum) -> np.ndarray:
    """Build an alphabet that lowercases characters matching the predicate and treats the rest as separators."""
    return np.array(
        [
            ord(c.lower()[0]) if is_word_char(c) else 0
            for c in map(chr, range(_UNICODE_PLANE_SIZE))
        ],
        np.uint32,
    )


def ascii_alphabet(separators: str) -> np.ndarray:
    """Build an alphabet that splits on the given separators and lowercases only A to Z."""
    alphabet = np.arange(_UNICODE_PLANE_SIZE, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    # U+0000 can be part of a word, but 0 marks separators, so map it to a value outside the Unicode range.
    alphabet[0] = 0x110000
    alphabet[[ord(c) for c in separators]] = 0
    return alphabet


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text `t` contains words `bounds[t]` to `bounds[t + 1]` (exclusive), and `owners` holds each word's text index.
    `starts` and `ends` are offsets into `points`, the concatenated code points, where text `t` starts at `origins[t]`.
    With `split_unspaced`, each character of a script written without spaces is treated as a separate word.
    """

    def __init__(
        self, texts: Sequence[str], alphabet: np.ndarray, split_unspaced: bool = False
    ):
        self.points = code_points("\n".join(["", *texts, ""]))
        self.folded = alphabet.take(self.points, mode="clip")
        if alphabet[-1]:
            np.copyto(
                self.folded, self.points, where=self.points >= _UNICODE_PLANE_SIZE
            )
        in_word = self.folded != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if split_unspaced and self.points.max() >= _UNSPACED_SCRIPT_BOUNDS[0]:
            is_unspaced = (
                np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, self.points, side="right") % 2
                == 1
            )
            split_offsets = (
                np.flatnonzero(
                    in_word[1:] & in_word[:-1] & (is_unspaced[1:] | is_unspaced[:-1])
                )
                + 1
            )
            boundaries = np.sort(
                np.concatenate([boundaries, split_offsets, split_offsets])
            )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.origins = bounds_of([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_spans(self.folded, self.starts, self.ends)

    def by_text(self) -> list[np.ndarray]:
        """Return the word hashes grouped by text."""
        return [
            self.hashes[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the start and end code point offsets of words `first` through `last` within their text."""
        text_offset = self.origins[self.owners[first]]
        return int(self.starts[first] - text_offset), int(self.ends[last] - text_offset)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each text's `width`-word shingles, and their bounds by text.

        A text with fewer than `width` words yields one shingle of all its words; a text with no words yields none.
        """
        starts = np.arange(len(self.hashes))
        text_ends = self.bounds[1:][self.owners]
        starts = starts[(starts + width <= text_ends) | mark_run_starts(self.owners)]
        shingles = hash_spans(
            self.hashes, starts, np.minimum(starts + width, text_ends[starts])
        )
        for text_shingles in np.split(
            shingles, np.searchsorted(starts, self.bounds[1:-1])
        ):
            text_shingles.sort()
        is_distinct = mark_run_starts(shingles) | mark_run_starts(self.owners[starts])
        return shingles[is_distinct], np.searchsorted(starts[is_distinct], self.bounds)
