"""Encoding many texts with published tokenizers, a distinct word at a time.

Byte-level and SentencePiece tokenizers start a new token at each space that follows a word. So texts are cut
there, each distinct *word* is given to the tokenizers once, and its ids are remembered. That gives the ids of the
whole text several times faster. A vocabulary with an entry that reaches over such a cut gets whole texts.
"""

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from backshop.llm.hashing import bounds_of

_SPACE = 0x20
# When the remembered words exceed this many bytes, the less used half is forgotten.
_MEMORY_BYTES = 6 * 2**20

_EMPTY_WORDS = pa.array([], pa.binary())


class Vocabulary:
    """A tokenizer with the bytes that each of its ids stands for. Ids are packed as numbers of `id_type`."""

    def __init__(
        self, entries: list[bytes], encode: Callable[[list[str]], list[list[int]]]
    ):
        self._entries = pa.array(entries, pa.binary())
        self._encode = encode
        self.lengths = np.array(list(map(len, entries)), np.int32)
        self.id_type = np.dtype("<u2" if len(entries) <= 2**16 else "<u4")
        self.keeps_words_apart = not len(
            _word_starts(np.frombuffer(b"\n\n\n".join(entries), np.uint8))
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word, which begins with a space; nothing if its tokens do not spell it."""
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(self._encode(decoded), pa.list_(pa.int32()))
        spelled = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._entries.take(ids.values)), b""
        )
        packed = _split_at_offsets(
            ids.values.to_numpy().astype(self.id_type),
            ids.offsets.to_numpy() * self.id_type.itemsize,
        )
        return pc.if_else(pc.equal(spelled, words), packed, b"")


class Encoder:
    """Encodes texts with several tokenizers, remembering the most used words."""

    def __init__(
        self, vocabularies: Sequence[Vocabulary], memory_bytes: int = _MEMORY_BYTES
    ):
        self.vocabularies = vocabularies
        self._memory_bytes = memory_bytes
        self._words = _EMPTY_WORDS
        self._ids = [_EMPTY_WORDS] * len(vocabularies)
        self._uses = np.zeros(0, int)

    def encode(self, texts: list[bytes]) -> list[pa.Array]:
        """For each tokenizer, the packed ids of each text after one space.

        A text has none at all if it is empty or if any tokenizer does not give it back byte for byte.
        """
        words, bounds = _split_texts(
            texts, all(own.keeps_words_apart for own in self.vocabularies)
        )
        numbers = self._learn(words)
        is_misspelled = np.any(
            [pc.binary_length(ids).to_numpy() == 0 for ids in self._ids], axis=0
        )
        is_whole = np.ones(len(texts), bool)
        sizes = np.diff(bounds)
        is_whole[
            np.searchsorted(
                bounds, np.flatnonzero(is_misspelled[numbers]), side="right"
            )
            - 1
        ] = False
        numbers, bounds = numbers[np.repeat(is_whole, sizes)], bounds_of(
            sizes * is_whole
        )
        encoded = [concat_by_bounds(ids.take(numbers), bounds) for ids in self._ids]
        self._forget()
        pa.default_memory_pool().release_unused()
        return encoded

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Each word's number in the memory. A dictionary numbers by first appearance, so known words keep theirs."""
        known = len(self._words)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, numbers = coded.dictionary, coded.indices[known:].to_numpy()
        if len(new := self._words[known:]):
            self._ids = [
                pa.concat_arrays([ids, own.encode(new)])
                for ids, own in zip(self._ids, self.vocabularies)
            ]
        self._uses = np.bincount(numbers, minlength=len(self._words)) + np.pad(
            self._uses, (0, len(new))
        )
        return numbers

    def _forget(self) -> None:
        if self._words.total_values_length > self._memory_bytes:
            sizes = pc.binary_length(self._words).to_numpy()
            by_worth = np.argsort(sizes / self._uses)
            kept = np.sort(
                by_worth[np.cumsum(sizes[by_worth]) <= self._memory_bytes // 2]
            )
            self._words, self._uses = self._words.take(kept), self._uses[kept]
            self._ids = [ids.take(kept) for ids in self._ids]


def load_vocabulary(file: bytes) -> Vocabulary:
    """The tokenizer in a file's content: byte-level if that is JSON, and otherwise a SentencePiece model.

    Special tokens are never produced; their strings in a text are ordinary text.
    """
    return (
        _load_byte_level_vocabulary(file)
        if file.startswith(b"{")
        else _load_sentencepiece_vocabulary(file)
    )


def concat_by_bounds(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The values of a new binary array between each two bounds as one value, without copying them."""
    _, offsets, data = values.buffers()
    return _split_at_offsets(data, np.frombuffer(offsets, np.int32)[bounds])


def _split_at_offsets(
    data: bytes | np.ndarray | pa.Buffer, cuts: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)


def _split_texts(texts: list[bytes], into_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Each text that is not empty after one space, whole or in words that begin with a space; and their bounds."""
    data = b"".join([b" " + text for text in texts if text])
    origins = bounds_of([len(text) + bool(text) for text in texts])
    is_cut = np.zeros(len(data) + 1, bool)
    if into_words:
        is_cut[_word_starts(np.frombuffer(data, np.uint8))] = True
        # A space at the very end stays with its word, because SentencePiece cannot encode one by itself.
        is_cut[origins - 1] = False
    is_cut[origins] = True
    cuts = np.flatnonzero(is_cut)
    return _split_at_offsets(data, cuts), np.searchsorted(cuts, origins)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """The spaces in UTF-8 that surely follow no white space, which beyond ASCII begins with C2, E1, E2 or E3."""
    spaces = np.flatnonzero(data == _SPACE)
    first, second, third = (data.take(spaces - back, mode="clip") for back in (1, 2, 3))
    return spaces[
        (first > _SPACE) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    ]


def _load_byte_level_vocabulary(file: bytes) -> Vocabulary:
    # A task has one core, which the library's own thread pool would exceed.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Visible Latin-1 characters stand for their own byte, and the other bytes follow from U+0100 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_bytes = dict(enumerate(sorted(set(range(0x100)).difference(visible)), 0x100))
    names = (
        tokenizer.id_to_token(number) or ""
        for number in range(max(tokenizer.get_vocab().values()) + 1)
    )

    def encode(words: list[str]) -> list[list[int]]:
        # The library's results are large objects, which are cheapest while few of them exist.
        batches = (words[start : start + 256] for start in range(0, len(words), 256))
        return [
            found.ids
            for own in batches
            for found in tokenizer.encode_batch_fast(own, add_special_tokens=False)
        ]

    return Vocabulary(
        [name.translate(to_bytes).encode("latin-1", "replace") for name in names],
        encode,
    )


def _load_sentencepiece_vocabulary(file: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=file)

    def entry(number: int) -> bytes:
        piece = model.id_to_piece(number)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(number)
            else piece.replace("▁", " ").encode()
        )

    def encode(words: list[str]) -> list[list[int]]:
        # The model adds the leading space itself.
        return model.encode([word[1:] for word in words], num_threads=1)

    return Vocabulary(list(map(entry, range(model.get_piece_size()))), encode)
