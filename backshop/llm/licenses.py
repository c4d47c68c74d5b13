"""Licence detection using a positional index of each template's rarest words.

Each template is indexed by its *anchors*, the words with the highest inverse document frequency (IDF)
in the corpus, along with their offsets. Each anchor found in a document implies a start position for the
template. The full comparison runs only where two anchors agree on the start position.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshop.llm.hashing import find, mark_run_starts, expand_ranges
from backshop.llm.license_templates import TEMPLATES, LicenseTemplate
from backshop.llm.tasks import TEXT_DEFAULTS, add_fields, chunks, map_texts, text_bytes
from backshop.llm.words import Words, ascii_alphabet
from backshop.plans.session import apply_defaults

_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

# A matching statement always contains all its anchors. Notices use more because edits may remove some.
_STATEMENT_ANCHORS, _NOTICE_ANCHORS = 2, 10
# Maximum distance, in words, between a notice word's actual and expected positions.
_TOLERANCE = 6

_RESULT_SCHEMA = "n_words bigint, matches array<struct<word:bigint,template:int,label:string,score:double>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Add `n_words` and `matches` (all template matches, sorted by position) using two passes and no join.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. Each match contains `word`
    (zero-based start position), `template` (template index), `label` and `score`. The score is the fraction of
    the template's IDF weight that matched: 1 for a statement and at least `min_score` for a notice.
    Matches starting at the same word are all returned, ordered by template index.

    Texts are never truncated; null and empty texts have no words or matches. All rows are preserved, including
    duplicates. Existing `n_words` and `matches` columns are overwritten, and empty input gives empty output.
    """
    alphabet = ascii_alphabet(_SEPARATORS)
    words = Words([template.text for template in templates], alphabet)
    if not templates or words.counts.min() < 2:
        raise ValueError("Give at least one template, each of two words or more")
    vocabulary = np.unique(words.hashes)
    idf = _compute_idf(documents.select(text_bytes(text)), vocabulary, alphabet)
    weights = [idf[find(vocabulary, word_hashes)] for word_hashes in words.by_text()]
    index = _TemplateIndex(templates, words.by_text(), weights, alphabet, min_score)
    return add_fields(documents, map_texts(index.scan, _RESULT_SCHEMA, text))


def _compute_idf(
    texts_df: DataFrame, vocabulary: np.ndarray, alphabet: np.ndarray
) -> np.ndarray:
    """Compute the IDF of each vocabulary word across the corpus."""
    apply_defaults(texts_df.sparkSession, TEXT_DEFAULTS)
    counts_df = texts_df.mapInArrow(
        partial(_count_document_frequencies, vocabulary, alphabet),
        "word bigint, texts bigint",
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, count in counts_df.groupBy("word").agg(F.sum("texts")).collect():
        counts[word_id] = count
    return np.log((counts[-1] + 2) / (counts[:-1] + 1))


def _count_document_frequencies(
    vocabulary: np.ndarray, alphabet: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, with its total document count at index `len(vocabulary)`."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for texts in (chunk for batch in batches for chunk in chunks(batch[0])):
        words = Words(texts, alphabet)
        present = np.zeros((len(texts), len(counts)), bool)
        present[words.owners, find(vocabulary, words.hashes)] = True
        present[:, -1] = True
        counts += present.sum(axis=0)
    yield pa.record_batch({"word": np.flatnonzero(counts), "texts": counts[counts > 0]})


class _TemplateIndex:
    """Inverted index from anchor words to (template, offset) postings, used to find and score candidate matches."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        words: list[np.ndarray],
        weights: list[np.ndarray],
        alphabet: np.ndarray,
        min_score: float,
    ):
        self.labels = [template.label for template in templates]
        self.words = words
        self.weights = weights
        self.alphabet = alphabet
        self.min_score = min_score
        self.phrases = [
            Words(template.key_phrases, alphabet).by_text() for template in templates
        ]
        self.slack = np.array(
            [_TOLERANCE if phrases else 0 for phrases in self.phrases]
        )
        anchor_counts = [
            _NOTICE_ANCHORS if phrases else _STATEMENT_ANCHORS
            for phrases in self.phrases
        ]
        postings = sorted(
            (words[template_id][offset], template_id, offset)
            for template_id, count in enumerate(anchor_counts)
            for offset in np.argsort(-weights[template_id], stable=True)[:count]
        )
        anchors, self.templates, self.offsets = map(np.array, zip(*postings))
        self.anchors, self.firsts, self.sizes = np.unique(
            anchors, return_index=True, return_counts=True
        )

    def scan(self, texts: list[str]) -> list[tuple]:
        """Return the word count and matches for each text."""
        words = Words(texts, self.alphabet)
        hashes_by_text = words.by_text()
        matches = [[] for _ in texts]
        for text_id, template_id, start in self._proposals(words):
            score = self._score(hashes_by_text[text_id], template_id, start)
            if not score or score < self.min_score:
                continue
            match, hits = (
                max(start, 0),
                template_id,
                self.labels[template_id],
                score,
            ), matches[text_id]
            # An edited notice produces candidates at several nearby positions; keep the highest-scoring one.
            if (
                hits
                and hits[-1][1] == template_id
                and match[0] - hits[-1][0] <= 2 * self.slack[template_id]
            ):
                match = max(hits.pop(), match, key=lambda match: match[-1])
            hits.append(match)
        return [
            (count, sorted(hits)) for count, hits in zip(words.counts.tolist(), matches)
        ]

    def _proposals(self, words: Words) -> list[list[int]]:
        """Return sorted (text, template, start) candidates supported by at least two anchor hits."""
        anchor_ids = find(self.anchors, words.hashes)
        positions = np.flatnonzero(anchor_ids >= 0)
        hits, postings = expand_ranges(
            self.firsts[anchor_ids[positions]], self.sizes[anchor_ids[positions]]
        )
        text_ids = words.owners[positions[hits]]
        starts = positions[hits] - words.bounds[text_ids] - self.offsets[postings]
        votes = np.stack([text_ids, self.templates[postings], starts], axis=1)
        votes = votes[np.lexsort(votes.T[::-1])]
        same_template = ~(mark_run_starts(votes[:, 0]) | mark_run_starts(votes[:, 1]))[
            1:
        ]
        is_candidate = same_template & (
            np.diff(votes[:, 2]) <= self.slack[votes[1:, 1]]
        )
        return np.unique(votes[1:][is_candidate], axis=0).tolist()

    def _score(self, text: np.ndarray, template_id: int, start: int) -> float:
        """Return the fraction of the template's weight matched at `start`, or 0 if a key phrase is missing."""
        expected = self.words[template_id]
        weights = self.weights[template_id]
        if not self.phrases[template_id]:
            return float(
                start >= 0
                and np.array_equal(text[start : start + len(expected)], expected)
            )
        region_start = max(start - _TOLERANCE, 0)
        region = text[region_start : start + len(expected) + _TOLERANCE]
        if not all(
            phrase.tobytes() in region.tobytes() for phrase in self.phrases[template_id]
        ):
            return 0.0
        distances = np.abs(
            np.arange(len(expected))[:, None]
            + start
            - region_start
            - np.arange(len(region))
        )
        is_matched = ((expected[:, None] == region) & (distances <= _TOLERANCE)).any(
            axis=1
        )
        return float(weights[is_matched].sum() / weights.sum())
