"""Score texts for toxicity using exact and fuzzy lexicon matches (hits) and their surrounding words.

Each hit contributes a *rate*, learned per term and edit distance, times a *context* multiplier: higher when
someone is addressed, lower when the term is quoted, reported or negated. Hits are treated as independent
causes (noisy-OR), so a text's score is 1 - exp(-(base rate + the sum over its hits)).

Accidental fuzzy matches are false positives, so ordinary words of the corpus are not treated as misspellings.
Misspelled hits are summed only within the highest-scoring passage, where each counts in full at any text length.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    inline_outer,
    lit,
    lower,
    map_entries,
    map_from_entries,
    max_by,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from backshop.llm.hashing import bounds_of, hash_spans
from backshop.llm.lexicon import SUFFIX_WILDCARD, Lexicon
from backshop.llm.tasks import add_fields, filter_by_text, map_texts
from backshop.llm.words import Words, code_points, unicode_alphabet
from backshop.plans.lineage import scratch_table
from backshop.plans.session import broadcast_if_small, get_shuffle_partitions

# Seed lexicon of common English, German, French and Spanish insults, which training extends and reweights.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass fuck fucking idiot imbecile loser moron pathetic "
    "scum scumbag stupid trash worthless "
    "abschaum arschloch dummkopf vollidiot abruti connard salope estúpido gilipollas idiota imbécil"
).split()

# Allowlist of ordinary words that are one edit away from an insult.
ORDINARY_WORDS = (
    "apathetic batch birch blown boron botch brash bucking bustard butch closer crash cretan crown dastard ditch "
    "ducking flown hitch idiom idioma itch laser loner looser lose loses lover lower maroon mormon morton mucking "
    "pitch poser sucking thrash tucking witch"
)
# Insults that also have a literal meaning, and the preceding words that signal it.
LITERAL_TERMS = "clown loser scum trash"
LITERAL_CUES = "the my our his her their your"

# Cues for direct address, reported speech and negation in the same languages, plus quotation marks.
SECOND_PERSON_CUES = "you yourself du dich tu toi vous tú eres usted"
REPORTED_SPEECH_CUES = "said says called calling wrote quote quoted word term insult slur sagte nannte wort dit mot dijo palabra"
NEGATION_CUES = "not never isn aren wasn nicht kein keine pas jamais nunca"
QUOTATION_MARKS = '"«»“”„'
SINGLE_MARKS = "'‘’"

# Context multipliers, and the number of words before and after a hit to search for each kind of cue.
_ADDRESSED = 2.0
_REPORTED = 0.4
_DENIED = 0.5
_QUOTED = 0.15
_LITERAL = 0.25
_CUE_WINDOWS = (
    (SECOND_PERSON_CUES, 4, 2),
    (REPORTED_SPEECH_CUES, 5, 3),
    (NEGATION_CUES, 2, 0),
    (LITERAL_CUES, 1, 0),
)
_QUOTATION_WINDOW = 12
# Misspelled hits are summed over a sliding window of this many words.
_MISSPELLING_WINDOW = 300
# A fuzzy match is an ordinary word if it has enough distinct uses, in total and per document, and few are hostile.
_ORDINARY_USES = 5
_ORDINARY_FREQUENCY = 1e-4
_HOSTILE_SHARE = 0.25
# A use is hostile if it is addressed to someone or is within this many words of an exact match.
_HOSTILE_WINDOW = 5

# Prior rates, before any labels are seen. A single misspelled term scores just under 0.5.
_EXACT_RATE = 1.2
_MISSPELLED_RATE = 0.6
_BASE_RATE = 0.01
_MAX_RATE = 2.5
# Minimum length of a learned term and maximum length of a stem.
_SHORTEST_TERM, _LONGEST_STEM = 4, 10
_MIN_SUPPORT = 3


class _Hits(NamedTuple):
    words: Words
    places: np.ndarray
    variants: np.ndarray
    contexts: np.ndarray


class HitFinder:
    """Finds lexicon hits and their context multipliers. A *variant* is the index of a (term, edit distance) pair."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self._alphabet = unicode_alphabet()
        self.variants = [
            (term, edits)
            for term in lexicon.terms
            for edits in range(lexicon.max_edits + 1)
        ]
        self.is_misspelled = np.array([edits > 0 for _, edits in self.variants], bool)
        self._cues = [
            (Words([cues], self._alphabet).hashes, *window)
            for cues, *window in _CUE_WINDOWS
        ]
        self._literal, self.ordinary = Words(
            [LITERAL_TERMS, ORDINARY_WORDS], self._alphabet
        ).by_text()

    def find(self, texts: list[str]) -> _Hits:
        """Return all hits in the texts, ordered by position."""
        words = Words(list(map(self.lexicon.unmasked, texts)), self._alphabet)
        positions, terms, edits = self.lexicon.match(words)
        first = words.bounds[words.owners[positions]]
        last = words.bounds[words.owners[positions] + 1] - 1

        def get_window(before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
            return np.maximum(positions - before, first), np.minimum(
                positions + after, last
            )

        def has_cue(cues: np.ndarray, before: int, after: int) -> np.ndarray:
            low, high = get_window(before, after)
            neighbors = np.clip(
                positions[:, None] + np.arange(-before, after + 1),
                low[:, None],
                high[:, None],
            )
            return np.isin(words.hashes[neighbors], cues).any(axis=1)

        addressed, reported, negated, has_determiner = (
            has_cue(*cue) for cue in self._cues
        )
        window = get_window(_QUOTATION_WINDOW, _QUOTATION_WINDOW)
        quoted = _in_quotation(words, positions, *window) | _in_single_quotation(
            words, positions, *window
        )
        contexts = (
            np.where(quoted, _QUOTED, _ADDRESSED ** (addressed & ~negated))
            * _REPORTED**reported
        )
        contexts *= _DENIED**negated * _LITERAL ** (
            has_determiner & np.isin(words.hashes[positions], self._literal)
        )
        return _Hits(
            words, positions, terms * (self.lexicon.max_edits + 1) + edits, contexts
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted rate of each variant, and the hashes of `harmless` words that are fuzzy-match false positives."""

    finder: HitFinder
    rates: np.ndarray
    base_rate: float
    harmless: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = tuple(INSULTS),
    max_edits: int = 1,
    max_labelled: int = 12_000,
    max_new_terms: float = math.inf,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Extend `terms` with words and stems that cover the remaining toxic documents, then fit all rates.

    Terms are added while their marginal gain is high enough, up to `max_new_terms`.
    Training uses at most `max_labelled` labels, sampled by key hash. Labels with a null key or value are
    ignored, a key with conflicting labels is toxic, and duplicate texts count once. Without labels, the
    model keeps the given terms at their prior rates. All documents, labelled or not, are used to identify
    fuzzy matches that are ordinary words, though the labels can override this.
    """
    targets = labels.select(
        col(key).alias("id"), (col(label).cast("int") > 0).alias("toxic")
    ).dropna()
    targets = (
        targets.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_labelled)
    )
    texts = documents.select(
        col(key).alias("id"), col(text).cast("string").alias("text")
    )
    sample = texts.join(broadcast_if_small(targets, max_labelled), "id").withColumn(
        "id", xxhash64("text", "toxic")
    )
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    sample = scratch_table(sample.dropDuplicates(["id"]).repartition(num_partitions))

    learned_terms = _learn_terms(sample, terms, max_new_terms)
    finder = HitFinder(Lexicon([*terms, *learned_terms], max_edits))
    hits = map_texts(
        partial(_find_raw_hits, finder),
        "hits array<struct<variant:int,form:bigint,context:double>>",
        "text",
    )
    features = (
        add_fields(sample, hits)
        .select("id", "toxic", inline_outer("hits"))
        .fillna({"variant": -1, "form": 0})
    )
    features = (
        features.groupBy("id", "toxic", "variant", "form")
        .agg(F.sum("context").alias("context"))
        .toArrow()
    )
    columns = (
        column.to_numpy()
        for column in features.sort_by([("id", "ascending"), ("form", "ascending")])
    )
    ordinary_forms = np.append(
        _find_ordinary_words(texts.select("text"), finder),
        finder.ordinary.view(np.int64),
    )
    return _fit(finder, ordinary_forms, *columns)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and the contributing `hits`, each with its term, edits, context and code point span.

    The score depends only on the text, which is never truncated. Null and empty texts get the base score.
    A word at the same edit distance from several terms is attributed to the first of them.
    All rows are kept, including duplicates. Existing `score` and `hits` columns are replaced.
    Empty input produces empty output.
    """
    fields = "score double, hits array<struct<term:string,edits:int,context:double,start:bigint,end:bigint>>"
    return add_fields(documents, map_texts(partial(_score, model), fields, text))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return filter_by_text(
        documents, text, partial(score_toxicity, model=model), col("score") < threshold
    )


def _in_quotation(
    words: Words, positions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Check whether each position is enclosed by an opening and a closing quotation mark within its window."""
    quotes = np.flatnonzero(
        np.isin(words.points, code_points(QUOTATION_MARKS), kind="sort")
    )
    if len(quotes) < 2:
        return np.zeros(len(positions), bool)
    next_idx = np.searchsorted(quotes, words.starts[positions])
    opening = quotes.take(next_idx - 1, mode="clip")
    closing = quotes.take(next_idx, mode="clip")
    text_idx = words.owners[positions]
    is_open = (next_idx - np.searchsorted(quotes, words.origins[text_idx])) % 2 == 1
    is_closed = (next_idx < len(quotes)) & (closing < words.origins[text_idx + 1])
    # Allow for a space and a full stop between a quotation mark and its word.
    return (
        is_open
        & is_closed
        & (opening >= words.starts[low] - 3)
        & (closing <= words.ends[high] + 3)
    )


def _in_single_quotation(
    words: Words, positions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Check for enclosing single quotes. To rule out apostrophes, an opening quote must directly precede a word."""
    quotes = np.flatnonzero(
        np.isin(words.points, code_points(SINGLE_MARKS), kind="sort")
    )
    quotes = quotes[(words.folded[quotes - 1] == 0) | (words.folded[quotes + 1] == 0)]
    quotes = np.concatenate([[-len(words.points)], quotes, [2 * len(words.points)]])
    opens = words.folded.take(quotes + 1, mode="clip") != 0
    next_idx = np.searchsorted(quotes, words.starts[positions])
    end = np.minimum(
        words.ends[high] + 3, words.origins[words.owners[positions] + 1] - 1
    )
    in_window = (quotes[next_idx - 1] >= words.starts[low] - 1) & (
        quotes[next_idx] < end
    )
    return opens[next_idx - 1] & ~opens[next_idx] & in_window


def _learn_terms(
    sample: DataFrame, known_terms: Sequence[str], limit: float
) -> list[str]:
    """Select terms by greedy set cover of the toxic documents with no known term, penalizing hits in clean ones.

    Set cover excludes words that merely co-occur with real terms, such as words shared by near-duplicates.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    has_known_term = arrays_overlap(
        "words", lit(list(known_terms)).cast("array<string>")
    )
    uncovered = sample.select("id", "toxic", words.alias("words")).where(
        ~(col("toxic") & has_known_term)
    )
    word, length = col("word"), F.length("word")
    stems = [
        when(length > size, concat(word.substr(1, size), lit(SUFFIX_WILDCARD)))
        for size in range(_SHORTEST_TERM, _LONGEST_STEM + 1)
    ]
    occurrences = uncovered.select("id", "toxic", explode("words").alias("word")).where(
        length >= _SHORTEST_TERM
    )
    occurrences = occurrences.select(
        "id", "toxic", explode(array(word, *stems)).alias("term")
    ).dropna()

    # Abusive words tend to be repeated, which distinguishes a real term from a spurious one with equal support.
    in_toxic = (
        occurrences.where("toxic")
        .groupBy("term", "id")
        .agg((2 - 1 / count("*")).alias("gain"))
    )
    in_toxic = in_toxic.groupBy("term").agg(
        map_from_entries(collect_list(struct("id", "gain"))).alias("gains")
    )
    in_toxic = scratch_table(in_toxic.where(F.size("gains") >= _MIN_SUPPORT))
    in_clean = occurrences.where("NOT toxic").join(
        broadcast_if_small(in_toxic.select("term")), "term"
    )
    term_stats = in_toxic.join(
        in_clean.groupBy("term").agg(count_distinct("id").alias("clean")),
        "term",
        "left",
    )
    eligible_terms = term_stats.fillna({"clean": 0}).where(
        F.size("gains") > col("clean")
    )
    # Among terms with identical coverage, such as the words of duplicated texts, keep only the longest.
    by_coverage = eligible_terms.groupBy(sort_array(map_entries("gains")), "clean")
    candidates = by_coverage.agg(
        max_by("term", struct(F.length("term"), "term"))
    ).collect()

    # Lazy greedy selection: marginal gains only decrease, so the top term is best if its gain is unchanged.
    heap = [
        (-math.inf, -len(term), term, gains, clean) for gains, clean, term in candidates
    ]
    covered = set()
    selected = []
    heapq.heapify(heap)
    while heap and len(selected) < limit:
        priority, neg_length, term, gains, clean = heapq.heappop(heap)
        gains = [(doc_id, gain) for doc_id, gain in gains if doc_id not in covered]
        marginal_gain = math.fsum(gain for _, gain in gains) - clean
        if marginal_gain <= _MIN_SUPPORT or len(gains) < max(_MIN_SUPPORT, clean):
            continue
        if marginal_gain == -priority:
            selected.append(term)
            covered.update(doc_id for doc_id, _ in gains)
        else:
            heapq.heappush(heap, (-marginal_gain, neg_length, term, gains, clean))
    return selected


def _find_ordinary_words(texts: DataFrame, finder: HitFinder) -> np.ndarray:
    """Return the hashes of frequent, rarely hostile fuzzy matches. Uses between the same two words count once.

    The frequency threshold scales with the document count, so at any corpus size the number of results is at
    most 10,000 times the mean number of fuzzy matches per document.
    """
    fields = "uses array<struct<form:bigint,phrase:bigint,hostile:boolean>>"
    uses = add_fields(
        texts, map_texts(partial(_find_look_alike_uses, finder), fields, "text")
    ).select(inline("uses"))
    form_counts = (
        uses.distinct()
        .groupBy("form")
        .agg(count("*").alias("uses"), count_if("hostile").alias("hostile"))
    )
    is_frequent = col("uses") >= max(
        _ORDINARY_USES, _ORDINARY_FREQUENCY * texts.count()
    )
    ordinary_forms = form_counts.where(
        is_frequent & (col("hostile") < _HOSTILE_SHARE * col("uses"))
    )
    return ordinary_forms.toArrow()["form"].to_numpy()


def _find_look_alike_uses(finder: HitFinder, texts: list[str]) -> list[tuple]:
    words, positions, variants, contexts = finder.find(texts)
    misspelled = finder.is_misspelled[variants]
    exact_positions = positions[~misspelled]
    positions = positions[misspelled]
    contexts = contexts[misspelled]
    low, high = np.searchsorted(
        exact_positions, _around(words, positions, _HOSTILE_WINDOW, _HOSTILE_WINDOW)
    )
    forms = words.hashes[positions]
    phrases = hash_spans(words.hashes, *_around(words, positions, 1, 1))
    is_hostile = (contexts > 1) | (low < high)
    uses = list(
        zip(
            forms.view(np.int64).tolist(),
            phrases.view(np.int64).tolist(),
            is_hostile.tolist(),
        )
    )
    offsets = np.searchsorted(positions, words.bounds)
    return [(uses[start:end],) for start, end in zip(offsets, offsets[1:])]


def _around(
    words: Words, positions: np.ndarray, before: int, after: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of the word window around each position, clipped to its text."""
    text_idx = words.owners[positions]
    return np.maximum(positions - before, words.bounds[text_idx]), np.minimum(
        positions + after + 1, words.bounds[text_idx + 1]
    )


def _find_raw_hits(finder: HitFinder, texts: list[str]) -> list[tuple]:
    words, positions, variants, contexts = finder.find(texts)
    hits = list(
        zip(
            variants.tolist(),
            words.hashes[positions].view(np.int64).tolist(),
            contexts.tolist(),
        )
    )
    offsets = np.searchsorted(positions, words.bounds)
    return [(hits[start:end],) for start, end in zip(offsets, offsets[1:])]


def _fit(
    finder: HitFinder,
    ordinary_forms: np.ndarray,
    ids: np.ndarray,
    toxic: np.ndarray,
    variants: np.ndarray,
    forms: np.ndarray,
    contexts: np.ndarray,
) -> ToxicityModel:
    """Fit the rates by expectation maximization, given one entry per document and word form (variant -1: no hits)."""
    _, first_idx, text_idx = np.unique(ids, return_index=True, return_inverse=True)
    is_toxic = toxic[first_idx]
    misspelled = np.append(finder.is_misspelled, False)
    unique_forms, form_idx = np.unique(forms, return_inverse=True)
    clean_margin = np.bincount(
        form_idx, np.where(toxic, -1, 1) * misspelled[variants], len(unique_forms)
    )
    harmless = np.union1d(
        unique_forms[clean_margin >= 2],
        np.setdiff1d(ordinary_forms, unique_forms[clean_margin <= -2]),
    )
    is_valid = (variants >= 0) & ~np.isin(forms, harmless)
    text_idx = text_idx[is_valid]
    variants = variants[is_valid]
    contexts = contexts[is_valid]

    # Each prior has a pseudocount of one observed hit.
    priors = np.where(misspelled[:-1], _MISSPELLED_RATE, _EXACT_RATE)
    rates = priors
    base_rate = _BASE_RATE
    exposure = np.bincount(variants, contexts, len(priors))
    for _ in range(200):
        weights = is_toxic / -np.expm1(
            -base_rate
            - np.bincount(text_idx, rates[variants] * contexts, len(is_toxic))
        )
        expected_counts = rates * np.bincount(
            variants, contexts * weights[text_idx], len(priors)
        )
        rates = np.minimum((expected_counts + priors) / (exposure + 1), _MAX_RATE)
        base_rate = (base_rate * weights.sum() + _BASE_RATE) / (len(is_toxic) + 1)
    # Cap the base rate so that a text with no hits is not classified as toxic, however imbalanced the labels are.
    return ToxicityModel(
        finder, rates, min(float(base_rate), 0.5), harmless.view(np.uint64)
    )


def _max_passage_scores(
    words: Words, positions: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Return each text's maximum sum of hit rates over a sliding window of `_MISSPELLING_WINDOW` words."""
    ends = np.searchsorted(
        positions, _around(words, positions, 0, _MISSPELLING_WINDOW - 1)[1]
    )
    window_sums = np.add.reduceat(
        np.append(rates, 0), np.column_stack([np.arange(len(positions)), ends]).ravel()
    )[::2]
    max_sums = np.zeros(len(words.counts))
    np.maximum.at(max_sums, words.owners[positions], window_sums)
    return max_sums


def _score(model: ToxicityModel, texts: list[str]) -> list[tuple]:
    words, *hit_arrays = model.finder.find(texts)
    is_valid = ~np.isin(words.hashes[hit_arrays[0]], model.harmless)
    positions, variants, contexts = (values[is_valid] for values in hit_arrays)
    text_idx = words.owners[positions]
    rates = model.rates[variants] * contexts
    misspelled = model.finder.is_misspelled[variants]
    exact = np.bincount(text_idx, rates * ~misspelled, len(texts))
    scores = -np.expm1(
        -model.base_rate
        - exact
        - _max_passage_scores(words, positions[misspelled], rates[misspelled])
    )
    hits = [
        (*model.finder.variants[variant], context, *words.span(position, position))
        for position, variant, context in zip(
            positions.tolist(), variants.tolist(), contexts.tolist()
        )
    ]
    offsets = bounds_of(np.bincount(text_idx, minlength=len(texts)))
    return [
        (score, hits[start:end])
        for score, start, end in zip(scores.tolist(), offsets, offsets[1:])
    ]
