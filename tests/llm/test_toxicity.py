"""Tests for fuzzy matching against a reference edit distance, context weighting, and training. Insults are synthetic."""

import math
import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backshop.llm.jobs import toxicity_scores
from backshop.llm.lexicon import Lexicon, allowed_edits
from backshop.llm.tables import read_table
from backshop.llm.toxicity import INSULTS, score_toxicity, train_toxicity
from backshop.llm.words import Words, unicode_alphabet
from tests.llm.corpus import column, documents, edited, prose
from tests.support import frame

ALPHABET = unicode_alphabet()
LABEL_SCHEMA = "doc_id bigint, toxic int"


@cache
def edit_distance(one, other):
    if not (one and other):
        return len(one + other)
    operations = [(1, 0, 1), (0, 1, 1), (1, 1, one[0] != other[0])] + [(2, 2, 1)] * (
        one[:2] == other[1::-1]
    )
    return min(edit_distance(one[i:], other[j:]) + cost for i, j, cost in operations)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("ab", min_size=3, max_size=10), max_size=5),
    st.lists(st.text("abé", min_size=1, max_size=12)),
)
def test_automaton_matches_nearest_term_within_allowed_edits(terms, random_words):
    candidates = [
        *random_words,
        *(term[1:] for term in terms),
        *(f"{term[:2]}é{term[2:]}a" for term in terms),
    ]
    candidates += [term[0] + term[2:0:-1] + term[3:] for term in terms]
    expected = []
    for position, word in enumerate(candidates):
        distances = [
            (edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        if matches := [
            (edits, term_id)
            for edits, term_id in distances
            if edits <= allowed_edits(terms[term_id], 2)
        ]:
            expected.append((position, *min(matches)[::-1]))
    assert (
        list(zip(*Lexicon(terms, 2).match(Words([" ".join(candidates)], ALPHABET))))
        == expected
    )


def test_stems_require_suffix_and_digits_match_as_letters():
    words = Words([f"grum grums GRUM{'x' * 500} gram 1d10t"], ALPHABET)
    assert list(zip(*Lexicon(["grum*", "idiot"]).match(words))) == [
        (1, 0, 0),
        (2, 0, 0),
        (4, 1, 0),
    ]


def test_context_separates_quotation_from_abuse(spark):
    cases = {
        "What an idiot.": True,
        "You are an idiott": True,
        "such a stuupid moronn": True,
        'He typed "hello" and left, the idiot, with "bye"': True,
        'The word "idiot" comes from Greek.': False,
        "« Tu es un idiot », a-t-il dit.": False,
        "They called him an idiot": False,
        "You are not stupid": False,
        "That is an idiom.": False,
        "Your computer may crash.": False,
        "Did you come closer?": False,
        "If you lower your voice": False,
        "Please take out the trash on Monday.": False,
        "The sign read 'idiot' in red.": False,
        "It's the dogs' fault, idiot, and Jo's 'too'": True,
        "you idoit": True,
        "you f*cking id!ot": True,
        "idiot!go away": True,
    }
    docs_df = documents(spark, cases)
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, frame(spark, [], LABEL_SCHEMA))
    )
    assert (
        dict(zip(cases, (score >= 0.5 for score in column(scored_df, "score"))))
        == cases
    )
    assert column(scored_df, "hits")[1] == [
        {"term": "idiot", "edits": 1, "context": 2.0, "start": 11, "end": 17}
    ]


def test_training_learns_stems_and_ignores_near_duplicate_text_and_benign_matches(
    spark,
):
    duplicated_text = prose(60, 0)
    toxic = [
        f"{prose(40, n)} wurgle{'abcdefg'[n % 7]} {prose(9, -n)}" for n in range(1, 30)
    ]
    toxic += [f"{edited(duplicated_text, 2, n)} wurgles" for n in range(20)]
    clean = [f"{prose(50, n)} you trasp" for n in range(100, 200)]
    labels_df = frame(
        spark,
        [*enumerate([1] * len(toxic) + [0] * len(clean)), (None, 1), (0, None)],
        LABEL_SCHEMA,
    )
    model = train_toxicity(documents(spark, toxic + clean), labels_df)
    scores = column(
        score_toxicity(
            documents(
                spark, ["a wurglezz", duplicated_text, "you trasp", "you trassh"]
            ),
            model,
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [True, False, False, True]


def test_misspelled_abuse_score_is_independent_of_text_length(spark):
    insults = ["You are an idiott", "such a stuupid moronn"]
    lengths = [0, 300, 1_500, 10_000]
    texts = [
        f"{prose(length, 1)} {insult} {prose(length, 2)}"
        for length in lengths
        for insult in insults
    ]
    docs_df = documents(spark, [*texts, f"{prose(400, 3)} an idiol here " * 40])
    *scores, sparse_score = column(
        score_toxicity(
            docs_df, train_toxicity(docs_df, frame(spark, [], LABEL_SCHEMA))
        ),
        "score",
    )
    assert scores == scores[:2] * len(lengths) and min(scores) >= 0.5 > sparse_score


def test_frequent_fuzzy_matches_are_allowlisted_unless_hostile_duplicated_or_labelled_toxic(
    spark,
):
    cases = {
        "idiol": False,
        "you idiott": True,
        "stuupid scum": True,
        "a moronn again": True,
        "trassh": True,
    }
    texts = [
        f"{prose(20, n)} {phrase} {prose(20, -n)}"
        for phrase in cases
        for n in range(1, 11)
    ]
    labels_df = frame(
        spark,
        [(n, 1) for n, text in enumerate(texts) if "trassh" in text],
        LABEL_SCHEMA,
    )
    model = train_toxicity(documents(spark, texts), labels_df, max_new_terms=0)
    test_df = documents(
        spark,
        [
            f"{word} and {word}"
            for word in ("idiol", "idiott", "stuupid", "moronn", "trassh")
        ],
    )
    assert [
        score >= 0.5 for score in column(score_toxicity(test_df, model), "score")
    ] == list(cases.values())


def test_scores_match_word_by_word_reference(spark):
    rng = random.Random(0)
    vocabulary = (
        "idiot idoit morron trash stupid you said not the crash".split() + ["w"] * 40
    )
    texts = [rng.choices(vocabulary, k=length) for length in [*range(40)] * 3]
    texts.append(["idiott", "morron", *["w"] * 299, "stuupid"])
    model = train_toxicity(documents(spark, []), frame(spark, [], LABEL_SCHEMA))

    def compute_expected_score(words):
        exact_rate, fuzzy_rates = 0, [0] * len(words)
        for position, word in enumerate(words):
            edits, term = min((edit_distance(word, term), term) for term in INSULTS)
            if edits > allowed_edits(term, 1) or word == "crash":
                continue
            cue_windows = {"you": (4, 2), "said": (5, 3), "not": (2, 0), "the": (1, 0)}
            cues = {
                cue
                for cue, (before, after) in cue_windows.items()
                if cue in words[max(position - before, 0) : position + after + 1]
            }
            factors = {
                "you": 1 if "not" in cues else 2,
                "said": 0.4,
                "not": 0.5,
                "the": 0.25 if word == "trash" else 1,
            }
            rate = model.rates[2 * INSULTS.index(term) + edits] * math.prod(
                map(factors.get, cues)
            )
            exact_rate, fuzzy_rates[position] = (
                exact_rate + rate * (1 - edits),
                rate * edits,
            )
        max_window_rate = max(
            (sum(fuzzy_rates[start : start + 300]) for start in range(len(words))),
            default=0,
        )
        return 1 - math.exp(-model.base_rate - exact_rate - max_window_rate)

    scored_df = score_toxicity(documents(spark, map(" ".join, texts)), model)
    assert column(scored_df, "score") == pytest.approx(
        list(map(compute_expected_score, texts))
    )


def test_training_learns_all_labelled_terms(spark):
    rng = random.Random(0)
    synthetic_terms = sorted(
        {"".join(rng.choices("chjlqstwxy", k=4)) for _ in range(330)}
    )
    toxic = [
        f"{term} and {term} {copy_index}"
        for term in synthetic_terms
        for copy_index in range(3)
    ]
    labels_df = frame(spark, enumerate([1] * len(toxic)), LABEL_SCHEMA)
    lexicon = train_toxicity(documents(spark, toxic), labels_df).finder.lexicon
    assert len(synthetic_terms) > 300 and set(synthetic_terms) < set(lexicon.terms)


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    held_out_df = (
        toxicity_scores(spark, dataset_dir)
        .where("held_out")
        .join(read_table(spark, dataset_dir, "labels"), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] == pytest.approx(0, abs=0.01)
