"""Synthetic text and documents for the tests."""

import random

from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprvz" for vowel in "aeiou"]


def words(count, seed):
    """Return `count` random words, including a few frequent stop words."""
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=2))
        )
        for _ in range(count)
    ]


def prose(count, seed):
    return " ".join(words(count, seed))


def edited(text, num_edits, seed):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_document_rows(texts):
    return [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with `doc_id` starting at 0."""
    return frame(spark, make_document_rows(texts), DOCUMENT_SCHEMA)


def column(df, name):
    """Collect a column's values into a list, ordered by `doc_id`."""
    return df.orderBy("doc_id").select(name).toArrow().column(0).to_pylist()
