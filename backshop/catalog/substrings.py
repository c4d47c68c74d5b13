"""Multi-pattern substring matching over text columns."""

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from backshop.functions.logic import any_of, zero_if_null
from backshop.operators.keyed import aggregate_by_key
from backshop.plans.lineage import scratch_table
from backshop.plans.session import broadcast_if_small

# This limit on total phrase length keeps the broadcast automaton to tens of megabytes.
MAX_BROADCAST_CHARACTERS = 1_000_000

_NGRAM_LENGTH = 4


def containing(
    rows: DataFrame, key: str, fields: Sequence[str], phrases: DataFrame
) -> DataFrame:
    """Return each row once per distinct, non-empty `phrase` found in any of its `fields`, comparing in lowercase."""
    if (
        phrases.agg(zero_if_null(F.sum(F.length("phrase")))).first()[0]
        <= MAX_BROADCAST_CHARACTERS
    ):
        return _match_by_automaton(
            rows, fields, [row.phrase for row in phrases.collect()]
        )
    return _match_by_rarest_ngram(rows, key, fields, phrases)


def _match_by_automaton(
    rows: DataFrame, fields: Sequence[str], phrases: list[str]
) -> DataFrame:
    """Scan each text once for all phrases, using a broadcast Aho-Corasick automaton to avoid a shuffle."""
    if not phrases:
        return rows.withColumn("phrase", lit("")).limit(0)
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(phrase.lower(), [phrase, *automaton.get(phrase.lower(), [])])
    automaton.make_automaton()
    broadcast_automaton = rows.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf("array<string>")
    def find_phrases(texts: pa.Array) -> pa.Array:
        search = broadcast_automaton.value.iter
        matches = (
            [match for text in row_texts if text for _, match in search(text.lower())]
            for row_texts in texts.to_pylist()
        )
        return pa.array(
            [list(set().union(*row_matches)) for row_matches in matches],
            pa.list_(pa.string()),
        )

    return rows.withColumn("phrase", explode(find_phrases(array(*fields))))


def _match_by_rarest_ngram(
    rows: DataFrame, key: str, fields: Sequence[str], phrases: DataFrame
) -> DataFrame:
    """Join texts to phrases on each phrase's rarest n-gram, then check only those candidates for a full match.

    Only n-grams that occur in a phrase are indexed, and all candidates for a text are collected into one row.
    """
    lowercase_phrase = lower("phrase")
    ngram_length = least(F.length(lowercase_phrase), lit(_NGRAM_LENGTH))
    ngram_array = when(ngram_length < _NGRAM_LENGTH, array(lowercase_phrase)).otherwise(
        _extract_ngrams(lowercase_phrase, _NGRAM_LENGTH)
    )
    phrase_ngrams = phrases.select("phrase", explode(ngram_array).alias("piece"))
    distinct_ngrams = broadcast_if_small(
        scratch_table(phrase_ngrams.select("piece").distinct())
    )

    ngram_lengths = [
        size for (size,) in phrases.select(ngram_length).distinct().collect()
    ]
    text_ngrams = [
        _extract_ngrams(coalesce(lower(field), lit("")), size)
        for field in fields
        for size in ngram_lengths
    ]
    index = rows.select(
        key, explode(array_distinct(concat(*text_ngrams))).alias("piece")
    )
    index = scratch_table(index.join(distinct_ngrams, "piece", "left_semi"))
    phrase_ngrams = phrase_ngrams.join(
        aggregate_by_key(index, ["piece"], texts=count("*")), "piece"
    )
    rarest_ngrams = aggregate_by_key(
        phrase_ngrams, ["phrase"], piece=min_by("piece", struct("texts", "piece"))
    )

    candidates = (
        index.join(rarest_ngrams, "piece")
        .groupBy(key)
        .agg(collect_list("phrase").alias("phrase"))
    )
    lowercase_rows = rows.withColumn(
        "lowered", struct(*(lower(field).alias(field) for field in fields))
    )
    matched_phrases = F.filter(
        "phrase",
        lambda phrase: any_of(
            col("lowered")[field].contains(lower(phrase)) for field in fields
        ),
    )
    return (
        candidates.join(lowercase_rows, key)
        .withColumn("phrase", explode(matched_phrases))
        .drop("lowered")
    )


def _extract_ngrams(text: Column, length: int) -> Column:
    """Extract all character n-grams of the given length in a single scan of the text."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"))
