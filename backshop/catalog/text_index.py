"""Full-text phrase search that matches whole words, ignoring case, accents, inflection and stop words.

The inverted index is a table of *postings*: each term in a text with its position and the next term. It is bucketed
by product to avoid skew from frequent terms, and sorted by term within each file. Searches broadcast their terms
and align positions within each bucket, so no postings are shuffled and no product text is stemmed at query time.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    translate,
)

from backshop.operators.keyed import distinct_keys
from backshop.plans.lineage import materialize
from backshop.plans.session import broadcast_if_small, get_shuffle_partitions
from backshop.sources.buckets import read_buckets, write_buckets
from backshop.sources.outputs import Output

SEARCHED_FIELDS = ["name", "description"]

_POSTINGS_SCHEMA = (
    "product_id string, field string, position int, term string, next_term string"
)

# The Snowball English stop words, excluding those with an apostrophe.
STOP_WORDS = """
    a about above after again against all am an and any are as at be because been before being below between both
    but by cannot could did do does doing down during each few for from further had has have having he her here hers
    herself him himself his how i if in into is it its itself me more most my myself no nor not of off on once only
    or other ought our ours ourselves out over own same she should so some such than that the their theirs them
    themselves then there these they this those through to too under until up very was we were what when where which
    while who whom why with would you your yours yourself yourselves
""".split()

# Matches a word of one short syllable, such as "tap", where a trailing "e" makes a different word ("tape").
_SHORT_STEM_PATTERN = "(?:[^aeiouy]+[aeiouy][^aeiouywx]|[aeiouy][^aeiouy])"

# A light stemmer: regex replacements applied in order to each word. It removes inflection, not derivation.
STEMMING_RULES = (
    (r"(?<=..)ie[sd]$", "i"),
    (r"(?<=ss|ch|sh|x|zz)es$", ""),
    (r"(?<=..[^su])s$", ""),
    (rf"^({_SHORT_STEM_PATTERN})(?:ing|ed)$", "$1e"),
    (r"^(?=.*[aeiouy].*(?:ing|ed)$)(.{2,}[^e])(?:ing|ed)$", "$1"),
    (r"(?<=..)([bdfgmnprt])\1$", "$1"),
    (r"(?<=.[^aeiou])y$", "i"),
    (rf"^(?!{_SHORT_STEM_PATTERN}e$)(.+[^e])e$", "$1"),
    (
        r"(?<=[а-я]{3})(?:ами|ями|ого|его|ому|ему|[ыи]ми|[аяоеыиую][яеиюмхв]|[аяоеыиуюь])$",
        "",
    ),
)


def folded(text: Column | str) -> Column:
    """Lowercase the text and strip accents from Latin, Greek and Cyrillic letters."""
    letters = (chr(code) for code in (*range(0xC0, 0x500), *range(0x1E00, 0x1F00)))
    base_letters = {
        letter: _strip_accents(letter) for letter in letters if letter.islower()
    }
    base_letters = {
        letter: base
        for letter, base in base_letters.items()
        if base != letter and len(base) == 1
    }
    without_combining_marks = regexp_replace(
        lower(text), r"\p{InCombiningDiacriticalMarks}", ""
    )
    return translate(
        without_combining_marks, "".join(base_letters), "".join(base_letters.values())
    )


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase, unaccented words, treating null as empty."""
    return regexp_extract_all(
        folded(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}\p{M}_]+"), 0
    )


def extract_content_words(text: Column | str) -> Column:
    """Return the text's normalized words in order, excluding stop words."""
    return F.filter(words(text), lambda word: ~word.isin(*STOP_WORDS))


def stem(word: Column) -> Column:
    """Strip inflectional suffixes from a lowercase, unaccented word."""
    for pattern, replacement in STEMMING_RULES:
        word = regexp_replace(word, pattern, replacement)
    return word


def terms(text: Column | str) -> Column:
    """Return the stems of the text's content words."""
    return transform(extract_content_words(text), stem)


class TextIndex(NamedTuple):
    """Positional inverted index over the catalog's searchable fields."""

    postings: DataFrame

    @classmethod
    def build(cls, products: DataFrame, output: Output) -> "TextIndex":
        """Index the products into an output directory. Each distinct word is stemmed once."""
        texts = products.unpivot("product_id", SEARCHED_FIELDS, "field", "text")
        texts = materialize(texts.withColumn("text", extract_content_words("text")))
        tokens = texts.select(
            "product_id", "field", posexplode("text").alias("position", "word")
        )
        stems = distinct_keys(tokens, "word").withColumn("term", stem(col("word")))
        num_buckets = get_shuffle_partitions(output.spark)
        field_window = Window.partitionBy("product_id", "field")
        postings = (
            tokens.join(stems, "word")
            .drop("word")
            .repartition(num_buckets, "product_id")
        )
        postings = postings.withColumn(
            "next_term", lead("term").over(field_window.orderBy("position"))
        )
        with output.commit() as commit:
            commit.position["buckets"] = num_buckets
            write_buckets(
                postings, commit.folder("postings"), num_buckets, "product_id", "term"
            )
        return cls.read(output)

    @classmethod
    def read(cls, output: Output) -> "TextIndex":
        """Load the most recently built index from an output directory."""
        if "postings" not in output.position:
            raise FileNotFoundError(f"No index has been built in {output.path}")
        postings_dir = output.position["postings"]
        num_buckets = output.position["buckets"]
        return cls(
            read_buckets(
                output.spark, postings_dir, _POSTINGS_SCHEMA, num_buckets, "product_id"
            )
        )

    def find(self, phrases: DataFrame) -> DataFrame:
        """Return distinct (`product_id`, `phrase`) pairs where the phrase's terms occur consecutively in one field.

        Phrases are looked up by their bigrams, which are far more selective than single terms; a one-term phrase
        is looked up by that term. A phrase containing only stop words and punctuation matches nothing.
        """
        query_terms = phrases.withColumn("terms", terms("phrase")).select(
            "*", posexplode("terms").alias("offset", "term")
        )
        query_terms = query_terms.withColumn(
            "needed", greatest(size("terms") - 1, lit(1))
        ).where("offset < needed")
        query_terms = materialize(
            query_terms.withColumn(
                "then", expr("coalesce(get(terms, offset + 1), '')")
            ).drop("terms")
        )
        return (
            self.postings.withColumn("then", explode(array(lit(""), "next_term")))
            .join(broadcast_if_small(query_terms), ["term", "then"])
            .groupBy(
                "product_id",
                "field",
                "phrase",
                "needed",
                col("position") - col("offset"),
            )
            .count()
            .where("count = needed")
            .select("product_id", "phrase")
            .distinct()
        )

    def matching(
        self, rows: DataFrame, key: str, fields: Sequence[str], phrases: DataFrame
    ) -> DataFrame:
        """Return each row once per phrase that `find` matches to its product in the given fields."""
        filtered_index = TextIndex(self.postings.where(col("field").isin(*fields)))
        return (
            filtered_index.find(phrases)
            .withColumnRenamed("product_id", key)
            .join(rows, key)
        )


def _strip_accents(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    )
