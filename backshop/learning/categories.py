"""Predict a product's category from the words in its name and description.

Each word votes for the labels it co-occurs with, and the more specific it is to a label the higher
its weight. The model is a table of votes, so training is an aggregation and inference is a
join, and neither the vocabulary nor the label set has to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    lower,
    min_by,
    right,
    struct,
    when,
)

from backshop.catalog.text_index import words
from backshop.functions.text import trim_whitespace, null_if_blank
from backshop.learning.evaluation import unpivot_metrics
from backshop.operators.keyed import aggregate_by_key

# Products whose ID ends in one of these characters form the holdout set used to measure accuracy.
HELD_OUT_ENDINGS = ("0", "1", "2", "3")

# A vote is P(label | word) raised to this power, which downweights words shared by many labels.
_VOTE_EXPONENT = 3
# Weight of a word in the name relative to one that appears only in the description.
_NAME_WEIGHT = 2
# Votes are stored as integer multiples of this unit, so their sums do not depend on summation order.
_VOTE_UNIT = 1e-6


def category_label() -> Column:
    """Return `category` trimmed and lowercased, or null if it is blank."""
    return lower(trim_whitespace(null_if_blank("category")))


def label_products(products: DataFrame) -> DataFrame:
    """Return each product's `label`, `in_training` flag, and tokenized name and description."""
    label = category_label()
    is_holdout = right("product_id", lit(1)).isin(*HELD_OUT_ENDINGS)
    return products.select(
        "product_id",
        label.alias("label"),
        (label.isNotNull() & ~is_holdout).alias("in_training"),
        words("name").alias("name_words"),
        words("description").alias("description_words"),
    )


def learn_votes(train_df: DataFrame) -> DataFrame:
    """Compute the `vote` per `word` and `label`. Word totals are smoothed by one to downweight rare words."""
    counts = aggregate_by_key(
        _explode_words(train_df), ["word", "label"], uses=count("*")
    )
    label_prob = col("uses") / (col("all_uses") + 1)
    votes = counts.join(
        aggregate_by_key(counts, ["word"], all_uses=F.sum("uses")), "word"
    )
    return votes.select(
        "word",
        "label",
        floor(F.pow(label_prob, _VOTE_EXPONENT) / _VOTE_UNIT).alias("vote"),
    ).where("vote > 0")


def count_labels(train_df: DataFrame) -> DataFrame:
    """Count the training `products` for each label."""
    return train_df.groupBy("label").agg(count("*").alias("products"))


def commonest(label_counts: DataFrame) -> str | None:
    """Return the most frequent training label, or None if the training set is empty."""
    return label_counts.agg(min_by("label", struct(-col("products"), "label"))).first()[
        0
    ]


def predict_categories(
    products: DataFrame, votes: DataFrame, fallback: str | None
) -> DataFrame:
    """Predict each product's label as `suggested`, using `fallback` if all its words are out of vocabulary."""
    weight = when(array_contains("name_words", col("word")), _NAME_WEIGHT).otherwise(1)
    word_votes = (
        _explode_words(products)
        .select("product_id", "word", weight.alias("weight"))
        .join(votes, "word")
    )
    label_scores = word_votes.groupBy("product_id", "label").agg(
        F.sum(col("vote") * col("weight")).alias("votes")
    )
    top_labels = label_scores.groupBy("product_id").agg(
        min_by("label", struct(-col("votes"), "label")).alias("winner")
    )
    return products.join(top_labels, "product_id", "left").select(
        "product_id", "label", coalesce("winner", lit(fallback)).alias("suggested")
    )


def quality(predictions: DataFrame, fallback: str | None) -> DataFrame:
    """The accuracy on held-out products beside that of always suggesting the commonest label."""
    prediction_cols = {"model": col("suggested"), "commonest label": lit(fallback)}
    accuracies = [
        avg((col("label") == pred).cast("int")).alias(method)
        for method, pred in prediction_cols.items()
    ]
    return unpivot_metrics(predictions.agg(*accuracies), "accuracy")


def _explode_words(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "word", explode(array_union("name_words", "description_words"))
    )
