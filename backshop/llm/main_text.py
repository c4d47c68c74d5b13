"""Main text extraction from HTML by maximum subsequence segmentation (Pasternack and Roth, 2009).

Let p be the probability that a token with a given feature is content. A word scores -log(1 - p), which is
positive, and a tag scores a multiple of log(p), which is negative. The article is the contiguous
region with the highest total score, found in one linear scan.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, when, xxhash64

from backshop.llm.html_tokens import BLOCK_TAGS, Token, tokenize
from backshop.llm.tasks import add_fields, map_texts

# Prior content probabilities, and the strength of the prior as a token pseudo-count.
_ZONE_PRIORS = {"inside": 0.99, "outside": 0.01, "furniture": 0.01, "hinted": 0.1}
_KIND_PRIORS = {"link words": 0.2, "a": 0.6, "div": 0.2, "section": 0.4}
_OTHER_PRIOR, _PRIOR_TOKENS = 0.9, 20
# Clip probabilities to [margin, 1 - margin]. Pages without landmarks may differ from training data, so use wider margins.
_MARGINS = {
    "inside": 0.001,
    "outside": 0.001,
    "furniture": 0.001,
    "hinted": 0.02,
    "unmarked": 0.02,
}
_TAG_FACTOR = 3


class TokenWeights:
    """Token scores derived from per-feature (content tokens, total tokens) counts."""

    def __init__(self, counts: Mapping[str, tuple[int, int]]):
        self.counts, self._known = dict(counts), {}

    def share(self, zone: str, kind: str) -> float:
        """Return the smoothed, clipped probability that a token of this zone and kind is content."""
        prior = _ZONE_PRIORS.get(zone) or _KIND_PRIORS.get(kind, _OTHER_PRIOR)
        content, total = self.counts.get(f"{zone} {kind}", (0, 0))
        return min(
            max(
                (content + _PRIOR_TOKENS * prior) / (total + _PRIOR_TOKENS),
                _MARGINS[zone],
            ),
            1 - _MARGINS[zone],
        )

    def of(self, zone: str, kind: str) -> float:
        """Return the score of one word or tag. Boilerplate unlikely to be content scores 0, so a region can span it."""
        if (zone, kind) not in self._known:
            prob = self.share(zone, kind)
            score = (
                -math.log1p(-prob)
                if kind.endswith(" words")
                else _TAG_FACTOR * math.log(prob)
            )
            self._known[zone, kind] = 0 if zone == "furniture" and prob < 0.5 else score
        return self._known[zone, kind]


def learn_token_weights(
    pages: DataFrame,
    html: str = "html",
    label: str | None = None,
    max_pages: int = 2_000,
) -> TokenWeights:
    """Learn token weights from at most `max_pages` distinct labelled pages, sampled by hash.

    `label` names the column holding each page's ground-truth main text. If omitted, labels are inferred from
    pages with an `article` element. Each page is also counted without its landmarks and class names, to learn
    weights for pages that have none. Rows with a null page or label are ignored; empty input falls back to the priors.
    """
    label_expr = (
        col(label) if label else when(col(html).rlike(r"(?i)<article[\s>]"), "")
    )
    labelled_df = pages.select(
        col(html).alias("html"), label_expr.cast("string").alias("truth")
    ).dropna()
    labelled_df = labelled_df.withColumn("draw", xxhash64("html", "truth"))
    max_hash = (
        labelled_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample_df = labelled_df.where(col("draw") <= lit(max_hash)).distinct()
    schema = "counts array<struct<feature:string,content:bigint,seen:bigint>>"
    counts_df = add_fields(
        sample_df,
        map_texts(partial(_count_features, bool(label)), schema, "html", col("truth")),
    )
    totals_df = (
        counts_df.select(inline("counts"))
        .groupBy("feature")
        .agg(F.sum("content"), F.sum("seen"))
    )
    return TokenWeights(
        {feature: (content, total) for feature, content, total in totals_df.collect()}
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html"
) -> DataFrame:
    """Add a `text` column with the highest-scoring region of each page, one block per line with whitespace collapsed.

    Boilerplate within the region is dropped unless the training labels marked it as content. One line break becomes
    a space, and two in a row end a block. Null pages and pages without content give an empty string. Ties go to
    the first region, and pages are never truncated. All rows are preserved, including duplicates. An existing
    `text` column is overwritten, and empty input gives empty output.
    """
    return add_fields(
        pages, map_texts(partial(_extract_texts, weights), "text string", html)
    )


def find_best_region(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = running_sum
    return best_region


def _extract_texts(weights: TokenWeights, pages: list[str]) -> list[tuple]:
    texts = []
    for tokens in map(tokenize, pages):
        region = tokens[
            find_best_region(
                [
                    weights.of(token.zone, token.kind) * _token_size(token)
                    for token in tokens
                ]
            )
        ]
        texts.append(
            (
                _render_text(
                    [token for token in region if weights.of(token.zone, token.kind)]
                ),
            )
        )
    return texts


def _token_size(token: Token) -> int:
    return token.words if token.kind.endswith(" words") else 1


def _render_text(tokens: list[Token]) -> str:
    blocks, after_break = [[]], False
    for token in tokens:
        if token.kind in BLOCK_TAGS or token.kind == "br" and after_break:
            blocks.append([])
        else:
            blocks[-1].append(" " if token.kind == "br" else token.text)
        after_break = token.kind == "br" or after_break and not token.words
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _count_features(by_text: bool, pages: list[str], truths: pa.Array) -> list[tuple]:
    """Count content and total tokens per page and feature. Non-boilerplate tags in the content region are content."""
    results = []
    for tokens, label_text in zip(map(tokenize, pages), truths.to_pylist()):
        if by_text:
            label_text = " ".join(label_text.split())
            matches = [" ".join(token.text.split()) in label_text for token in tokens]
        else:
            matches = [token.zone == "inside" for token in tokens]
            tokens = tokens if any(matches) else []
        scores = [
            t.words if is_match else -t.words * (t.zone != "furniture")
            for is_match, t in zip(matches, tokens)
        ]
        region, content_counts, total_counts = (
            range(len(tokens))[find_best_region(scores)],
            Counter(),
            Counter(),
        )
        for i, token in enumerate(tokens):
            is_content = i in region and (
                matches[i] if token.words else token.zone != "furniture"
            )
            for zone in {token.zone, "unmarked"}:
                total_counts[f"{zone} {token.kind}"] += _token_size(token)
                content_counts[f"{zone} {token.kind}"] += (
                    _token_size(token) * is_content
                )
        results.append(
            (
                [
                    (feature, content_counts[feature], count)
                    for feature, count in total_counts.items()
                ],
            )
        )
    return results
