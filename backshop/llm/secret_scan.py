"""Detect and redact credentials: high-recall regexes find candidates, and a random forest filters out false positives."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from backshop.llm.forest import RandomForest
from backshop.llm.secret_examples import generate_training_findings
from backshop.llm.secret_features import (
    CONTEXT_CHARS,
    DICTIONARY,
    Finding,
    find_candidates,
    features,
)
from backshop.llm.tasks import add_fields, map_texts

REDACTION = "[SECRET]"


@dataclass(frozen=True)
class SecretModel:
    """A random forest classifier for findings, with the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: frozenset[str]

    def probabilities(self, findings: list[Finding]) -> list[float]:
        """Predict the probability that each finding is a real secret."""
        feature_rows = [features(finding, self.dictionary) for finding in findings]
        return (
            self.forest.predict(np.array(feature_rows)).tolist() if feature_rows else []
        )


def train_secret_model(
    findings: DataFrame | None = None,
    dictionary: frozenset[str] = DICTIONARY,
    max_findings: int = 20_000,
    seed: int = 0,
) -> SecretModel:
    """Train on reviewed findings (`value`, `before`, `after`, `path`, `is_secret`), or on synthetic ones by default.

    Up to `max_findings` distinct findings are sampled by hash. Rows with a null value or label are dropped, and
    other nulls become empty strings. Falls back to synthetic findings if no rows remain.
    """
    labelled = []
    if findings is not None:
        valid_df = findings.select(*Finding._fields, col("is_secret").cast("boolean"))
        valid_df = valid_df.dropna(subset=["value", "is_secret"]).fillna("").distinct()
        sample_df = valid_df.orderBy(xxhash64(*valid_df.columns)).limit(max_findings)
        for value, before, after, path, label in sample_df.collect():
            labelled.append(
                (
                    Finding(
                        value, before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS], path
                    ),
                    label,
                )
            )
    examples, labels = zip(*(labelled or generate_training_findings(seed=seed)))
    feature_rows = np.array([features(finding, dictionary) for finding in examples])
    return SecretModel(
        RandomForest(feature_rows, np.array(labels, int), seed=seed), dictionary
    )


def find_secrets(
    documents: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Add `n_candidates` and `secrets`, the code point spans of candidates with a probability of at least `threshold`.

    Secret values are not copied into the new columns. `path` names the file path column, where null is treated as
    empty. Texts are never truncated, and null or empty texts have no candidates. All rows are preserved, including
    duplicates, existing columns with either name are overwritten, and empty input produces empty output.
    """
    schema = "n_candidates bigint, secrets array<struct<start:bigint,end:bigint,probability:double>>"
    return add_fields(
        documents,
        map_texts(partial(_scan, model, threshold), schema, text, _path(path)),
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with `REDACTION`.

    All rows are preserved. Texts without secrets, including nulls, are left unchanged.
    """
    redacted = map_texts(
        partial(_redact, model, threshold), "text string", text, _path(path)
    ).text
    return add_fields(documents, struct(coalesce(redacted, col(text)).alias(text)))


def _path(path: str | None) -> Column:
    return (
        coalesce(make_valid_utf8(col(path).cast("string")), lit(""))
        if path
        else lit("")
    )


def _scan(
    model: SecretModel, threshold: float, texts: list[str], paths: pa.Array
) -> list[tuple]:
    candidates_by_text = [
        list(find_candidates(text, path))
        for text, path in zip(texts, paths.to_pylist())
    ]
    probabilities = iter(
        model.probabilities(
            [finding for candidates in candidates_by_text for _, finding in candidates]
        )
    )
    spans_by_text = [
        [
            (start, start + len(finding.value), next(probabilities))
            for start, finding in candidates
        ]
        for candidates in candidates_by_text
    ]
    return [
        (
            len(spans),
            _merge_overlapping_spans([span for span in spans if span[2] >= threshold]),
        )
        for spans in spans_by_text
    ]


def _merge_overlapping_spans(spans: list[tuple]) -> list[tuple]:
    """Merge overlapping spans, keeping the highest probability. The input must be sorted by start offset."""
    merged = []
    for start, end, probability in spans:
        if merged and start < merged[-1][1]:
            start, *previous = merged.pop()
            end, probability = map(max, previous, (end, probability))
        merged.append((start, end, probability))
    return merged


def _redact(
    model: SecretModel, threshold: float, texts: list[str], paths: pa.Array
) -> list[tuple]:
    """Return each text with its secrets redacted, or null if it contains none."""
    results = []
    for text, (_, secrets) in zip(texts, _scan(model, threshold, texts, paths)):
        boundaries = [
            0,
            *(offset for start, end, _ in secrets for offset in (start, end)),
            len(text),
        ]
        results.append(
            (
                (
                    REDACTION.join(
                        text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
                    )
                    if secrets
                    else None
                ),
            )
        )
    return results
