"""Test token alignment against the tokenizers' full-text encoding and a brute-force comparison of token pairs."""

import base64
import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from backshop.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    encode_texts,
    score_alignments,
)
from backshop.llm.jobs import token_alignments
from backshop.llm.vocabularies import Encoder, Vocabulary, load_vocabulary
from backshop.plans.lineage import scratch_table
from tests.llm.corpus import column, documents, prose
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'",
    ".",
    "—",
]
TEXT_FRAGMENTS += [
    "the",
    "Tokenizers",
    "é",
    "é",
    "слово",
    "軽量",
    "😀",
    "2024",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "�",
]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def files(folder):
    return folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def spans_of(folder, files):
    """Return a function that maps a text to its (id, start, end) token spans for tokenizers A and B."""
    a = Tokenizer.from_file(str(files[0]))
    b = SentencePieceProcessor(model_file=str(files[1]))
    a.encode_special_tokens = True
    ranks = map(
        bytes.split, (folder / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    a_bytes = {int(token_id): base64.b64decode(entry) for entry, token_id in ranks}

    def get_b_bytes(token_id):
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def compute_spans(text):
        id_lists = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(
            text or ""
        )
        decoded = [
            list(map(decode, ids))
            for decode, ids in zip((a_bytes.get, get_b_bytes), id_lists)
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in decoded
        ):
            return [], []
        offsets = [
            pairwise(accumulate(map(len, tokens), initial=0)) for tokens in decoded
        ]
        return [
            [(token_id, *span) for token_id, span in zip(*side)]
            for side in zip(id_lists, offsets)
        ]

    return compute_spans


def make_random_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


TEXTS = [
    None,
    "",
    " ",
    "lost ▁ marker",
    "twice",
    "twice",
    prose(400, 0),
    *make_random_texts(150),
]


def links_of(a, b):
    return [
        (i, j)
        for i, x in enumerate(a)
        for j, y in enumerate(b)
        if x[1] < y[2] and y[1] < x[2]
    ]


def groups_of(a, b):
    bounds = sorted({token[2] for token in a} & {token[2] for token in b})
    return [
        [[id_ for id_, _, end in side if low < end <= high] for side in (a, b)]
        for low, high in pairwise([0, *bounds])
    ]


def test_per_word_encoding_matches_full_text_encoding_under_cache_eviction(
    files, spans_of
):
    encoder = Encoder(
        [load_vocabulary(file.read_bytes()) for file in files], memory_bytes=2_000
    )
    for texts in (
        make_random_texts(3_000),
        [],
        ["", "▁"],
        [prose(30_000, 1), "x" * 5_000],
        make_random_texts(300),
    ):
        for text, *encodings in zip(
            texts, *encoder.encode([text.encode() for text in texts]), strict=True
        ):
            actual = [np.frombuffer(ids.as_py(), "<u2").tolist() for ids in encodings]
            assert actual == [
                [token[0] for token in tokens] for tokens in spans_of(text)
            ], repr(text)


def test_encodes_full_text_when_vocabulary_has_multiword_tokens():
    entries = [b" a", b" b", b" a b"]
    vocabulary = Vocabulary(
        entries, lambda words: [[entries.index(word.encode())] for word in words]
    )
    assert Encoder([vocabulary]).encode([b"a b"])[0].to_pylist() == [b"\x02\x00"]


def test_alignment_report_matches_brute_force(spark, spans_of, tmp_path):
    spans = list(map(spans_of, TEXTS))
    linked_ids = [[(a[i][0], b[j][0]) for i, j in links_of(a, b)] for a, b in spans]
    counts = Counter(pair for pairs in linked_ids for pair in set(pairs))
    max_counts = Counter()
    expected = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, ((a, b), pairs) in enumerate(zip(spans, linked_ids)):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group)
            for group in groups_of(a, b)
        )
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in pairs), sum(
            map(counts.get, pairs)
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, len(a), len(b), len(groups_of(a, b)), len(pairs), *scores, digest)
        )
    documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(collect_rows(token_alignments(spark, tmp_path)), expected)


def test_groups_and_links_reference_expected_tokens(spark, files, spans_of):
    tokenizers = TokenizerPair.read(spark, *files)
    spans = list(map(spans_of, TEXTS))
    aligned_df = scratch_table(
        align_tokens(encode_texts(documents(spark, TEXTS), tokenizers), tokenizers)
    )
    for name, reference_fn in {"groups": groups_of, "links": links_of}.items():
        assert column(aligned_df, name) == [
            [dict(zip("ab", entry)) for entry in reference_fn(a, b)] for a, b in spans
        ]


def test_scores_are_independent_of_broadcast_limit_on_edge_case_rows(spark, files):
    tokenizers = TokenizerPair.read(spark, *files)
    df = documents(spark, [*TEXTS, prose(120_000, 2)])
    # The text of this row is deliberately not valid UTF-8.
    invalid_df = spark.sql("SELECT bigint(NULL), string(X'61FF20C3'), 'en', 'a', 3L")
    conflicting_cols = dict.fromkeys(
        ["a_ids", "groups", "rare", "times", "documents", "a.b"], lit("kept")
    )
    encoded_df = encode_texts(
        df.union(df).union(invalid_df).withColumns(conflicting_cols), tokenizers
    ).drop("text")
    encoded_df = scratch_table(encoded_df)
    counts_df = count_links(encoded_df, tokenizers)
    scored_df = score_alignments(encoded_df, tokenizers, counts_df)
    assert collect_rows(
        scored_df.where("doc_id IS NULL"), "n_a", "n_b", "groups", "times"
    ) == [(0, 0, "", "kept")]
    for limit in (0, 40):
        assert_same_rows(
            collect_rows(score_alignments(encoded_df, tokenizers, counts_df, limit)),
            collect_rows(scored_df),
        )
    assert (
        score_alignments(
            encoded_df.limit(0),
            tokenizers,
            count_links(encoded_df.limit(0), tokenizers),
        ).collect()
        == []
    )
