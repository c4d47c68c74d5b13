"""Token alignment between two tokenizers, for transferring labels, logits or embeddings from one to the other.

Tokens whose byte ranges overlap are *linked*, and token boundaries shared by both tokenizers split a text into
*groups*. Texts are encoded once and aligned within their partitions. Only counts of linked id pairs are shuffled,
after map-side aggregation in each task.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from backshop.llm.hashing import bounds_of, find, mark_run_starts
from backshop.llm.tasks import TEXT_DEFAULTS, add_fields, unused_column_name, text_bytes
from backshop.llm.token_intervals import ID_BITS, Alignment, Side
from backshop.llm.vocabularies import Encoder, load_vocabulary
from backshop.operators.keyed import aggregate_by_key
from backshop.plans.lineage import scratch_table
from backshop.plans.session import apply_defaults

_CHUNK_BYTES = 256 * 1024
_MAX_PENDING_PAIRS = 2_000_000

_ENCODED_COLUMNS = ["a_ids", "b_ids"]
_ALIGNMENT_SCHEMA = "groups array<struct<a: array<int>, b: array<int>>>, links array<struct<a: int, b: int>>"
_SCORES_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
_RARE_LINKS_SCHEMA = "links array<struct<a_id: int, b_id: int, times: bigint>>"


class TokenizerPair(NamedTuple):
    """The files of tokenizers A and B, read once and broadcast to the executors."""

    shared: Broadcast

    @classmethod
    def read(
        cls, spark: SparkSession, a_path: str | Path, b_path: str | Path
    ) -> "TokenizerPair":
        """Read and broadcast both files, each either a byte-level JSON tokenizer or a SentencePiece model."""
        return cls(
            spark.sparkContext.broadcast(
                {"files": [Path(a_path).read_bytes(), Path(b_path).read_bytes()]}
            )
        )

    def encoder(self) -> Encoder:
        """Return the encoder, cached in the broadcast value so that tasks on a worker share its word cache."""
        cache = self.shared.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(list(map(load_vocabulary, cache["files"])))
        return cache["encoder"]

    def align(self, *encoded: pa.Array) -> Iterator[Alignment]:
        """Align whole texts from their packed A and B token ids, in chunks that fit in the CPU cache."""
        sides = [ids.to_pylist() for ids in encoded]
        vocabularies = self.encoder().vocabularies
        starts = np.flatnonzero(
            mark_run_starts(
                bounds_of([len(ids) + 1 for ids in sides[0]])[:-1] // _CHUNK_BYTES
            )
        )
        for chunk in map(slice, [0, *starts[1:]], [*starts[1:], None]):
            yield Alignment(
                *(
                    Side.unpack(ids[chunk], vocabulary)
                    for ids, vocabulary in zip(sides, vocabularies)
                )
            )


def encode_texts(
    documents: DataFrame, tokenizers: TokenizerPair, text_col: str = "text"
) -> DataFrame:
    """Add `a_ids` and `b_ids`: the token ids of the text prefixed with one space, packed as little-endian integers.

    Each id takes two bytes, or four if the vocabulary size exceeds 65,536. A text has no tokens if it is null, is
    empty or does not round-trip byte for byte through both tokenizers. All rows are preserved, including duplicates,
    existing columns with these names are replaced, and empty input gives empty output. This is the expensive step,
    so persist the result before reusing it.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            tokenizers.encoder().encode(texts.to_pylist()), _ENCODED_COLUMNS
        )

    encode_udf = arrow_udf(encode, "a_ids binary, b_ids binary").asNondeterministic()
    return add_fields(documents, encode_udf(text_bytes(text_col)))


def align_tokens(encoded: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add `groups` (the A and B token ids in each group) and `links` (the positions of all overlapping tokens).

    Both are empty for a text without tokens. Existing columns with these names are replaced.
    """
    return add_fields(
        encoded,
        _apply_alignment_udf(_build_alignment_arrays, _ALIGNMENT_SCHEMA, tokenizers),
    )


def count_links(encoded: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return a scratch table of all linked (`a_id`, `b_id`) pairs with their document frequency in `documents`.

    `is_best` flags the most frequent pairs for each A id, including ties, which gives the mapping from A to B.
    Duplicate rows are counted separately, and texts without tokens are ignored.
    """
    apply_defaults(encoded.sparkSession, TEXT_DEFAULTS)
    count_fn = partial(_count_partition, tokenizers)
    partial_counts = encoded.select(_ENCODED_COLUMNS).mapInArrow(
        count_fn, "a_id int, b_id int, documents bigint"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    # Skew is bounded: even a very frequent id has at most one row per B id in its window partition.
    is_best = col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    return scratch_table(counts.withColumn("is_best", is_best))


def score_alignments(
    encoded: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame,
    max_broadcast_pairs: int = 4_000_000,
) -> DataFrame:
    """Add alignment statistics for each text, scoring its links against the `counts` from `count_links`.

    Adds `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (the number of links whose pair `is_best`), `count_sum` (the
    sum of pair counts over all links), and `groups` formatted as `a1,a2|b1;a3|b2,b3`. A text without tokens gets
    zeros and no groups, and pairs missing from `counts` contribute 0. All rows are preserved, and existing columns
    with these names are replaced.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast. The rest are looked up with a join.
    """
    threshold = _find_broadcast_threshold(counts, max_broadcast_pairs)
    frequent_pairs = (
        counts.where(col("documents") >= threshold)
        .toArrow()
        .sort_by("b_id")
        .sort_by("a_id")
    )
    a_ids, b_ids, *values = (
        frequent_pairs[name].to_numpy()
        for name in ("a_id", "b_id", "is_best", "documents")
    )
    table = encoded.sparkSession.sparkContext.broadcast(
        (a_ids.astype(np.int64) << ID_BITS | b_ids, *values)
    )
    scores = _apply_alignment_udf(
        partial(_compute_scores, table), _SCORES_SCHEMA, tokenizers
    )
    if not threshold:
        return add_fields(encoded, scores)

    digest = unhex(sha2("a_ids", 256))
    temp_prefix = unused_column_name(encoded)
    join_key = f"{temp_prefix}key"
    rare_col = f"{temp_prefix}rest"
    rare_links = _apply_alignment_udf(
        partial(_find_rare_links, table), _RARE_LINKS_SCHEMA, tokenizers
    )
    links = (
        encoded.select(digest.alias(join_key), rare_links.alias("rare"))
        .select(join_key, inline("rare.links"))
        .distinct()
    )
    sums = expr(
        "struct(sum(times * int(is_best)) AS n_best, sum(times * documents) AS count_sum)"
    )
    rare_scores = aggregate_by_key(
        links.join(counts.where(col("documents") < threshold), ["a_id", "b_id"]),
        [join_key],
        **{rare_col: sums},
    )
    scored = add_fields(
        encoded.join(rare_scores, digest == rare_scores[join_key], "left"), scores
    )
    totals = {
        name: col(name) + coalesce(col(rare_col)[name], lit(0))
        for name in ("n_best", "count_sum")
    }
    return scored.withColumns(totals).drop(join_key, rare_col)


def _find_broadcast_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count reached by at most `max_pairs` pairs, or 0 if all pairs fit."""
    num_pairs = 0
    for bit_length, count in sorted(
        counts.groupBy(length(F.bin("documents"))).count().collect(), reverse=True
    ):
        num_pairs += count
        if num_pairs > max_pairs:
            return 2**bit_length
    return 0


def _apply_alignment_udf(
    compute: Callable[[Alignment], list], schema_ddl: str, tokenizers: TokenizerPair
) -> Column:
    """Return a struct column of type `schema_ddl`, calling `compute` to build its fields for each aligned chunk."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
        chunks = map(compute, tokenizers.align(a_ids, b_ids))
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(chunk, schema.names).cast(arrow_type)
                for chunk in chunks
            ]
        )

    # The UDF is deterministic; the flag only stops the optimizer from evaluating it again for a filter.
    return arrow_udf(process_batch, schema).asNondeterministic()(*_ENCODED_COLUMNS)


def _build_alignment_arrays(aligned: Alignment) -> list[pa.Array]:
    sides = (aligned.a, aligned.b)
    link_counts = np.diff(aligned.link_bounds)
    groups = [
        _to_list_array(starts, side.ids)
        for side, starts in zip(sides, aligned.group_starts())
    ]
    links = [
        positions - np.repeat(side.bounds[:-1], link_counts)
        for side, positions in zip(sides, aligned.links())
    ]
    return [
        _to_list_array(
            aligned.group_bounds, pa.StructArray.from_arrays(groups, ["a", "b"])
        ),
        _to_list_array(
            aligned.link_bounds, pa.StructArray.from_arrays(links, ["a", "b"])
        ),
    ]


def _compute_scores(table: Broadcast, aligned: Alignment) -> list:
    frequent_pairs, *values = table.value
    pairs, doc_indices, occurrences = aligned.linked_ids()
    positions = find(frequent_pairs, pairs)
    doc_indices, occurrences, positions = (
        column[positions >= 0] for column in (doc_indices, occurrences, positions)
    )
    sizes = np.diff(
        [aligned.a.bounds, aligned.b.bounds, aligned.group_bounds, aligned.link_bounds]
    )
    sums = np.zeros((len(values), sizes.shape[1]), np.int64)
    for total, value in zip(sums, values):
        np.add.at(total, doc_indices, occurrences * value[positions])
    return [*sizes, *sums, pa.array(aligned.written(), pa.binary())]


def _find_rare_links(table: Broadcast, aligned: Alignment) -> list[pa.Array]:
    pairs, doc_indices, occurrences = aligned.linked_ids()
    rare_indices = np.flatnonzero(find(table.value[0], pairs) < 0)
    rare_indices = rare_indices[np.argsort(doc_indices[rare_indices], kind="stable")]
    links = pa.StructArray.from_arrays(
        [*_unpack_id_pairs(pairs[rare_indices]), occurrences[rare_indices]],
        ["a_id", "b_id", "times"],
    )
    return [
        _to_list_array(
            np.searchsorted(
                doc_indices[rare_indices], np.arange(len(aligned.link_bounds))
            ),
            links,
        )
    ]


def _count_partition(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = []

    def merge_pending() -> pa.Table:
        summed = (
            pa.concat_tables(pending)
            .group_by("pair", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return summed.select(["pair", "documents_sum"]).rename_columns(
            ["pair", "documents"]
        )

    def to_record_batches(counts: pa.Table) -> list[pa.RecordBatch]:
        columns = [*_unpack_id_pairs(counts["pair"].to_numpy()), counts["documents"]]
        return pa.table(columns, ["a_id", "b_id", "documents"]).to_batches()

    for aligned in (
        aligned for batch in batches for aligned in tokenizers.align(*batch.columns)
    ):
        pairs = aligned.linked_ids()[0]
        run_starts = np.flatnonzero(mark_run_starts(pairs))
        pending.append(
            pa.table(
                {
                    "pair": pairs[run_starts],
                    "documents": np.diff(run_starts, append=len(pairs)),
                }
            )
        )
        if sum(map(len, pending)) > _MAX_PENDING_PAIRS:
            pending[:] = [merge_pending()]
            if len(pending[0]) > _MAX_PENDING_PAIRS // 2:
                yield from to_record_batches(pending.pop())
    if pending:
        yield from to_record_batches(merge_pending())


def _unpack_id_pairs(pairs: np.ndarray) -> list[np.ndarray]:
    return [ids.astype(np.int32) for ids in np.divmod(pairs, 2**ID_BITS)]


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
