"""Helpers for passing texts and grouped rows to vectorized code in batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from backshop.llm.hashing import mark_run_starts
from backshop.plans.session import RUNTIME_DEFAULTS, apply_defaults

# Documents are far larger than typical rows, so limit Arrow batches by byte size.
TEXT_DEFAULTS = RUNTIME_DEFAULTS | {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Vectorized code needs tens of bytes per character; this size keeps the working set in the CPU cache.
CHUNK_CHARS = 128 * 1024

_CACHE_SIZE = 4_096


def memoized(function: Callable) -> Callable:
    """Cache up to `_CACHE_SIZE` results. Unlike `functools.cache`, the wrapper can be pickled by value for tasks."""
    cache = {}

    @wraps(function)
    def wrapper(*args: object) -> object:
        if args not in cache:
            if len(cache) >= _CACHE_SIZE:
                cache.clear()
            cache[args] = function(*args)
        return cache[args]

    return wrapper


def text_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def chunks(texts: pa.Array, chunk_chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Yield lists of whole decoded texts, flushing at `chunk_chars` characters. Invalid bytes become U+FFFD."""
    chunk, num_chars = [], 0
    for raw in texts.to_pylist():
        chunk.append(raw.decode(errors="replace"))
        num_chars += len(chunk[-1]) + 1
        if num_chars >= chunk_chars:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def map_texts(
    func: Callable[..., Sequence[tuple]],
    fields: str,
    text: str,
    *extra_cols: Column,
    chunk_chars: int = CHUNK_CHARS,
) -> Column:
    """Apply `func` to chunks of a text column in an Arrow UDF, returning a struct with the DDL schema `fields`.

    `func(texts, *extra_cols)` must return one tuple per text. Extra columns are passed as row-aligned Arrow arrays.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def process_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = []
        for chunk in chunks(texts, chunk_chars):
            results += func(
                chunk, *(column.slice(len(results), len(chunk)) for column in columns)
            )
        return pa.array(results, arrow_type)

    # The UDF is deterministic; marking it otherwise stops the optimizer from re-evaluating it for a filter.
    return arrow_udf(process_batch, schema).asNondeterministic()(
        text_bytes(text), *extra_cols
    )


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    apply_defaults(df.sparkSession, TEXT_DEFAULTS)
    name = unused_column_name(df)
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def filter_by_text(
    df: DataFrame,
    text: str,
    scorer: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter rows on the columns that `scorer` derives from `text`, returning the original columns unchanged."""
    nested = df.select(struct("*").alias("row"), col(text).alias("text"))
    return scorer(nested).where(condition).select("row.*")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group spans batches, yielding each batch with its group offsets.

    The caller must ensure that each group fits in memory.
    """
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = np.flatnonzero(mark_run_starts(combined[key].to_numpy()))
        if len(offsets) > 1:
            yield combined.slice(0, offsets[-1]), offsets
        remainder = combined.slice(offsets[-1])
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])
