"""Per-key aggregation and deduplication. Aggregates combine map-side, so a hot key shuffles one row per task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when, xxhash64
from pyspark.sql.types import StructType

from backshop.plans.session import prevent_broadcast


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate by key so that the result can be joined back to skewed data.

    Adaptive query execution splits a skewed join only if both sides are shuffled for it. The join would
    reuse the partitioning of a plain `groupBy(keys)`, pinning each key to a single task. Also grouping
    by a hash of the keys prevents that, and lets a sort-based aggregate compare numeric values.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*agg_exprs).drop("_hash")
    )


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys, preserving skew join optimization as `aggregate_by_key` does."""
    return df.select(xxhash64(*keys).alias("_hash"), *keys).distinct().drop("_hash")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order`."""
    return aggregate_by_key(
        df,
        keys,
        **{name: min_by(name, order) for name in df.columns if name not in keys},
    )


def first_per_key_partitioned(
    df: DataFrame, keys: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Deduplicate like `first_per_key`, but partition by the keys so that a join on them avoids another shuffle.

    The other side of that join must have no hot keys. Each row is shuffled as one struct, with one copy of `order`.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, order).alias("_first"))
        .select(*keys, "_first.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order`."""
    return aggregate_by_key(
        df,
        keys,
        **{name: max_by(name, order) for name in df.columns if name not in keys},
    )


def mark_preceded(df: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """Add `preceded`: whether a row with the same key and a lower `seq` satisfies `condition`.

    Only keys with at least one preceded row are joined back, and there are usually few of them.
    """
    seq_bounds = aggregate_by_key(
        df, keys, _first=F.min(when(condition, col("seq"))), _last=F.max("seq")
    )
    joined = df.join(
        prevent_broadcast(seq_bounds.where("_first < _last")), list(keys), "left"
    )
    return joined.withColumn("preceded", expr("coalesce(_first < seq, false)")).drop(
        "_first", "_last"
    )


def repartition_by_key(
    df: DataFrame, *keys: str, beside: DataFrame | None = None
) -> DataFrame:
    """Colocate each key's rows in one partition for sequential processing.

    Spark optimizes away a `repartition(keys)` after a join on the same keys, and may then split that join's
    skewed partitions, spreading a key across tasks. Repartitioning by a hash of the keys is always preserved.

    If given, `beside` is left-joined on the keys within the same shuffle. Rows are then partitioned by a struct
    of the keys, which is also preserved, and Spark does not split explicitly requested partitions.
    """
    if beside is None:
        return df.repartition(xxhash64(*keys))
    join_sides = df, beside.dropna(subset=list(keys))
    df, lookup = (
        side.withColumn("_key", struct(*keys)).drop(*keys) for side in join_sides
    )
    return (
        df.repartition("_key")
        .join(lookup, "_key", "left")
        .select("_key.*", "*")
        .drop("_key")
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `updates` inserted, replacing existing rows with the same key."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.select(target.columns).unionByName(updates.select(target.columns))


def add_missing_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add a typed null column for each field of the DDL `schema` that is missing from `df`."""
    missing_fields = (
        field for field in StructType.fromDDL(schema) if field.name not in df.columns
    )
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
