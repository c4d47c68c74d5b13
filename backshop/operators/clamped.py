"""Running sums clamped between a floor and a ceiling, as in a token bucket.

Each row maps a balance x to `min(ceiling, max(floor, x + change))`. No window function computes
this, but these clamp functions are closed under composition. The rows of a slice can therefore be
composed without knowing its starting balance, so a hot key can be split as for a plain running sum.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, struct
from pyspark.sql.types import LongType, StructField, StructType

from backshop.operators.keyed import repartition_by_key, last_per_key
from backshop.operators.slicing import SLICE, split_hot_keys
from backshop.plans.lineage import materialize
from backshop.plans.session import broadcast_if_small

UNLIMITED = 2**62

_CLAMP_COLUMNS = ("change", "floor", "ceiling")
_PREFIX_CLAMP_COLUMNS = ("_change", "_floor", "_ceiling")


def with_clamped_balance(
    df: DataFrame, key: str, order_cols: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Add the clamped running `balance` per key, excluding the current row. The initial balance is `UNLIMITED`."""
    unskewed_rows, hot_key_rows, num_slices = split_hot_keys(
        df, [key], order_cols, at_most=at_most
    )
    result = with_clamped_balance_unskewed(unskewed_rows, key, order_cols)
    if hot_key_rows is None:
        return result

    prefix_clamps = materialize(
        _compose_preceding_clamps(
            hot_key_rows.repartitionById(num_slices, SLICE), key, order_cols
        )
    )
    slice_clamps = last_per_key(
        prefix_clamps, [key, SLICE], struct(*order_cols)
    ).select(
        key,
        SLICE,
        (col("_change") + col("change")).alias("change"),
        _apply_clamp(_CLAMP_COLUMNS, "_floor").alias("floor"),
        _apply_clamp(_CLAMP_COLUMNS, "_ceiling").alias("ceiling"),
    )
    starting_balances = with_clamped_balance_unskewed(slice_clamps, key, [SLICE]).drop(
        *_CLAMP_COLUMNS
    )
    joined = prefix_clamps.join(
        broadcast_if_small(starting_balances, 2 * num_slices), [key, SLICE]
    )
    return result.unionByName(
        joined.withColumn(
            "balance", _apply_clamp(_PREFIX_CLAMP_COLUMNS, "balance")
        ).drop(SLICE, *_PREFIX_CLAMP_COLUMNS)
    )


def with_clamped_balance_unskewed(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add `balance` as in `with_clamped_balance`, for input known to have no hot keys."""
    prefix_clamps = _compose_preceding_clamps(
        repartition_by_key(df, key), key, order_cols
    )
    return prefix_clamps.withColumn("balance", col("_ceiling")).drop(
        *_PREFIX_CLAMP_COLUMNS
    )


def _apply_clamp(clamp_cols: Sequence[str], balance_col: str) -> Column:
    change, floor, ceiling = clamp_cols
    return least(ceiling, greatest(floor, col(balance_col) + col(change)))


def _compose_preceding_clamps(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add the composed clamp function of all preceding rows with the same key in the partition."""

    def compose_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = object()
        for batch in batches:
            prefix_clamps = []
            for row_key, change, floor, ceiling in zip(
                *(batch[c].to_numpy(False).tolist() for c in (key, *_CLAMP_COLUMNS))
            ):
                if row_key != current_key:
                    current_key = row_key
                    total = 0
                    low = -UNLIMITED
                    high = UNLIMITED
                prefix_clamps.append((total, low, high))
                total += change
                low = min(ceiling, max(floor, low + change))
                high = min(ceiling, max(floor, high + change))
            for column, values in zip(_PREFIX_CLAMP_COLUMNS, zip(*prefix_clamps)):
                batch = batch.append_column(column, pa.array(values, pa.int64()))
            yield batch

    schema = StructType(
        [
            *df.schema,
            *(StructField(column, LongType()) for column in _PREFIX_CLAMP_COLUMNS),
        ]
    )
    return df.sortWithinPartitions(key, *order_cols).mapInArrow(
        compose_partition, schema
    )
