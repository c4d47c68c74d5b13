"""A keyed permutation of tuples of bounded integers, implemented as a column expression.

The values at even and odd indices form the two halves of a Feistel network. Each round adds a keyed hash
of one half to every value in the other, modulo the size of that value's range. Every value therefore
stays in range, and subtracting in reverse round order inverts the permutation.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    when,
)

STEPS = 10


def bounded(value: Column, low: Column | int, size: Column | int) -> Column:
    """Wrap a value to be permuted within the half-open range `[low, low + size)`."""
    return struct(value - low, lit(low), lit(size)).cast(
        "struct<rank:bigint,low:bigint,size:bigint>"
    )


def permute(values: Column, key: Column, inverse: bool = False) -> Column:
    """Map an array of `bounded` values bijectively to an array of plain integers in the same ranges."""

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_item(seed: Column, item: Column, index: Column) -> Column:
            shift = conv(
                sha2(concat_ws("|", seed, index), 256).substr(1, 14), 16, 10
            ).cast("bigint")
            rank = pmod(
                item["rank"] - shift if inverse else item["rank"] + shift, item["size"]
            )
            return when(is_active(index), item.withField("rank", rank)).otherwise(item)

        round_input = transform(
            state,
            lambda item, index: when(is_active(index), item["size"]).otherwise(
                item["rank"]
            ),
        )
        return let_bind(
            concat_ws("|", key, round_number, round_input.cast("array<string>")),
            lambda seed: transform(
                state, lambda item, index: shift_item(seed, item, index)
            ),
        )

    rounds = sequence(lit(STEPS), lit(1)) if inverse else sequence(lit(1), lit(STEPS))
    return transform(
        aggregate(rounds, values, apply_round), lambda item: item["low"] + item["rank"]
    )


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), body)[0]
