"""Boolean and conditional expressions with explicit null handling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls in a numeric column with 0."""
    return coalesce(column, lit(0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def present(*column_names: str) -> Column:
    """Return true if all the given columns are non-null."""
    return all_of(isnotnull(name) for name in column_names)


def case_when(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE expression from (condition, value) pairs. Chain `.otherwise` to set a default."""
    (condition, value), *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(condition, value))


def null_unless(condition: Column, **values: Column | str) -> list[Column]:
    """Return one aliased column per keyword argument, set to null unless the condition is true."""
    return [
        when(condition, col(value) if isinstance(value, str) else value).alias(name)
        for name, value in values.items()
    ]
