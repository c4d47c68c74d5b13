"""Test helpers for writing input tables, computing expected job results, and comparing rows."""

import inspect
import math
from functools import cache
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backshop.sources.schemas import SCHEMAS

# Simulate large joins on small tables: force shuffle joins and split skewed partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}

# Plan shuffle joins, but let AQE convert them to broadcast joins when one side is small at runtime.
ADAPTIVE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}


def session_with(spark, overrides):
    """Return a new SparkSession with the given config overrides."""
    session = spark.newSession()
    for name, value in overrides.items():
        session.conf.set(name, value)
    return session


def add_rows(input_dir, **tables):
    """Append the given rows to each named table as a new Parquet file, and create other missing tables empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = Path(input_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(tables.get(name, []), _arrow_schema(ddl))
            part_file = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
            # Write to a hidden file and rename it, so a running stream never reads a partial file.
            pq.write_table(arrow_table, table_dir / ".draft")
            (table_dir / ".draft").rename(part_file)
    return str(input_dir)


def frame(spark, rows, ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = _arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@cache
def _arrow_schema(ddl):
    return to_arrow_schema(StructType.fromDDL(ddl))


class Tables:
    """Expose a directory's tables as lazily loaded attributes, each a list of SimpleNamespace rows."""

    def __init__(self, input_dir):
        self._folder = input_dir

    def __getattr__(self, name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self._folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows


def run_sql(sql, input_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).fetchall()


def get_reference_implementations(job):
    """Return the job's SQL and brute-force references, if any, as functions from an input directory to rows."""
    references = []
    sql_file = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if sql_file.exists():
        references.append(
            lambda input_dir: run_sql(sql_file.read_text(encoding="utf-8"), input_dir)
        )
    module_name = f"tests.replay.{sql_file.parent.name}"
    if find_spec(module_name) and (
        replay := getattr(import_module(module_name), job.__name__, None)
    ):
        references.append(lambda input_dir: list(replay(Tables(input_dir))))
    return references


def collect_rows(df: DataFrame, *columns):
    """Collect rows as tuples, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""

    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [isinstance(value, float) for value in row], non_floats

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
