"""Tests for output commits, chained inputs and topic record serialization."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from backshop.plans.lineage import scratch_table, get_checkpoint_dir
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from backshop.sources.topics import (
    INVENTORY_RESERVED,
    decode,
    encode,
    record_rejection_reason,
)
from tests.support import assert_same_rows, frame, collect_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    with Output(spark, tmp_path).commit() as commit:
        commit.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="disk full"), Output(
        spark, tmp_path
    ).commit() as commit:
        commit.replace("numbers", spark.range(9)).result()
        commit.append(
            "others",
            spark.range(1).select(raise_error("disk full").cast("int").alias("id")),
        )

    output = Output(spark, tmp_path)
    assert list(output.tables) == ["numbers"]
    assert output.read("numbers").count() == 3


def test_conflicting_commit_from_second_writer_is_rejected(spark, tmp_path):
    first_writer = Output(spark, tmp_path)
    second_writer = Output(spark, tmp_path)
    with first_writer.commit() as commit:
        commit.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.replace("numbers", spark.range(2))
    assert Output(spark, tmp_path).read("numbers").count() == 1


def test_committed_directories_are_readable_as_parquet_after_rerun(spark, tmp_path):
    for row_count in (5, 3):
        with Output(spark, tmp_path).commit() as commit:
            commit.replace("numbers", spark.range(row_count))
            commit.append("history", spark.range(row_count))
    output = Output(spark, tmp_path)
    assert [
        spark.read.parquet(table_dir).count() for table_dir in output.folders("numbers")
    ] == [3]
    assert spark.read.parquet(str(tmp_path / "history")).count() == 8
    with pytest.raises(PySparkException):
        spark.read.parquet(str(tmp_path / "numbers"))


def test_manifest_size_is_constant_across_appends(spark, tmp_path):
    output = Output(spark, tmp_path)
    for _ in range(4):
        with output.commit() as commit:
            commit.append("history", spark.range(1))
    assert (
        len({file.stat().st_size for file in (tmp_path / "_commits").glob("*.json")})
        == 1
    )


def test_append_committed_before_crash_is_recovered_on_restart(
    spark, tmp_path, monkeypatch
):
    output = Output(spark, tmp_path)
    monkeypatch.setattr(output, "_adopt", lambda manifest: None)
    with output.commit() as commit:
        commit.append("history", spark.range(2))
    assert not (tmp_path / "history").exists()
    assert Output(spark, tmp_path).read("history").count() == 2


def test_inputs_reject_chained_table_with_schema_mismatch(spark, awkward_dir, tmp_path):
    stock_df = Inputs(spark, awkward_dir).table("inventory_items")
    with Output(spark, tmp_path).commit() as commit:
        commit.replace(
            "inventory_items",
            stock_df.withColumn("quantity", col("quantity").cast("bigint")),
        )
    with pytest.raises(TypeError, match="quantity"):
        Inputs(spark, f"{awkward_dir},{tmp_path}").table("inventory_items")


def test_inputs_reject_output_dir_without_commit(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        Inputs(spark, f"{awkward_dir},{tmp_path}")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in file
        for file in scratch_table(spark.range(2)).inputFiles()
    )


def test_records_round_trip_at_millisecond_precision_and_malformed_json_is_rejected(
    spark,
):
    result = ("o\n1", "p1", 2, False, None, NOON.replace(microsecond=1999))
    schema = "order_id string, product_id string, quantity int, success boolean, reason string, ts timestamp"
    # The second record is deliberately malformed.
    records_df = encode(
        frame(spark, [result], schema), INVENTORY_RESERVED, order=lit(1)
    ).union(frame(spark, [("x", "{oops", 2)], "key string, value string, seq int"))
    decoded_df = decode(records_df.withColumn("topic", lit(INVENTORY_RESERVED)))
    assert_same_rows(
        collect_rows(
            decoded_df,
            "key",
            "order_id",
            "quantity",
            "success",
            "ts",
            record_rejection_reason(INVENTORY_RESERVED),
        ),
        [
            ("o\n1", "o\n1", 2, False, NOON.replace(microsecond=1000), None),
            ("x", None, None, None, None, "UNDECODABLE"),
        ],
    )
