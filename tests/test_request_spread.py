"""Tests for how the requests in a micro-batch are distributed across tasks."""

from pyspark.sql.functions import spark_partition_id

from backshop.orders.intake import build_order_requests
from tests.support import (
    LARGE_DATA_CONF,
    ADAPTIVE_BROADCAST_CONF,
    collect_rows,
    session_with,
)


def test_requests_are_evenly_distributed_when_most_input_partitions_are_empty(spark):
    session = session_with(spark, LARGE_DATA_CONF | ADAPTIVE_BROADCAST_CONF)
    # Mimic a micro-batch: a few partitions of calls, followed by many that only held state rows.
    ids = session.range(0, 1_000_000, 1, 100).where("id < 40000")
    payload_exprs = (
        "'u' AS caller_id",
        "'p' AS product_id",
        "1 AS quantity",
        "false AS check_unavailable",
    )
    calls = ids.selectExpr(
        "id AS seq",
        "timestamp(id) AS ts",
        "md5(string(id % 39990)) AS order_id",
        *payload_exprs,
    )
    existing_orders = session.range(100, 105).selectExpr("md5(string(id)) AS order_id")

    requests = collect_rows(
        build_order_requests(calls, existing_orders), spark_partition_id(), "rejection"
    )
    partition_ids = [partition_id for partition_id, _ in requests]
    assert (
        len(requests) == 40_000
        and sum(rejection == "DUPLICATE" for _, rejection in requests) == 15
    )
    assert max(map(partition_ids.count, set(partition_ids))) < 15_000
