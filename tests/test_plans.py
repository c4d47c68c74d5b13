"""Tests for the query plan properties that determine how jobs perform at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from backshop.catalog.jobs import (
    lookup_images,
    orphan_image_cleanup,
    referenced_images,
    validate_images,
)
from backshop.inventory.jobs import active_reservations, check_stock
from backshop.monitoring.alerts import ERROR_RATIO, alert_history, compute_signal_values
from backshop.monitoring.jobs import counter_rate, gauge_series
from backshop.operators.keyed import aggregate_by_key
from backshop.orders.jobs import order_page
from backshop.plans.session import BROADCAST_ROWS_KEY
from backshop.sources.inputs import Inputs
from backshop.traffic.jobs import audit_claims, authorize_requests, classify_routes
from tests.support import LARGE_DATA_CONF, Tables, collect_rows, session_with


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_filters_are_pushed_down_to_scans(spark, awkward_dir, plan_of):
    assert "EqualTo(status,RESERVED)" in plan_of(
        active_reservations(spark, awkward_dir)
    )
    assert "EqualTo(op,check_stock)" in plan_of(check_stock(spark, awkward_dir))
    assert "StringEndsWith(metric,_count)" in plan_of(counter_rate(spark, awkward_dir))
    error_signal = compute_signal_values(
        Inputs(spark, awkward_dir).table("metric_samples"), [ERROR_RATIO]
    )
    assert "EqualTo(metric,http_server_requests_seconds_count)" in plan_of(error_signal)


@pytest.mark.parametrize("job", [validate_images, referenced_images])
def test_image_metadata_jobs_prune_content_column(job, spark, awkward_dir, plan_of):
    assert "content:binary" not in plan_of(job(spark, awkward_dir))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (classify_routes, 1),
        (authorize_requests, 1),
        (audit_claims, 1),
        (gauge_series, 2),
        (counter_rate, 2),
    ],
)
def test_log_and_metric_jobs_have_expected_shuffles_and_no_python_udfs(
    job, shuffles, spark, awkward_dir, plan_of
):
    plan = plan_of(job(spark, awkward_dir), "simple")
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas", plan)


def test_joining_rows_to_their_aggregate_uses_skew_join_for_hot_key(spark, plan_of):
    session = session_with(spark, LARGE_DATA_CONF)
    df = session.range(0, 20_000, 1, 8).withColumn(
        "key", expr("if(id % 20 = 0, id, -1)")
    )

    joined = df.join(aggregate_by_key(df, ["key"], first=F.min("id")), "key", "left")
    joined.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(joined, "simple")


def test_all_alert_rules_are_evaluated_in_two_scans(spark, awkward_dir, plan_of):
    assert (
        plan_of(
            alert_history(Inputs(spark, awkward_dir).table("metric_samples")), "simple"
        ).count("FileScan")
        == 2
    )


@pytest.mark.parametrize("user_id", [None, "u0"])
def test_order_page_uses_top_k_plan(spark, tight, awkward_dir, plan_of, user_id):
    page = order_page(spark, awkward_dir, page=2, page_size=3, user_id=user_id)
    plan = plan_of(page, "simple")
    assert "TakeOrderedAndProject(limit=9" in plan and "Exchange" not in plan
    orders = [
        order
        for order in Tables(awkward_dir).shop_orders
        if user_id in (None, order.user_id)
    ]
    sorted_orders = sorted(
        orders, key=lambda order: (-order.created_at.timestamp(), order.order_id)
    )
    assert (
        collect_rows(page, "order_id")
        == [(order.order_id,) for order in sorted_orders[6:9]]
        != []
    )
    assert collect_rows(
        order_page(tight, awkward_dir, 2, 3, user_id), "order_id"
    ) == collect_rows(page, "order_id")


def test_blobs_from_upstream_job_can_be_filtered_in_file_batches(
    spark, awkward_dir, tmp_path
):
    session = session_with(spark, {BROADCAST_ROWS_KEY: "5"})
    orphan_image_cleanup(session, awkward_dir, tmp_path)
    input_dirs = f"{awkward_dir},{tmp_path}"
    assert sorted(collect_rows(lookup_images(session, input_dirs))) == sorted(
        collect_rows(lookup_images(spark, input_dirs))
    )
