"""Tests comparing every job that has an exact result with its SQL or brute-force reference implementation."""

from pathlib import Path

import pytest

from backshop.registry import find_jobs
from tests.support import add_rows, get_reference_implementations

LOG_TABLES = (
    "topic_events",
    "service_calls",
    "gateway_requests",
    "log_lines",
    "metric_samples",
)

# Jobs with approximate, model-based or implementation-defined output. These are tested separately.
APPROXIMATE_JOBS = {
    "cancellation_risk",
    "category_suggestion",
    "demand_forecast",
    "distinct_buyers_approx",
    "hot_products_approx",
    "index_catalog",
    "latency_percentiles_approx",
    "metric_anomalies",
    "product_recommendations",
    "search_box_pages",
    "stemmed_phrase_search",
}
FILE_LOADERS = {"import_product_documents", "ingest_images", "load_order_table"}

# Logs that a streaming job reads as static tables, so they must be complete before it starts.
STATIC_INPUT_BY_JOB = {
    "notification_stream": "service_calls",
    "linked_order_streams": "topic_events",
}
# Pipelines that buffer their last rows, waiting on other sources, until end of input is signaled.
FULL_INPUT_JOBS = {"linked_user_streams", "order_compensation_streams"}


def parametrize_jobs(*kinds):
    jobs = {
        name: job
        for name, job in find_jobs(kinds).items()
        if name not in APPROXIMATE_JOBS | FILE_LOADERS
    }
    return pytest.mark.parametrize("job", jobs.values(), ids=jobs)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return add_rows(tmp_path_factory.mktemp("empty"))


def test_every_exact_job_has_reference_implementation():
    assert {
        name
        for name, job in find_jobs().items()
        if not get_reference_implementations(job)
    } == APPROXIMATE_JOBS | FILE_LOADERS


@pytest.mark.parametrize(
    "job", [job for name, job in find_jobs().items() if name not in FILE_LOADERS]
)
def test_empty_input_returns_no_rows(job, spark, empty_dir, side_by_side):
    assert side_by_side(lambda job: job(spark, empty_dir).collect()) == []


def _slice_third(rows, index):
    return rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]


def _delete_last_commit(checkpoint: Path):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
