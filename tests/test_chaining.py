"""Check that an output named after an input table is a full snapshot that downstream jobs can rely on."""

import inspect

import pytest

from backshop.inventory.jobs import release_leaked_stock, stock_reconciliation
from backshop.orders.jobs import order_saga
from backshop.orders.streams import order_saga_stream
from backshop.registry import find_jobs
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from backshop.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, collect_rows

FILE_LOADERS = {"import_product_documents", "ingest_images", "load_order_table"}
DELETION_JOBS = {"catalog_maintenance", "delete_products", "orphan_image_cleanup"}

WRITER_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if "output_dir" in inspect.signature(job).parameters and name not in FILE_LOADERS
}


@pytest.mark.parametrize("job", WRITER_JOBS)
def test_rewritten_tables_preserve_schema_keys_and_unmodified_rows(
    job, spark, data_dir, tmp_path_factory, side_by_side
):
    def check_outputs(job):
        input_dir = data_dir / "sf0.001"
        output_dir = tmp_path_factory.mktemp(job)
        WRITER_JOBS[job](spark, input_dir, output_dir)
        for name in {
            name.removeprefix("new_") for name in Output(spark, output_dir).tables
        } & set(SCHEMAS):
            before, after = (
                Inputs(spark, dirs).table(name)
                for dirs in (input_dir, f"{input_dir},{output_dir}")
            )
            assert after.dtypes == before.dtypes
            before, after, num_key_cols = (
                collect_rows(before),
                collect_rows(after),
                2 if name == "notifications" else 1,
            )
            keys = {row[:num_key_cols] for row in after}
            assert len(keys) == len(after)
            assert (
                keys >= {row[:num_key_cols] for row in before}
                or job in DELETION_JOBS
                and any(row in after for row in before)
            )

    side_by_side(check_outputs)


@pytest.mark.parametrize("saga", [order_saga, order_saga_stream])
def test_order_saga_introduces_no_stock_leaks_or_drift(saga, spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.001"
    assert not saga(spark, input_dir, tmp_path).where("status = 'RESERVED'").isEmpty()
    for job, columns in {
        release_leaked_stock: ["order_id"],
        stock_reconciliation: ["product_id", "drift"],
    }.items():
        before, after = (
            collect_rows(job(spark, dirs), *columns)
            for dirs in (input_dir, f"{input_dir},{tmp_path}")
        )
        assert_same_rows(
            [row for row in after if row[-1]], [row for row in before if row[-1]]
        )
