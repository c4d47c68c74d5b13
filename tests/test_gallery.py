"""Tests for edits to product image arrays."""

import random
from datetime import UTC, datetime

from backshop.catalog.jobs import gallery_maintenance
from backshop.sources.outputs import Output
from tests.support import add_rows


def test_large_image_array_stays_in_a_single_row(spark, tmp_path):
    input_dir = add_rows(
        tmp_path / "in",
        products=[
            {
                "product_id": "p",
                "images": [
                    {"image_id": f"i{n}", "sort_order": n} for n in range(100_000)
                ],
            }
        ],
        image_blobs=[{"image_id": "new", "length": 1, "content_type": "image/png"}],
        service_calls=[
            {
                "seq": 1,
                "ts": datetime.now(UTC),
                "op": "add_image",
                "product_id": "p",
                "image_id": "new",
            }
        ],
    )
    gallery_maintenance(spark, input_dir, tmp_path / "out")
    products_df = Output(spark, tmp_path / "out").read("products")
    assert products_df.selectExpr(
        "size(images)", "images[100000].image_id"
    ).collect() == [(100_001, "new")]
