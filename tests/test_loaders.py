"""Tests for file ingestion jobs. The malformed input lines are synthetic test data."""

import hashlib
import json
from datetime import UTC, date, datetime
from decimal import Decimal
from backshop.catalog.jobs import import_product_documents, ingest_images
from backshop.orders.jobs import load_order_table
from backshop.sources.outputs import Output
from tests.support import assert_same_rows, collect_rows


def write_lines(directory, *lines):
    directory.mkdir(parents=True)
    (directory / "data.txt").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def test_manifest_entries_without_uploaded_file_are_marked_missing(spark, tmp_path):
    entries = [
        {"image_id": str(name), "file": name} for name in ("gone", "../x", "", None)
    ]
    write_lines(tmp_path / "in" / "manifest", *map(json.dumps, entries))
    write_lines(tmp_path / "in" / "files", "unrelated")
    (tmp_path / "in" / "x").write_bytes(b"outside")
    assert (
        collect_rows(
            ingest_images(spark, str(tmp_path / "in")), "size_bytes", "outcome"
        )
        == [(None, "MISSING")] * 4
    )


def test_product_import_parses_decimal_prices_and_rejects_invalid_lines(
    tight, tmp_path
):
    images = [{"image_id": "a"}, None, {"sort_order": 1}, {"image_id": "a"}]
    product = {
        "product_id": "p1",
        "name": " Чай\n",
        "price": 1.005,
        "visible": True,
        "images": images,
    }
    product["created_at"] = "2025-01-01T00:00:00.000001Z"
    invalid_lines = [
        '{"product_id": "p3", "name": ',
        '{"product_id": "p4", "price": 1e30}',
        '{"name": "x"}',
        "",
    ]
    input_dir = write_lines(
        tmp_path / "in",
        json.dumps(product),
        '{"product_id": "p2", "name": ""}',
        *invalid_lines,
    )

    assert_same_rows(
        collect_rows(import_product_documents(tight, input_dir, tmp_path / "out")),
        [
            (
                "p1",
                " Чай\n",
                None,
                Decimal("1.01"),
                None,
                True,
                4,
                "a,a",
                datetime(2025, 1, 1, 0, 0, 0, 1, UTC),
            ),
            ("p2", "", None, None, None, False, 0, "", None),
        ],
    )
    assert sorted(
        collect_rows(Output(tight, tmp_path / "out").read("rejects"), "raw")
    ) == sorted((line,) for line in invalid_lines)


def test_second_export_overwrites_only_its_own_date_partitions(tight, tmp_path):
    def make_csv_line(day, quantity=1, status="NEW", user="u"):
        return f'o,"{user}",p,{quantity},{status},2025-01-0{day}T00:00:00.000000Z,2025-02-01T00:00:00.00000{day}Z'

    header = "order_id,user_id,product_id,quantity,status,created_at,updated_at"
    first_export = [
        make_csv_line(1, 2, user='two\nlines, ""quoted""'),
        make_csv_line(1, 3, user=""),
        make_csv_line(1, user="u" * 37),
        make_csv_line(2),
        make_csv_line(2, 0),
    ]
    load_order_table(
        tight, write_lines(tmp_path / "first", header, *first_export), tmp_path / "out"
    )
    second_export = [
        make_csv_line(2, 7),
        make_csv_line(3, status="NEW "),
        make_csv_line(3, "many"),
        "just,two",
    ]
    result = load_order_table(
        tight,
        write_lines(tmp_path / "second", header, *second_export),
        tmp_path / "out",
    )

    updated_at = datetime(2025, 2, 1, tzinfo=UTC)
    assert_same_rows(
        collect_rows(result),
        [
            (date(2025, 1, 1), 2, 1, 5, updated_at.replace(microsecond=1)),
            (date(2025, 1, 2), 1, 0, 7, updated_at.replace(microsecond=2)),
            (date(2025, 1, 3), 0, 2, 0, None),
        ],
    )
    assert collect_rows(
        Output(tight, tmp_path / "out").read("undated"), "raw", "rejection"
    ) == [("just,two", "UNREADABLE")]
