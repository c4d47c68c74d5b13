"""Read a CSV export of the order table and validate it against the table's schema and constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, length, lit, when

from backshop.functions.logic import present
from backshop.orders.status import ORDER_STATUSES
from backshop.sources.outputs import TEXT_OPTIONS
from backshop.sources.schemas import SCHEMAS

MAX_ID_LENGTH = 36

# RFC 4180 with a header. Values preserve whitespace and may contain line breaks.
CSV_OPTIONS = TEXT_OPTIONS | {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported orders, adding `rejection` (null for valid rows) and `raw` (the text of corrupt records)."""
    reader = spark.read.schema(f"{SCHEMAS['shop_orders']}, raw string").options(
        **CSV_OPTIONS
    )
    df = reader.option("columnNameOfCorruptRecord", "raw").csv(str(export_dir))
    # The table has no nullable columns, so an empty field represents an empty string.
    string_cols = {
        name: coalesce(name, lit(""))
        for name in ("order_id", "user_id", "product_id", "status")
    }
    return df.withColumns(string_cols).withColumn("rejection", _constraint_violation())


def _constraint_violation() -> Column:
    return (
        when(
            isnotnull("raw") | ~present("quantity", "created_at", "updated_at"),
            "UNREADABLE",
        )
        .when(col("quantity") < 1, "BAD_QUANTITY")
        .when(~col("status").isin(*ORDER_STATUSES), "BAD_STATUS")
        .when(
            greatest(length("user_id"), length("product_id")) > MAX_ID_LENGTH,
            "ID_TOO_LONG",
        )
    )
