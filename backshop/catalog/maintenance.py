"""Create, patch, publish, hide and delete products.

A product exists at the time of a call if the last valid create or delete before it was a create,
whether or not that call was applied. Outcomes therefore depend on a single as-of value, and each
field takes its final value from the last applied call that set it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    named_struct,
    when,
)

from backshop.catalog.images import listed_images
from backshop.functions.logic import is_true, zero_if_null
from backshop.operators.keyed import aggregate_by_key
from backshop.operators.running import latest, with_running_aggregates
from backshop.quality.validation import first_validation_error
from backshop.sources.schemas import IMAGES_TYPE

CATALOG_OPS = (
    "create_product",
    "patch_product",
    "publish_product",
    "hide_product",
    "delete_product",
)
PATCHABLE = ("name", "description", "price", "category")


def evaluate_catalog_calls(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each call an `outcome` (APPLIED, INVALID, ALREADY_EXISTS, NOT_FOUND) and a `reason` if invalid."""
    is_create = col("op") == "create_product"
    exists_after_call = when(isnull("reason") & is_create, True).when(
        col("op") == "delete_product", False
    )
    calls_with_state = with_running_aggregates(
        _validate_calls(calls),
        ["product_id"],
        ["seq"],
        present=latest(exists_after_call, before=True),
    )
    return _with_outcome(calls_with_state, products)


def evaluate_patches(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Like `evaluate_catalog_calls`, but only for patch_product calls, which do not need sorting."""
    return _with_outcome(
        _validate_calls(calls).withColumn("present", lit(None)), products
    )


def apply_catalog_calls(evaluated_calls: DataFrame, products: DataFrame) -> DataFrame:
    """Merge the applied calls into the catalog and count the `changes` to each product.

    A patch overwrites only its non-null fields, so it cannot clear a field; a create sets all fields.
    """
    op = col("op")
    is_create = col("op") == "create_product"

    def last_value_where(value: Column | str, condition: Column) -> Column:
        # Wrap the value in a struct to distinguish a field set to null from one that was never set.
        return max_by(named_struct(lit("value"), value), when(condition, col("seq")))

    visible = when(is_create, is_true("visible")).otherwise(op == "publish_product")
    latest_values = {
        name: last_value_where(
            name, is_create | ((op == "patch_product") & isnotnull(name))
        )
        for name in PATCHABLE
    } | {
        "visible": last_value_where(
            visible, op.isin("create_product", "publish_product", "hide_product")
        ),
        "images": last_value_where(array().cast(IMAGES_TYPE), is_create),
        "created_at": last_value_where("ts", is_create),
        "updated_at": last_value_where("ts", lit(True)),
    }
    product_changes = (
        evaluated_calls.where("outcome = 'APPLIED'")
        .groupBy("product_id")
        .agg(
            count("*").alias("changes"),
            max_by(op == "delete_product", "seq").alias("deleted"),
            *(
                latest_value.alias(f"new_{name}")
                for name, latest_value in latest_values.items()
            ),
        )
    )
    field_exprs = [
        f"if(new_{name} IS NULL, {name}, new_{name}.value) AS {name}"
        for name in latest_values
    ]
    merged = products.join(product_changes, "product_id", "full").where(
        ~is_true("deleted")
    )
    return merged.selectExpr(
        "product_id", *field_exprs, "coalesce(changes, 0) AS changes"
    )


def find_deleted_product_images(
    evaluated_calls: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the images referenced by deleted products, each with the `seq` of the earliest such deletion."""
    deletions = evaluated_calls.where("op = 'delete_product' AND outcome = 'APPLIED'")
    deleted_products = products.join(
        aggregate_by_key(deletions, ["product_id"], seq=F.min("seq")), "product_id"
    )
    return aggregate_by_key(
        listed_images(deleted_products, "seq").where("image_id IS NOT NULL"),
        ["image_id"],
        seq=F.min("seq"),
    )


def build_deletion_report(
    evaluated_calls: DataFrame, removed_blobs: DataFrame
) -> DataFrame:
    """Report the number and total size of the blobs removed by each delete_product call."""
    totals = aggregate_by_key(
        removed_blobs, ["seq"], blobs=count("*"), bytes=F.sum("length")
    )
    return evaluated_calls.join(totals, "seq", "left").select(
        "seq",
        "product_id",
        when(col("outcome") == "APPLIED", "DELETED")
        .otherwise("NOT_FOUND")
        .alias("outcome"),
        zero_if_null("blobs").alias("blobs_deleted"),
        zero_if_null("bytes").alias("bytes_freed"),
    )


def _validate_calls(calls: DataFrame) -> DataFrame:
    missing_id_error = when(isnull("product_id"), "product_id must be given")
    reason = coalesce(
        missing_id_error, first_validation_error("create_product", "patch_product")
    )
    return calls.select(
        "seq", "ts", "op", "product_id", *PATCHABLE, "visible", reason.alias("reason")
    )


def _with_outcome(calls: DataFrame, products: DataFrame) -> DataFrame:
    exists = is_true(coalesce("present", "stored"))
    is_create = col("op") == "create_product"
    outcome = (
        when(isnotnull("reason"), "INVALID")
        .when(is_create & exists, "ALREADY_EXISTS")
        .when(~is_create & ~exists, "NOT_FOUND")
        .otherwise("APPLIED")
    )
    existing_products = products.selectExpr("product_id", "true AS stored")
    return (
        calls.join(existing_products, "product_id", "left")
        .withColumn("outcome", outcome)
        .drop("present", "stored")
    )
