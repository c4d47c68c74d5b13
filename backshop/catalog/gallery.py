"""Add and remove product images while maintaining the sort order and the primary image.

Whether a call applies depends only on earlier calls for the same product and image. The final list
is therefore the remaining stored entries followed by the remaining additions, which avoids updating
lists one call at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from backshop.catalog.images import image_flaw, listed_images
from backshop.functions.logic import is_true, present
from backshop.functions.text import length_or_zero
from backshop.operators.keyed import distinct_keys, aggregate_by_key, union_by_name
from backshop.operators.running import latest, rank_from_zero, with_running_aggregates
from backshop.plans.lineage import materialize

_IMAGE_KEY = ["product_id", "image_id"]


def evaluate_gallery_calls(
    calls: DataFrame, products: DataFrame, blobs: DataFrame
) -> DataFrame:
    """Assign each add_image and remove_image call an `outcome`: ADDED, REMOVED or a rejection reason."""
    uploads = blobs.select(
        "image_id", coalesce(image_flaw(), lit("ADDED")).alias("upload")
    )
    calls = materialize(
        calls.select("seq", "ts", "op", *_IMAGE_KEY).join(uploads, "image_id", "left")
    )
    is_remove = col("op") == "remove_image"
    listed_after_call = when(is_remove, False).when(col("upload") == "ADDED", True)

    is_listed = is_true(coalesce("listed_by_call", "listed_at_start"))
    outcome = (
        when(~present(*_IMAGE_KEY), "MISSING_FIELD")
        .when(isnull("known"), "UNKNOWN_PRODUCT")
        .when(is_remove, when(is_listed, "REMOVED").otherwise("NOT_LISTED"))
        .when(is_listed, "ALREADY_LISTED")
        .otherwise(coalesce("upload", lit("UNKNOWN_IMAGE")))
    )
    existing_images = distinct_keys(listed_images(products), *_IMAGE_KEY).withColumn(
        "listed_at_start", lit(True)
    )
    return (
        with_running_aggregates(
            calls,
            _IMAGE_KEY,
            ["seq"],
            listed_by_call=latest(listed_after_call, before=True),
        )
        .join(existing_images, _IMAGE_KEY, "left")
        .join(products.selectExpr("product_id", "true AS known"), "product_id", "left")
        .select("seq", "ts", "op", *_IMAGE_KEY, outcome.alias("outcome"))
    )


def apply_gallery_calls(evaluated_calls: DataFrame, products: DataFrame) -> DataFrame:
    """Return the catalog with the successful calls applied to its image lists."""
    image_changes = materialize(_summarize_image_changes(evaluated_calls))
    product_changes = aggregate_by_key(
        image_changes,
        ["product_id"],
        renumbered=bool_or("was_removed"),
        edited_at=max_by("ts", "seq"),
    )
    entries = _build_final_entries(
        image_changes,
        products.select("product_id", "images").join(product_changes, "product_id"),
    )
    image_lists = aggregate_by_key(
        entries,
        ["product_id"],
        entries=sort_array(collect_list(struct("position", "entry"))).entry,
    )
    updated_columns = {
        "images": when(isnull("edited_at"), col("images")).otherwise(
            coalesce("entries", array())
        ),
        "updated_at": coalesce("edited_at", "updated_at"),
    }
    catalog = products.join(product_changes, "product_id", "left").join(
        image_lists, "product_id", "left"
    )
    return catalog.withColumns(updated_columns).select(products.columns)


def removed_images(evaluated_calls: DataFrame) -> DataFrame:
    """Return the images that were removed from a product and not re-added."""
    return (
        _summarize_image_changes(evaluated_calls)
        .where("NOT ends_listed")
        .select(*_IMAGE_KEY, "seq")
    )


def explode_gallery_entries(catalog: DataFrame) -> DataFrame:
    """Explode the image lists from `apply_gallery_calls` into one row per entry, with its `position`."""
    return catalog.select("*", posexplode("images").alias("position", "entry")).select(
        "product_id",
        "position",
        "entry.image_id",
        "entry.sort_order",
        is_true("entry.is_primary").alias("is_primary"),
    )


def _summarize_image_changes(evaluated_calls: DataFrame) -> DataFrame:
    """Summarize successful calls per product and image: whether the image was ever removed, and its final state."""
    is_added = col("outcome") == "ADDED"
    return aggregate_by_key(
        evaluated_calls.where("outcome IN ('ADDED', 'REMOVED')"),
        _IMAGE_KEY,
        was_removed=bool_or(~is_added),
        ends_listed=max_by(is_added, "seq"),
        ts=max_by("ts", "seq"),
        seq=F.max("seq"),
    )


def _build_final_entries(
    image_changes: DataFrame, changed_products: DataFrame
) -> DataFrame:
    """Return the `position` and `entry` of each image in the final lists of the changed products.

    Removing any image, or adding to an empty list, renumbers the list and ensures it has a primary
    image. Otherwise, inconsistencies in the stored entries are preserved.
    """
    existing_entries = changed_products.select(
        "product_id", posexplode("images").alias("index", "entry")
    )
    retained_entries = existing_entries.select("product_id", "index", "entry.*").join(
        image_changes, _IMAGE_KEY, "left_anti"
    )
    entries = materialize(
        union_by_name(
            retained_entries,
            image_changes.where("ends_listed").select(*_IMAGE_KEY, "seq"),
        )
    )

    renumber_flags = changed_products.select(
        "product_id",
        (col("renumbered") | (length_or_zero("images") == 0)).alias("tidied"),
    )
    primary_flags = aggregate_by_key(
        entries, ["product_id"], has_primary=bool_or(is_true("is_primary"))
    )
    position = col("rank").cast("int")
    sort_order = when(col("tidied") | isnotnull("seq"), position).otherwise(
        col("sort_order")
    )
    is_primary = is_true("is_primary") | (
        (position == 0) & col("tidied") & ~col("has_primary")
    )
    entry = struct(
        "image_id", sort_order.alias("sort_order"), is_primary.alias("is_primary")
    )
    return (
        with_running_aggregates(
            entries, ["product_id"], ["seq", "index"], rank=rank_from_zero()
        )
        .join(primary_flags, "product_id")
        .join(renumber_flags, "product_id")
        .select("product_id", position.alias("position"), entry.alias("entry"))
    )
