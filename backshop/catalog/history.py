"""Build the catalog's version history (SCD Type 2) and use it for point-in-time order pricing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from backshop.catalog.maintenance import PATCHABLE
from backshop.functions.logic import is_true, null_unless
from backshop.operators.keyed import union_by_name
from backshop.operators.running import latest, rank_from_zero, with_running_aggregates
from backshop.plans.lineage import materialize

_STORED = "stored"


def build_product_versions(
    evaluated_calls: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each product's history, with a zero-based `version` for its stored state and each applied call.

    A version is effective for sequence numbers in (`from_seq`, `to_seq`]; a null bound is open-ended.
    `valid_from` and `valid_to` are the timestamps of those calls. A deletion is a version with `present` set to false.
    """
    op, fields = col("op"), (*PATCHABLE, "visible")
    visible = when(op == "create_product", is_true("visible")).otherwise(
        op == "publish_product"
    )
    applied_calls = evaluated_calls.where("outcome = 'APPLIED'").withColumn(
        "visible", visible
    )
    snapshot = products.selectExpr(
        "product_id", *fields, f"'{_STORED}' AS op", "updated_at AS ts"
    )
    changes = materialize(
        union_by_name(snapshot, applied_calls.select("seq", *snapshot.columns))
    )

    sets_all_fields = op.isin(_STORED, "create_product")
    sets_field = {
        name: sets_all_fields | ((op == "patch_product") & isnotnull(name))
        for name in PATCHABLE
    }
    sets_field["visible"] = sets_all_fields | op.isin("publish_product", "hide_product")
    # Wrap values in a struct so a re-created product's null fields are not forward-filled from the deleted one.
    latest_values = {
        f"last_{name}": latest(when(is_set, struct(name)))
        for name, is_set in sets_field.items()
    }
    is_present = op != "delete_product"
    versions = with_running_aggregates(
        changes, ["product_id"], ["seq"], version=rank_from_zero(), **latest_values
    ).select(
        "product_id",
        "version",
        "op",
        is_present.alias("present"),
        *null_unless(is_present, **{name: f"last_{name}.{name}" for name in fields}),
        col("seq").alias("from_seq"),
        col("ts").alias("valid_from"),
    )
    versions = materialize(versions)
    end_bounds = versions.selectExpr(
        "product_id",
        "version - 1 AS version",
        "from_seq AS to_seq",
        "valid_from AS valid_to",
    )
    return versions.join(end_bounds, ["product_id", "version"], "left")


def price_orders(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order to its product's `version` as of the order's `seq`, adding the `listing` status and `amount`."""
    version_struct = struct("version", "present", "visible", "category", "price")
    timeline = union_by_name(
        orders,
        versions.select(
            "product_id", col("from_seq").alias("seq"), version_struct.alias("begins")
        ),
    )
    timeline = timeline.withColumn("is_version", isnotnull("begins"))
    listing_status = (
        when(col("met.visible"), "VISIBLE")
        .when(col("met.present"), "HIDDEN")
        .when(isnotnull("met"), "DELETED")
        .otherwise("UNKNOWN")
    )
    return (
        with_running_aggregates(
            materialize(timeline),
            ["product_id"],
            ["seq", "is_version"],
            met=latest(col("begins")),
        )
        .where("NOT is_version")
        .select(
            *orders.columns,
            listing_status.alias("listing"),
            "met.category",
            col("met.price").alias("unit_price"),
            (col("quantity") * col("met.price")).cast("decimal(38,2)").alias("amount"),
            "met.version",
        )
    )
