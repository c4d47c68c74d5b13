"""Batch jobs for the catalog and its images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, count, get, lit

from backshop.catalog import documents, gallery, history, images, maintenance
from backshop.catalog.search import execute_searches
from backshop.catalog.text_index import TextIndex
from backshop.functions.text import length_or_zero
from backshop.orders.status import extract_new_orders
from backshop.plans.lineage import materialize, scratch_table
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Layout, Output
from backshop.sources.topics import ORDER_CREATED, complete

_PRODUCT_FIELDS = ("product_id", *maintenance.PATCHABLE, "visible")


def catalog_maintenance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a log of product create, patch, publish, hide and delete calls to the catalog.

    Writes `outcomes`, `products` and the deleted products' `removed_images`; returns the new catalog.
    """
    inputs = Inputs(spark, input_dir)
    products = inputs.table("products")
    evaluated_calls = maintenance.evaluate_catalog_calls(
        inputs.calls(*maintenance.CATALOG_OPS), products
    )
    with Output(spark, output_dir).commit() as commit:
        evaluated_calls = commit.replace("outcomes", evaluated_calls).result()
        commit.replace(
            "removed_images",
            maintenance.find_deleted_product_images(evaluated_calls, products),
        )
        catalog = commit.replace(
            "products",
            maintenance.apply_catalog_calls(evaluated_calls, products).drop("changes"),
        )
    image_count = length_or_zero("images").alias("image_count")
    return catalog.result().select(
        *_PRODUCT_FIELDS, image_count, "created_at", "updated_at"
    )


def patch_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge partial product updates into the catalog, field by field.

    Writes `products` and `rejects`; returns the patched products.
    """
    inputs = Inputs(spark, input_dir)
    products = inputs.table("products")
    evaluated_calls = maintenance.evaluate_patches(
        inputs.calls("patch_product"), products
    )
    with Output(spark, output_dir).commit() as commit:
        commit.replace("rejects", evaluated_calls.where("outcome != 'APPLIED'"))
        catalog = commit.replace(
            "products", maintenance.apply_catalog_calls(evaluated_calls, products)
        )
    return (
        catalog.result()
        .where("changes > 0")
        .selectExpr(*_PRODUCT_FIELDS, "changes AS patches", "updated_at")
    )


def delete_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete products and all blobs they reference, including blobs shared with other products.

    Writes `outcomes`, `removed_blobs` and the remaining `products` and `image_blobs`; returns the
    number of blobs deleted and bytes freed per call.
    """
    inputs = Inputs(spark, input_dir)
    products = inputs.table("products")
    blobs = inputs.table("image_blobs")
    evaluated_calls = maintenance.evaluate_catalog_calls(
        inputs.calls("delete_product"), products
    )
    with Output(spark, output_dir).commit() as commit:
        evaluated_calls = commit.replace(
            "outcomes", evaluated_calls.select("seq", "op", "product_id", "outcome")
        ).result()
        commit.replace(
            "products",
            products.join(
                evaluated_calls.where("outcome = 'APPLIED'"), "product_id", "left_anti"
            ),
        )
        removed_blobs = maintenance.find_deleted_product_images(
            evaluated_calls, products
        ).join(blobs.select("image_id", "length"), "image_id")
        removed_blobs = commit.replace("removed_blobs", removed_blobs).result()
        commit.replace(
            "image_blobs", images.filter_blobs(blobs, removed_blobs, "left_anti")
        )
    return maintenance.build_deletion_report(evaluated_calls, removed_blobs)


def gallery_maintenance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attach validated uploads to products and remove images from them.

    Writes `outcomes`, `products` and `removed_images`; returns every entry of the new image lists.
    """
    inputs = Inputs(spark, input_dir)
    products = inputs.table("products")
    blobs = inputs.table("image_blobs")
    evaluated_calls = gallery.evaluate_gallery_calls(
        inputs.calls("add_image", "remove_image"), products, blobs
    )
    with Output(spark, output_dir).commit() as commit:
        evaluated_calls = commit.replace("outcomes", evaluated_calls).result()
        commit.replace("removed_images", gallery.removed_images(evaluated_calls))
        catalog = commit.replace(
            "products", gallery.apply_gallery_calls(evaluated_calls, products)
        )
    return gallery.explode_gallery_entries(catalog.result())


def orphan_image_cleanup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete stored images that no product references, without a grace period.

    Writes the remaining `image_blobs` as a new table and returns `deleted_images`. The input is not
    modified, so an interrupted run loses no data.
    """
    inputs = Inputs(spark, input_dir)
    blobs = inputs.table("image_blobs")
    with Output(spark, output_dir).commit() as commit:
        deleted_images = commit.replace(
            "deleted_images", images.orphans(blobs, inputs.table("products"))
        ).result()
        commit.replace(
            "image_blobs", images.filter_blobs(blobs, deleted_images, "left_anti")
        )
    return deleted_images


def ingest_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and ingest a directory of uploaded files, as described by its manifest.

    Appends valid files not already present to `image_blobs` and writes `outcomes`; returns one row
    per manifest entry.
    """
    manifest, files = images.read_uploads(spark, input_dir)
    output = Output(spark, output_dir)
    with output.commit() as commit:
        outcomes = commit.replace(
            "outcomes", images.screen_uploads(manifest, files)
        ).result()
        new_uploads = output.not_yet_in("image_blobs", outcomes, "image_id")
        commit.append("image_blobs", images.uploads_as_blobs(new_uploads, files))
    return images.with_digests(outcomes, output.read("image_blobs"))


def import_product_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load nested product documents from a JSON Lines directory, casting floating-point prices to decimals.

    Writes valid lines to `products` and invalid lines to `rejects`; returns the loaded products.
    """
    parsed_lines = materialize(documents.read_product_dump(spark, input_dir))
    with Output(spark, output_dir).commit() as commit:
        commit.replace(
            "rejects",
            parsed_lines.where("rejection IS NOT NULL").select("raw", "rejection"),
        )
        products = commit.replace(
            "products", parsed_lines.where("rejection IS NULL").drop("raw", "rejection")
        )
    return products.result().selectExpr(
        *_PRODUCT_FIELDS,
        "size(images) AS image_count",
        "array_join(images.image_id, ',') AS image_ids",
        "created_at"
    )


def catalog_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the public catalog to `catalog` as JSON documents with a URL on every image.

    Returns each exported product with its URLs, read back from the written documents.
    """
    public_documents = documents.build_public_documents(
        Inputs(spark, input_dir).table("products")
    )
    with Output(spark, output_dir).commit() as commit:
        exported = commit.replace(
            "catalog", public_documents, Layout(format="json")
        ).result()
    return exported.select(
        "product_id",
        "name",
        "price",
        "category",
        array_join("images.url", ",").alias("image_urls"),
        get(F.filter("images", lambda image: image["is_primary"]), 0)["url"].alias(
            "primary_url"
        ),
    )


def catalog_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run catalog searches by category, price range and phrase, with pagination and total counts."""
    inputs = Inputs(spark, input_dir)
    return execute_searches(inputs.calls("search_products"), inputs.table("products"))


def index_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the index that stemmed searches read from `index_dir`; returns product and occurrence counts per term."""
    postings = TextIndex.build(
        Inputs(spark, input_dir).table("products"), Output(spark, output_dir)
    ).postings
    term_frequencies = postings.groupBy("product_id", "term").count()
    return term_frequencies.groupBy("term").agg(
        count("*").alias("products"), F.sum("count").alias("uses")
    )


def stemmed_phrase_search(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run full-text catalog searches, matching phrases on whole words and ignoring inflection and accents.

    Visibility, category and price filters, pagination and the output schema are the same as in `catalog_search`.
    Text is matched as of the last `index_catalog` run; if `index_dir` is omitted, an index is built for this run.
    """
    inputs = Inputs(spark, input_dir)
    return _search_with_index(inputs.calls("search_products"), inputs, index_dir)


def search_box_pages(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run search box queries the same way as `stemmed_phrase_search`, returning one page per query."""
    inputs = Inputs(spark, input_dir)
    searches = inputs.table("text_searches").withColumnRenamed("search_id", "seq")
    return _search_with_index(searches, inputs, index_dir).withColumnRenamed(
        "seq", "search_id"
    )


def order_valuation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalog's version history, and value each new order at the price in effect when it arrived.

    Writes `product_history` and `valued_orders`, which records the product version used for each order. Returns
    those orders, with a `listing` status that flags hidden, deleted and unknown products.
    """
    inputs = Inputs(spark, input_dir)
    products = inputs.table("products")
    records = complete(inputs.records(ORDER_CREATED), ORDER_CREATED)
    evaluated_calls = maintenance.evaluate_catalog_calls(
        inputs.calls(*maintenance.CATALOG_OPS), products
    )
    orders = extract_new_orders(
        records.where("quantity > 0"), inputs.table("shop_orders")
    )
    orders = orders.selectExpr(
        "order_id", "created_seq AS seq", "product_id", "quantity"
    )
    with Output(spark, output_dir).commit() as commit:
        versions = commit.replace(
            "product_history", history.build_product_versions(evaluated_calls, products)
        ).result()
        return (
            commit.replace("valued_orders", history.price_orders(orders, versions))
            .result()
            .drop("version")
        )


def lookup_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve product lookups, hiding unpublished products from non-staff callers."""
    inputs = Inputs(spark, input_dir)
    return documents.resolve_product_lookups(
        inputs.calls("get_product"), inputs.table("products")
    )


def lookup_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct requested images to `images`; returns type, size and digest per request."""
    inputs = Inputs(spark, input_dir)
    calls = inputs.calls("get_image").select("seq", "image_id")
    image_ids = scratch_table(calls.select("image_id").distinct())
    requested_blobs = images.filter_blobs(
        inputs.table("image_blobs"), image_ids, "left_semi"
    )
    with Output(spark, output_dir).commit() as commit:
        return images.describe_requested(
            calls, commit.replace("images", requested_blobs).result()
        )


def validate_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the blob table for uploads that are empty, oversized or of the wrong type, using metadata only."""
    validation_result = coalesce(images.image_flaw(), lit("VALID"))
    return (
        Inputs(spark, input_dir)
        .table("image_blobs")
        .select("image_id", validation_result.alias("verdict"))
    )


def referenced_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct images referenced by the catalog, flagging those whose blob is missing."""
    inputs = Inputs(spark, input_dir)
    return images.image_references(
        inputs.table("products"), inputs.table("image_blobs")
    )


def _search_with_index(
    searches: DataFrame, inputs: Inputs, index_dir: str | None
) -> DataFrame:
    products = inputs.table("products")
    output = Output(inputs.spark, index_dir)
    index = TextIndex.read(output) if index_dir else TextIndex.build(products, output)
    return execute_searches(searches, products, index.matching)
