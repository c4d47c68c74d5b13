"""Read product document dumps and build the product views exposed to callers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from backshop.functions.access import is_staff
from backshop.functions.logic import is_true, null_unless
from backshop.functions.text import length_or_zero
from backshop.sources.schemas import IMAGES_TYPE, SCHEMAS

IMAGE_URL = "/api/v1/products/images/"

# The document store represents prices as floating-point numbers.
_JSON_DUMP_SCHEMA = SCHEMAS["products"].replace("decimal(18,2)", "double")
_MAX_PRICE = "9999999999999999.99BD"


def read_product_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Parse a JSON Lines dump into typed products. Invalid lines get a `rejection` reason and their `raw` text."""
    options = {"columnNameOfCorruptRecord": "unreadable", "timeZone": "UTC"}
    document = from_json("value", f"{_JSON_DUMP_SCHEMA}, unreadable string", options)
    # Use a generator so each line is parsed once, no matter how many of its fields later filters reference.
    documents = spark.read.text(str(dump_dir)).select(
        "value", inline_outer(array(document))
    )

    # Clamp the largest prices, which were rounded past the decimal range when converted to doubles.
    price = expr(
        f"if(abs(price) = 1e16, int(sign(price)) * {_MAX_PRICE}, try_cast(price AS decimal(18,2)))"
    )
    rejection = (
        when(isnotnull("unreadable"), "UNREADABLE")
        .when(isnull("product_id"), "MISSING_ID")
        .when(isnotnull("price") & price.isNull(), "BAD_PRICE")
    )
    output_columns = {
        "price": price.cast("decimal(18,2)"),
        "visible": is_true("visible"),
        "images": coalesce("images", array().cast(IMAGES_TYPE)),
        "rejection": rejection,
        "raw": when(rejection.isNotNull(), col("value")),
    }
    return documents.withColumns(output_columns).drop("value", "unreadable")


def build_public_documents(products: DataFrame) -> DataFrame:
    """Return visible products with a `url` added to each image, dropping images that have no id."""
    valid_images = F.filter(
        coalesce("images", array().cast(IMAGES_TYPE)),
        lambda image: image["image_id"].isNotNull(),
    )
    images = transform(
        valid_images,
        lambda image: image.withField("url", concat(lit(IMAGE_URL), image["image_id"])),
    )
    return products.where("visible").withColumn("images", images)


def resolve_product_lookups(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve get_product calls. Hidden products are reported as NOT_FOUND to non-staff callers."""
    product_summaries = products.select(
        "product_id",
        "name",
        "price",
        "category",
        "visible",
        length_or_zero("images").alias("image_count"),
    )
    is_found = isnotnull("image_count") & (is_true("visible") | is_staff())
    masked_columns = null_unless(
        is_found,
        name="name",
        price="price",
        category="category",
        image_count="image_count",
    )
    lookups = calls.select("seq", "product_id", "caller_roles").join(
        product_summaries, "product_id", "left"
    )
    return lookups.select(
        "seq",
        "product_id",
        when(is_found, "FOUND").otherwise("NOT_FOUND").alias("outcome"),
        *masked_columns,
    )
