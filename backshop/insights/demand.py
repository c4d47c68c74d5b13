"""Demand metrics: order volume, distinct buyers, stock availability and lost sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    sequence,
    trunc,
    when,
    xxhash64,
)

from backshop.functions.logic import zero_if_null
from backshop.functions.times import utc_day, utc_hour_start
from backshop.inventory.stock import compute_stock_levels
from backshop.operators.keyed import first_per_key, aggregate_by_key
from backshop.operators.running import with_running_aggregates, total
from backshop.plans.lineage import materialize
from backshop.sources.topics import INVENTORY_RESERVED, ORDER_CREATED, complete

# Exclusive upper bounds of the LOW and MID price bands; all other prices are HIGH.
LOW_PRICE, MID_PRICE = 20, 100

# Sketches have 2 ** 14 registers: at most 16 KB each, with a standard error below 1 percent.
BUYER_SKETCH_BITS = 14

# Minimum share of a week's order records for a product to count as hot.
HOT_PRODUCT_SHARE = 0.01

HOUR_KEY = ["product_id", "hour_start"]


def rank_lost_sales(reservation_results: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with refused reservations by lost revenue within each category."""
    valid_results = complete(reservation_results, INVENTORY_RESERVED).where(
        "quantity > 0"
    )
    first_results = first_per_key(
        valid_results.select(
            "order_id", "seq", "ts", "product_id", "quantity", "success"
        ),
        ["order_id"],
    )
    is_refused = ~col("success")
    product_totals = first_results.groupBy("product_id").agg(
        count_if(is_refused).alias("refused_orders"),
        F.sum(when(is_refused, col("quantity"))).alias("refused_units"),
        zero_if_null(F.sum(when(~is_refused, col("quantity")))).alias("reserved_units"),
        F.min(when(is_refused, col("ts"))).alias("first_refused_at"),
    )
    lost_sales = materialize(
        product_totals.where("refused_orders > 0")
        .join(products, "product_id", "left")
        .selectExpr(
            "product_id",
            "category",
            *product_totals.columns[1:],
            "CAST(refused_units AS decimal(19,0)) * price AS lost_revenue",
        )
    )
    with_sort_keys = lost_sales.withColumns(
        {"unpriced": isnull("lost_revenue"), "gain": -col("lost_revenue")}
    )
    ranked = with_running_aggregates(
        with_sort_keys,
        ["category"],
        ["unpriced", "gain", "product_id"],
        category_rank=total(lit(1)),
    )
    return ranked.drop("unpriced", "gain")


def summarize_available_stock(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Aggregate visible products and their available stock by category and price band, with all subtotals."""
    price = col("price")
    price_band = (
        when(price < LOW_PRICE, "LOW")
        .when(price < MID_PRICE, "MID")
        .when(price.isNotNull(), "HIGH")
    )
    visible_products = (
        products.where("visible")
        .join(compute_stock_levels(stock), "product_id", "left")
        .select(
            coalesce("category", lit("")).alias("category"),
            price_band.otherwise("NONE").alias("price_band"),
            greatest("available", lit(0)).alias("units"),
            zero_if_null(price).alias("price"),
        )
    )
    totals = visible_products.cube("category", "price_band").agg(
        lit(["CELL", "CATEGORY", "BAND", "TOTAL"])[grouping_id().cast("int")].alias(
            "level"
        ),
        count("*").alias("product_count"),
        count_if(col("units") > 0).alias("buyable"),
        F.sum("units").alias("available_units"),
        F.sum(col("units").cast("decimal(10,0)") * price).alias("stock_value"),
    )
    return totals.select("level", *totals.drop("level").columns).fillna("*")


def buyer_sketches(records: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of buyers per category and day. Sketches can be merged over any date range."""
    orders = complete(records, ORDER_CREATED).join(
        products.select("product_id", "category"), "product_id", "left"
    )
    # Hash the user IDs because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), BUYER_SKETCH_BITS)
    return (
        orders.fillna({"category": ""})
        .groupBy("category", utc_day("ts").alias("day"))
        .agg(sketch.alias("sketch"))
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers for each sketch's day and the trailing seven-day window ending on that day."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    return (
        exploded.groupBy("category", date_add("day", "age").alias("day"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias("buyers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers_7d"),
        )
        .where("buyers IS NOT NULL")
    )


def find_hot_products(
    records: DataFrame, hot_share: float = HOT_PRODUCT_SHARE
) -> DataFrame:
    """Find products with at least `hot_share` of a week's order records; none below half that share are returned.

    Only one frequent-items sketch per week is shuffled. With k counters, its error is less than
    3.5 / k of the week's records, and k is sized to keep that well within the gap between the two shares.
    """
    num_top_items = int(2 / hot_share)
    num_counters = int(100 / hot_share)
    weekly_top_items = (
        records.where("product_id IS NOT NULL")
        .groupBy(trunc(utc_day("ts"), "week").alias("week"))
        .agg(
            expr(f"approx_top_k(product_id, {num_top_items}, {num_counters})").alias(
                "top"
            ),
            count("*").alias("week_records"),
        )
    )
    candidates = weekly_top_items.select(
        "week", inline("top").alias("product_id", "estimated_records"), "week_records"
    )
    return candidates.where(
        col("estimated_records") >= 0.75 * hot_share * col("week_records")
    )


def update_hourly_totals(orders: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Return updated totals per product and hour, given the stored totals for the keys the orders affect."""
    increments = orders.select(
        "product_id",
        utc_hour_start("ts").alias("hour_start"),
        lit(1).alias("order_count"),
        col("quantity").alias("units"),
        col("quantity").alias("largest_order"),
    )
    return aggregate_by_key(
        increments.unionByName(stored_totals),
        HOUR_KEY,
        order_count=F.sum("order_count"),
        units=F.sum("units"),
        largest_order=F.max("largest_order"),
    )
