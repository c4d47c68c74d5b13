"""Batch reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from backshop.insights import demand, funnel, sales
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Layout, Output
from backshop.sources.topics import INVENTORY_RESERVED, ORDER_CREATED


def sales_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the service tables into an order fact table and aggregate it into daily sales by category.

    Writes `order_facts`, partitioned by day, and `daily_sales`. Returns `daily_sales`.
    """
    read_table = Inputs(spark, input_dir).table
    facts = sales.order_facts(
        read_table("shop_orders"),
        read_table("products"),
        read_table("accounts"),
        read_table("reservations"),
    )
    with Output(spark, output_dir).commit() as commit:
        facts = commit.replace(
            "order_facts", facts, Layout(partition_by=["day"])
        ).result()
        return commit.replace("daily_sales", sales.daily_sales(facts)).result()


def order_funnel_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the daily order funnel through reservation and cancellation, with reservation latency."""
    return funnel.build_daily_order_funnel(
        Inputs(spark, input_dir).table("topic_events")
    )


def signup_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each monthly signup cohort's conversion through verification, first order and repeat order."""
    inputs = Inputs(spark, input_dir)
    return funnel.build_monthly_cohorts(
        inputs.table("accounts"), inputs.table("shop_orders")
    )


def unmet_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank products within their category by the sales lost to refused reservations, to guide restocking."""
    inputs = Inputs(spark, input_dir)
    return demand.rank_lost_sales(
        inputs.records(INVENTORY_RESERVED), inputs.table("products")
    )


def catalog_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report purchasable stock and its value by category and price band, with subtotals."""
    inputs = Inputs(spark, input_dir)
    return demand.summarize_available_stock(
        inputs.table("products"), inputs.table("inventory_items")
    )


def distinct_buyers_approx(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per category, daily and over a trailing week.

    Writes one mergeable sketch per category and day to `buyer_sketches` and derives the estimates from them.
    """
    inputs = Inputs(spark, input_dir)
    sketches = demand.buyer_sketches(
        inputs.records(ORDER_CREATED), inputs.table("products")
    )
    with Output(spark, output_dir).commit() as commit:
        return demand.estimate_buyers(
            commit.replace("buyer_sketches", sketches).result()
        )


def hot_products_approx(
    spark: SparkSession, input_dir: str, hot_share: float = demand.HOT_PRODUCT_SHARE
) -> DataFrame:
    """Find each week's products with enough reservation traffic to cause contention."""
    return demand.find_hot_products(
        Inputs(spark, input_dir).records(ORDER_CREATED), hot_share
    )
