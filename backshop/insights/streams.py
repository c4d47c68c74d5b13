"""Streaming jobs that update reports incrementally."""

from pyspark.sql import DataFrame, SparkSession

from backshop.functions.times import utc_hour_start
from backshop.insights.demand import HOUR_KEY, update_hourly_totals
from backshop.sources.inputs import Inputs, empty_table
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import ORDER_CREATED, complete
from backshop.streaming.runner import CATCH_UP, TriggerConfig
from backshop.streaming.tables import StateTable, track_min_seq_rows, run_with_tables

_HOURLY_DEMAND_SCHEMA = "product_id string, hour_start timestamp, order_count bigint, units bigint, largest_order int"


def product_demand_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Maintain units ordered per product and hour, counting each order once no matter how late it arrives.

    Upserts the changed hourly totals into `hourly_demand` and returns that table.
    """
    output = Output(spark, output_dir)
    demand_table = StateTable(
        "hourly_demand", HOUR_KEY, empty_table(spark, _HOURLY_DEMAND_SCHEMA)
    )

    def process_batch(
        new_orders: DataFrame, commit: Commit, stored_totals: DataFrame
    ) -> None:
        demand_table.upsert(commit, update_hourly_totals(new_orders, stored_totals))

    records = complete(
        source or Inputs(spark, input_dir).stream("topic_events", pace.files_per_batch),
        ORDER_CREATED,
    )
    orders = records.where("quantity > 0").select(
        "order_id", "seq", "ts", "product_id", "quantity"
    )
    deduplicated_orders = track_min_seq_rows(orders, ["order_id"]).where("is_first")
    state_lookups = orders.withColumn("hour_start", utc_hour_start("ts"))
    run_with_tables(
        deduplicated_orders,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        demand_table,
        asking=state_lookups,
    )
    return output.read(demand_table.name)
