"""Streaming jobs for stock and reservations."""

from pyspark.sql import DataFrame, SparkSession

from backshop.inventory.consumers import reserve_orders
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from backshop.streaming.runner import CATCH_UP, TriggerConfig


def reservation_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Answer each order.created record with one inventory.reserved record, reserving its stock.

    No order gets two reservations, whatever products its records name. Keeps `inventory_items` and
    `reservations` current and appends to `outcomes`, `rejects` and the topic `inventory.reserved`;
    returns all answers so far.
    """
    inputs = Inputs(spark, input_dir)
    output = Output(spark, output_dir)
    reserve_orders(
        source or inputs.stream("topic_events", pace.files_per_batch),
        inputs,
        output,
        checkpoint_dir,
        pace,
    )
    return output.read("outcomes").select(
        "seq", "order_id", "product_id", "quantity", "success", "reason"
    )
