"""Forecast daily demand as orders per day, times units per order, times a weekday seasonality factor.

Most products have intermittent demand with occasional bulk orders, so only the order rate is purely per
product. Order size is shrunk towards the global mean, and weekly seasonality is shared by all products.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    least,
    lit,
    median,
)

from backshop.functions.logic import zero_if_null
from backshop.functions.times import utc_day
from backshop.learning.evaluation import unpivot_metrics
from backshop.operators.keyed import aggregate_by_key
from backshop.plans.lineage import materialize

HORIZON_DAYS = 14

# Half-life of the exponential decay used to weight past days.
_HALF_LIFE_DAYS = 56
# Number of orders at which a product's mean order size has the same weight as the global mean.
_SIZE_PRIOR_ORDERS = 100
# Cap daily order totals at this multiple of the median, so that one spike does not dominate the level.
_SPIKE_FACTOR = 3
# Pseudocount added to every weekday, so that a short history gives seasonality factors close to 1.
_WEEKDAY_PRIOR_ORDERS = 10


def aggregate_daily_demand(orders: DataFrame) -> DataFrame:
    """Aggregate `orders` and `units` per product and UTC day, counting positive quantities in any status."""
    return (
        orders.where("quantity > 0")
        .groupBy("product_id", utc_day("created_at").alias("day"))
        .agg(count("*").alias("orders"), F.sum("quantity").alias("units"))
    )


def forecast(
    history: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict daily `forecast_units` for each product in `history`, for `horizon_days` days from `start_date`."""
    age_days = datediff(lit(start_date), "day")
    daily_totals = materialize(
        aggregate_by_key(history, ["day"], orders=F.sum("orders"), units=F.sum("units"))
    )
    history_days, median_orders, global_order_size = daily_totals.agg(
        coalesce(F.max(age_days), lit(1)),
        zero_if_null(median("orders")),
        zero_if_null(F.sum("units") / F.sum("orders")),
    ).first()
    daily_totals = daily_totals.withColumn(
        "damping", least(lit(1.0), _SPIKE_FACTOR * median_orders / col("orders"))
    )
    damped_orders = col("orders") * col("damping")
    orders_by_weekday = dict(
        daily_totals.groupBy(F.weekday("day")).agg(F.sum(damped_orders)).collect()
    )

    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    effective_days = (1 - decay**history_days) / (1 - decay)
    orders_per_day = F.sum(damped_orders * F.pow(decay, age_days - 1)) / effective_days
    order_size = (F.sum("units") + _SIZE_PRIOR_ORDERS * global_order_size) / (
        F.sum("orders") + _SIZE_PRIOR_ORDERS
    )
    damped = history.join(daily_totals.select("day", "damping"), "day")
    products = aggregate_by_key(
        damped,
        ["product_id"],
        history_units=F.sum("units"),
        level=orders_per_day * order_size,
    )

    seasonality = lit(
        _compute_weekday_factors(orders_by_weekday, start_date, history_days)
    )[F.weekday("day")]
    forecast_dates = lit(
        [start_date + timedelta(days=offset) for offset in range(horizon_days)]
    )
    return products.withColumn("day", explode(forecast_dates)).select(
        "product_id",
        "day",
        "history_units",
        F.round(col("level") * seasonality, 6).alias("forecast_units"),
    )


def quality(predictions: DataFrame, demand: DataFrame, start_date: date) -> DataFrame:
    """The summed squared error beside those of forecasting nothing and of repeating the last week."""
    last_week = demand.where(datediff(lit(start_date), "day").between(1, 7))
    last_week = last_week.select(
        "product_id", F.weekday("day").alias("weekday"), col("units").alias("repeated")
    )
    joined = (
        predictions.withColumn("weekday", F.weekday("day"))
        .join(demand, ["product_id", "day"], "left")
        .join(last_week, ["product_id", "weekday"], "left")
    )
    prediction_cols = {
        "model": col("forecast_units"),
        "zero": lit(0.0),
        "last week": zero_if_null("repeated"),
    }
    errors = joined.agg(
        *(
            F.sum(F.pow(zero_if_null("units") - pred, 2)).alias(method)
            for method, pred in prediction_cols.items()
        )
    )
    return unpivot_metrics(errors, "summed squared error")


def _compute_weekday_factors(
    orders_by_weekday: dict[int, float], start_date: date, history_days: int
) -> list[float]:
    """Return each weekday's smoothed ratio of observed to expected orders in the `history_days` before `start_date`."""
    orders_per_day = sum(orders_by_weekday.values()) / history_days
    factors = []
    for weekday in range(7):
        days_since_weekday = (start_date.weekday() - weekday - 1) % 7 + 1
        expected = orders_per_day * len(range(days_since_weekday, history_days + 1, 7))
        factors.append(
            (orders_by_weekday.get(weekday, 0) + _WEEKDAY_PRIOR_ORDERS)
            / (expected + _WEEKDAY_PRIOR_ORDERS)
        )
    return factors
