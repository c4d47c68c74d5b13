"""Predict order cancellation risk with logistic regression on features known when the order is placed."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
)

from backshop.functions.logic import zero_if_null
from backshop.functions.times import utc_hour_of_day
from backshop.learning.evaluation import compute_auc, unpivot_metrics

_REGULARIZATION = 1e-3
_HOURS_PER_PART_OF_DAY = 6


def build_examples(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build each order's `label` and feature array (`traits`) of quantity, product price and time of day."""
    log_price = F.round(log("price"), 2)
    hour_bucket = floor(utc_hour_of_day("created_at") / _HOURS_PER_PART_OF_DAY)
    features = [
        log(greatest("quantity", lit(1))),
        zero_if_null(log_price),
        log_price.isNull(),
        *(hour_bucket == bucket for bucket in range(24 // _HOURS_PER_PART_OF_DAY)),
    ]
    return orders.join(
        products.select("product_id", "price"), "product_id", "left"
    ).select(
        "order_id",
        "created_at",
        "quantity",
        (col("status") == "CANCELLED").cast("double").alias("label"),
        array(*(feature.cast("double") for feature in features)).alias("traits"),
    )


def train(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model. Identical examples are merged into one weighted row, so iterations do not rescan the orders.

    One all-zero example per label is added to keep the fit finite when a label is missing.
    """
    zero_features = array_repeat(lit(0.0), 3 + 24 // _HOURS_PER_PART_OF_DAY)
    prior = train_df.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), zero_features.alias("traits")
    )
    weighted = (
        train_df.select("label", "traits")
        .union(prior)
        .groupBy("label", "traits")
        .count()
    )
    regression = LogisticRegression(weightCol="count", regParam=_REGULARIZATION)
    return regression.fit(weighted.withColumn("features", array_to_vector("traits")))


def score(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    """Add `risk`, rounded to remove floating-point noise caused by task completion order during training."""
    scored = model.transform(orders.withColumn("features", array_to_vector("traits")))
    return scored.select(
        *orders.drop("traits").columns,
        F.round(vector_to_array("probability")[1], 6).alias("risk")
    )


def quality(scored: DataFrame, train_df: DataFrame) -> DataFrame:
    """The ranking beside ranking by quantity, and the squared error beside predicting the training share."""
    base_rate = train_df.agg(coalesce(avg("label"), lit(0.5))).first()[0]
    scores = scored.selectExpr(
        "label",
        "stack(2, 'model', risk, 'quantity', double(quantity)) AS (method, score)",
    )
    mse = scored.agg(
        avg(F.pow(col("risk") - col("label"), 2)).alias("model"),
        avg(F.pow(base_rate - col("label"), 2)).alias("training share"),
    )
    auc = compute_auc(scores).withColumn("measure", lit("area under ROC curve"))
    return unpivot_metrics(mse, "mean squared error").unionByName(auc)
