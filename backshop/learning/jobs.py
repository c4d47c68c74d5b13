"""Jobs that train on historical data, generate predictions, and write holdout metrics to a `quality` table."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backshop.functions.times import utc_midnight
from backshop.learning import cancellation, categories, forecast, recommendation
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output

DEFAULT_CUTOFF_DATE = date(2025, 2, 3)
DEFAULT_FIRST_FORECAST_DAY = date(2025, 2, 17)


def cancellation_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut: date = DEFAULT_CUTOFF_DATE,
) -> DataFrame:
    """Train on orders before `cut` and predict the cancellation probability of each later order.

    Saves the `model` and scores with the saved copy. Writes the `risks` and `quality` tables.
    """
    inputs = Inputs(spark, input_dir)
    orders = cancellation.build_examples(
        inputs.table("shop_orders"), inputs.table("products")
    )
    before_cutoff = col("created_at") < utc_midnight(cut)
    with Output(spark, output_dir).commit() as commit:
        model_dir = commit.folder("model")
        cancellation.train(orders.where(before_cutoff)).save(model_dir)
        scored = cancellation.score(
            LogisticRegressionModel.load(model_dir), orders.where(~before_cutoff)
        )
        scored = commit.replace("risks", scored).result()
        commit.replace(
            "quality", cancellation.quality(scored, orders.where(before_cutoff))
        )
    return scored.select("order_id", "risk")


def demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = DEFAULT_FIRST_FORECAST_DAY,
    days: int = forecast.HORIZON_DAYS,
) -> DataFrame:
    """Forecast each product's daily ordered units starting at `first_day`, using only earlier orders.

    Writes the `forecast` and `quality` tables and returns the forecast.
    """
    demand = materialize(
        forecast.aggregate_daily_demand(Inputs(spark, input_dir).table("shop_orders"))
    )
    predictions = forecast.forecast(
        demand.where(col("day") < first_day), first_day, days
    )
    with Output(spark, output_dir).commit() as commit:
        predictions = commit.replace("forecast", predictions).result()
        commit.replace("quality", forecast.quality(predictions, demand, first_day))
    return predictions


def product_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut: date = DEFAULT_CUTOFF_DATE,
    count: int = recommendation.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend visible products to each buyer based on orders before `cut`.

    Writes the `suggestions` and `quality` tables and returns the suggestions.
    """
    inputs = Inputs(spark, input_dir)
    orders = inputs.table("shop_orders")
    before_cutoff = col("created_at") < utc_midnight(cut)
    train_purchases = materialize(
        recommendation.get_purchases(orders.where(before_cutoff))
    )
    candidates = materialize(
        recommendation.generate_candidates(
            train_purchases, inputs.table("products"), count
        )
    )
    with Output(spark, output_dir).commit() as commit:
        suggestions = commit.replace(
            "suggestions", recommendation.select_top_k(candidates, "score", count)
        ).result()
        suggestions_by_method = {
            "model": suggestions,
            "most buyers": recommendation.select_top_k(candidates, "buyers", count),
        }
        test_purchases = recommendation.get_purchases(orders.where(~before_cutoff))
        commit.replace(
            "quality",
            recommendation.quality(
                suggestions_by_method, train_purchases, test_purchases
            ),
        )
    return suggestions


def category_suggestion(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on product text and predict a category for each unlabelled or held-out product.

    Saves the model as `word_votes` and `label_counts` and predicts with the saved copy. Writes the
    `suggestions` and `quality` tables and returns the suggestions.
    """
    products = materialize(
        categories.label_products(Inputs(spark, input_dir).table("products"))
    )
    train_products = products.where("in_training")
    with Output(spark, output_dir).commit() as commit:
        votes = commit.replace("word_votes", categories.learn_votes(train_products))
        fallback = categories.commonest(
            commit.replace(
                "label_counts", categories.count_labels(train_products)
            ).result()
        )
        suggestions = categories.predict_categories(
            products.where("NOT in_training"), votes.result(), fallback
        )
        suggestions = commit.replace("suggestions", suggestions).result()
        commit.replace("quality", categories.quality(suggestions, fallback))
    return suggestions
