"""Metrics for evaluating models on holdout data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from backshop.operators.running import with_running_aggregates, total


def compute_auc(scores: DataFrame) -> DataFrame:
    """Compute exact ROC AUC per `method`: the probability that `label` 1 has a higher `score` than `label` 0.

    Ties count as 0.5. `value` is null if either label is missing.
    """
    score_counts = scores.groupBy("method", "score").agg(
        F.sum("label").alias("positives"), F.sum(1 - col("label")).alias("negatives")
    )
    ranked = with_running_aggregates(
        score_counts, ["method"], ["score"], beaten=total(col("negatives"), before=True)
    )
    u_statistic = F.sum(col("positives") * (col("beaten") + col("negatives") / 2))
    return ranked.groupBy("method").agg(
        try_divide(u_statistic, F.sum("positives") * F.sum("negatives")).alias("value")
    )


def unpivot_metrics(metrics: DataFrame, metric_name: str) -> DataFrame:
    """Unpivot a single row with one column per method into (`measure`, `method`, `value`) rows."""
    return metrics.unpivot([], None, "method", "value").select(
        lit(metric_name).alias("measure"), "method", "value"
    )
