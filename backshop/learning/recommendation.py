"""Suggesting products by a user's taste for categories and each product's share of its category.

A product's score is its number of buyers times a weight that depends only on the user and the
category. The best products for a user therefore head either the chart of a category they bought
from or the shop's overall chart. Reading each chart just far enough to get past what the user
already has finds the exact best, without scoring every product for every user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from backshop.functions.logic import is_true, or_zero
from backshop.learning.categories import category_label
from backshop.learning.evaluation import as_report
from backshop.operators.keyed import distinct_keys, per_key, stack
from backshop.operators.running import rank_from_zero, running
from backshop.plans.lineage import materialize

SUGGESTIONS = 10

# Every user is credited with this many purchases that follow the whole shop's taste.
_PRIOR_PURCHASES = 1.0
# The chart of all products. Category labels are in lower case, so none of them has this name.
_OVERALL = "ALL"
_RANKS_PER_ROW = 1_000


def purchases(orders: DataFrame) -> DataFrame:
    """The distinct pairs of user and product in orders that were not cancelled."""
    return (
        orders.where("status != 'CANCELLED'").select("user_id", "product_id").distinct()
    )


def candidates(
    bought: DataFrame, products: DataFrame, count: int = SUGGESTIONS
) -> DataFrame:
    """Visible products new to each user, with `buyers` and `score`; they include the best `count` by either."""
    traits = products.select("product_id", "visible", category_label().alias("label"))
    charts_of_product = array(lit(_OVERALL), coalesce("label", lit("")))
    entries = bought.join(traits, "product_id", "left").withColumn(
        "chart", explode(charts_of_product)
    )
    sales = materialize(
        per_key(entries, ["chart", "product_id", "visible"], buyers=F.count("*"))
    )
    shares = sales.join(per_key(sales, ["chart"], sold=F.sum("buyers")), "chart").where(
        "visible"
    )
    shares = shares.withColumn("fewer", -col("buyers"))
    charts = running(shares, ["chart"], ["fewer", "product_id"], rank=rank_from_zero())

    tastes = per_key(entries, ["user_id", "chart"], owned=F.count("*"))
    last_rank = col("owned") + (count - 1)
    picked = (
        tastes.withColumn(
            "start", explode(sequence(lit(0), last_rank, lit(_RANKS_PER_ROW)))
        )
        .withColumn(
            "rank",
            explode(
                sequence("start", least(col("start") + (_RANKS_PER_ROW - 1), last_rank))
            ),
        )
        .join(charts, ["chart", "rank"])
    )
    # A pick from the overall chart lacks its category's part of the score. If that part could make it
    # one of the best, the category's chart yields the same product with it.
    by_taste = when(col("chart") != _OVERALL, col("owned") / col("sold"))
    everyone = _PRIOR_PURCHASES / max(1, bought.count())
    return (
        picked.groupBy("user_id", "product_id", "buyers")
        .agg((col("buyers") * (or_zero(F.max(by_taste)) + everyone)).alias("score"))
        .join(bought, ["user_id", "product_id"], "left_anti")
    )


def best(options: DataFrame, by: Column | str, count: int = SUGGESTIONS) -> DataFrame:
    """Each user's highest `count` options with their `position` from 1; ties go to the lower product id."""
    best_first = Window.partitionBy("user_id").orderBy(desc(by), "product_id")
    placed = options.select(
        "user_id", row_number().over(best_first).alias("position"), "product_id"
    )
    return placed.where(col("position") <= count)


def quality(
    suggestions: dict[str, DataFrame], bought: DataFrame, bought_later: DataFrame
) -> DataFrame:
    """For each method, the share of returning users who went on to order one of its suggestions."""
    suggested = stack(
        *(
            rows.withColumn("method", lit(method))
            for method, rows in suggestions.items()
        )
    )
    returning = bought_later.join(
        distinct_keys(bought, "user_id"), "user_id", "left_semi"
    )
    hits = {
        method: F.max(is_true(col("method") == method).cast("int"))
        for method in suggestions
    }
    users = per_key(
        returning.join(suggested, ["user_id", "product_id"], "left"),
        ["user_id"],
        **hits,
    )
    return as_report(
        users.agg(*(avg(method).alias(method) for method in suggestions)), "hit rate"
    )
