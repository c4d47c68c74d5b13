"""Run a batch of catalog searches without cross-joining searches and products.

A search's *scope* is its audience, category and phrase. The products in each scope are sorted by id and
split into blocks that double in size up to the per-task row limit. A single pass over each block, in price
order, ranks its products together with the searches' price bounds. These ranks give the total counts, the
blocks that contain the requested page, and the range of ranks to fetch from each of them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    sort_array,
    when,
)

from backshop.catalog.substrings import containing
from backshop.functions.access import is_staff
from backshop.functions.logic import is_true, zero_if_null
from backshop.functions.text import null_if_blank
from backshop.functions.times import ceil_div
from backshop.operators.keyed import distinct_keys, aggregate_by_key, union_by_name
from backshop.operators.running import rank_from_zero, with_running_aggregates, total
from backshop.plans.lineage import materialize
from backshop.plans.session import get_task_rows

DEFAULT_PAGE_SIZE = 20

_SCOPE_KEY = ["staff", "category", "phrase"]
_FILTER_KEY = [*_SCOPE_KEY, "low", "high"]
_REQUEST_KEY = [*_FILTER_KEY, "page", "page_size"]

# Prices are compared in cents. A missing price sorts below every bound, so only a search without
# bounds includes it. An empty category or phrase acts as a wildcard.
_NO_PRICE, _NO_LIMIT = -(2**62), 2**62

# The size of a scope's first block, and of the price rank bins (`run`) used as a join key to fetch products.
_FIRST_BLOCK, _RUN = 64, 32

Matcher = Callable[[DataFrame, str, Sequence[str], DataFrame], DataFrame]


def execute_searches(
    calls: DataFrame, products: DataFrame, matcher: Matcher = containing
) -> DataFrame:
    """Return total counts and the requested page of ids for each valid search, using `matcher` to match phrases."""
    searches = _normalize_requests(calls)
    requests = materialize(searches.select(_REQUEST_KEY).distinct())
    ranked_entries = materialize(
        _rank_products_and_bounds(
            _match_products_to_scopes(products, requests, matcher), requests
        )
    )
    block_counts = materialize(
        _count_matches_per_block(ranked_entries.where("side != 0"))
    )

    totals = block_counts.where("earlier = 0").selectExpr(
        *_FILTER_KEY, "total AS matches"
    )
    total_pages = ceil_div(zero_if_null("matches"), col("page_size"))
    return (
        searches.join(totals, _FILTER_KEY, "left")
        .join(
            _build_pages(requests, block_counts, ranked_entries.where("side = 0")),
            _REQUEST_KEY,
            "left",
        )
        .select(
            "seq",
            zero_if_null("matches").alias("total_elements"),
            total_pages.alias("total_pages"),
            (col("page") + 1 >= total_pages).alias("is_last"),
            coalesce("product_ids", lit("")).alias("product_ids"),
        )
    )


def _to_cents(price_column: str) -> Column:
    return (col(price_column) * 100).cast("bigint")


def _normalize_requests(calls: DataFrame) -> DataFrame:
    default_lower_bound = when(isnull("max_price"), _NO_PRICE).otherwise(_NO_PRICE + 1)
    return calls.select(
        "seq",
        is_staff().alias("staff"),
        coalesce(null_if_blank("category"), lit("")).alias("category"),
        coalesce(null_if_blank("phrase"), lit("")).alias("phrase"),
        coalesce(_to_cents("min_price"), default_lower_bound).alias("low"),
        coalesce(_to_cents("max_price"), lit(_NO_LIMIT)).alias("high"),
        zero_if_null("page").cast("bigint").alias("page"),
        coalesce("page_size", lit(DEFAULT_PAGE_SIZE)).alias("page_size"),
    ).where("page >= 0 AND page_size >= 1")


def _match_products_to_scopes(
    products: DataFrame, requests: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return one row per requested scope and matching product, with the price in cents."""
    searchable_products = products.select(
        "product_id",
        _to_cents("price").alias("cents"),
        when(is_true("visible"), lit([True, False]))
        .otherwise(lit([True]))
        .alias("audiences"),
        array_compact(array(lit(""), null_if_blank("category"))).alias("categories"),
        "name",
        "description",
    ).fillna({"cents": _NO_PRICE})
    phrases = requests.where("phrase != ''").select("phrase").distinct()
    phrase_matches = matcher(
        searchable_products, "product_id", ["name", "description"], phrases
    )
    return materialize(
        union_by_name(searchable_products.withColumn("phrase", lit("")), phrase_matches)
        .withColumn("staff", explode("audiences"))
        .withColumn("category", explode("categories"))
        .select(*_SCOPE_KEY, "product_id", "cents")
        .join(distinct_keys(requests, *_SCOPE_KEY), _SCOPE_KEY, "left_semi")
    )


def _rank_products_and_bounds(
    scoped_products: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute the price `rank` within each `block` for products (`side` 0) and each filter's bounds (-1 and 1)."""
    max_block_size = max(get_task_rows(scoped_products.sparkSession), _FIRST_BLOCK)
    position = col("place")
    power_of_two_start = when(
        position >= _FIRST_BLOCK, expr("shiftleft(1L, length(bin(place)) - 1)")
    ).otherwise(0)
    block_start = when(position < max_block_size, power_of_two_start).otherwise(
        position - position % max_block_size
    )
    row_count = scoped_products.count()
    numbered_products = with_running_aggregates(
        scoped_products, _SCOPE_KEY, ["product_id"], row_count, place=rank_from_zero()
    )
    numbered_products = materialize(numbered_products.withColumn("block", block_start))
    blocks = numbered_products.where("place = block").select(*_SCOPE_KEY, "block")
    filters = requests.select(_FILTER_KEY).distinct()
    bounds = filters.join(blocks, _SCOPE_KEY).selectExpr(
        "*", "stack(2, low, -1, high, 1) AS (cents, side)"
    )
    entries = union_by_name(
        numbered_products.drop("place").withColumn("side", lit(0)), bounds
    )
    max_entries = row_count + 2 * requests.count() * (
        row_count // max_block_size + (row_count // _FIRST_BLOCK).bit_length() + 1
    )
    rank = total((col("side") == 0).cast("int"), before=True)
    return with_running_aggregates(
        entries,
        [*_SCOPE_KEY, "block"],
        ["cents", "side", "product_id", "low", "high"],
        max_entries,
        rank=rank,
    )


def _count_matches_per_block(bounds: DataFrame) -> DataFrame:
    """Count `matches` per filter and block, omitting blocks with none.

    Also returns their `first_rank`, the match count in preceding blocks (`earlier`) and the filter's `total`.
    """
    filter_window = Window.partitionBy(*_FILTER_KEY)
    match_count = F.sum("matches")
    return (
        bounds.repartition(*_FILTER_KEY)
        .groupBy(*_FILTER_KEY, "block")
        .agg(
            F.min("rank").alias("first_rank"),
            F.sum(col("side") * col("rank")).alias("matches"),
        )
        .where("matches > 0")
        .withColumns(
            {
                "earlier": match_count.over(filter_window.orderBy("block"))
                - col("matches"),
                "total": match_count.over(filter_window),
            }
        )
    )


def _build_pages(
    requests: DataFrame, block_counts: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Return the `product_ids` for each non-empty requested page."""
    page_start = col("page") * col("page_size")
    page_end = page_start + col("page_size")
    overlaps_page = (col("earlier") < page_end) & (
        col("earlier") + col("matches") > page_start
    )
    rank_bins = expr(
        f"sequence(first_rank div {_RUN}, (first_rank + matches - 1) div {_RUN})"
    )
    ranked_products = ranked_products.selectExpr(
        *_SCOPE_KEY, "block", f"rank div {_RUN} AS run", "cents", "product_id"
    )
    block_window = Window.partitionBy(*_REQUEST_KEY, "block").orderBy("product_id")
    page_products = (
        requests.join(block_counts, _FILTER_KEY)
        .where(overlaps_page)
        .withColumn("run", explode(rank_bins))
        .join(ranked_products, [*_SCOPE_KEY, "block", "run"])
        .where("cents BETWEEN low AND high")
        .withColumn("place", col("earlier") + row_number().over(block_window) - 1)
        .where((col("place") >= page_start) & (col("place") < page_end))
    )
    return aggregate_by_key(
        page_products,
        _REQUEST_KEY,
        product_ids=array_join(sort_array(collect_list("product_id")), ","),
    )
