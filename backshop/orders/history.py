"""Order history queries: point lookups and newest-first pagination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    when,
)

from backshop.functions.access import USER, may_access_order
from backshop.functions.logic import case_when, is_true, null_unless, zero_if_null
from backshop.functions.times import ceil_div, floor_div, utc_day
from backshop.operators.keyed import distinct_keys, aggregate_by_key, union_by_name
from backshop.operators.running import rank_from_zero, with_running_aggregates, total
from backshop.plans.lineage import materialize
from backshop.plans.session import prevent_broadcast, get_task_rows
from backshop.traffic.callers import with_principal

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# API endpoints that list a user's own orders and all orders.
LIST_PATHS = {"MY": "/api/v1/orders/my", "ALL": "/api/v1/orders/all"}


def get_order_responses(calls: DataFrame, orders: DataFrame) -> DataFrame:
    """Build responses to get_order calls. Order details are visible only to the owner and staff."""
    is_visible = isnotnull("status") & may_access_order()
    outcome = (
        when(is_visible, "FOUND")
        .when(isnull("status"), "NOT_FOUND")
        .otherwise("FORBIDDEN")
    )
    detail_cols = {
        name: name
        for name in ("user_id", "product_id", "quantity", "status", "created_at")
    }
    lookups = calls.select("seq", "order_id", "caller_id", "caller_roles").join(
        orders, "order_id", "left"
    )
    return lookups.select(
        "seq",
        "order_id",
        outcome.alias("outcome"),
        *null_unless(is_visible, **detail_cols),
    )


def get_order_page(
    orders: DataFrame,
    page: int,
    page_size: int = DEFAULT_PAGE_SIZE,
    user_id: str | None = None,
) -> DataFrame:
    """Return the orders on a zero-based page, using a per-task top-N up to the end of that page.

    If the offset exceeds the row limit of one task, the orders are ranked in slices instead.
    """
    _validate_pagination(page_size, page)
    filtered = orders if user_id is None else orders.where(col("user_id") == user_id)
    offset = page * page_size
    newest_first = [desc("created_at"), "order_id"]
    if offset <= get_task_rows(orders.sparkSession):
        return filtered.orderBy(newest_first).offset(offset).limit(page_size)
    ranked = _rank_newest_first(filtered.withColumn("listing", lit(0)), "listing")
    page_rows = ranked.where(col("place").between(offset, offset + page_size - 1))
    return page_rows.select(orders.columns).orderBy(newest_first).limit(page_size)


def get_pages_as_of(
    request_log: DataFrame,
    orders: DataFrame,
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return whether each distinct order list request is `allowed`, and its page as of the request time.

    Requests are unioned with the orders they list and sorted newest first. Orders that sort before a request
    did not exist yet, so their count is the offset of the request's first page.
    """
    _validate_pagination(page_size, page)
    scope = case_when((col("path") == path, name) for name, path in LIST_PATHS.items())
    list_calls = request_log.where(
        (col("method") == "GET") & col("path").isin(*LIST_PATHS.values())
    )
    list_calls = with_principal(
        list_calls.select(
            "request_id", "ts", "user_id", "roles_header", scope.alias("scope")
        ).distinct()
    )
    is_user_scope = col("scope") == "MY"
    is_allowed = is_true(
        when(is_user_scope, array_contains("roles", USER)).otherwise(col("privileged"))
    )
    requests = list_calls.select(
        "request_id", "scope", "user_id", "ts", is_allowed.alias("allowed")
    )
    scoped_orders = orders.select(
        "order_id",
        "user_id",
        col("created_at").alias("ts"),
        explode(lit([*LIST_PATHS])),
    )

    keys = ["scope", "owner"]
    timeline = union_by_name(
        requests, scoped_orders.withColumnRenamed("col", "scope")
    ).withColumns(
        {
            "owner": coalesce(when(is_user_scope, col("user_id")), lit("")),
            "age": -unix_micros("ts"),
        }
    )
    newer_count = total(isnotnull("order_id").cast("int"), before=True)
    timeline = materialize(timeline.drop("user_id", "ts"))
    ranked = materialize(
        with_running_aggregates(
            timeline, keys, ["age", "order_id", "request_id"], newer=newer_count
        )
    )
    entries = ranked.where("order_id IS NOT NULL")
    requests = ranked.where("order_id IS NULL")

    offset = col("newer") + page * page_size
    positions = distinct_keys(requests.where("allowed"), *keys, "newer")
    positions = positions.withColumn(
        "place", explode(sequence(offset, offset + page_size - 1))
    )
    # Per-user lists are in a few large partitions, while the all-orders list is in many small slices.
    page_rows = prevent_broadcast(positions).join(
        entries.selectExpr(*keys, "newer AS place", "order_id"), [*keys, "place"]
    )
    pages = aggregate_by_key(
        page_rows,
        [*keys, "newer"],
        shown=sort_array(collect_list(struct("place", "order_id"))),
    )
    response_cols = null_unless(
        col("allowed"),
        total_elements=zero_if_null("size") - col("newer"),
        order_ids=concat_ws(",", "shown.order_id"),
    )
    return (
        requests.join(
            prevent_broadcast(aggregate_by_key(entries, keys, size=count("*"))),
            keys,
            "left",
        )
        .join(prevent_broadcast(pages), [*keys, "newer"], "left")
        .select("request_id", "scope", "allowed", *response_cols)
    )


def paginate_user_orders(
    orders: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return each order with its `page` and `position` in the user's history, and the user's `total_orders`."""
    _validate_pagination(page_size)
    orders = orders.select("order_id", "user_id", "status", "created_at")
    totals = aggregate_by_key(orders, ["user_id"], total_orders=count("*"))
    return (
        _rank_newest_first(orders, "user_id")
        .join(totals, "user_id")
        .select(
            *orders.columns,
            floor_div(col("place"), page_size).alias("page"),
            (col("place") % page_size).cast("int").alias("position"),
            "total_orders",
        )
    )


def paginate_all_orders(
    orders: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one row per page of the whole table, with its order IDs, time range and pagination totals.

    Orders are ranked within each day. Only the daily counts, one row per day, need a global sort.
    """
    _validate_pagination(page_size)
    orders = orders.select("order_id", "created_at", utc_day("created_at").alias("day"))
    days = aggregate_by_key(orders, ["day"], size=count("*")).withColumns(
        {"listing": lit(0), "age": -unix_date("day")}
    )
    days = with_running_aggregates(
        materialize(days), ["listing"], ["age"], newer=total(col("size"), before=True)
    )
    ranked = (
        _rank_newest_first(orders, "day")
        .join(days, "day")
        .withColumn("place", col("newer") + col("place"))
    )
    sorted_entries = sort_array(collect_list(struct("place", "order_id")))
    pages = ranked.groupBy(floor_div(col("place"), page_size).alias("page")).agg(
        array_join(sorted_entries["order_id"], ",").alias("order_ids"),
        F.max("created_at").alias("newest_at"),
        F.min("created_at").alias("oldest_at"),
        lit(orders.count()).cast("bigint").alias("total_elements"),
    )
    total_pages = ceil_div(col("total_elements"), page_size)
    return pages.withColumns(
        {"total_pages": total_pages, "is_last": col("page") + 1 == total_pages}
    )


def _rank_newest_first(orders: DataFrame, key: str) -> DataFrame:
    orders_with_age = orders.withColumn("age", -unix_micros("created_at"))
    return with_running_aggregates(
        orders_with_age, [key], ["age", "order_id"], place=rank_from_zero()
    )


def _validate_pagination(page_size: int, page: int = 0) -> None:
    if page < 0:
        raise ValueError(f"Pages are numbered from 0, so there is no page {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page_size must be from 1 to {MAX_PAGE_SIZE}, not {page_size}"
        )
