"""Match requests to gateway routes. Paths and methods are compared exactly, without URL decoding."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, struct

from backshop.functions.logic import case_when

API_ROOT = "/api/v1/"


class Route(NamedTuple):
    """A gateway route for one API area, optionally restricted to a single HTTP method."""

    name: str
    service: str
    area: str
    needs_token: bool
    method: str | None = None


# Rate-limited routes. The first match wins.
API_ROUTES = (
    Route("auth-public", "auth-service", "auth", needs_token=False),
    Route(
        "products-public",
        "product-service",
        "products",
        needs_token=False,
        method="GET",
    ),
    Route("products-secured", "product-service", "products", needs_token=True),
    Route("users-secured", "user-service", "users", needs_token=True),
    Route("inventory-secured", "inventory-service", "inventory", needs_token=True),
    Route("orders-secured", "order-service", "orders", needs_token=True),
    Route(
        "notifications-secured",
        "notification-service",
        "notifications",
        needs_token=True,
    ),
)

# Services whose OpenAPI specs are served without authentication or rate limiting.
DOCUMENTED_SERVICES = ("auth", "user", "product", "inventory", "order")


def api_area(path: Column | str = "path") -> Column:
    """Extract the API area from a path, or an empty string if no area matches."""
    area_pattern = "|".join(dict.fromkeys(route.area for route in API_ROUTES))
    return regexp_extract(path, rf"\A{API_ROOT}({area_pattern})(?:/|\z)", 1)


def resolve_route() -> Column:
    """Resolve `method` and `path` to a struct (route, service, needs_token, rate_limited)."""
    path = col("path")

    def build_route_struct(
        name: str | None, service: str | None, needs_token: bool, rate_limited: bool
    ) -> Column:
        values = {
            "route": name,
            "service": service,
            "needs_token": needs_token,
            "rate_limited": rate_limited,
        }
        return struct(*(lit(value).alias(field) for field, value in values.items()))

    def matches_route(route: Route) -> Column:
        path_matches = (path == API_ROOT + route.area) | path.startswith(
            f"{API_ROOT}{route.area}/"
        )
        return (
            path_matches & (col("method") == route.method)
            if route.method
            else path_matches
        )

    api_cases = [
        (
            matches_route(route),
            build_route_struct(route.name, route.service, route.needs_token, True),
        )
        for route in API_ROUTES
    ]
    openapi_cases = [
        (
            path == f"/openapi/{name}-service",
            build_route_struct(f"openapi-{name}", f"{name}-service", False, False),
        )
        for name in DOCUMENTED_SERVICES
    ]
    return case_when(api_cases + openapi_cases).otherwise(
        build_route_struct(None, None, False, False)
    )
