"""Role-based access control for API endpoints."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, col, expr, isnull, size, when

from backshop.functions.access import ADMIN, ROLES, STAFF_ROLES, USER
from backshop.functions.logic import case_when
from backshop.traffic.callers import with_principal
from backshop.traffic.routing import API_ROOT

PUBLIC_ACCESS = None
ANY_AUTHENTICATED = ()

# Endpoints under the API root, grouped by required roles (any one is enough). * matches one path segment.
ENDPOINTS_BY_ROLES = {
    PUBLIC_ACCESS: (
        "GET products",
        "GET products/*",
        "GET products/images/*",
        "GET auth/verify",
        "POST auth/register",
        "POST auth/login",
        "POST auth/refresh",
        "POST auth/verify",
    ),
    ANY_AUTHENTICATED: ("GET users/*", "POST auth/logout"),
    (USER,): ("POST orders", "GET orders/my"),
    ROLES: ("GET orders/*", "PUT orders/*/cancel"),
    STAFF_ROLES: (
        "GET orders/all",
        "GET inventory/reservations",
        "GET inventory/*/stock",
        "PUT inventory/*/stock",
        "PUT products/*",
        "POST products",
        "POST products/*/images",
        "PATCH products/*/publish",
        "PATCH products/*/hide",
        "DELETE products/*/images/*",
    ),
    (ADMIN,): ("POST users/*/roles", "DELETE products/*", "DELETE users/*/roles/*"),
}


def authorize(requests: DataFrame) -> DataFrame:
    """Add the matched `endpoint` and the authorization `decision` to each request."""
    required_roles = col("rule.needed")
    decision = (
        when(isnull("rule"), "NO_ENDPOINT")
        .when(required_roles.isNull(), "ALLOWED")
        .when(~col("authenticated"), "UNAUTHENTICATED")
        .when(
            (size(required_roles) == 0) | arrays_overlap(required_roles, "roles"),
            "ALLOWED",
        )
        .otherwise("FORBIDDEN")
    )
    matched_df = with_principal(requests).withColumn("rule", _matching_rule())
    return matched_df.select(
        *requests.columns, "rule.endpoint", decision.alias("decision")
    )


def _matching_rule() -> Column:
    """Return the first matching rule as a struct (endpoint, needed), trying rules with fewer wildcards first."""

    def build_case(
        endpoint: str, required_roles: tuple[str, ...] | None
    ) -> tuple[Column, Column]:
        method, pattern = endpoint.split()
        regex = re.escape(API_ROOT + pattern).replace(r"\*", "[^/]+")
        roles_sql = (
            "NULL"
            if required_roles is PUBLIC_ACCESS
            else f"array({', '.join(map(repr, required_roles))})"
        )
        rule = expr(
            f"struct('{pattern}' AS endpoint, CAST({roles_sql} AS array<string>) AS needed)"
        )
        return (col("method") == method) & col("path").rlike(rf"\A{regex}\z"), rule

    rules = [
        (endpoint, roles)
        for roles, endpoints in ENDPOINTS_BY_ROLES.items()
        for endpoint in endpoints
    ]
    return case_when(
        build_case(*rule) for rule in sorted(rules, key=lambda rule: rule[0].count("*"))
    )
