import json
import math
from collections import defaultdict

from tests.replay.common import WHITE_SPACE, blank

AREAS = ("auth", "products", "users", "inventory", "orders", "notifications")

# Endpoints keyed by allowed roles; the empty key means public, and * means any authenticated caller.
PERMISSION_MATRIX = {
    "": "GET products, GET products/*, GET products/images/*, GET auth/verify, POST auth/register, "
    "POST auth/login, POST auth/refresh, POST auth/verify",
    "*": "GET users/*, POST auth/logout",
    "ROLE_USER": "POST orders, GET orders/my",
    "ROLE_USER ROLE_MANAGER ROLE_ADMIN": "GET orders/*, PUT orders/*/cancel",
    "ROLE_MANAGER ROLE_ADMIN": "GET orders/all, GET inventory/reservations, GET inventory/*/stock, "
    "PUT inventory/*/stock, PUT products/*, POST products, POST products/*/images, PATCH products/*/publish, "
    "PATCH products/*/hide, DELETE products/*/images/*",
    "ROLE_ADMIN": "POST users/*/roles, DELETE products/*, DELETE users/*/roles/*",
}


def deduplicate_requests(tables):
    return [
        row
        for _, row in sorted(
            {row.request_id: row for row in tables.gateway_requests}.items()
        )
    ]


def get_api_area(request):
    return next(
        (area for area in AREAS if f"{request.path}/".startswith(f"/api/v1/{area}/")),
        None,
    )


def _caller_key(request):
    if not blank(request.user_id):
        return f"user:{request.user_id}"
    return "ip:unknown" if request.ip is None else f"ip:{request.ip}"


class TokenBucket:
    def __init__(self):
        self.tokens, self.clock = 40, -math.inf

    def take(self, request):
        epoch_second = max(self.clock, math.floor(request.ts.timestamp()))
        self.tokens, self.clock = (
            min(40, self.tokens + 20 * (epoch_second - self.clock)),
            epoch_second,
        )
        allowed = self.tokens > 0
        self.tokens -= allowed
        return allowed


def throttle_requests(tables):
    buckets = defaultdict(TokenBucket)
    for request in sorted(deduplicate_requests(tables), key=lambda row: row.ts):
        key = _caller_key(request)
        yield request.request_id, key, buckets[key].take(request), buckets[key].tokens


def throttle_stream(tables):
    buckets = defaultdict(TokenBucket)
    allowed = defaultdict(list)
    throttled = defaultdict(list)
    for request in deduplicate_requests(tables):
        key = _caller_key(request)
        (allowed if buckets[key].take(request) else throttled)[key].append(
            request.request_id
        )
    for key, bucket in buckets.items():
        yield key, len(allowed[key]), len(throttled[key]), min(
            throttled[key], default=None
        ), bucket.tokens


def parse_claims(request):
    if blank(request.claims_json):
        return "MISSING", None
    try:
        claims = json.loads(request.claims_json)
    except ValueError:
        return "MALFORMED", None
    if type(claims) is not dict or [
        type(claims.get(name)) for name in ("sub", "exp", "roles")
    ] != [str, int, list]:
        return "MALFORMED", None
    if request.ts.timestamp() > claims["exp"]:
        return "EXPIRED", None
    return (
        ("VALID", claims)
        if claims.get("iss") == "auth-service"
        else ("WRONG_ISSUER", None)
    )


def audit_claims(tables):
    for request in deduplicate_requests(tables):
        status, claims = parse_claims(request)
        if claims:
            roles = ",".join(role for role in claims["roles"] if isinstance(role, str))
            yield request.request_id, status, claims["sub"], claims.get("email"), roles
        else:
            yield request.request_id, status, None, None, None


def gateway_decisions(tables):
    openapi_paths = {
        f"/openapi/{name}-service"
        for name in ("auth", "user", "product", "inventory", "order")
    }
    buckets = defaultdict(TokenBucket)
    for request in sorted(deduplicate_requests(tables), key=lambda row: row.ts):
        area = get_api_area(request)
        claims = parse_claims(request)[1]
        is_public = area == "auth" or (area, request.method) == ("products", "GET")
        if not area:
            yield request.request_id, (
                "PASSED" if request.path in openapi_paths else "NOT_FOUND"
            ), None
        elif not is_public and not claims:
            yield request.request_id, "UNAUTHORIZED", None
        else:
            key = _caller_key(request) if is_public else f"user:{claims['sub']}"
            yield request.request_id, (
                "PASSED" if buckets[key].take(request) else "THROTTLED"
            ), key


def authorize_requests(tables):
    endpoints = [
        (*route.split(), allowed_roles.split())
        for allowed_roles, routes in PERMISSION_MATRIX.items()
        for route in routes.split(", ")
    ]

    def matches_route(pattern, path):
        pattern_parts = f"/api/v1/{pattern}".split("/")
        path_parts = path.split("/")
        return len(pattern_parts) == len(path_parts) and all(
            b if a == "*" else a == b for a, b in zip(pattern_parts, path_parts)
        )

    for request in deduplicate_requests(tables):
        matches = [
            rule[1:]
            for rule in endpoints
            if rule[0] == request.method and matches_route(rule[1], request.path)
        ]
        pattern, allowed_roles = max(matches, default=(None, None))
        roles = {
            "*",
            *(
                role.strip(WHITE_SPACE)
                for role in (request.roles_header or "").split(",")
            ),
        }
        if not allowed_roles:
            decision = "ALLOWED" if pattern else "NO_ENDPOINT"
        elif request.user_id is None or blank(request.roles_header):
            decision = "UNAUTHENTICATED"
        else:
            decision = "ALLOWED" if roles.intersection(allowed_roles) else "FORBIDDEN"
        yield request.request_id, pattern, decision


def linked_accounts(tables):
    users_by_ip = defaultdict(set)
    for request in tables.gateway_requests:
        if not blank(request.user_id) and not blank(request.ip):
            users_by_ip[request.ip].add(request.user_id)
    component_by_user = {
        user: {user} for users in users_by_ip.values() for user in users
    }
    for users in users_by_ip.values():
        if len(users) <= 10:
            merged = set().union(*(component_by_user[user] for user in users))
            component_by_user |= dict.fromkeys(merged, merged)
    return [
        (user, min(members), len(members))
        for user, members in component_by_user.items()
    ]
