"""Identify callers from identity headers or decoded JWT claims. Signatures are not verified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    split,
    transform,
    unix_micros,
    when,
)

from backshop.functions.access import is_staff
from backshop.functions.json_fields import (
    parse_json_integer,
    parse_json_object,
    json_string,
    parse_json_strings,
)
from backshop.functions.logic import null_unless, present
from backshop.functions.text import is_blank, trim_whitespace, null_if_blank
from backshop.functions.times import ceil_div

JWT_ISSUER = "auth-service"


def caller_key() -> Column:
    """Return `user:<id>` if the request has a user ID, falling back to `ip:<address>`, then `ip:unknown`."""
    user_key = concat(lit("user:"), null_if_blank("user_id"))
    return coalesce(user_key, concat(lit("ip:"), "ip"), lit("ip:unknown"))


def with_principal(requests: DataFrame) -> DataFrame:
    """Add `authenticated`, `privileged`, `principal` and the `roles` array, derived from the identity headers."""
    is_authenticated = isnotnull("user_id") & ~is_blank("roles_header")
    roles = array_remove(
        transform(split("roles_header", ","), lambda role: trim_whitespace(role)), ""
    )
    return requests.select(
        "*",
        is_authenticated.alias("authenticated"),
        *null_unless(is_authenticated, principal="user_id", roles=roles),
    ).withColumn("privileged", is_staff("roles"))


def with_claims(requests: DataFrame, issuer: str = JWT_ISSUER) -> DataFrame:
    """Validate JWT claims and add the `verdict`, plus `subject`, `email` and `roles` (null unless valid)."""
    claims = col("_claims")
    required_claims = {
        "_subject": json_string(claims["sub"]),
        "_expiry": parse_json_integer(claims["exp"]),
        "_roles": parse_json_strings(claims["roles"]),
    }
    verdict = (
        when(is_blank("claims_json"), "MISSING")
        .when(~present(*required_claims), "MALFORMED")
        .when(ceil_div(unix_micros("ts"), 1_000_000) > col("_expiry"), "EXPIRED")
        .when(json_string(claims["iss"]) == issuer, "VALID")
        .otherwise("WRONG_ISSUER")
    )
    is_valid = col("verdict") == "VALID"
    identity_cols = null_unless(
        is_valid,
        subject="_subject",
        email=claims["email"].cast("string"),
        roles="_roles",
    )
    return (
        requests.withColumn(
            "_claims",
            parse_json_object("claims_json", "sub", "exp", "roles", "iss", "email"),
        )
        .withColumns(required_claims)
        .withColumn("verdict", verdict)
        .select(*requests.columns, "verdict", *identity_cols)
    )
