"""User registration, email verification and first-login tracking. Emails are never normalized."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from backshop.functions.access import USER
from backshop.functions.logic import is_true, null_unless, zero_if_null, present
from backshop.functions.text import is_blank
from backshop.functions.times import add_duration
from backshop.operators.keyed import mark_preceded, aggregate_by_key
from backshop.operators.running import with_next_event
from backshop.plans.lineage import materialize
from backshop.quality.validation import first_validation_error
from backshop.sources.schemas import REFRESH_TOKENS_TYPE

VERIFICATION_LIFETIME = timedelta(hours=24)


def registration_error() -> Column:
    """Return the validation error for a register call, or null if it is valid."""
    missing_fields_error = when(
        ~present("user_id", "new_token"), "user_id and new_token must be given"
    )
    return coalesce(first_validation_error("register"), missing_fields_error)


def evaluate_registrations(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each register call's `outcome`, and `reason` if invalid. Only the first valid call per email can succeed."""
    validated = calls.select(
        "seq",
        "ts",
        "email",
        "user_id",
        "new_token",
        registration_error().alias("reason"),
    )
    outcome = (
        when(isnotnull("reason"), "INVALID")
        .when(col("taken") | col("preceded"), "EMAIL_TAKEN")
        .otherwise("REGISTERED")
    )
    account_columns = null_unless(
        col("outcome") == "REGISTERED",
        user_id="user_id",
        roles=array(lit(USER)),
        verification_token="new_token",
        token_expires_at=add_duration("ts", VERIFICATION_LIFETIME),
    )
    return (
        mark_preceded(validated, ["email"], isnull("reason"))
        .join(accounts.selectExpr("email", "true AS taken"), "email", "left")
        .withColumn("outcome", outcome)
        .select("seq", "ts", "email", "outcome", "reason", *account_columns)
    )


def new_accounts(registered: DataFrame, *extra_exprs: str) -> DataFrame:
    """Build accounts from successful registrations, plus any `extra_exprs`. Rows with `verified_at` are marked verified."""
    verified_at = (
        "verified_at" if "verified_at" in registered.columns else "timestamp(NULL)"
    )
    return registered.selectExpr(
        "user_id",
        "email",
        f"{verified_at} IS NOT NULL AS email_verified",
        "true AS enabled",
        "roles",
        "CAST(NULL AS array<string>) AS profile_roles",
        f"struct(verification_token token, token_expires_at expires_at, {verified_at} confirmed_at) AS verification",
        f"CAST(array() AS {REFRESH_TOKENS_TYPE}) AS refresh_tokens",
        "ts AS created_at",
        f"coalesce({verified_at}, ts) AS updated_at",
        *extra_exprs,
    )


def evaluate_verifications(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each verify_email call's `outcome`. Tokens are single-use and valid up to and including `expires_at`."""
    tokens = accounts.select("user_id", "verification.*").where(~is_blank("token"))
    attempts = calls.select("seq", "ts", "token").join(tokens, "token", "left")
    is_within_ttl = col("ts") <= col("expires_at")
    outcome = (
        when(is_blank("token"), "INVALID")
        .when(isnull("user_id"), "NOT_FOUND")
        .when(isnotnull("confirmed_at") | col("preceded"), "ALREADY_USED")
        .when(~is_within_ttl, "EXPIRED")
        .otherwise("VERIFIED")
    )
    return (
        mark_preceded(attempts, ["token"], is_within_ttl)
        .withColumn("outcome", outcome)
        .select(
            "seq",
            "outcome",
            "user_id",
            *null_unless(col("outcome") == "VERIFIED", confirmed_at="ts"),
        )
    )


def apply_verifications(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the accounts table with successful verifications applied."""
    confirmed = outcomes.where("outcome = 'VERIFIED'").select("user_id", "confirmed_at")
    confirmed_at = coalesce("confirmed_at", "verification.confirmed_at")
    column_updates = {
        "email_verified": col("email_verified") | isnotnull("confirmed_at"),
        "verification": col("verification").withField("confirmed_at", confirmed_at),
        "updated_at": coalesce("confirmed_at", "updated_at"),
    }
    return (
        accounts.join(confirmed, "user_id", "left")
        .withColumns(column_updates)
        .select(accounts.columns)
    )


def track_onboarding(
    registered: DataFrame, verifications: DataFrame, logins: DataFrame
) -> DataFrame:
    """Add `verified_at`, `first_login_at`, `stage` and the count of `blocked_logins` before verification."""
    call = struct("seq", "ts").alias("call")
    users = materialize(_with_verification(registered, verifications))
    attempts = (
        logins.where("password_ok")
        .select("email", call)
        .join(users, "email")
        .where("call.seq > seq")
    )
    is_allowed = is_true(col("call.seq") > col("verified.seq"))
    login_stats = aggregate_by_key(
        attempts,
        ["email"],
        login=F.min(when(is_allowed, col("call"))),
        blocked=count_if(~is_allowed),
    )
    stage = (
        when(isnotnull("login"), "ACTIVE")
        .when(isnotnull("verified"), "VERIFIED")
        .otherwise("REGISTERED")
    )
    return users.join(login_stats, "email", "left").select(
        *registered.columns,
        col("verified.ts").alias("verified_at"),
        col("login.ts").alias("first_login_at"),
        zero_if_null("blocked").alias("blocked_logins"),
        stage.alias("stage"),
    )


def _with_verification(registered: DataFrame, calls: DataFrame) -> DataFrame:
    """Add `verified`, the first call after registration that uses the user's unexpired token.

    This is almost always the next call for that token. The token's other calls are checked only if
    the next call is past the expiry time, in case a valid one arrived out of order.
    """
    attempts = calls.selectExpr("seq", "ts", "token AS verification_token")
    users = with_next_event(registered, attempts, "verification_token", "seq")
    is_expired = is_true(col("next.ts") > col("token_expires_at"))
    all_attempts = attempts.selectExpr("verification_token", "struct(*) AS call")
    candidates = users.where(is_expired).join(all_attempts, "verification_token")
    late_arrivals = aggregate_by_key(
        candidates.where("call.seq > seq AND call.ts <= token_expires_at"),
        ["email"],
        delayed=F.min("call"),
    )
    verified = when(is_expired, col("delayed")).otherwise(col("next"))
    return users.join(late_arrivals, "email", "left").select(
        *registered.columns, verified.alias("verified")
    )
