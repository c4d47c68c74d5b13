"""Batch jobs for accounts, roles and tokens."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, lit, unix_micros

from backshop.functions.access import USER
from backshop.functions.text import to_sorted_set
from backshop.identity import abuse, registration, roles, tokens
from backshop.identity.profiles import build_profiles
from backshop.identity.stale_access import find_stale_requests
from backshop.notifications.rendering import render_for_users
from backshop.operators.keyed import last_per_key, upsert
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from backshop.sources.topics import (
    USER_CREATED,
    USER_ROLE_CHANGED,
    encode,
    publish,
    publish_once,
)

DEFAULT_AS_OF = datetime(2025, 3, 3, tzinfo=UTC)


def register_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register accounts in bulk, each with the default role and a verification token valid for 24 hours.

    Writes `outcomes`, `accounts` and the `user.created` topic. Returns one row per call.
    """
    inputs = Inputs(spark, input_dir)
    accounts = inputs.table("accounts")
    outcomes = registration.evaluate_registrations(inputs.calls("register"), accounts)
    with Output(spark, output_dir).commit() as commit:
        outcomes = commit.replace("outcomes", outcomes).result()
        registered = outcomes.where("outcome = 'REGISTERED'")
        commit.replace(
            "accounts", accounts.unionByName(registration.new_accounts(registered))
        )
        publish(commit, USER_CREATED, encode(registered, USER_CREATED))
    return outcomes.withColumn("roles", array_join("roles", ",")).drop("ts", "reason")


def user_onboarding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process user onboarding: registration, profile creation, welcome email, verification and first login.

    Writes `new_accounts`, `profiles`, `addresses`, `outbox`, `progress` and the `user.created` topic
    for the new users. Returns each user's onboarding progress.
    """
    inputs = Inputs(spark, input_dir)
    outcomes = registration.evaluate_registrations(
        inputs.calls("register"), inputs.table("accounts")
    )
    registered = materialize(outcomes.where("outcome = 'REGISTERED'"))
    empty_roles = array().cast("array<string>")
    with Output(spark, output_dir).commit() as commit:
        publish(commit, USER_CREATED, encode(registered, USER_CREATED))
        commit.replace("profiles", build_profiles(registered))
        commit.replace(
            "addresses",
            registered.selectExpr(
                "user_id", "email", "ts AS cached_at", "seq AS last_seq"
            ),
        )
        commit.replace("outbox", render_for_users(registered, "USER_CREATED"))
        users = registration.track_onboarding(
            registered, inputs.calls("verify_email"), inputs.calls("login")
        )
        users = commit.replace("progress", users).result()
        commit.replace(
            "new_accounts",
            registration.new_accounts(users).withColumn("profile_roles", empty_roles),
        )
    return users.selectExpr(
        "email",
        "user_id",
        "ts AS registered_at",
        "verified_at",
        "first_login_at",
        "blocked_logins",
        "stage",
    )


def publish_user_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the two user topics from the accounts table so that consumers can rebuild their state.

    Publishes `user.created` with the default role for accounts with a verification token, and `user.role-changed`
    for accounts whose roles differ from the default. Appends only unpublished records and returns them as read back.
    """
    accounts = Inputs(spark, input_dir).table("accounts")
    created = accounts.where("verification IS NOT NULL").withColumns(
        {"roles": lit([USER]), "verification_token": col("verification.token")}
    )
    changed = accounts.withColumn("roles", to_sorted_set("roles")).where(
        col("roles") != lit([USER])
    )
    events_by_topic = {
        USER_CREATED: encode(
            created, USER_CREATED, "created_at", unix_micros("created_at")
        ),
        USER_ROLE_CHANGED: encode(
            changed, USER_ROLE_CHANGED, "updated_at", unix_micros("updated_at")
        ),
    }
    return publish_once(Output(spark, output_dir), events_by_topic).selectExpr(
        "topic",
        "key AS record_key",
        "email",
        "array_join(roles, ',') AS roles",
        "unix_millis(ts) AS event_millis",
    )


def verify_emails(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process email verification attempts, verifying each account on the first use of a valid token.

    Writes `outcomes` and `accounts`. Returns one row per call.
    """
    inputs = Inputs(spark, input_dir)
    accounts = inputs.table("accounts")
    outcomes = registration.evaluate_verifications(
        inputs.calls("verify_email"), accounts
    )
    with Output(spark, output_dir).commit() as commit:
        outcomes = commit.replace("outcomes", outcomes).result()
        commit.replace("accounts", registration.apply_verifications(accounts, outcomes))
    return outcomes


def change_roles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grant and revoke profile roles idempotently, publishing the full role set whenever it changes.

    Writes `outcomes`, `profile_roles` and the `user.role-changed` topic. Returns one row per call.
    """
    inputs = Inputs(spark, input_dir)
    profiles = roles.get_profile_roles(inputs.table("accounts"))
    outcomes = roles.evaluate_role_calls(
        inputs.calls("add_role", "remove_role"), profiles
    )
    with Output(spark, output_dir).commit() as commit:
        outcomes = commit.replace("outcomes", outcomes).result()
        changes = outcomes.where("outcome = 'CHANGED'")
        commit.replace(
            "profile_roles",
            upsert(profiles, last_per_key(changes, ["user_id"]), ["user_id"]),
        )
        publish(commit, USER_ROLE_CHANGED, encode(changes, USER_ROLE_CHANGED))
    return outcomes.select(
        "seq", "user_id", "outcome", array_join("roles", ",").alias("roles_after")
    )


def role_replication(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replicate role changes from profiles to login accounts and queue notification emails.

    Writes `closing_roles` (final profile and account roles), `outbox` and the `user.role-changed` topic.
    Returns one row per account, flagging those that lost the default role.
    """
    inputs = Inputs(spark, input_dir)
    accounts = inputs.table("accounts")
    outcomes = roles.evaluate_role_calls(
        inputs.calls("add_role", "remove_role"), roles.get_profile_roles(accounts)
    )
    changes = materialize(outcomes.where("outcome = 'CHANGED'"))
    with Output(spark, output_dir).commit() as commit:
        publish(commit, USER_ROLE_CHANGED, encode(changes, USER_ROLE_CHANGED))
        final_roles = roles.replicate_role_changes(
            accounts, changes, inputs.table("notifications")
        )
        final_roles = commit.replace("closing_roles", final_roles).result()
        recipients = final_roles.where("mailed_roles IS NOT NULL").withColumnRenamed(
            "mailed_roles", "roles"
        )
        commit.replace("outbox", render_for_users(recipients, "ROLE_CHANGED"))
    formatted_columns = {
        name: array_join(name, ",")
        for name in ("profile_roles", "account_roles", "mailed_roles")
    }
    return final_roles.withColumns(formatted_columns).drop("email")


def user_roles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each user's profile roles with their account roles and report the differences."""
    return roles.compare_profile_and_account_roles(
        Inputs(spark, input_dir).table("accounts")
    )


def open_sessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify login attempts and record a session, with its token hash and expiry times, for each success.

    Writes `outcomes` and `refresh_tokens`. Returns one row per call.
    """
    inputs = Inputs(spark, input_dir)
    accounts = inputs.table("accounts")
    with Output(spark, output_dir).commit() as commit:
        sessions = commit.replace(
            "outcomes", tokens.evaluate_logins(inputs.calls("login"), accounts)
        ).result()
        commit.replace(
            "refresh_tokens",
            tokens.with_session_tokens(
                tokens.extract_refresh_tokens(accounts), sessions
            ),
        )
    return sessions.drop("ts")


def revoke_tokens(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Revoke individual refresh tokens or all stored refresh tokens for a user.

    Writes `refresh_tokens`. Returns the number of tokens revoked by each call.
    """
    inputs = Inputs(spark, input_dir)
    calls = inputs.calls("logout", "revoke_all")
    with Output(spark, output_dir).commit() as commit:
        final_tokens = commit.replace(
            "refresh_tokens",
            tokens.apply_revocations(
                tokens.extract_refresh_tokens(inputs.table("accounts")), calls
            ),
        )
    return tokens.with_revoked_count(calls, final_tokens.result())


def session_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update refresh token state from logins, single-use rotations, logouts and bulk revocations.

    Writes `refresh_tokens` and `outcomes` (one row per call). Returns the final token state.
    """
    inputs = Inputs(spark, input_dir)
    calls = inputs.calls("login", "refresh", "logout", "revoke_all")
    with Output(spark, output_dir).commit() as commit:
        final_tokens = commit.replace(
            "refresh_tokens", tokens.replay_sessions(calls, inputs.table("accounts"))
        ).result()
        commit.replace("outcomes", tokens.get_session_outcomes(calls, final_tokens))
    return final_tokens.drop("issued_seq", "created_at")


def token_status(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report which refresh and verification tokens are valid as of a given time."""
    return tokens.get_token_status(Inputs(spark, input_dir).table("accounts"), as_of)


def login_failure_bursts(
    spark: SparkSession, input_dir: str, min_failures: int = abuse.MIN_BURST_FAILURES
) -> DataFrame:
    """Detect bursts of failed logins and flag those where the password may have been brute-forced."""
    inputs = Inputs(spark, input_dir)
    return abuse.detect_failure_bursts(
        inputs.calls("login"), inputs.table("accounts"), min_failures=min_failures
    )


def token_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group refresh token rotations by root token and count reused tokens."""
    return abuse.summarize_token_families(Inputs(spark, input_dir).calls("refresh"))


def stale_access_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find requests made with a valid token for an account that is unknown, is disabled or had a role revoked."""
    inputs = Inputs(spark, input_dir)
    return find_stale_requests(
        inputs.table("gateway_requests"),
        inputs.table("accounts"),
        inputs.records(USER_ROLE_CHANGED),
    )
