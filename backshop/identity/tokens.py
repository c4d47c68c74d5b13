"""Logins and the refresh token lifecycle. Tokens are hashed before any shuffle or write."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from backshop.functions.logic import is_true, null_unless, zero_if_null
from backshop.functions.text import format_set, sha256
from backshop.functions.times import add_duration
from backshop.operators.graphs import find_roots
from backshop.operators.keyed import first_per_key, aggregate_by_key, union_by_name
from backshop.operators.running import with_next_event
from backshop.plans.lineage import materialize

ACCESS_LIFETIME = timedelta(minutes=15)
REFRESH_LIFETIME = timedelta(days=7)


def extract_refresh_tokens(accounts: DataFrame) -> DataFrame:
    """Explode each account's refresh tokens into one row per token."""
    return accounts.select("user_id", inline("refresh_tokens"))


def get_token_status(accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the `expired`, `spent` and `usable` flags of each refresh and verification token at `as_of`."""
    refresh_tokens = extract_refresh_tokens(accounts).withColumns(
        {"kind": lit("REFRESH"), "spent": col("revoked")}
    )
    verification_tokens = accounts.where("verification IS NOT NULL").select(
        lit("VERIFICATION").alias("kind"),
        sha256("verification.token").alias("token_hash"),
        "user_id",
        "verification.expires_at",
        isnotnull("verification.confirmed_at").alias("spent"),
    )
    is_expired = lit(as_of) > col("expires_at")
    return union_by_name(refresh_tokens, verification_tokens).select(
        "kind",
        "token_hash",
        "user_id",
        is_expired.alias("expired"),
        "spent",
        (~is_expired & ~col("spent")).alias("usable"),
    )


def evaluate_logins(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each login call's `outcome`, with session details for successful logins."""
    outcome = (
        when(~col("enabled"), "DISABLED")
        .when(isnull("user_id") | ~is_true("password_ok"), "BAD_CREDENTIALS")
        .when(~col("email_verified"), "UNVERIFIED")
        .otherwise("OK")
    )
    session_columns = null_unless(
        col("outcome") == "OK",
        user_id="user_id",
        roles=format_set("roles"),
        token_hash="token_hash",
        access_expires_at=add_duration("ts", ACCESS_LIFETIME),
        refresh_expires_at=add_duration("ts", REFRESH_LIFETIME),
    )
    attempts = calls.select(
        "seq", "ts", "email", "password_ok", sha256("new_token").alias("token_hash")
    )
    outcomes = attempts.join(accounts, "email", "left").withColumn("outcome", outcome)
    return outcomes.select("seq", "ts", "outcome", *session_columns)


def with_session_tokens(tokens: DataFrame, sessions: DataFrame) -> DataFrame:
    """Append the sessions' tokens as unrevoked rows, deduplicating by hash and skipping existing tokens."""
    issued_tokens = sessions.where("token_hash IS NOT NULL").selectExpr(
        "seq",
        "user_id",
        "token_hash",
        "refresh_expires_at AS expires_at",
        "false AS revoked",
        "ts AS created_at",
    )
    return tokens.unionByName(
        first_per_key(issued_tokens, ["token_hash"])
        .join(tokens, "token_hash", "left_anti")
        .drop("seq")
    )


def apply_revocations(tokens: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply logout and revoke_all calls to the tokens, recording the revoking call in `revoked_seq`."""
    logouts = calls.where("op = 'logout'").withColumn("token_hash", sha256("token"))
    revoked_seq = when(~col("revoked"), least("logout_seq", "sweep_seq"))
    return (
        tokens.join(
            aggregate_by_key(logouts, ["token_hash"], logout_seq=F.min("seq")),
            "token_hash",
            "left",
        )
        .join(
            aggregate_by_key(
                calls.where("op = 'revoke_all'"), ["user_id"], sweep_seq=F.min("seq")
            ),
            "user_id",
            "left",
        )
        .withColumns(
            {
                "revoked": col("revoked") | revoked_seq.isNotNull(),
                "revoked_seq": revoked_seq,
            }
        )
        .drop("logout_seq", "sweep_seq")
    )


def with_revoked_count(calls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each call's `seq` and `op` with the number of tokens it revoked, matched on `revoked_seq`."""
    counts = aggregate_by_key(
        tokens, ["revoked_seq"], tokens=count("*")
    ).withColumnRenamed("revoked_seq", "seq")
    return calls.join(counts, "seq", "left").select(
        "seq", "op", zero_if_null("tokens").alias("revoked_count")
    )


def get_session_outcomes(calls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Derive each session call's outcome from the token table returned by `replay_sessions`."""
    issued_tokens = tokens.where("issued_seq IS NOT NULL").selectExpr(
        "issued_seq AS seq", "token_hash AS issued_hash"
    )
    outcome = (
        when(isnotnull("issued_hash"), "ISSUED")
        .when(col("op").isin("login", "refresh"), "REFUSED")
        .when(col("revoked_count") > 0, "REVOKED")
        .otherwise("NO_OP")
    )
    return (
        with_revoked_count(calls, tokens)
        .join(issued_tokens, "seq", "left")
        .withColumn("outcome", outcome)
    )


def replay_sessions(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the final token table after interleaved login, refresh, logout and revoke_all calls.

    A refresh call has no user ID and succeeds only if the call that issued its token succeeded. Instead
    of processing calls sequentially, this finds the first use of each candidate token, assuming it was
    issued, which links tokens into rotation chains. A chain is valid if its root is a stored or login
    token, and it ends at the user's next revoke_all.
    """
    candidates = materialize(_build_candidate_tokens(calls, accounts))
    first_uses = materialize(
        _find_first_token_uses(candidates, calls.where("op = 'logout'"))
    )
    rotations = first_uses.where("successor IS NOT NULL").selectExpr(
        "successor AS node", "token_hash AS parent", "seq"
    )
    chains = find_roots(rotations, order="seq").selectExpr("node AS token_hash", "root")
    root_tokens = candidates.where("origin != 'REFRESH'").selectExpr(
        "token_hash AS root", "user_id", "issued_seq"
    )
    root_tokens = with_next_event(
        root_tokens,
        calls.where("op = 'revoke_all'").select("user_id", "seq"),
        "user_id",
        "issued_seq",
    )

    revoked_seq = when(~col("revoked"), least("seq", "sweep_seq"))
    return (
        candidates.drop("user_id")
        .join(first_uses, "token_hash", "left")
        .join(chains, "token_hash", "left")
        .withColumn("root", coalesce("root", "token_hash"))
        .join(
            root_tokens.selectExpr("root", "user_id", "next.seq AS sweep_seq"), "root"
        )
        .where(~is_true(col("issued_seq") > col("sweep_seq")))
        .withColumns(
            {
                "revoked": col("revoked") | revoked_seq.isNotNull(),
                "revoked_seq": revoked_seq,
            }
        )
        .select(
            "token_hash",
            "user_id",
            "expires_at",
            "origin",
            "revoked",
            "revoked_seq",
            "issued_seq",
            "created_at",
        )
    )


def _build_candidate_tokens(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Union stored tokens, tokens from successful logins, and tokens that refreshing `parent` would issue."""
    stored_tokens = extract_refresh_tokens(accounts).withColumn("origin", lit("STORED"))
    requested_tokens = calls.where(
        "op IN ('login', 'refresh') AND new_token IS NOT NULL"
    ).select(
        sha256("new_token").alias("token_hash"),
        sha256("token").alias("parent"),
        when(col("op") == "login", "LOGIN").otherwise("REFRESH").alias("origin"),
        col("seq").alias("issued_seq"),
        col("ts").alias("created_at"),
        add_duration("ts", REFRESH_LIFETIME).alias("expires_at"),
        lit(False).alias("revoked"),
        when((col("op") == "login") & col("password_ok"), col("email")).alias("email"),
    )
    new_tokens = first_per_key(requested_tokens, ["token_hash"], "issued_seq").join(
        stored_tokens, "token_hash", "left_anti"
    )
    eligible_accounts = accounts.where("enabled AND email_verified").select(
        "email", "user_id"
    )
    new_candidates = new_tokens.join(eligible_accounts, "email", "left").where(
        "origin = 'REFRESH' OR user_id IS NOT NULL"
    )
    return union_by_name(stored_tokens, new_candidates.drop("email"))


def _find_first_token_uses(candidates: DataFrame, logouts: DataFrame) -> DataFrame:
    """Return the `seq` of each token's first logout or unexpired refresh after issuance, and any `successor`."""
    refreshes = candidates.where("origin = 'REFRESH'").selectExpr(
        "parent AS token_hash",
        "issued_seq AS seq",
        "created_at AS ts",
        "token_hash AS successor",
    )
    uses = union_by_name(
        refreshes, logouts.select(sha256("token").alias("token_hash"), "seq")
    )
    valid_uses = uses.join(candidates.where("NOT revoked"), "token_hash").where(
        "(issued_seq IS NULL OR seq > issued_seq) AND (successor IS NULL OR ts <= expires_at)"
    )
    return first_per_key(
        valid_uses.select("token_hash", "seq", "successor"), ["token_hash"]
    )
