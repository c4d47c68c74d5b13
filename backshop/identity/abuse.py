"""Account abuse detection: brute-force login attempts and refresh token reuse."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from backshop.functions.logic import is_true
from backshop.functions.text import is_blank, sha256
from backshop.functions.times import micros
from backshop.operators.graphs import find_roots
from backshop.operators.keyed import distinct_keys, union_by_name
from backshop.operators.running import latest, with_running_aggregates
from backshop.operators.runs import runs
from backshop.plans.lineage import materialize

BURST_GAP = timedelta(minutes=5)
MIN_BURST_FAILURES = 5


def detect_failure_bursts(
    logins: DataFrame,
    accounts: DataFrame,
    max_gap: timedelta = BURST_GAP,
    min_failures: int = MIN_BURST_FAILURES,
) -> DataFrame:
    """Sessionize failed logins by email into bursts with at most `max_gap` between consecutive failures.

    A burst is flagged as `guessed` if a correct password was submitted during it or within `max_gap` after it.
    """
    attempts = logins.where(~is_blank("email")).select(
        "email", "password_ok", unix_micros("ts").alias("tick")
    )
    failures = attempts.where(~is_true("password_ok"))
    bursts = runs(
        failures, ["email"], col("tick"), micros(max_gap), failures=(F.sum, lit(1))
    )
    bursts = materialize(bursts.where(col("failures") >= min_failures))

    successes = attempts.where("password_ok").join(
        distinct_keys(bursts, "email"), "email", "left_semi"
    )
    timeline = union_by_name(
        successes, bursts.withColumn("tick", col("last_tick") + micros(max_gap))
    )
    last_success = latest(when(col("password_ok"), col("tick")))
    return (
        with_running_aggregates(
            timeline, ["email"], ["tick", "failures"], last_success=last_success
        )
        .where("failures IS NOT NULL")
        .join(accounts.select("email", "user_id"), "email", "left")
        .select(
            "email",
            timestamp_micros("first_tick").alias("started_at"),
            timestamp_micros("last_tick").alias("ended_at"),
            "failures",
            "user_id",
            is_true(col("last_success") >= col("first_tick")).alias("guessed"),
        )
    )


def summarize_token_families(refresh_calls: DataFrame) -> DataFrame:
    """Return one row per token rotation tree with its size, depth, time span and `reused` token count.

    A call adds an edge from the old token to the new one only if it is the new token's first
    occurrence. This prevents cycles and nodes with multiple parents.
    """
    rotations = refresh_calls.where("token != new_token").select(
        "seq", "ts", sha256("token").alias("old"), sha256("new_token").alias("new")
    )
    occurrences = rotations.selectExpr(
        "seq", "ts", "stack(2, old, NULL, new, old) AS (node, parent)"
    )
    tokens = materialize(
        occurrences.groupBy("node")
        .agg(
            F.min(struct("seq", "ts", "parent")).alias("first"),
            count_if(isnull("parent")).alias("presented"),
        )
        .select("node", "first.*", "presented")
    )
    rotated_at = when(isnotnull("parent"), col("ts"))
    return (
        tokens.join(
            find_roots(tokens.where("parent IS NOT NULL"), order="seq"), "node", "left"
        )
        .groupBy(coalesce("root", "node").alias("root_hash"))
        .agg(
            count("*").alias("tokens"),
            F.max("depth").alias("depth"),
            count_if(col("presented") > 1).alias("reused"),
            F.min(rotated_at).alias("first_at"),
            F.max(rotated_at).alias("last_at"),
        )
        .where("tokens > 1")
    )
