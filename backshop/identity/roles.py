"""Profile roles, role changes and their replication to login accounts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    map_from_entries,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from backshop.functions.access import ROLES, USER
from backshop.functions.logic import is_true, null_unless, zero_if_null
from backshop.functions.text import to_sorted_set, is_blank, format_set
from backshop.operators.keyed import aggregate_by_key, union_by_name
from backshop.operators.running import latest, with_running_aggregates


def get_profile_roles(accounts: DataFrame) -> DataFrame:
    """Return the profile `roles` of every user who has a profile."""
    return accounts.where("profile_roles IS NOT NULL").select(
        "user_id", to_sorted_set("profile_roles").alias("roles")
    )


def evaluate_role_calls(
    calls: DataFrame,
    profiles: DataFrame,
    is_invalid: Callable[[Column], Column] = is_blank,
) -> DataFrame:
    """Compute the `outcome` and the user's resulting `roles` for each add_role and remove_role call.

    Membership in a known role is determined by the latest call for that role. Unknown roles cannot be
    granted, so existing ones remain until their first removal. Neither case depends on earlier outcomes.
    """
    role = col("role")
    is_grant = col("op") == "add_role"
    calls = calls.select("seq", "ts", "op", "user_id", "role")
    previous_grant_flags = {
        name: latest(when(role == name, is_grant), before=True) for name in ROLES
    }

    removals = calls.where(~is_grant & ~role.isin(*ROLES) & ~is_invalid(role))
    removals = aggregate_by_key(removals, ["user_id", "role"], seq=F.min("seq"))
    effective_removals = removals.join(profiles, "user_id").where(
        array_contains("roles", role)
    )
    removals_by_user = aggregate_by_key(
        effective_removals,
        ["user_id"],
        lost_at=map_from_entries(collect_list(struct("role", "seq"))),
    )

    known_roles = [
        when(coalesce(name, array_contains("roles", name)), name) for name in ROLES
    ]
    unknown_roles = F.filter(
        "roles",
        lambda name: ~name.isin(*ROLES)
        & ~is_true(try_element_at("lost_at", name) < col("seq")),
    )
    outcome = (
        when(is_invalid(role), "INVALID")
        .when(isnull("roles"), "UNKNOWN_USER")
        .when(array_contains("held", role) == is_grant, "NO_OP")
        .when(is_grant & ~role.isin(*ROLES), "BAD_ROLE")
        .otherwise("CHANGED")
    )
    updated_roles = (
        when(col("outcome") != "CHANGED", col("held"))
        .when(is_grant, sort_array(array_append("held", role)))
        .otherwise(array_except("held", array(role)))
    )
    return (
        with_running_aggregates(calls, ["user_id"], ["seq"], **previous_grant_flags)
        .join(profiles.join(removals_by_user, "user_id", "left"), "user_id", "left")
        .withColumn("held", to_sorted_set(concat(array(*known_roles), unknown_roles)))
        .withColumn("outcome", outcome)
        .select(
            "seq",
            "ts",
            "user_id",
            "outcome",
            *null_unless(col("outcome") != "INVALID", roles=updated_roles),
        )
    )


def replicate_role_changes(
    accounts: DataFrame, changes: DataFrame, notification_log: DataFrame
) -> DataFrame:
    """Return each account with its profile and account roles overwritten by its latest role change, if any.

    Profiles start without roles, so the first grant can drop the account's default role, flagged as `lost_user_role`.
    Each user gets at most one role-change email. `mailed_roles` holds the roles for that email, or null if none is due.
    """
    changes_by_user = aggregate_by_key(
        changes,
        ["user_id"],
        changes=count("*"),
        first=min_by("roles", "seq"),
        last=max_by("roles", "seq"),
    )
    notified_users = notification_log.where("type = 'ROLE_CHANGED'").selectExpr(
        "reference_id AS user_id", "true AS mailed"
    )
    lost_user_role = is_true(
        array_contains("roles", USER) & ~array_contains("last", USER)
    )
    return (
        accounts.join(changes_by_user, "user_id", "left")
        .join(notified_users, "user_id", "left")
        .select(
            "user_id",
            "email",
            zero_if_null("changes").alias("changes"),
            coalesce("last", to_sorted_set("profile_roles")).alias("profile_roles"),
            coalesce("last", to_sorted_set("roles")).alias("account_roles"),
            lost_user_role.alias("lost_user_role"),
            *null_unless(isnull("mailed"), mailed_roles="first"),
        )
    )


def get_latest_roles(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account with the `roles` of its user.role-changed record of the highest `seq`, or else its own.

    This is one aggregate, so both arguments may be streams.
    """
    initial_roles = accounts.selectExpr("user_id", "roles", "0 AS records")
    role_history = union_by_name(
        initial_roles, records.selectExpr("user_id", "roles", "1 AS records", "seq")
    )
    latest_record = F.max(struct("seq", to_sorted_set("roles").alias("roles"))).alias(
        "latest"
    )
    users = role_history.groupBy("user_id").agg(
        latest_record,
        F.sum("records").alias("records"),
        F.min("records").alias("fewest"),
    )
    return users.where("fewest = 0").selectExpr(
        "user_id", "latest.roles", "records", "latest.seq AS last_seq"
    )


def compare_profile_and_account_roles(accounts: DataFrame) -> DataFrame:
    """Compare each profile's roles with its account's roles and list those missing from either side."""
    return accounts.where("profile_roles IS NOT NULL").select(
        "user_id",
        "email",
        format_set("profile_roles").alias("profile_roles"),
        format_set("roles").alias("account_roles"),
        format_set(array_except("profile_roles", "roles")).alias("only_in_profile"),
        format_set(array_except("roles", "profile_roles")).alias("only_in_account"),
        (to_sorted_set("profile_roles") == to_sorted_set("roles")).alias("in_sync"),
    )
