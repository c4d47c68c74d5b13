"""Streaming consumers for the user lifecycle that communicate only through the two user topics.

Each consumer accepts any stream, such as a topic published by a batch job, and stores its tables and checkpoint in
its own output directory. Every record carries the `seq` of the originating call.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, max_by

from backshop.functions.access import USER
from backshop.functions.logic import is_true, zero_if_null
from backshop.functions.text import to_sorted_set, format_set
from backshop.functions.times import add_duration
from backshop.identity.profiles import evaluate_user_created_events, build_profiles
from backshop.identity.registration import (
    VERIFICATION_LIFETIME,
    new_accounts,
    registration_error,
)
from backshop.identity.roles import evaluate_role_calls
from backshop.operators.keyed import (
    first_per_key,
    last_per_key,
    aggregate_by_key,
    union_by_name,
    add_missing_columns,
)
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import (
    USER_CREATED,
    USER_ROLE_CHANGED,
    complete,
    encode,
    get_incomplete_records,
    select_topic_records,
)
from backshop.streaming.merging import record_progress, restore_source_seq
from backshop.streaming.runner import TriggerConfig
from backshop.streaming.tables import StateTable, run_with_tables

ROLE_EDIT_FILTER = "op IN ('add_role', 'remove_role')"


def build_profile_tables(
    inputs: Inputs, editable: bool
) -> tuple[StateTable, StateTable]:
    """Build the `profiles` and `taken_emails` state tables, seeded from accounts that have a profile."""
    accounts = inputs.table("accounts").where("profile_roles IS NOT NULL")
    profiles = accounts.selectExpr(
        "user_id", "email", "profile_roles AS roles", "created_at"
    )
    return (
        StateTable("profiles", ["user_id"], profiles, insert_only=not editable),
        StateTable(
            "taken_emails",
            ["email"],
            accounts.select("email", "user_id"),
            insert_only=True,
        ),
    )


def register_users(
    calls: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Announce on `user.created` each valid register call whose id and email are free; the rest go to `rejects`."""
    accounts = inputs.table("accounts")
    id_table, email_table = (
        StateTable(f"taken_{key}s", [key], accounts.select(key), insert_only=True)
        for key in ("user_id", "email")
    )
    register_filter = "op = 'register'"

    def process_batch(
        batch: DataFrame, commit: Commit, taken_ids: DataFrame, taken_emails: DataFrame
    ) -> None:
        requests = batch.where(register_filter).withColumn(
            "reason", registration_error()
        )
        outcomes = materialize(
            evaluate_user_created_events(
                requests.where("reason IS NULL"), taken_ids, taken_emails
            )
        )
        invalid = requests.where("reason IS NOT NULL").withColumn(
            "outcome", lit("INVALID")
        )
        rejects = union_by_name(invalid, outcomes.where("outcome != 'CREATED'")).drop(
            "new_token"
        )
        commit.append("rejects", rejects.withColumnRenamed("outcome", "rejection"))

        new_users = outcomes.where("outcome = 'CREATED'").withColumnRenamed(
            "new_token", "verification_token"
        )
        commit.append(
            USER_CREATED,
            encode(new_users.withColumn("roles", lit([USER])), USER_CREATED),
        )
        id_table.upsert(commit, new_users)
        email_table.upsert(commit, new_users)
        record_progress(commit, batch, new_users)

    calls = calls.select(
        "seq", "op", "ts", "user_id", "email", "password_length", "new_token"
    )
    run_with_tables(
        calls,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        id_table,
        email_table,
        asking=calls.where(register_filter),
    )


def maintain_profiles(
    records: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Create `profiles` from user.created records, edit them by any role calls, and publish `user.role-changed`."""
    profile_table, email_table = build_profile_tables(inputs, editable=True)

    def process_batch(
        batch: DataFrame,
        commit: Commit,
        existing_profiles: DataFrame,
        taken_emails: DataFrame,
    ) -> None:
        user_events = complete(batch, USER_CREATED).select(
            "seq", "ts", "user_id", "email"
        )
        user_outcomes = materialize(
            evaluate_user_created_events(user_events, existing_profiles, taken_emails)
        )
        new_users = user_outcomes.where("outcome = 'CREATED'")
        profiles = materialize(
            union_by_name(
                existing_profiles, build_profiles(new_users, "seq AS created_seq")
            )
        )
        email_table.upsert(commit, new_users)

        calls = batch.where(ROLE_EDIT_FILTER).join(
            profiles.select("user_id", "created_seq"), "user_id", "left"
        )
        is_before_creation = is_true(col("seq") < col("created_seq"))
        role_sets = profiles.select("user_id", to_sorted_set("roles").alias("roles"))
        role_outcomes = materialize(
            evaluate_role_calls(
                calls.where(~is_before_creation), role_sets, is_invalid=isnull
            )
        )
        changes = restore_source_seq(role_outcomes.where("outcome = 'CHANGED'"))
        commit.append(USER_ROLE_CHANGED, encode(changes, USER_ROLE_CHANGED))
        upserts = profiles.join(
            aggregate_by_key(changes, ["user_id"], edited=max_by("roles", "seq")),
            "user_id",
            "left",
        )
        upserts = upserts.where("created_seq IS NOT NULL OR edited IS NOT NULL")
        profile_table.upsert(
            commit, upserts.withColumn("roles", coalesce("edited", "roles"))
        )

        early_calls = calls.where(is_before_creation).selectExpr(
            "seq", "ts", "user_id", "'UNKNOWN_USER' AS outcome"
        )
        failures = union_by_name(user_outcomes, role_outcomes, early_calls).where(
            "outcome NOT IN ('CREATED', 'EXISTS', 'CHANGED', 'NO_OP')"
        )
        rejects = union_by_name(
            get_incomplete_records(batch, USER_CREATED),
            failures.withColumnRenamed("outcome", "rejection"),
        )
        commit.append("rejects", restore_source_seq(rejects))
        record_progress(commit, batch, changes)

    run_with_tables(
        add_missing_columns(records, "op string, role string"),
        process_batch,
        output,
        checkpoint_dir,
        pace,
        profile_table,
        email_table,
    )


def maintain_accounts(
    records: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Maintain the full `accounts` table by upserting newly registered users and each account's latest roles."""
    account_table = StateTable(
        "accounts",
        ["user_id"],
        add_missing_columns(inputs.table("accounts"), "roles_seq bigint"),
    )

    def process_batch(
        batch: DataFrame, commit: Commit, existing_accounts: DataFrame
    ) -> None:
        new_users = first_per_key(complete(batch, USER_CREATED), ["user_id"]).join(
            existing_accounts, "user_id", "left_anti"
        )
        new_users = new_users.withColumn(
            "token_expires_at", add_duration("ts", VERIFICATION_LIFETIME)
        )
        accounts = materialize(
            union_by_name(
                existing_accounts,
                new_accounts(new_users, "seq AS roles_seq", "true AS is_new"),
            )
        )

        changes = complete(batch, USER_ROLE_CHANGED)
        changes = changes.join(
            accounts.selectExpr("user_id", "roles_seq", "is_new", "true AS known"),
            "user_id",
            "left",
        )
        unmatched = changes.where("known IS NULL OR is_new AND seq < roles_seq").select(
            batch.columns
        )
        incomplete = get_incomplete_records(batch, USER_CREATED, USER_ROLE_CHANGED)
        commit.append(
            "rejects",
            union_by_name(
                incomplete, unmatched.withColumn("rejection", lit("UNKNOWN_USER"))
            ),
        )

        newer_changes = changes.where(~is_true(col("seq") <= col("roles_seq")))
        latest_changes = last_per_key(
            newer_changes.select(
                "user_id", "seq", "ts", to_sorted_set("roles").alias("new")
            ),
            ["user_id"],
        )
        column_mapping = {
            "roles": "new",
            "profile_roles": "new",
            "roles_seq": "seq",
            "updated_at": "ts",
        }
        upserts = accounts.join(latest_changes, "user_id", "left").where(
            "is_new OR new IS NOT NULL"
        )
        account_table.upsert(
            commit,
            upserts.withColumns(
                {
                    target: coalesce(source, target)
                    for target, source in column_mapping.items()
                }
            ),
        )

    run_with_tables(
        select_topic_records(records, USER_CREATED, USER_ROLE_CHANGED),
        process_batch,
        output,
        checkpoint_dir,
        pace,
        account_table,
    )


def summarize_users(
    account_output: Output, profile_output: Output, email_output: Output
) -> DataFrame:
    """Return each user's account and profile roles, with counts of published role changes and queued emails."""
    changes = profile_output.read(USER_ROLE_CHANGED).withColumnRenamed("key", "user_id")
    return (
        account_output.read("accounts")
        .select("user_id", format_set("roles").alias("account_roles"))
        .join(
            profile_output.read("profiles").select(
                "user_id", format_set("roles").alias("profile_roles")
            ),
            "user_id",
            "full",
        )
        .join(
            aggregate_by_key(changes, ["user_id"], changes=count("*")),
            "user_id",
            "left",
        )
        .join(
            aggregate_by_key(
                email_output.read("outbox"), ["user_id"], mails=count("*")
            ),
            "user_id",
            "left",
        )
        .withColumns(
            {
                "changes": zero_if_null("changes"),
                "mails": zero_if_null("mails").cast("int"),
            }
        )
    )
