"""Streaming jobs for accounts, profiles and roles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from backshop.identity import consumers
from backshop.identity.profiles import evaluate_user_created_events, build_profiles
from backshop.identity.roles import get_latest_roles
from backshop.notifications.consumers import queue_mails
from backshop.operators.keyed import union_by_name
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import (
    USER_CREATED,
    USER_ROLE_CHANGED,
    complete,
    read_topic_stream,
    get_incomplete_records,
    select_topic_records,
)
from backshop.streaming.merging import OrderedMerge
from backshop.streaming.runner import (
    CATCH_UP,
    StreamPipeline,
    TriggerConfig,
    run_stream,
)
from backshop.streaming.tables import StateTable, initialize_tables, run_with_tables


def create_profiles_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Create a profile with no roles for each new user in the user-created events, enforcing unique emails.

    Inserts into `profiles` and `taken_emails`, and appends to `outcomes` and `rejects`. Returns the outcome
    of every complete record.
    """
    inputs = Inputs(spark, input_dir)
    output = Output(spark, output_dir)
    profiles_table, emails_table = consumers.build_profile_tables(
        inputs, editable=False
    )

    def process_batch(
        batch: DataFrame,
        commit: Commit,
        existing_profiles: DataFrame,
        existing_emails: DataFrame,
    ) -> None:
        valid_records = complete(batch, USER_CREATED)
        outcomes = evaluate_user_created_events(
            valid_records.select("seq", "ts", "user_id", "email"),
            existing_profiles,
            existing_emails,
        )
        outcomes = commit.append("outcomes", outcomes).result()
        new_profiles = build_profiles(outcomes.where("outcome = 'CREATED'"))
        profiles_table.upsert(commit, new_profiles)
        emails_table.upsert(commit, new_profiles)
        email_conflicts = valid_records.join(
            outcomes.where("outcome = 'EMAIL_TAKEN'").selectExpr(
                "seq", "outcome AS rejection"
            ),
            "seq",
        )
        commit.append(
            "rejects",
            union_by_name(get_incomplete_records(batch, USER_CREATED), email_conflicts),
        )

    records = select_topic_records(
        source or inputs.stream("topic_events", pace.files_per_batch), USER_CREATED
    )
    run_with_tables(
        records,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        profiles_table,
        emails_table,
    )
    return output.read("outcomes").drop("ts")


def sync_roles_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Replace each account's roles with the set in its latest role record; an empty set clears them.

    Initializes from `opening_roles`, maintains `account_roles` and appends to `rejects`. Returns `account_roles`.
    """
    inputs = Inputs(spark, input_dir)
    output = Output(spark, output_dir)
    initial_roles_table = StateTable(
        "opening_roles",
        ["user_id"],
        inputs.table("accounts").select("user_id", "roles"),
        insert_only=True,
    )

    def process_batch(
        batch: DataFrame, commit: Commit, updated_roles: DataFrame
    ) -> None:
        commit.append("account_roles", updated_roles, keys=["user_id"])
        unmatched = complete(batch, USER_ROLE_CHANGED).join(
            updated_roles, "user_id", "left_anti"
        )
        unmatched = unmatched.withColumn("rejection", lit("UNKNOWN_USER"))
        commit.append(
            "rejects",
            union_by_name(get_incomplete_records(batch, USER_ROLE_CHANGED), unmatched),
        )

    initialize_tables(output, initial_roles_table)
    records = select_topic_records(
        source or inputs.stream("topic_events", pace.files_per_batch), USER_ROLE_CHANGED
    )
    latest_roles = get_latest_roles(
        complete(records, USER_ROLE_CHANGED), output.follow(initial_roles_table.name)
    )
    run_stream(records, process_batch, output, checkpoint_dir, pace, latest_roles)
    return output.read("account_roles").withColumn("roles", array_join("roles", ","))


def linked_user_streams(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    end_of_input: bool = False,
    only: str | None = None,
    source: DataFrame | None = None,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Run the registration, profile (with role edits), account sync and email streams, linked only by topics.

    They write to the `registration`, `profiles`, `accounts` and `mails` directories. Two more streams, `edits`
    and `news`, merge their sources in order, so trailing rows are buffered until all sources catch up or
    `end_of_input` is set (implied when there is no `output_dir`). `only` is a comma-separated subset of streams
    to run, and requires that every stream has run before. Returns each user's account and profile roles, with
    their role change and email counts so far.
    """
    inputs = Inputs(spark, input_dir)
    pipeline = StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    calls = calls or inputs.stream("service_calls", pace.files_per_batch)
    user_created_sources = {
        "announced": source or inputs.stream("topic_events", pace.files_per_batch),
        "registered": read_topic_stream(
            spark, pipeline.folder("registration"), USER_CREATED
        ),
    }
    user_created_filter = f"topic = '{USER_CREATED}'"
    publishers = {"registered": "registration", "changed": "profiles"}
    call_sources = {"asked": calls.select("seq", "op", "ts", "user_id", "role")}
    profile_events = OrderedMerge(
        pipeline,
        "edits",
        user_created_sources | call_sources,
        f"{user_created_filter} OR {consumers.ROLE_EDIT_FILTER}",
        publishers,
    )
    role_change_sources = {
        "changed": read_topic_stream(
            spark, pipeline.folder("profiles"), USER_ROLE_CHANGED
        )
    }
    user_events = OrderedMerge(
        pipeline,
        "news",
        user_created_sources | role_change_sources,
        f"{user_created_filter} OR source = 'changed'",
        publishers,
    )

    # Externally created users get a profile and emails, but no account.
    account_events = user_events.follow().where("source != 'announced'")
    input_ended = end_of_input or output_dir is None
    streams = {
        "registration": lambda: consumers.register_users(
            calls, inputs, *pipeline.place("registration")
        ),
        "edits": partial(profile_events.run, input_ended),
        "profiles": lambda: consumers.maintain_profiles(
            profile_events.follow_without_ties(), inputs, *pipeline.place("profiles")
        ),
        "news": partial(user_events.run, input_ended),
        "accounts": lambda: consumers.maintain_accounts(
            account_events, inputs, *pipeline.place("accounts")
        ),
        "mails": lambda: queue_mails(
            user_events.follow_without_ties(), inputs, *pipeline.place("mails")
        ),
    }
    pipeline.run(*(streams[name] for name in (only.split(",") if only else streams)))
    return consumers.summarize_users(
        *map(pipeline.output, ("accounts", "profiles", "mails"))
    )
