"""Profile creation from user.created events, enforcing unique user IDs and emails."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from backshop.operators.graphs import match_greedily


def evaluate_user_created_events(
    records: DataFrame, taken_ids: DataFrame, taken_emails: DataFrame
) -> DataFrame:
    """Give each complete user.created record its `outcome`: EXISTS, EMAIL_TAKEN or CREATED.

    `with_profile` and `taken_emails` hold the `user_id` and `email` values of existing profiles. A
    refused record leaves its user free for a later one, which may in turn block someone else's, so
    the new profiles are a first-come matching of users to emails.
    """
    candidates = records.join(taken_ids, "user_id", "left_anti").join(
        taken_emails, "email", "left_anti"
    )
    created = match_greedily(candidates, "user_id", "email").selectExpr(
        "user_id", "seq AS created_seq"
    )
    outcome = (
        when(col("stored") | (col("created_seq") < col("seq")), "EXISTS")
        .when(col("created_seq") == col("seq"), "CREATED")
        .otherwise("EMAIL_TAKEN")
    )
    return (
        records.join(
            taken_ids.selectExpr("user_id", "true AS stored"), "user_id", "left"
        )
        .join(created, "user_id", "left")
        .select(*records.columns, outcome.alias("outcome"))
    )


def build_profiles(users: DataFrame, *extra_exprs: str) -> DataFrame:
    """Build a profile per user, plus any `extra_exprs`. Profile roles start empty regardless of account roles."""
    return users.selectExpr(
        "user_id",
        "email",
        "CAST(array() AS array<string>) AS roles",
        "ts AS created_at",
        *extra_exprs
    )
