"""Detect stale access: the gateway trusts token claims until expiry, even if the account has changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, coalesce, col, isnull, size, when

from backshop.functions.logic import null_unless
from backshop.functions.text import format_set
from backshop.operators.keyed import union_by_name
from backshop.operators.running import latest, with_running_aggregates
from backshop.plans.lineage import materialize
from backshop.sources.topics import USER_ROLE_CHANGED, complete
from backshop.traffic.callers import with_claims


def find_stale_requests(
    log: DataFrame, accounts: DataFrame, role_records: DataFrame
) -> DataFrame:
    """Return distinct requests with a valid token but an unknown user, disabled account or stale role.

    The reason is reported in `finding`. Account roles come from an as-of join to the latest role record
    at or before the request time, falling back to the stored roles.
    """
    authenticated = with_claims(
        log.select("request_id", "ts", "claims_json").dropna().distinct()
    ).where("verdict = 'VALID'")
    requests = authenticated.selectExpr(
        "request_id", "ts", "subject", "roles AS claimed"
    )
    role_changes = complete(role_records, USER_ROLE_CHANGED)
    timeline = materialize(
        union_by_name(
            requests,
            role_changes.selectExpr(
                "user_id AS subject", "ts", "seq", "(ts, roles) AS own"
            ),
        )
    )
    # Role records have a null request_id, so they sort before requests with the same timestamp.
    with_latest_roles = with_running_aggregates(
        timeline, ["subject"], ["ts", "request_id", "seq"], change=latest(col("own"))
    )

    stale_roles = array_except("claimed", coalesce("change.roles", "roles"))
    finding = (
        when(isnull("enabled"), "UNKNOWN_USER")
        .when(~col("enabled"), "DISABLED")
        .when(size(stale_roles) > 0, "STALE_ROLE")
    )
    detail_columns = null_unless(
        finding == "STALE_ROLE",
        stale_roles=format_set(stale_roles),
        changed_at="change.ts",
    )
    return (
        with_latest_roles.where("request_id IS NOT NULL")
        .join(
            accounts.selectExpr("user_id AS subject", "enabled", "roles"),
            "subject",
            "left",
        )
        .select("request_id", "subject", finding.alias("finding"), *detail_columns)
        .where("finding IS NOT NULL")
    )
