"""Example-based tests for onboarding and long refresh token chains. All tokens and addresses are synthetic."""

from datetime import UTC, datetime, timedelta

from backshop.identity.jobs import session_ledger, user_onboarding
from tests.replay.common import digest
from tests.support import add_rows, collect_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
DAY = timedelta(days=1)


def assign_seq(*calls):
    return [{"seq": seq, "ts": NOON} | call for seq, call in enumerate(calls)]


def test_unexpired_verification_succeeds_after_an_expired_attempt(spark, tmp_path):
    login = {"op": "login", "email": "a@shop.example", "password_ok": True}
    calls = assign_seq(
        {"op": "verify_email", "token": "t"},
        {
            "op": "register",
            "email": "a@shop.example",
            "user_id": "a",
            "password_length": 8,
            "new_token": "t",
        },
        {
            "op": "verify_email",
            "token": "t",
            "ts": NOON + DAY + timedelta(microseconds=1),
        },
        login,
        {"op": "verify_email", "token": "t", "ts": NOON + DAY},
        login | {"ts": NOON + 2 * DAY},
    )
    assert collect_rows(
        user_onboarding(spark, add_rows(tmp_path, service_calls=calls))
    ) == [("a@shop.example", "a", NOON, NOON + DAY, NOON + 2 * DAY, 1, "ACTIVE")]
