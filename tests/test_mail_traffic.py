"""Tests for the number of shuffles needed to build the mail outbox."""

import re

from backshop.notifications.notices import find_new_mails, extract_notices
from backshop.sources.inputs import Inputs, empty_table
from tests.support import LARGE_DATA_CONF, session_with


def test_duplicate_and_already_logged_mails_are_dropped_in_one_shuffle(
    spark, awkward_dir, capsys
):
    inputs = Inputs(session_with(spark, LARGE_DATA_CONF), awkward_dir)
    addresses = empty_table(inputs.spark, "user_id string, email string")
    find_new_mails(
        extract_notices(inputs.table("topic_events")),
        addresses,
        inputs.table("notifications"),
    ).explain()
    # Expect one shuffle for the mails and one for the notification log.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*reference_id", capsys.readouterr().out
            )
        )
        == 2
    )
