"""Tests for how order pagination distributes rows across tasks."""

import re

from backshop.orders.jobs import serve_order_pages
from tests.support import ADAPTIVE_BROADCAST_CONF, session_with


def test_pages_join_on_position_to_avoid_reading_all_user_orders_in_one_task(
    spark, awkward_dir, capsys
):
    pages = serve_order_pages(session_with(spark, ADAPTIVE_BROADCAST_CONF), awkward_dir)
    assert any(page.order_ids for page in pages.collect())
    pages.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        re.search(r"SortMergeJoin.*place#", plan) and "AQEShuffleRead local" not in plan
    )
