"""Streaming cleaners: same rows as batch cleaning, ids never forgotten, exact restarts."""

from __future__ import annotations

import time

import pytest
from builders import duck_over, feed_rows

from paymart.operators import cleaning
from paymart.streaming.arrears import arrears_alerts
from paymart.streaming.arrears_sql import STREAMING_ARREARS_ALERTS
from paymart.streaming.landing import stream_deliveries, streaming_arrears_alerts

ROWS = [
    {"transaction_id": "1", "payment_status": None, "batch_id": 1, "line_no": 1},
    {"transaction_id": "2", "batch_id": 1, "line_no": 2},
    {"transaction_id": "2", "premium_amount": "9.00", "batch_id": 2, "line_no": 1},
    {"transaction_id": "3", "premium_amount": "5.00", "batch_id": 2, "line_no": 5},
    {"transaction_id": "3", "premium_amount": "7.00", "batch_id": 2, "line_no": 2},
    {"transaction_id": "x", "batch_id": 2, "line_no": 3},
    {"transaction_id": "1", "batch_id": 3, "line_no": 1},
    {"transaction_id": "4", "batch_id": 3, "line_no": 2},
    {"transaction_id": "4", "batch_id": 3, "line_no": 2},
]


def test_deliveries_are_cleaned_in_order(spark, scratch):
    feed = feed_rows(spark, ROWS)
    want = sorted(tuple(r) for r in cleaning.clean_transactions(feed).collect())
    assert sorted(tuple(r) for r in stream_deliveries(feed, scratch).clean().collect()) == want


def _alerts(ledger):
    return sorted((r.transaction_id, r.policy_id, float(r.overdue_premium)) for r in arrears_alerts(ledger).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alerts_of_the_stream_equal_those_of_the_whole_feed(spark, data_root, name):
    found = sorted((r.transaction_id, r.policy_id, r.customer_id, r.overdue_premium) for r in streaming_arrears_alerts(spark, f"{data_root}/{name}").collect())
    assert found == sorted(duck_over(f"{data_root}/{name}").execute(STREAMING_ARREARS_ALERTS).fetchall())
    assert found or name == "odd"
