"""Example-based tests for rates, quantiles, streaming alerts, anomaly detection and log filtering."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from backshop.monitoring.alerts import AlertRule
from backshop.monitoring.jobs import counter_rate, latency_quantile, metric_anomalies
from backshop.monitoring.logs import get_trace_lines
from backshop.monitoring.signals import CONSUMER_LAG, REQUEST_BUCKETS
from backshop.monitoring.streams import alert_stream, live_alerting_stream
from backshop.notifications.history import filter_by_mail_keys, filter_by_recipients
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from tests.support import Tables, add_rows, assert_same_rows, frame, collect_rows


def at(step):
    return datetime(2025, 3, 3, 12, tzinfo=UTC) + step * timedelta(seconds=15)


def make_series(metric, values, labels="", first_step=0, instance="h1"):
    series_key = {
        "metric": metric,
        "application": "orders",
        "instance": instance,
        "labels": labels,
    }
    return [
        series_key | {"ts": at(step), "value": float(value)}
        for step, value in enumerate(values, first_step)
    ]


def test_counter_rate_preserves_increase_across_reset(spark, tmp_path):
    rates = counter_rate(
        spark,
        add_rows(tmp_path, metric_samples=make_series("calls_total", [10, 25, 5])),
    )
    assert_same_rows(
        collect_rows(
            rates.where("range_seconds = 60"), "step", "samples", "resets", "rate"
        ),
        [
            (at(1), 2, 0, 1.0),
            (at(2), 3, 1, 20 / 30),
            (at(3), 3, 1, 20 / 30),
            (at(4), 2, 1, 5 / 15),
        ],
    )


def test_counter_rate_keeps_precision_after_large_spike(spark, tmp_path):
    spikes = [10.0**power for power in (0, 12, 15, 18, 300)]
    ramp = [tenths / 10 for tenths in range(7)]
    samples = [
        row
        for spike in spikes
        for row in make_series("calls_total", [0, spike, *ramp], f'x="{spike}"')
    ]
    rates = counter_rate(spark, add_rows(tmp_path, metric_samples=samples)).where(
        "range_seconds = 60"
    )
    # The window at step 4 starts with the spike; the window at step 8 starts after it.
    for step, rate in {4: 0.2 / 45, 8: 0.3 / 45}.items():
        assert_same_rows(
            collect_rows(rates.where(rates.step == at(step)), "rate"),
            [(rate,)] * len(spikes),
        )


def test_quantile_is_interpolated_within_bucket(spark, tmp_path):
    buckets = {"0.1": 90, "0.2": 100, "+Inf": 100}
    samples = [
        row
        for le, count in buckets.items()
        for row in make_series(REQUEST_BUCKETS, [0, count], f'le="{le}"')
    ]
    quantiles = collect_rows(
        latency_quantile(spark, add_rows(tmp_path, metric_samples=samples)),
        "p95_seconds",
    )
    assert_same_rows(quantiles, [(0.15,)] * 19)


def test_alert_emits_firing_and_resolved_events(spark, tmp_path):
    def run_and_collect(values, first_step):
        input_dir = add_rows(
            tmp_path / "in",
            metric_samples=make_series("up", values, first_step=first_step),
        )
        alert_stream(spark, input_dir, tmp_path / "out")
        return sorted(
            collect_rows(
                Output(spark, tmp_path / "out").read("alert_events"),
                "event",
                "fired_at",
                "resolved_at",
            )
        )

    assert run_and_collect([1, 0, 0, 0], 0) == []
    assert run_and_collect([0, 0, 0], 4) == [("FIRING", at(5), None)]
    assert run_and_collect([0, 1, 1], 7) == [
        ("FIRING", at(5), None),
        ("RESOLVED", at(5), at(8)),
    ]


def test_stale_series_alert_fires_and_resolves_as_event_time_advances(spark, tmp_path):
    for samples in (
        make_series("up", [0], instance="gone"),
        make_series("up", [1], first_step=400),
    ):
        alert_stream(
            spark, add_rows(tmp_path / "in", metric_samples=samples), tmp_path / "out"
        )
    events = collect_rows(
        Output(spark, tmp_path / "out").read("alert_events"),
        "event",
        "instance",
        "resolved_at",
    )
    assert_same_rows(events, [("FIRING", "gone", None), ("RESOLVED", "gone", at(20))])


def test_alert_rule_duration_must_be_multiple_of_step():
    with pytest.raises(ValueError, match="multiple of 15"):
        AlertRule("Odd", "up", "==", 0, 20, "warning")


def test_only_sustained_deviations_without_alerts_are_anomalies(spark, tmp_path):
    rng = random.Random(0)

    def make_noisy_values(baseline, anomaly_mean, anomaly_steps):
        return [
            rng.gauss(
                anomaly_mean if step in anomaly_steps else baseline, baseline / 20
            )
            for step in range(200)
        ]

    calls = make_noisy_values(50, 12, range(100, 120))
    samples = [
        *make_series(
            CONSUMER_LAG, make_noisy_values(100, 600, range(50, 60)), 'topic="creeping"'
        ),
        *make_series(
            CONSUMER_LAG,
            make_noisy_values(100, 5_000, range(50, 60)),
            'topic="alerting"',
        ),
        *make_series(CONSUMER_LAG, make_noisy_values(100, 600, [199]), 'topic="spike"'),
        *make_series("process_uptime_seconds", range(0, 3_000, 15)),
        *make_series("process_files_open_files", [7] * 199 + [float("nan")]),
        *make_series("calls_total", [sum(calls[: step + 1]) for step in range(200)]),
    ]
    anomalies = metric_anomalies(spark, add_rows(tmp_path, metric_samples=samples))
    rate_drop, lag_increase = sorted(
        collect_rows(
            anomalies, "metric", "labels", "direction", "started_at", "ended_at"
        )
    )
    assert lag_increase == (CONSUMER_LAG, 'topic="creeping"', "ABOVE", at(50), at(59))
    assert rate_drop[:3] == ("calls_total", "", "BELOW") and at(100) <= rate_drop[
        3
    ] < at(104) < at(119) <= rate_drop[4] < at(124)


def test_log_lines_and_mails_can_be_filtered_by_key(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    tables = Tables(awkward_dir)
    trace_keys = frame(
        spark, [("auth", "trace_0")] * 2, "application string, trace_id string"
    )
    expected_lines = [
        row
        for row in tables.log_lines
        if row.application == "auth" and '"traceId":"trace_0"' in (row.line or "")
    ]
    actual_lines = collect_rows(
        get_trace_lines(inputs.table("log_lines"), trace_keys),
        "ts",
        "host",
        "level",
        "line",
    )
    assert_same_rows(
        actual_lines,
        {(row.ts, row.host, row.level, row.line) for row in expected_lines},
    )

    notifications = inputs.table("notifications")
    mail = tables.notifications[5]
    mail_keys = frame(
        spark, [(mail.reference_id, mail.type)] * 2, "reference_id string, type string"
    )
    assert collect_rows(
        filter_by_mail_keys(notifications, mail_keys), *notifications.columns
    ) == [tuple(vars(mail).values())]
    recipients = frame(spark, [(mail.recipient_email,)] * 2, "recipient_email string")
    assert filter_by_recipients(notifications, recipients).count() == sum(
        row.recipient_email == mail.recipient_email for row in tables.notifications
    )
