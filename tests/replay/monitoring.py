import math
import re
from bisect import bisect_right
from collections import defaultdict
from datetime import UTC, datetime
from itertools import groupby, pairwise

COUNT = "http_server_requests_seconds_count"
BUCKET = "http_server_requests_seconds_bucket"
LAG = "kafka_consumer_fetch_manager_records_lag"
PENDING = "hikaricp_connections_pending"
USED = "jvm_memory_used_bytes"
MAX = "jvm_memory_max_bytes"
STEP_MICROS = 15_000_000


def _step_timestamp(step):
    return datetime.fromtimestamp(step * 15, UTC)


def _get_label(labels, name):
    return dict(re.findall(r'([^,"]+)="([^"]*)"', labels)).get(name, "")


def _is_5xx(status):
    return len(status) == 3 and status[0] == "5"


def _range_vectors(tables, metric, window_seconds):
    """Yield ((application, instance, labels, step), samples) for each step with a non-empty lookback window."""
    series = defaultdict(dict)
    for row in tables.metric_samples:
        if row.metric == metric:
            series[row.application, row.instance, row.labels][
                round(row.ts.timestamp() * 1e6)
            ] = row.value
    for key, values in series.items():
        times = sorted(values)
        for step in range(times[0] // STEP_MICROS, times[-1] // STEP_MICROS + 22):
            window_times = times[
                bisect_right(
                    times, step * STEP_MICROS - window_seconds * 10**6
                ) : bisect_right(times, step * STEP_MICROS)
            ]
            if window_times:
                yield (*key, step), [(time, values[time]) for time in window_times]


def _instant_values(tables, metric):
    return {
        key: samples[-1][1]
        for key, samples in _range_vectors(tables, metric, 300)
        if math.isfinite(samples[-1][1])
    }


def _rates(tables, metric, window_seconds):
    rates = {}
    for key, samples in _range_vectors(tables, metric, window_seconds):
        samples = [(time, value) for time, value in samples if math.isfinite(value)]
        if len(samples) > 1:
            increase = sum(
                curr if curr < prev else curr - prev
                for (_, prev), (_, curr) in pairwise(samples)
            )
            rates[key] = increase / ((samples[-1][0] - samples[0][0]) / 1e6)
    return rates


def _sum_rates(tables, metric, window_seconds, *label_names):
    sums = defaultdict(float)
    for (application, _, labels, step), rate in _rates(
        tables, metric, window_seconds
    ).items():
        sums[
            application, *(_get_label(labels, name) for name in label_names), step
        ] += rate
    return sums


def _p95(tables, window_seconds, *label_names):
    histograms = defaultdict(lambda: defaultdict(float))
    for (*group, upper, step), rate in _sum_rates(
        tables, BUCKET, window_seconds, *label_names, "le"
    ).items():
        if re.fullmatch(r"\+Inf|[\d.]+(e-?\d+)?", upper):
            histograms[*group, step][float(upper)] += rate
    quantiles = {}
    for key, buckets in histograms.items():
        if len(buckets) > 1 and buckets.get(math.inf, 0) > 0:
            target_rank = 0.95 * buckets[math.inf]
            for (lower, lower_rank), (upper, upper_rank) in pairwise(
                [(0, 0), *sorted(buckets.items())]
            ):
                if upper_rank >= target_rank or math.isclose(
                    upper_rank, target_rank, rel_tol=1e-12
                ):
                    width = 0 if upper == math.inf else upper - lower
                    quantiles[key] = lower + width * (target_rank - lower_rank) / (
                        upper_rank - lower_rank
                    )
                    break
    return quantiles


def request_rates(tables):
    for (*group, status, step), rate in _sum_rates(
        tables, COUNT, 60, "uri", "method", "status"
    ).items():
        yield *group, status, _step_timestamp(step), rate, _is_5xx(status)


def _error_rates(tables):
    rates = defaultdict(lambda: [0.0, 0.0])
    for (application, status, step), rate in _sum_rates(
        tables, COUNT, 300, "status"
    ).items():
        rates[application, step][0] += rate
        rates[application, step][1] += rate * _is_5xx(status)
    return {
        key: (total, errors, errors / total)
        for key, (total, errors) in rates.items()
        if total > 0
    }


def error_ratio(tables):
    return [
        (application, _step_timestamp(step), *rates)
        for (application, step), rates in _error_rates(tables).items()
    ]


def latency_quantile(tables):
    return [
        (application, _step_timestamp(step), value)
        for (application, step), value in _p95(tables, 300).items()
    ]


def _gauge_rules(tables):
    return [
        (
            "ServiceDown",
            _instant_values(tables, "up"),
            lambda value: value == 0,
            4,
            "critical",
        ),
        (
            "KafkaConsumerLagHigh",
            _instant_values(tables, LAG),
            lambda value: value > 1000,
            20,
            "warning",
        ),
        (
            "DBConnectionPoolExhausted",
            _instant_values(tables, PENDING),
            lambda value: value > 5,
            8,
            "critical",
        ),
    ]


def _find_consecutive_runs(values, condition):
    matching_keys = sorted(key for key, value in values.items() if condition(value))
    for _, run in groupby(
        enumerate(matching_keys), key=lambda item: (item[1][:3], item[1][3] - item[0])
    ):
        keys = [key for _, key in run]
        yield keys[0][:3], keys[0][3], keys[-1][3], max(values[key] for key in keys)


def evaluate_alerts(tables):
    limits = _instant_values(tables, MAX)
    heap_usage = {
        key: used / limits[key]
        for key, used in _instant_values(tables, USED).items()
        if _get_label(key[2], "area") == "heap" and limits.get(key, 0) > 0
    }
    error_ratios = {
        (app, "", "", step): rates[2]
        for (app, step), rates in _error_rates(tables).items()
    }
    latency = {
        (app, "", "", step): value for (app, step), value in _p95(tables, 300).items()
    }
    rules = [
        *_gauge_rules(tables),
        (
            "HighHeapUsage",
            heap_usage,
            lambda value: round(value, 9) > 0.85,
            20,
            "warning",
        ),
        (
            "CriticalHeapUsage",
            heap_usage,
            lambda value: round(value, 9) > 0.95,
            4,
            "critical",
        ),
        (
            "HighErrorRate",
            error_ratios,
            lambda value: round(value, 9) > 0.05,
            8,
            "critical",
        ),
        ("HighLatency", latency, lambda value: round(value, 9) > 0.15, 8, "warning"),
    ]
    for alert, values, condition, pending_steps, severity in rules:
        for series, first, last, _ in _find_consecutive_runs(values, condition):
            yield alert, *series, _step_timestamp(first), _step_timestamp(last), (
                _step_timestamp(first + pending_steps)
                if first + pending_steps <= last
                else None
            ), severity


def alert_stream(tables):
    for alert, values, condition, pending_steps, _ in _gauge_rules(tables):
        for series, first, last, peak in _find_consecutive_runs(values, condition):
            if first + pending_steps <= last:
                yield alert, *series, _step_timestamp(
                    first + pending_steps
                ), _step_timestamp(last + 1), peak


def live_alerting_stream(tables):
    for *key, _, last_at, fired_at, _ in evaluate_alerts(tables):
        if fired_at:
            yield *key, fired_at, last_at + (_step_timestamp(1) - _step_timestamp(0))


def service_dashboard(tables):
    rates_by_status = _sum_rates(tables, COUNT, 60, "uri", "status")
    memory_series = [_instant_values(tables, metric) for metric in (USED, MAX)]
    panels = {
        "requests": [_sum_rates(tables, COUNT, 60, "uri", "method", "status")],
        "errors": [
            {key: rate for key, rate in rates_by_status.items() if _is_5xx(key[2])}
        ],
        "latency": [
            {key: value * 1000 for key, value in _p95(tables, 60, "uri").items()}
        ],
        "gc": [_rates(tables, "jvm_gc_pause_seconds_sum", 60)],
        "consumed": [
            _rates(tables, "kafka_consumer_fetch_manager_records_consumed_total", 60)
        ],
        "heap": [
            {key: series[key] for key in series if _get_label(key[2], "area") == "heap"}
            for series in memory_series
        ],
        "threads": [
            _instant_values(tables, f"jvm_threads_{kind}_threads")
            for kind in ("live", "daemon", "peak")
        ],
        "cpu": [
            _instant_values(tables, f"{kind}_cpu_usage")
            for kind in ("process", "system")
        ],
        "lag": [_instant_values(tables, LAG)],
        "uptime": [_instant_values(tables, "process_uptime_seconds")],
        "files": [_instant_values(tables, "process_files_open_files")],
        "pool": [
            _instant_values(tables, f"hikaricp_connections_{kind}")
            for kind in ("active", "pending", "max")
        ],
    }
    points = defaultdict(list)
    for panel, sources in panels.items():
        for key, value in (item for series in sources for item in series.items()):
            points[key[0], panel, _step_timestamp(key[-1])].append(value)
    return [
        (*key, len(values), min(values), max(values), sum(values))
        for key, values in points.items()
    ]
