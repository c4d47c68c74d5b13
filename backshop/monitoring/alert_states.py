"""Stateful processor that tracks the alert lifecycle for each rule and series using event-time timers.

The state holds the unresolved alerts and, for each period, the intervals of steps in which the rule's condition
was met. An update only touches the periods spanned by the affected runs of consecutive breaches. Timers
transition open alerts as the watermark advances, even if a series has stopped reporting.
"""

from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

INTERVALS_FIELD = "stretches array<struct<since: bigint, step: bigint, peak: double>>"
CHANGE_SCHEMA = """
    alert string, application string, instance string, labels string,
    fires bigint, resolves bigint, peak double, state string, events array<string>
"""
_Change = Row(*(field.split()[0] for field in CHANGE_SCHEMA.split(",")))
_STATE_SCHEMA = (
    "alerts array<struct<fires: bigint, resolves: bigint, peak: double, state: string>>"
)


class Alert(NamedTuple):
    """A run of breaches long enough to fire, with its firing step, resolution step and peak value."""

    fires: int
    resolves: int
    peak: float
    state: str = "RESOLVED"

    def at(self, step: int) -> "Alert":
        """Return a copy of the alert with its state as of the given step."""
        state = (
            "RESOLVED"
            if self.resolves <= step
            else "FIRING" if self.fires <= step else "PENDING"
        )
        return self._replace(state=state)


class AlertStates(StatefulProcessor):
    """Consumes each evaluated period's full interval list and emits one `CHANGE_SCHEMA` row per changed alert."""

    def __init__(
        self, hold_steps: Mapping[str, int], period_steps: int, step_millis: int
    ):
        self._holds = hold_steps
        self._period_steps = period_steps
        self._step_millis = step_millis

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._periods = handle.getMapState("periods", "period bigint", INTERVALS_FIELD)
        self._open = handle.getValueState("open", _STATE_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        evaluations = sorted(
            (row for row in rows if row.period is not None), key=lambda row: row.version
        )
        updates = {
            row.period: [tuple(interval.values()) for interval in row.stretches or []]
            for row in evaluations
        }
        stored = self._around(updates)
        hold_steps = self._holds.get(key[0], 0)
        before = _build_alerts(stored, hold_steps)
        after = _build_alerts(stored | updates, hold_steps)
        for period, intervals in updates.items():
            if intervals != stored[period]:
                self._periods.updateValue((period,), (intervals,))
        yield from self._advance(key, timerValues, before - after, after - before)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        yield from self._advance(key, timerValues, (), ())

    def _around(self, periods: Collection[int]) -> dict[int, list[tuple]]:
        """Load the stored intervals for these periods and any neighbouring periods a run could extend into."""
        stored = {period: self._stored(period) for period in periods}
        for period, direction in (
            (period, direction) for period in periods for direction in (-1, 1)
        ):
            while (period := period + direction) not in stored:
                stored[period] = self._stored(period)
                if (
                    sum(last - first + 1 for first, last, _ in stored[period])
                    < self._period_steps
                ):
                    break
        return stored

    def _stored(self, period: int) -> list[tuple]:
        state_row = self._periods.containsKey((period,)) and self._periods.getValue(
            (period,)
        )
        return list(map(tuple, state_row[0])) if state_row else []

    def _advance(
        self,
        key: tuple,
        timer_values: TimerValues,
        removed: Collection[Alert],
        added: Collection[Alert],
    ) -> Iterator[Row]:
        """Apply removals and additions, advance open alerts to the watermark, set the next timer and emit changes."""
        watermark_step = timer_values.getCurrentWatermarkInMs() // self._step_millis
        prev_open_alerts = (
            [Alert(*alert) for alert in self._open.get()[0]]
            if self._open.exists()
            else []
        )
        before = {alert.fires: alert for alert in (*removed, *prev_open_alerts)}
        retained = (
            alert
            for alert in prev_open_alerts
            if alert._replace(state="RESOLVED") not in removed
        )
        after = {alert.fires: alert.at(watermark_step) for alert in (*retained, *added)}

        open_alerts = [alert for alert in after.values() if alert.state != "RESOLVED"]
        if open_alerts != prev_open_alerts:
            self._open.update((list(map(tuple, open_alerts)),))
        if (timer_step := _next_transition_step(open_alerts)) not in (
            None,
            _next_transition_step(prev_open_alerts),
        ):
            self._handle.registerTimer(timer_step * self._step_millis)

        for fire_step in sorted(before | after):
            old = before.get(fire_step)
            new = after.get(fire_step) or before[fire_step]._replace(state="WITHDRAWN")
            if old != new:
                yield _Change(
                    *key,
                    *new,
                    _transition_events(old.state if old else "PENDING", new.state),
                )


def _build_alerts(periods: Mapping[int, list[tuple]], hold_steps: int) -> set[Alert]:
    """Merge adjacent intervals into runs and return those that last long enough to fire."""
    runs = []
    for first, last, peak in sorted(
        interval for intervals in periods.values() for interval in intervals
    ):
        if runs and runs[-1].resolves == first:
            runs[-1] = Alert(runs[-1].fires, last + 1, max(runs[-1].peak, peak))
        else:
            runs.append(Alert(first + hold_steps, last + 1, peak))
    return {run for run in runs if run.fires < run.resolves}


def _next_transition_step(alerts: list[Alert]) -> int | None:
    return min(
        (
            alert.fires if alert.state == "PENDING" else alert.resolves
            for alert in alerts
        ),
        default=None,
    )


def _transition_events(old_state: str, new_state: str) -> list[str]:
    """Return the events to emit for a changed alert. Pending alerts have not been reported yet."""
    if new_state in ("PENDING", "WITHDRAWN"):
        return [] if old_state == "PENDING" else ["WITHDRAWN"]
    if old_state == "RESOLVED":
        return ["CORRECTED"]
    return ["FIRING"] * (old_state == "PENDING") + ["RESOLVED"] * (
        new_state == "RESOLVED"
    )
