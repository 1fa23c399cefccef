"""Stall detection on a live stream of stored readings.

Readings are first reduced to the check slots whose observation window they
fall in, and repeated slots are dropped within the watermark, so the
network-wide state operator receives about one row per covered slot (a
bound set by time, not by data volume). Its state is the first slot not yet
decided plus the covered slots after it. A slot is decided once the
watermark passes the end of its observation window (no later reading could
still cover it); uncovered decided slots are detections. Event-time timers
keep deciding slots when the stream goes quiet, so silence still fires as
soon as event time moves past it.

The live variant uses processing-time timers instead: when no reading has
arrived for ``idle_seconds`` of wall-clock time it raises an alarm, without
any heartbeat rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyglow.operators.alarms import DEFAULT_GRID, CheckGrid, _epoch, _slot_count

DETECTION_SCHEMA = "detected_at timestamp"
STATE_SCHEMA = "next_slot long, covered string"


def _check_windows(grid: CheckGrid) -> None:
    """On a stream a reading counts for one check only."""
    if grid.observe_seconds >= grid.period_seconds:
        raise ValueError("on a stream the observation window must be shorter than the check period")


def covered_slots(stored: DataFrame, grid: CheckGrid = DEFAULT_GRID, delay: str = "10 minutes") -> DataFrame:
    """Check slots covered by stored readings (plus slots past the range,
    which only move event time), one row per slot within the watermark."""
    _check_windows(grid)
    start = _epoch(grid.start)
    secs = F.unix_micros(F.col("received_at")) / F.lit(1_000_000) - F.lit(start)
    slot = F.floor(secs / grid.period_seconds).cast("long")
    inside = (secs - slot * grid.period_seconds) < grid.observe_seconds
    n = _slot_count(grid)
    return (
        stored.select("received_at", slot.alias("slot"), inside.alias("_in"))
        .filter((F.col("slot") >= 0) & (F.col("_in") | (F.col("slot") >= n)))
        .withWatermark("received_at", delay)
        .dropDuplicatesWithinWatermark(["slot"])
        .select(F.lit(0).alias("network"), "slot", "received_at")
    )


def _gap_step(grid: CheckGrid):
    start = _epoch(grid.start)
    n = _slot_count(grid)

    def final_ms(slot: int) -> int:
        return (start + slot * grid.period_seconds + grid.observe_seconds) * 1000

    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        next_slot, covered = (state.get[0], set(json.loads(state.get[1]))) if state.exists else (0, set())
        if not state.hasTimedOut:
            for pdf in pdfs:
                covered.update(int(s) for s in pdf["slot"])
        watermark = state.getCurrentWatermarkMs()
        fired = []
        while next_slot < n and final_ms(next_slot) <= watermark:
            if next_slot not in covered:
                fired.append(dt.datetime.fromtimestamp(final_ms(next_slot) / 1000, tz=dt.timezone.utc))
            next_slot += 1
        covered = {s for s in covered if s >= next_slot}
        state.update((next_slot, json.dumps(sorted(covered))))
        if next_slot < n:
            state.setTimeoutTimestamp(final_ms(next_slot) + 1)
        if fired:
            yield pd.DataFrame({"detected_at": fired})

    return step


def stall_stream(stored: DataFrame, grid: CheckGrid = DEFAULT_GRID, delay: str = "10 minutes") -> DataFrame:
    """Detections (``detected_at`` = check + observation window) for checks
    whose window holds no stored reading, on a stream of stored readings."""
    return covered_slots(stored, grid, delay).groupBy("network").applyInPandasWithState(
        _gap_step(grid), DETECTION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def device_stall_stream(stored: DataFrame, grid: CheckGrid = DEFAULT_GRID, delay: str = "10 minutes") -> DataFrame:
    """``name`` and ``detected_at`` for each device and check whose window holds none
    of the device's readings, on a stream of stored readings in ``received_at`` order.

    Every device has a timer of its own, so it also fires after the device's last
    reading; with the first one come the checks that it has missed before. Devices
    are known by their readings. Rows without a name only move event time on.
    """
    _check_windows(grid)
    secs = F.unix_micros(F.col("received_at")) / F.lit(1_000_000) - F.lit(_epoch(grid.start))
    slot = F.floor(secs / grid.period_seconds).cast("long")
    inside = (slot >= 0) & (secs - slot * grid.period_seconds < grid.observe_seconds)
    seen = (
        stored.select("name", "received_at", F.when(inside, slot).otherwise(-1).alias("slot"))
        .withWatermark("received_at", delay)
        .dropDuplicatesWithinWatermark(["name", "slot"])
    )
    gaps = _gap_step(grid)

    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:  # not filtered out before, where the watermark would not see them
            return
        for fired in gaps(key, pdfs, state):
            yield fired.assign(name=key[0])[["name", "detected_at"]]

    return seen.groupBy("name").applyInPandasWithState(
        step, f"name string, {DETECTION_SCHEMA}", STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


LIVE_SCHEMA = "detected_at timestamp, last_seen timestamp"
LIVE_STATE = "last_seen timestamp, alarmed boolean"


def _live_step(idle_seconds: int):
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_seen, alarmed = state.get if state.exists else (None, False)
        if state.hasTimedOut:
            now = dt.datetime.now(tz=dt.timezone.utc).replace(microsecond=0)
            state.update((last_seen, True))
            state.setTimeoutDuration(idle_seconds * 1000)
            if not alarmed:
                yield pd.DataFrame({"detected_at": [now], "last_seen": [last_seen]})
            return
        for pdf in pdfs:
            latest = pd.to_datetime(pdf["received_at"]).max()
            if last_seen is None or latest > pd.Timestamp(last_seen):
                last_seen = latest.to_pydatetime()
        state.update((last_seen, False))
        state.setTimeoutDuration(idle_seconds * 1000)

    return step


def live_stall_watch(
    stored: DataFrame, grid: CheckGrid = DEFAULT_GRID, idle_seconds: int | None = None, delay: str = "10 minutes"
) -> DataFrame:
    """Alarms raised by wall-clock timers when stored readings stop arriving
    for ``idle_seconds`` (default: the observation window), one per silence."""
    idle = idle_seconds if idle_seconds is not None else grid.observe_seconds
    # A reading a minute (or a tenth of the idle time) is enough to reset the timer.
    step = max(1, min(60, idle // 10))
    beats = (
        stored.select("received_at", F.floor(F.unix_seconds("received_at") / step).alias("beat"))
        .withWatermark("received_at", delay)
        .dropDuplicatesWithinWatermark(["beat"])
        .select(F.lit(0).alias("network"), "received_at")
    )
    return beats.groupBy("network").applyInPandasWithState(
        _live_step(idle), LIVE_SCHEMA, LIVE_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
