"""The write watchdog: stall checks, the alarm ledger and notification text.

Checks fall every ``period`` minutes over an explicit [start, end) range. The
observation window after a check is ``wait_minutes - 1`` minutes. Silence
produces no rows, so detections come from a generated grid of check times
anti-joined with *bucketed* activity: readings are first reduced to the
distinct check slots they cover (an aggregate), never scanned per check. The
window may be longer than the period; a reading then covers several checks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUBJECT = "Database alarm"
STALL_HEADER = "stopped writing measurements at:"
NO_CONTACT_BODY = "no contact with the collector. Is it down?"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class CheckGrid:
    start: dt.datetime = dt.datetime(2026, 9, 1)
    end: dt.datetime = dt.datetime(2026, 9, 11)
    period_minutes: int = 20
    wait_minutes: int = 20
    interval_seconds: int = 3600

    @property
    def observe_seconds(self) -> int:
        return (self.wait_minutes - 1) * 60

    @property
    def period_seconds(self) -> int:
        return self.period_minutes * 60


DEFAULT_GRID = CheckGrid()


def _epoch(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def utc_time(t: dt.datetime) -> Column:
    """A time (UTC if it has no zone) as a column."""
    return F.timestamp_seconds(F.lit(_epoch(t)))


def check_times(spark: SparkSession, grid: CheckGrid = DEFAULT_GRID) -> DataFrame:
    """One row per check: ``slot`` (0, 1, ...) and ``check_at``."""
    start = _epoch(grid.start)
    return spark.range(_slot_count(grid)).select(
        F.col("id").alias("slot"),
        F.timestamp_seconds(F.lit(start) + F.col("id") * grid.period_seconds).alias("check_at"),
    )


def _covered_slots(times: DataFrame, grid: CheckGrid, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct check slots whose observation window holds an arrival."""
    start = _epoch(grid.start)
    secs = F.unix_micros(F.col("received_at")) / F.lit(1_000_000) - F.lit(start)
    last = F.floor(secs / grid.period_seconds).cast("long")
    first = F.greatest(F.lit(0), F.floor((secs - grid.observe_seconds) / grid.period_seconds).cast("long") + 1)
    spans = times.select(*keys, first.alias("_first"), last.alias("_last")).filter("_first <= _last").distinct()
    return spans.select(*keys, F.explode(F.sequence("_first", "_last")).alias("slot")).distinct()


def stall_detect(spark: SparkSession, stored: DataFrame, grid: CheckGrid = DEFAULT_GRID) -> DataFrame:
    """Detections ``t + w`` for checks ``t`` with no stored reading in
    [t, t + w). ``stored`` needs ``received_at``."""
    grid_df = check_times(spark, grid)
    covered = _covered_slots(stored, grid)
    return grid_df.join(covered, "slot", "left_anti").select(
        (F.col("check_at") + F.expr(f"INTERVAL {grid.observe_seconds} SECONDS")).alias("detected_at")
    )


def _slot_count(grid: CheckGrid) -> int:
    return max(0, -(-(_epoch(grid.end) - _epoch(grid.start)) // grid.period_seconds))


def device_stall_detect(
    spark: SparkSession, stored: DataFrame, grid: CheckGrid = DEFAULT_GRID, names: DataFrame | None = None
) -> DataFrame:
    """Per-device stall detections; ``names`` defaults to every name with a
    stored reading. Each name is expanded to its check slots (names x checks
    rows, independent of the reading volume) and anti-joined with the
    distinct (name, slot) pairs its readings cover."""
    if names is None:
        names = stored.select("name").distinct()
    covered = _covered_slots(stored, grid, ("name",))
    start = _epoch(grid.start)
    last_slot = F.lit(_slot_count(grid) - 1).cast("long")
    expanded = names.select("name", F.explode(F.sequence(F.lit(0).cast("long"), last_slot)).alias("slot"))
    return expanded.join(covered, ["name", "slot"], "left_anti").select(
        "name",
        F.timestamp_seconds(F.lit(start) + F.col("slot") * grid.period_seconds + grid.observe_seconds).alias(
            "detected_at"
        ),
    )


def zero_counter(spark: SparkSession, stored: DataFrame, grid: CheckGrid = DEFAULT_GRID) -> DataFrame:
    """Detections at checks ``t`` that are not interval starts when nothing
    was stored in [start of t's statistics interval, t)."""
    checks = check_times(spark, grid).withColumn("_ts", F.unix_seconds("check_at"))
    checks = checks.withColumn("_istart", F.col("_ts") - F.pmod(F.col("_ts"), F.lit(grid.interval_seconds)))
    checks = checks.filter(F.col("_ts") != F.col("_istart"))
    # Stored readings reduced to the first arrival of each statistics interval.
    secs = F.unix_micros(F.col("received_at")) / F.lit(1_000_000)
    first = (
        stored.select(secs.alias("_s"))
        .select(
            (F.floor(F.col("_s") / grid.interval_seconds) * grid.interval_seconds).cast("long").alias("_istart"),
            F.col("_s"),
        )
        .groupBy("_istart")
        .agg(F.min("_s").alias("_first"))
    )
    joined = checks.join(first, "_istart", "left")
    fires = F.col("_first").isNull() | (F.col("_first") >= F.col("_ts"))
    return joined.filter(fires).select(F.col("check_at").alias("detected_at"))


def candidate_detections(spark: SparkSession, stored: DataFrame, grid: CheckGrid = DEFAULT_GRID) -> DataFrame:
    """Per check: the zero-counter detection if it fires, else the stall
    detection for that check, if any."""
    zc = zero_counter(spark, stored, grid).select(
        F.col("detected_at").alias("check_at"), F.col("detected_at").alias("_zc")
    )
    st = stall_detect(spark, stored, grid).select(
        (F.col("detected_at") - F.expr(f"INTERVAL {grid.observe_seconds} SECONDS")).alias("check_at"),
        F.col("detected_at").alias("_st"),
    )
    return (
        check_times(spark, grid)
        .join(zc, "check_at", "left")
        .join(st, "check_at", "left")
        .select(F.coalesce("_zc", "_st").alias("detected_at"))
        .filter(F.col("detected_at").isNotNull())
        .distinct()
    )


def new_alarms(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate detection times not already in the ledger."""
    return candidates.select("detected_at").distinct().join(
        ledger.select("detected_at"), "detected_at", "left_anti"
    )


def append_alarms(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """The ledger plus new detections, not yet notified. Idempotent."""
    fresh = new_alarms(new, ledger).select("detected_at", F.lit(None).cast("timestamp").alias("notified_at"))
    return ledger.select("detected_at", "notified_at").unionByName(fresh)


def pending_alarms(ledger: DataFrame) -> DataFrame:
    """Alarms not yet notified, oldest first, each with the pending total.

    The total is a one-row global aggregate, attached by a broadcast join on
    a constant key (its size is exactly one row)."""
    pending = ledger.filter(F.col("notified_at").isNull()).select("detected_at")
    total = pending.agg(F.count(F.lit(1)).cast("long").alias("pending")).withColumn("_k", F.lit(1))
    return (
        pending.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select("detected_at", "pending")
        .orderBy("detected_at")
    )


def utc_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a timestamp in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), TIME_FORMAT)


def digest(
    times: DataFrame, subject: str = SUBJECT, header: str = STALL_HEADER, keys: tuple[str, ...] = ()
) -> DataFrame:
    """One (subject, body) row listing the distinct times ascending, one per
    line after the header; no row when there are none. With ``keys``, one such
    row for each of their values."""
    lines = times.select(*keys, "detected_at").distinct()
    agg = lines.groupBy(*keys).agg(F.array_sort(F.collect_list(utc_text(F.col("detected_at")))).alias("_t"))
    return agg.filter(F.size("_t") > 0).select(
        *keys,
        F.lit(subject).alias("subject"),
        F.concat_ws("\n", F.lit(header), F.array_join("_t", "\n")).alias("body"),
    )


def mark_notified(ledger: DataFrame, now: dt.datetime, delivered: bool = True) -> DataFrame:
    """Stamp every pending alarm with ``now`` (whole seconds; UTC if it has no
    zone) if delivered."""
    if not delivered:
        return ledger.select("detected_at", "notified_at")
    return ledger.select("detected_at", F.coalesce(F.col("notified_at"), utc_time(now)).alias("notified_at"))


def no_contact(
    spark: SparkSession,
    messages: DataFrame,
    grid: CheckGrid = DEFAULT_GRID,
    subject: str = SUBJECT,
    body: str = NO_CONTACT_BODY,
) -> DataFrame:
    """Outbox rows for checks with no message at all in [t, t + w)."""
    return stall_detect(spark, messages, grid).select(
        "detected_at", F.lit(subject).alias("subject"), F.lit(body).alias("body")
    )
