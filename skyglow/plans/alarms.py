"""Watchdog queries: stall detection, the alarm ledger and the outbox.

Clocks are arguments: ``now`` defaults to the end of the checked range so
that a run over landed data is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.operators import alarm_history as AH
from skyglow.operators import alarms as A
from skyglow.operators import screening as S
from skyglow.plans.common import Tables
from skyglow.session import new_work_dir
from skyglow.sinks import write_new_version


def _stored(t: Tables) -> DataFrame:
    stored, _, _ = t.stored()
    return stored.select("name", "received_at")


def stall_detect(spark: SparkSession, tables_dir: str, grid: A.CheckGrid = A.DEFAULT_GRID) -> DataFrame:
    """Checks after which no reading was stored for the observation window."""
    return A.stall_detect(spark, _stored(Tables(spark, tables_dir)), grid)


def zero_counter(spark: SparkSession, tables_dir: str, grid: A.CheckGrid = A.DEFAULT_GRID) -> DataFrame:
    """Checks at which nothing was stored since the hourly counter reset."""
    return A.zero_counter(spark, _stored(Tables(spark, tables_dir)), grid)


def device_stall_detect(spark: SparkSession, tables_dir: str, grid: A.CheckGrid = A.DEFAULT_GRID) -> DataFrame:
    """Per-device stall detections for every device with stored readings."""
    return A.device_stall_detect(spark, _stored(Tables(spark, tables_dir)), grid)


def no_contact(spark: SparkSession, tables_dir: str, grid: A.CheckGrid = A.DEFAULT_GRID) -> DataFrame:
    """Outbox rows for checks with no selected message at all."""
    t = Tables(spark, tables_dir)
    return A.no_contact(spark, S.select_topics(t.messages).select("received_at"), grid)


def candidates(t: Tables, grid: A.CheckGrid = A.DEFAULT_GRID) -> DataFrame:
    return A.candidate_detections(t.spark, _stored(t), grid)


def new_alarms(spark: SparkSession, tables_dir: str, grid: A.CheckGrid = A.DEFAULT_GRID) -> DataFrame:
    """Candidate detections the ledger does not hold yet."""
    t = Tables(spark, tables_dir)
    return A.new_alarms(candidates(t, grid), t.alarm_ledger)


def append_alarms(
    spark: SparkSession, tables_dir: str, grid: A.CheckGrid = A.DEFAULT_GRID, out_path: str | None = None
) -> DataFrame:
    """The ledger with new detections added as not notified, written as a
    new ledger version."""
    t = Tables(spark, tables_dir)
    ledger = A.append_alarms(t.alarm_ledger, candidates(t, grid))
    path = out_path or new_work_dir(spark, "alarm-ledger")
    write_new_version(ledger, path, read_from=(tables_dir,))
    return spark.read.parquet(path)


def pending_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms of the stored ledger not yet notified, oldest first."""
    return A.pending_alarms(Tables(spark, tables_dir).alarm_ledger)


def alarm_digest(spark: SparkSession, tables_dir: str, grid: A.CheckGrid = A.DEFAULT_GRID) -> DataFrame:
    """Notification text for the new detections (no row when none)."""
    return A.digest(new_alarms(spark, tables_dir, grid))


def retry_pending_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification text for every pending alarm of the stored ledger."""
    ledger = Tables(spark, tables_dir).alarm_ledger
    return A.digest(ledger.filter(F.col("notified_at").isNull()))


def mark_notified(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime = A.DEFAULT_GRID.end,
    delivered: bool = True,
    out_path: str | None = None,
) -> DataFrame:
    """The stored ledger with every pending alarm stamped ``now`` after a
    successful delivery, written as a new ledger version."""
    ledger = A.mark_notified(Tables(spark, tables_dir).alarm_ledger, now, delivered)
    path = out_path or new_work_dir(spark, "alarm-ledger")
    write_new_version(ledger, path, read_from=(tables_dir,))
    return spark.read.parquet(path)


def run_alarm_pass(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    grid: A.CheckGrid = A.DEFAULT_GRID,
    now: dt.datetime | None = None,
    delivered: bool = True,
    ledger_from: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One watchdog run; writes ``ledger`` (a new version) and ``outbox``
    under ``out_root`` and returns (ledger, outbox).

    In order: the digest of alarms still pending is sent again (and marked
    if delivered); detections are computed; those not in the ledger are
    appended unnotified; their digest is sent and, if delivered, every
    pending alarm is marked. No-contact notices go to the outbox only.
    ``ledger_from`` is the ledger that the run before has written; without it
    the landed ledger is the start.
    """
    now = now or grid.end
    given = {"alarm_ledger": spark.read.parquet(ledger_from)} if ledger_from else {}
    t = Tables(spark, tables_dir, **given)
    ledger = t.alarm_ledger.select("detected_at", "notified_at")
    retry = A.digest(ledger.filter(F.col("notified_at").isNull()))
    fresh = A.new_alarms(candidates(t, grid), ledger)
    final = A.mark_notified(A.append_alarms(ledger, fresh), now, delivered)
    outbox = (
        retry.unionByName(A.digest(fresh))
        .unionByName(A.no_contact(spark, S.select_topics(t.messages).select("received_at"), grid).select("subject", "body"))
    )
    write_new_version(final, f"{out_root}/ledger", read_from=(tables_dir, ledger_from or ""))
    write_new_version(outbox, f"{out_root}/outbox")
    return spark.read.parquet(f"{out_root}/ledger"), spark.read.parquet(f"{out_root}/outbox")


def alarm_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one watchdog pass into a fresh folder; returns the final ledger."""
    ledger, _ = run_alarm_pass(spark, tables_dir, new_work_dir(spark, "alarm-pass"))
    return ledger


LONG_WATCH = A.CheckGrid(wait_minutes=45)
MAIL_OUTAGES: AH.Outages = ((dt.datetime(2026, 9, 6, 2, 30), dt.datetime(2026, 9, 6, 4, 10)),)


def run_alarm_history(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    grid: A.CheckGrid = LONG_WATCH,
    outages: AH.Outages = MAIL_OUTAGES,
    ledger_from: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Watchdog passes at all checks of ``grid``, with mail down during ``outages``.

    Writes ``ledger`` (a new version, usable as ``ledger_from`` of the next run) and
    ``outbox`` (one row per delivery attempt) under ``out_root`` and returns both.
    """
    given = {"alarm_ledger": spark.read.parquet(ledger_from)} if ledger_from else {}
    t = Tables(spark, tables_dir, **given)
    write_new_version(candidates(t, grid), f"{out_root}/detections")
    alarms = AH.alarms_over_time(spark.read.parquet(f"{out_root}/detections"), t.alarm_ledger, grid, outages)
    outbox = AH.notices(alarms, t.alarm_ledger, grid, outages)
    write_new_version(alarms.select("detected_at", "notified_at"), f"{out_root}/ledger", read_from=(tables_dir, ledger_from or ""))
    write_new_version(outbox, f"{out_root}/outbox")
    return spark.read.parquet(f"{out_root}/ledger"), spark.read.parquet(f"{out_root}/outbox")


def alarm_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alarm ledger after ten days of overlapping passes and a mail outage."""
    ledger, _ = run_alarm_history(spark, tables_dir, new_work_dir(spark, "alarm-history"))
    return ledger


# Reference SQL (DuckDB): pending alarms oldest first, with their number.
PENDING_ALARMS_SQL = """
SELECT detected_at, count(*) OVER () AS pending
FROM alarm_ledger
WHERE notified_at IS NULL
ORDER BY detected_at
"""

# Reference SQL (DuckDB): the digest re-sent for every pending alarm.
PENDING_DIGEST_SQL = """
SELECT 'Database alarm' AS subject,
       'stopped writing measurements at:' || chr(10) ||
       string_agg(strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), chr(10) ORDER BY detected_at) AS body
FROM (SELECT DISTINCT detected_at FROM alarm_ledger WHERE notified_at IS NULL)
HAVING count(*) > 0
"""

# Reference SQL (DuckDB): the ledger after a delivered notice at the end of
# the default check range.
LEDGER_MARKED_SQL = """
SELECT detected_at, coalesce(notified_at, TIMESTAMPTZ '2026-09-11 00:00:00+00') AS notified_at
FROM alarm_ledger
"""
