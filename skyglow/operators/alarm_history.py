"""The watchdog over a long time: which alarm was delivered when, and by which notice.

Passes start at every check, and overlap where the observation window is longer than
the check period. Each detection sends a notice at once, and each pass first sends
the alarms that are still pending again. Notices sent while mail is down are lost. So
an alarm is delivered at the first attempt that mail lets through: its own, or the
first one of any kind after the outage. That needs one look-up per outage instead of
a walk through the passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyglow.operators.alarms import CheckGrid, _epoch, _slot_count, check_times, digest, new_alarms, utc_time

Outages = tuple[tuple[dt.datetime, dt.datetime], ...]


def _mail_down(at: Column, outages: Outages) -> Column:
    down = F.lit(False)
    for begin, end in outages:
        down = down | ((at >= utc_time(begin)) & (at < utc_time(end)))
    return down


def alarms_over_time(detections: DataFrame, ledger: DataFrame, grid: CheckGrid, outages: Outages = ()) -> DataFrame:
    """The ledger after all passes: ``detected_at``, ``notified_at`` and ``joined_at``,
    the time of detection, null for alarms that were in ``ledger`` before.

    ``detections`` that the ledger holds already change nothing. ``notified_at`` stays
    null where no attempt gets through any more. Outages must not overlap.
    """
    fresh = new_alarms(detections, ledger)
    attempts = check_times(ledger.sparkSession, grid).select(F.col("check_at").alias("at")).union(fresh)
    through = attempts.where(~_mail_down(F.col("at"), outages))
    # One row: the first attempt of all that gets through, and the first after each outage.
    first = through.agg(
        F.min("at").alias("_first"),
        *[F.min(F.when(F.col("at") >= utc_time(end), F.col("at"))).alias(f"_after{i}") for i, (_, end) in enumerate(outages)],
    ).withColumn("_k", F.lit(1))
    before = ledger.select("detected_at", "notified_at", F.lit(None).cast("timestamp").alias("joined_at"))
    joined = fresh.select("detected_at", F.lit(None).cast("timestamp").alias("notified_at"), F.col("detected_at").alias("joined_at"))
    delivered = F.when(F.col("joined_at").isNull(), F.col("_first"))
    for i, outage in enumerate(outages):
        delivered = delivered.when(_mail_down(F.col("joined_at"), (outage,)), F.col(f"_after{i}"))
    alarms = before.unionByName(joined).withColumn("_k", F.lit(1)).join(F.broadcast(first), "_k")
    return alarms.select("detected_at", F.coalesce("notified_at", delivered.otherwise(F.col("joined_at"))).alias("notified_at"), "joined_at")


def notices(alarms: DataFrame, ledger: DataFrame, grid: CheckGrid, outages: Outages = ()) -> DataFrame:
    """Every delivery attempt behind :func:`alarms_over_time`: ``attempted_at``,
    ``retry`` (a pass sends pending alarms again), ``delivered``, ``subject``, ``body``.

    ``ledger`` is the one from before the first pass; what it shows as notified was
    never sent here. The notice of a detection names that one only, but tells of all
    that are pending; a retry names them all.
    """
    done = ledger.where("notified_at is not null").select("detected_at")
    sent = alarms.join(done, "detected_at", "left_anti")
    own = sent.where("joined_at is not null").select(F.col("joined_at").alias("attempted_at"), F.lit(False).alias("retry"), "detected_at")
    slot = lambda name: F.floor((F.unix_seconds(name) - _epoch(grid.start)) / grid.period_seconds).cast("long")
    # The checks after an alarm's detection, up to the one that delivers it. An alarm
    # delivered by its own notice has none.
    low = F.coalesce(slot("joined_at") + 1, F.lit(0))
    high = F.least(F.lit(_slot_count(grid) - 1), F.coalesce(slot("notified_at"), F.lit(_slot_count(grid) - 1)))
    spans = sent.select("detected_at", low.alias("low"), high.alias("high")).where("low <= high")
    again = spans.select("detected_at", F.explode(F.sequence("low", "high")).alias("slot")).select(
        F.timestamp_seconds(_epoch(grid.start) + F.col("slot") * grid.period_seconds).alias("attempted_at"),
        F.lit(True).alias("retry"),
        "detected_at",
    )
    texts = digest(own.unionByName(again), keys=("attempted_at", "retry"))
    return texts.select("attempted_at", "retry", (~_mail_down(F.col("attempted_at"), outages)).alias("delivered"), "subject", "body")
