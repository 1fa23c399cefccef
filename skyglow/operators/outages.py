"""Outages of devices, and those that hit the whole network.

Counts that run over the whole network's time are summed hour by hour first, so no
task ever holds more than one hour's changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyglow.operators.stats import hour_number

_HOUR_MICROS = 3_600_000_000


def operation(readings: DataFrame) -> DataFrame:
    """Per ``name`` and hour of arrival: the ``first`` and ``last`` time of a reading
    in it, and their number. A pause of an hour or more never lies within one."""
    return readings.groupBy("name", hour_number("received_at").alias("hour")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count("*").alias("readings")
    )


def in_operation(hours: DataFrame) -> DataFrame:
    """Names with at least two readings: their ``first`` and ``last`` time and number."""
    names = hours.groupBy("name").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings")
    )
    return names.where("readings > 1")


def device_outages(hours: DataFrame, names: DataFrame) -> DataFrame:
    """Pauses of at least an hour and more than three times the name's average gap,
    from the reading before (``silent_from``) to the one after (``silent_until``)."""
    before = F.lag("last").over(Window.partitionBy("name").orderBy("hour"))
    pauses = hours.select("name", before.alias("silent_from"), F.col("first").alias("silent_until"))

    def length(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(18,0)")

    pause, whole = length("silent_from", "silent_until"), length("first", "last")
    long_enough = (pause >= _HOUR_MICROS) & (pause * (F.col("readings") - 1).cast("decimal(18,0)") > whole * 3)
    return pauses.where("silent_from is not null").join(names, "name").where(long_enough).select("name", "silent_from", "silent_until")


def _running(moments: DataFrame, *counts: str) -> DataFrame:
    """Each of the ``counts`` summed up to and including its moment ``at``."""
    moments = moments.withColumn("hour", hour_number("at"))
    # One row an hour, so this window over all time stays small.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(*[F.sum(c).alias(c) for c in counts])
    carried = hours.select("hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_carried") for c in counts])
    inside = Window.partitionBy("hour").orderBy("at")
    totals = {f"{c}_total": F.col(f"{c}_carried") + F.sum(c).over(inside) for c in counts}
    return moments.join(carried, "hour").withColumns(totals).drop("hour", *[f"{c}_carried" for c in counts])


def network_timeline(outages: DataFrame, names: DataFrame) -> DataFrame:
    """Every moment ``at`` which an outage or a name's operation begins or ends:
    whether at least half of the names in operation are silent from then on
    (``network``), whether that ``began`` or ``ended`` there, and how often it has
    begun so far (``number``)."""
    changes = [
        df.select(F.col(at).alias("at"), F.lit(operating).alias("operating"), F.lit(silent).alias("silent"))
        for df, at, operating, silent in (
            (names, "first", 1, 0), (names, "last", -1, 0), (outages, "silent_from", 0, 1), (outages, "silent_until", 0, -1),
        )
    ]
    moments = reduce(DataFrame.unionByName, changes).groupBy("at").agg(F.sum("operating").alias("operating"), F.sum("silent").alias("silent"))

    def half(operating: Column, silent: Column) -> Column:
        return (operating > 0) & (silent * 2 >= operating)

    operating, silent = F.col("operating_total"), F.col("silent_total")
    now, before = half(operating, silent), half(operating - F.col("operating"), silent - F.col("silent"))
    states = _running(moments, "operating", "silent").select(
        "at", now.alias("network"), (now & ~before).cast("long").alias("began"), (before & ~now).alias("ended")
    )
    return _running(states, "began").select("at", "network", F.col("began").cast("boolean").alias("began"), "ended", F.col("began_total").alias("number"))


def network_outages(timeline: DataFrame) -> DataFrame:
    """Start and end of each time in which at least half of the network was silent."""
    edges = timeline.where("began or ended").groupBy("number")
    return edges.agg(F.min("at").alias("silent_from"), F.max("at").alias("silent_until")).drop("number")


def with_network(outages: DataFrame, timeline: DataFrame) -> DataFrame:
    """Outages with ``network``: true if one of the whole network lay within their time.
    Both ends of an outage are moments of the timeline, so equal times join."""
    start = timeline.select(F.col("at").alias("silent_from"), F.col("network").alias("_on"), F.col("number").alias("_begun"))
    end = timeline.select(F.col("at").alias("silent_until"), (F.col("number") - F.col("began").cast("long")).alias("_until"))
    network = F.col("_on") | (F.col("_until") > F.col("_begun"))
    return outages.join(start, "silent_from").join(end, "silent_until").select("name", "silent_from", "silent_until", network.alias("network"))
