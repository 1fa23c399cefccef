"""Reports on the quality of the network's data.

A single device may send a large share of all readings. Where a report compares
successive readings, they are therefore taken hour by hour, and only the first and
last reading of each hour meet across its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyglow.operators.stats import hour_number

_HOUR = 3600


def _missing(before: Column, after: Column) -> Column:
    return F.when(after > before, after - before - 1).otherwise(0)


def transmission_losses(readings: DataFrame) -> DataFrame:
    """Per ``name`` and UTC ``day`` of observation: readings ``received``, those
    ``missing`` by the gaps in sequence numbers, ``reboots`` (the number fell) and
    ``max_delay_s``, the longest way from device to log.

    Readings follow each other by ``tstamp``, then ``msg_id``. Each is compared with
    the one before, also across midnight; a device's first with none.
    """
    place = F.struct("tstamp", "msg_id")
    number, before = F.col("sequence_number"), F.col("before")
    delay = F.unix_micros("received_at") - F.unix_micros("tstamp")
    rows = readings.select("name", "tstamp", "msg_id", "sequence_number", delay.alias("delay"), hour_number("tstamp").alias("hour"))
    inside = rows.withColumn("before", F.lag("sequence_number").over(Window.partitionBy("name", "hour").orderBy("tstamp", "msg_id")))
    hours = inside.groupBy("name", "hour").agg(
        F.count("*").alias("received"),
        F.sum(_missing(before, number)).alias("missing"),
        F.count_if(number < before).alias("reboots"),
        F.max("delay").alias("delay"),
        F.min_by("sequence_number", place).alias("first"),
        F.max_by("sequence_number", place).alias("last"),
    )
    first, edge = F.col("first"), F.col("edge")
    edges = hours.withColumn("edge", F.lag("last").over(Window.partitionBy("name").orderBy("hour")))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return edges.groupBy("name", day.alias("day")).agg(
        F.sum("received").alias("received"),
        F.sum(F.col("missing") + _missing(edge, first)).alias("missing"),
        (F.sum("reboots") + F.count_if(first < edge)).alias("reboots"),
        F.floor(F.max("delay") / 1_000_000).cast("long").alias("max_delay_s"),
    )


def night_quality(kept: DataFrame) -> DataFrame:
    """Per ``name`` and hour of observation with readings at night (``mag1`` above 0):
    their number, mean magnitude and sample standard deviation (null for one)."""
    hours = kept.where("mag1 > 0").groupBy("name", F.timestamp_seconds(hour_number("tstamp") * _HOUR).alias("hour_start"))
    return hours.agg(
        F.count("*").alias("night_readings"), F.avg("mag1").alias("mean_mag"), F.stddev_samp("mag1").alias("sd_mag")
    )


def nights(readings: DataFrame) -> DataFrame:
    """Per ``name`` and night: ``night_start``, ``night_end``, the number of ``readings``,
    the highest ``mag1`` (``darkest``) and its median.

    A night is a longest run of readings, in order of observation, with ``mag1`` above 0
    and at most six hours between successive ones. Of readings taken at the same time,
    those in daylight come first.
    """

    def begins(now: Column, before: Column) -> Column:
        late = F.unix_micros(now["tstamp"]) - F.unix_micros(before["tstamp"]) > 6 * _HOUR * 1_000_000
        return F.when(now["dark"] & (before.isNull() | ~before["dark"] | late), 1).otherwise(0)

    place = F.struct("tstamp", "dark")
    rows = readings.select("name", "tstamp", "mag1", F.coalesce(F.col("mag1") > 0, F.lit(False)).alias("dark"), hour_number("tstamp").alias("hour"))
    in_hour = Window.partitionBy("name", "hour").orderBy("tstamp", "dark")
    rows = rows.withColumn("before", F.lag(place).over(in_hour))
    begun = F.when(F.col("before").isNotNull(), begins(place, F.col("before"))).otherwise(0)
    rows = rows.withColumn("begun", F.sum(begun).over(in_hour)).drop("before")

    hours = rows.groupBy("name", "hour").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("begun").alias("inside"))
    by_name = Window.partitionBy("name").orderBy("hour")
    hours = hours.withColumn("at_edge", begins(F.col("first"), F.lag("last").over(by_name)))
    earlier = F.sum(F.col("at_edge") + F.col("inside")).over(by_name) - F.col("inside")
    numbered = rows.join(hours.select("name", "hour", earlier.alias("earlier")), ["name", "hour"]).where("dark")
    return numbered.groupBy("name", (F.col("earlier") + F.col("begun")).alias("night")).agg(
        F.min("tstamp").alias("night_start"), F.max("tstamp").alias("night_end"), F.count("*").alias("readings"),
        F.max("mag1").alias("darkest"), F.percentile("mag1", 0.5).alias("median_mag"),
    ).drop("night")


def _channels(width: int, *fields: str) -> Column:
    """The numbered columns of ``width`` channels as an array of structs."""
    return F.array(*[F.struct(F.lit(i).alias("channel"), *[F.col(f"{f}{i}").alias(f) for f in fields]) for i in range(1, width + 1)])


def calibration_check(resolved: DataFrame, devices: DataFrame) -> DataFrame:
    """Per ``name``, device ``version`` and ``channel``: the zero point that magnitudes
    and frequencies imply on average (``zp_used``, over ``readings``) and the
    registered one (null if there is none). Saturated values imply nothing."""
    used = F.when(F.col("model") == "4C", _channels(4, "mag", "freq")).otherwise(_channels(1, "mag", "freq"))
    values = resolved.select("name", "version", F.inline(used)).where("mag > 0 and freq > 0")
    means = values.groupBy("name", "version", "channel").agg(
        F.count("*").alias("readings"), F.avg(F.col("mag") + 2.5 * F.log10("freq")).alias("zp_used")
    )
    registered = devices.select("name", "version", F.inline(_channels(4, "zp"))).withColumnRenamed("zp", "zp_registered")
    return means.join(registered, ["name", "version", "channel"], "left").select(
        "name", F.col("version").cast("long").alias("version"), "channel", "readings", "zp_used", "zp_registered"
    )


def recalibrated(resolved: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings with magnitudes computed anew from the zero points registered for their
    device ``version``. Saturated channels, and those without a registered zero point
    or that the reading's model lacks, stay as they are."""
    points = devices.select("name", "version", *[F.col(f"zp{i}").alias(f"_zp{i}") for i in range(1, 5)])

    def corrected(i: int) -> Column:
        mag, freq, zero_point = F.col(f"mag{i}"), F.col(f"freq{i}"), F.col(f"_zp{i}")
        measured = (mag > 0) & (freq > 0) & zero_point.isNotNull() & (F.lit(i == 1) | (F.col("model") == "4C"))
        return F.when(measured, zero_point - 2.5 * F.log10(freq)).otherwise(mag)

    joined = resolved.join(points, ["name", "version"], "left")
    return joined.withColumns({f"mag{i}": corrected(i) for i in range(1, 5)}).select(*resolved.columns)
