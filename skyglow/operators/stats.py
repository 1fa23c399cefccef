"""Counters and reports over screened messages and thinned readings.

All of them are aggregates with partial (map-side) aggregation, so a hot
device or interval only ever moves one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyglow.operators.screening import DECODE_REASONS, FILTER_REASONS

HOUR_SECONDS = 3600


def _counter_exprs() -> list[Column]:
    filtered = F.col("reason").isin(*FILTER_REASONS)
    decoded = ~F.coalesce(F.col("reason").isin(*DECODE_REASONS), F.lit(False))
    counted = decoded & ~F.coalesce(filtered, F.lit(False))
    return [
        F.count(F.lit(1)).alias("num_published"),
        F.count_if(counted & (F.col("kind") == "reading")).alias("num_readings"),
        F.count_if(counted & (F.col("kind") == "register")).alias("num_register"),
        F.count_if(F.coalesce(filtered, F.lit(False))).alias("num_filtered"),
    ]


COUNTER_COLUMNS = ["num_published", "num_readings", "num_register", "num_filtered"]


def ingest_counts(outcomes: DataFrame) -> DataFrame:
    """The collector's four counters over one-per-msg_id outcomes
    (columns kind, reason). Readings and registrations are counted before
    validation; filtered means retained, not allowed or denied."""
    return outcomes.agg(*_counter_exprs()).select(*[F.col(c).cast("long") for c in COUNTER_COLUMNS])


def interval_counts(outcomes: DataFrame, seconds: int = HOUR_SECONDS) -> DataFrame:
    """The counters per tumbling interval aligned to the Unix epoch."""
    w = F.window("received_at", f"{seconds} seconds")
    return (
        outcomes.groupBy(w.alias("w"))
        .agg(*_counter_exprs())
        .select(
            F.col("w.start").alias("interval_start"),
            F.col("w.end").alias("interval_end"),
            *[F.col(c).cast("long") for c in COUNTER_COLUMNS],
        )
    )


def hourly_outcomes(ends: DataFrame, seconds: int = HOUR_SECONDS) -> DataFrame:
    """Rows of ``received_at``, ``stage`` and ``outcome`` counted per epoch-aligned interval."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / seconds) * seconds)
    return ends.groupBy(start.alias("interval_start"), "stage", "outcome").agg(F.count("*").alias("count"))


def hour_number(ts: str) -> Column:
    """Number of the hour since the epoch."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected messages per UTC day and reason."""
    return rejects.groupBy(utc_date(F.col("received_at")).alias("day"), "reason").agg(
        F.count(F.lit(1)).cast("long").alias("rejects")
    )


def device_activity(outcomes: DataFrame) -> DataFrame:
    """Per decoded name: messages, accepted readings and registrations,
    rejects, first and last arrival."""
    acc = F.col("reason").isNull()
    return (
        outcomes.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("messages"),
            F.count_if(acc & (F.col("kind") == "reading")).cast("long").alias("readings_accepted"),
            F.count_if(acc & (F.col("kind") == "register")).cast("long").alias("registrations_accepted"),
            F.count_if(~acc).cast("long").alias("rejected"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def active_devices(accepted_readings: DataFrame, seconds: int = HOUR_SECONDS, exact: bool = True) -> DataFrame:
    """Distinct device names per epoch-aligned hour.

    The default first reduces to distinct (hour, name) pairs, which is exact
    and cheap because the pairs number devices x hours, not readings. With
    ``exact`` false an HLL sketch per hour is used instead (about 1%
    relative error), for cardinalities where even the pairs are too many.
    """
    hour = F.window("received_at", f"{seconds} seconds")["start"]
    df = accepted_readings.select(hour.alias("hour_start"), "name")
    if exact:
        return (
            df.distinct()
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).cast("double").alias("devices_est"))
        )
    return df.groupBy("hour_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", 14)).cast("double").alias("devices_est")
    )


def thinning_ratio(accepted: DataFrame, decimated: DataFrame, kept: DataFrame) -> DataFrame:
    """Per device: accepted readings, decimated ones, stored ones."""
    a = accepted.groupBy("name").agg(F.count(F.lit(1)).cast("long").alias("accepted"))
    d = decimated.groupBy("name").agg(F.count(F.lit(1)).cast("long").alias("decimated"))
    k = kept.groupBy("name").agg(F.count(F.lit(1)).cast("long").alias("stored"))
    return (
        a.join(d, "name", "left")
        .join(k, "name", "left")
        .select(
            "name",
            "accepted",
            F.coalesce("decimated", F.lit(0)).cast("long").alias("decimated"),
            F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
        )
    )


def night_summary(kept: DataFrame) -> DataFrame:
    """Per device: survivors of thinning, night readings (mag1 > 0) and
    their mean magnitude."""
    night = F.col("mag1") > 0
    return kept.groupBy("name").agg(
        F.count(F.lit(1)).cast("long").alias("survivors"),
        F.count_if(night).cast("long").alias("night_readings"),
        F.avg(F.when(night, F.col("mag1"))).alias("mean_night_mag"),
    )


def magnitude_quantiles(kept: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per device, approximate 10th/50th/90th percentiles of night
    magnitudes; each is an observed value whose rank error is at most
    n / accuracy. The summaries merge map-side, so a hot device is cheap."""
    night = kept.filter(F.col("mag1") > 0)
    q = F.percentile_approx("mag1", [0.1, 0.5, 0.9], accuracy)
    return night.groupBy("name").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "name",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )
