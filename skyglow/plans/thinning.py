"""Thinning queries: settings, decimation, daylight filter and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.operators import stats as ST
from skyglow.operators import thinning as TH
from skyglow.plans.common import DEFAULTS, JobParams, Tables


def _decimated(t: Tables) -> DataFrame:
    recs = t.reading_records()
    positioned = TH.positions(TH.device_settings(recs, t.filter_settings), t.params.chunk_rows)
    return TH.decimate(positioned)


def device_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted reading with its device's divisor and buffered flag."""
    t = Tables(spark, tables_dir)
    recs = t.reading_records().select("msg_id", "name")
    return TH.device_settings(recs, t.filter_settings).select("msg_id", "name", "divisor", "buffered")


def decimate(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Readings kept by decimation, with their position per device."""
    return _decimated(Tables(spark, tables_dir, params)).select("msg_id", "name", "position")


def window_flags(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Saturated / monotonic centred windows of decimated readings."""
    return Tables(spark, tables_dir, params).thinned().select("msg_id", "name", "saturated", "monotonic")


def daylight_filter(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Decimated readings kept by the daylight filter."""
    t = Tables(spark, tables_dir, params)
    return TH.daylight_keep(t.thinned()).select("msg_id", "name")


def filter_chain(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Readings kept by decimation then the daylight filter (or all of them
    with the global switch off)."""
    return Tables(spark, tables_dir, params).kept().select("msg_id", "name")


def flush_tail(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """The last h decimated readings of each buffered device."""
    t = Tables(spark, tables_dir, params)
    return TH.tail(_decimated(t), params.depth).select("msg_id", "name")


def roster(t: Tables) -> DataFrame:
    """Names of accepted readings and of the filter settings."""
    seen = t.reading_records().select("name")
    return seen.unionByName(t.filter_settings.select("name")).distinct()


def device_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device names seen by the filter stage or in its settings, sorted by
    code point (the default binary string order)."""
    return roster(Tables(spark, tables_dir)).orderBy("name")


def filter_state(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Per roster device: settings, window, flushing and whether its latest
    window is saturated and monotonic."""
    t = Tables(spark, tables_dir, params)
    names = roster(t)
    settings = t.filter_settings.select("name", F.col("divisor").alias("_d"), F.col("buffered").alias("_b"))
    flushing = t.controls.filter(F.col("flush")).select("name").distinct().withColumn("_f", F.lit(True))
    latest = TH.latest_window(_decimated(t), params.depth)
    return (
        names.join(settings, "name", "left")
        .join(flushing, "name", "left")
        .join(latest, "name", "left")
        .select(
            "name",
            F.coalesce("_d", F.lit(1)).cast("int").alias("divisor"),
            F.lit(params.depth).cast("int").alias("window"),
            F.coalesce("_b", F.lit(True)).alias("buffered"),
            F.coalesce("_f", F.lit(False)).alias("flushing"),
            F.coalesce("saturated", F.lit(False)).alias("saturated"),
            F.coalesce("monotonic", F.lit(False)).alias("monotonic"),
        )
    )


def flush_progress(
    spark: SparkSession, tables_dir: str, as_of: int | None = None, flush_threshold: int = 6
) -> DataFrame:
    """Buffered devices with readings before ``as_of`` (active), those
    flushed before it, the remainder and whether it is within the
    threshold. ``as_of`` None means after every message."""
    t = Tables(spark, tables_dir)
    recs = t.reading_records().select("msg_id", "name")
    if as_of is not None:
        recs = recs.filter(F.col("msg_id") < F.lit(as_of))
    active = TH.device_settings(recs, t.filter_settings).filter(F.col("buffered")).select("name").distinct()
    ctl = t.controls.filter(F.col("flush"))
    if as_of is not None:
        ctl = ctl.filter(F.col("msg_id") < F.lit(as_of))
    flushed = ctl.select("name").distinct().withColumn("_flushed", F.lit(True))
    counts = active.join(flushed, "name", "left").agg(
        F.count(F.lit(1)).cast("long").alias("active"),
        F.count_if(F.coalesce("_flushed", F.lit(False))).cast("long").alias("flushed"),
    )
    remaining = F.col("active") - F.col("flushed")
    return counts.select(
        "active", "flushed", remaining.alias("remaining"), (remaining <= flush_threshold).alias("done")
    )


def thinning_ratio(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Per device: accepted, decimated and stored reading counts."""
    t = Tables(spark, tables_dir, params)
    thinned = t.thinned()
    return ST.thinning_ratio(t.reading_records().select("name"), thinned, TH.daylight_keep(thinned))


def night_summary(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Per device: survivors of thinning and their mean night magnitude."""
    return ST.night_summary(Tables(spark, tables_dir, params).kept())


def magnitude_quantiles_approx(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Per device: approximate 10/50/90th percentiles of night magnitude."""
    return ST.magnitude_quantiles(Tables(spark, tables_dir, params).kept())
