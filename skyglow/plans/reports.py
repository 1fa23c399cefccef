"""Reports on data quality over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyglow.operators import outages as O
from skyglow.operators import reports as R
from skyglow.plans.common import DEFAULTS, JobParams, Tables
from skyglow.session import new_work_dir


def transmission_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: readings that never arrived, reboots and the longest delay."""
    return R.transmission_losses(Tables(spark, tables_dir).reading_records())


def night_quality_hourly(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """Per device and hour: night readings with mean and spread of their magnitude."""
    return R.night_quality(Tables(spark, tables_dir, params).kept())


def calibration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero points that stored magnitudes were computed with, beside the registered ones."""
    t = Tables(spark, tables_dir, JobParams(resolve="as_of"))
    resolved, _ = t.resolved()
    return R.calibration_check(resolved, t.devices())


def night_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and night: when it measured, how dark the sky got and typically was."""
    return R.nights(Tables(spark, tables_dir).reading_records())


def outage_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Outages of every device, and whether the whole network had one meanwhile. Those
    of the network are a table of their own, ``network_outages`` under ``out_root``,
    which must be a new folder."""
    root = out_root or new_work_dir(spark, "outages")
    hours = O.operation(Tables(spark, tables_dir).reading_records())
    names = O.in_operation(hours)
    O.device_outages(hours, names).write.parquet(f"{root}/device_outages")
    outages = spark.read.parquet(f"{root}/device_outages")
    O.network_timeline(outages, names).write.parquet(f"{root}/timeline")
    timeline = spark.read.parquet(f"{root}/timeline")
    O.network_outages(timeline).write.parquet(f"{root}/network_outages")
    return O.with_network(outages, timeline)
