"""Jobs that keep the readings table: the daily run over new messages, the rebuild
of the whole table from the log, and later corrections."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.operators import devices as D
from skyglow.operators import reports as R
from skyglow.operators import resumed as RS
from skyglow.operators.stats import utc_date
from skyglow.plans.common import DEFAULTS, JobParams, Tables, batch_name, stored_rows
from skyglow.plans.ingest import rejected_readings, rejects, write_rejects
from skyglow.schemas import DEVICE_COLUMNS, MESSAGE_COLUMNS, READING_COLUMNS
from skyglow.session import new_work_dir
from skyglow.sinks import finished_batches, read_facts, write_facts


@dataclass(frozen=True)
class RunOutputs:
    """The tables that runs share, each written run by run: ``readings`` (by date),
    ``rejects`` (by day), and what a run leaves to the next: ``devices``, ``counts``
    and ``waiting``. The last of these marks a run as finished."""

    root: str

    def __getattr__(self, table: str) -> str:
        if table not in ("readings", "rejects", "devices", "counts", "waiting"):
            raise AttributeError(table)
        return f"{self.root.rstrip('/')}/{table}"


def run_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    run: str,
    messages: DataFrame | None = None,
    last: bool = False,
    params: JobParams = DEFAULTS,
) -> DataFrame:
    """Ingest one stretch of the log, going on from where the run before stopped.

    ``run`` names the run; names sort in the order of the runs (dates do), and the
    finished run before it is the one to go on from. The device table, each device's
    reading count and the readings that still wait for later ones are carried over.
    ``messages`` is the run's stretch of the log; without it, the whole ``messages``
    table. The ``last`` run releases all that waits. A run can be repeated, whether
    it failed or not: it replaces its own rows. Returns the readings it has stored.
    """
    out = RunOutputs(out_root)
    before = max((name for name in finished_batches(spark, out.waiting) if name < run), default=None)
    given = {} if messages is None else {"messages": messages}
    if before:
        given["device_history"] = read_facts(spark, out.devices, before)
    t = Tables(spark, tables_dir, replace(params, resolve="as_of"), **given)

    landed = t.accepted("reading").select(*READING_COLUMNS, "topic", "retain", F.lit(None).cast("binary").alias("payload"))
    waiting = before and RS.Waiting(read_facts(spark, out.counts, before), read_facts(spark, out.waiting, before))
    thinned, counts = RS.thin_run(landed, t.settings_steps(), waiting or None, last, params.depth, params.chunk_rows)
    path = new_work_dir(spark, "thinned")
    thinned.write.parquet(path)
    thinned = spark.read.parquet(path)

    devices = t.devices()
    resolved, unregistered = D.split_known(D.with_version_as_of(thinned.where("released"), devices))
    late = _with_payload(t, unregistered).select(*MESSAGE_COLUMNS, F.lit("unregistered").alias("reason"))
    write_rejects(t, rejects(t).unionByName(late), "ingest", out.rejects, run)
    stored = stored_rows(resolved)
    write_facts(stored, out.readings, run)

    write_facts(devices.select(*DEVICE_COLUMNS), out.devices, run, ())
    write_facts(counts, out.counts, run, ())
    left = thinned.where("waiting").drop("released", "waiting")
    write_facts(_with_payload(t, left), out.waiting, run, ())
    return read_facts(spark, out.readings, run, stored.schema)


def _with_payload(t: Tables, readings: DataFrame) -> DataFrame:
    """Readings with their payload as landed, which a later run may have to write
    to the rejects. Those of earlier runs have it; the log of this one has the rest."""
    landed = rejected_readings(t, readings.where("payload is null"), "").select("msg_id", F.col("payload").alias("_landed"))
    joined = readings.join(landed, "msg_id", "left")
    return joined.withColumn("payload", F.coalesce("payload", "_landed")).drop("_landed")


def ingest_daily(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One run for each UTC date of ``received_at``, in order; the last one releases
    what waits. Returns the readings table after it."""
    out_root = out_root or new_work_dir(spark, "daily")
    log = Tables(spark, tables_dir).messages
    days = [row.day for row in log.select(utc_date(F.col("received_at")).alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        of_day = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1)))
        stored = run_ingest(spark, tables_dir, out_root, day.isoformat(), log.where(of_day), last=day == days[-1])
    return read_facts(spark, RunOutputs(out_root).readings, schema=stored.schema)


def rebuild_readings(
    spark: SparkSession, tables_dir: str, readings_root: str | None = None, rejects_root: str | None = None
) -> DataFrame:
    """Rebuild the readings table from the whole log, operator commands included.

    Each command takes effect where it stands in the log, and each reading gets the
    device version valid when it arrived; readings without one go to the rejects.
    Readers of the table see the old rows until the last new one is written.
    """
    t = Tables(spark, tables_dir, JobParams(resolve="as_of", commands=True))
    stored, unregistered, _ = t.stored()
    write_rejects(t, rejected_readings(t, unregistered, "unregistered"), "rebuild", rejects_root)
    root = readings_root or new_work_dir(spark, "rebuilt")
    write_facts(stored, root)
    return read_facts(spark, root, schema=stored.schema)


def recover_unregistered(
    spark: SparkSession, tables_dir: str, readings_root: str | None = None, rejects_root: str | None = None
) -> DataFrame:
    """Store readings that ``resolve_as_of`` has rejected because their device registered
    only later, with the first version it then got.

    They are added to the readings table first and taken out of the rejects after
    that, each as one write that replaces its own rows. So a run that failed midway is
    repeated, and a second run changes nothing. Returns the recovered readings.
    """
    t = Tables(spark, tables_dir, JobParams(resolve="as_of"))
    _, unregistered = t.resolved()
    found, left = D.split_known(D.with_next_version(unregistered, t.devices()))
    recovered = stored_rows(found)
    root, batch = readings_root or new_work_dir(spark, "readings"), f"{batch_name(t.messages)}.recovered"
    write_facts(recovered, root, batch)
    write_rejects(t, rejected_readings(t, left, "unregistered"), "resolve-as_of", rejects_root)
    return read_facts(spark, root, batch, recovered.schema)


def recalibrate_readings(spark: SparkSession, tables_dir: str, readings_root: str | None = None) -> DataFrame:
    """Replace this log's rows in the readings table by ones whose magnitudes follow from
    the registered zero points. Readers see the old rows until the last new one is written."""
    t = Tables(spark, tables_dir, JobParams(resolve="as_of"))
    resolved, _ = t.resolved()
    corrected = stored_rows(R.recalibrated(resolved, t.devices()))
    root, batch = readings_root or new_work_dir(spark, "readings"), batch_name(t.messages)
    write_facts(corrected, root, batch)
    return read_facts(spark, root, batch, corrected.schema)
