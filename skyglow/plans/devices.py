"""Device-table queries, reading resolution, the readings sink and the whole
batch ingest job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.operators import devices as D
from skyglow.operators import stats as ST
from skyglow.plans.common import DEFAULTS, JobParams, Tables, batch_name
from skyglow.plans.ingest import rejected_readings, rejects, write_rejects
from skyglow.schemas import DEVICE_COLUMNS
from skyglow.session import new_work_dir
from skyglow.sinks import read_facts, write_facts, write_new_version


def register_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device table after merging accepted registrations."""
    return Tables(spark, tables_dir).devices()


def device_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """new / changed / unchanged per accepted registration."""
    t = Tables(spark, tables_dir)
    return D.device_changes(t.history(), t.registration_records())


def _resolve(t: Tables, rejects_root: str | None) -> DataFrame:
    """Resolved readings; the others go to the rejects as 'unregistered'."""
    resolved, unregistered = t.resolved()
    write_rejects(t, rejected_readings(t, unregistered, "unregistered"), f"resolve-{t.params.resolve}", rejects_root)
    return resolved.select("msg_id", "name", "version")


def resolve_latest(spark: SparkSession, tables_dir: str, rejects_root: str | None = None) -> DataFrame:
    """Kept readings attached to their device's current version; readings of
    unknown devices go to the rejects table."""
    return _resolve(Tables(spark, tables_dir), rejects_root)


def resolve_as_of(spark: SparkSession, tables_dir: str, rejects_root: str | None = None) -> DataFrame:
    """Kept readings attached to the version valid when they arrived; those
    without one go to the rejects table."""
    return _resolve(Tables(spark, tables_dir, JobParams(resolve="as_of")), rejects_root)


def authorised_only(
    spark: SparkSession, tables_dir: str, auth_filter: bool = True, rejects_root: str | None = None
) -> DataFrame:
    """Resolved readings of devices authorised by hand (filter on); the others
    go to the rejects table."""
    t = Tables(spark, tables_dir)
    resolved, _ = t.resolved()
    kept, unauthorised = D.authorised_only(resolved, t.authorisations, auth_filter)
    write_rejects(t, rejected_readings(t, unauthorised, "unauthorised"), "authorise", rejects_root)
    return kept.select("msg_id", "name", "version")


def device_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current device versions with their hand-granted authorisation."""
    t = Tables(spark, tables_dir)
    return D.device_catalog(t.devices(), t.authorisations)


def settings_merge(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Filter settings with operator commands applied, written as a new
    version of the settings table."""
    t = Tables(spark, tables_dir)
    merged = D.settings_merge(t.filter_settings, t.controls)
    path = out_path or new_work_dir(spark, "filter-settings")
    write_new_version(merged, path, read_from=(tables_dir,))
    return spark.read.parquet(path)


def readings_write(
    spark: SparkSession,
    tables_dir: str,
    readings_root: str | None = None,
    batch_id: str | None = None,
    params: JobParams = DEFAULTS,
) -> DataFrame:
    """Store resolved readings (source 'DIRECT', partitioned by date) and
    return this batch's stored rows; writing the batch again replaces them.
    Without ``batch_id`` the batch is named after its messages."""
    t = Tables(spark, tables_dir, params)
    batch_id = batch_id or batch_name(t.messages)
    stored, _, _ = t.stored()
    root = readings_root or new_work_dir(spark, "readings")
    write_facts(stored, root, batch_id)
    return read_facts(spark, root, batch_id, stored.schema)


@dataclass(frozen=True)
class IngestOutputs:
    """Where the batch job writes: fact tables are replay-safe per batch id,
    the device table and counters are written per batch id."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def devices(self, batch_id: str) -> str:
        return f"{self.root}/devices/batch_id={batch_id}"

    def counters(self, batch_id: str) -> str:
        return f"{self.root}/counters/batch_id={batch_id}"


def run_ingest_batch(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    batch_id: str | None = None,
    params: JobParams = DEFAULTS,
    devices_from: str | None = None,
) -> DataFrame:
    """The whole batch job: landed messages to stored readings, device table,
    rejects and counters.

    Writes, under ``out_root``: ``readings`` (partitioned by date, replay-safe
    per batch id), ``rejects`` (screening rejects plus 'unregistered' and
    'unauthorised' readings, partitioned by day), ``devices`` (a new version
    of the device table per batch id) and ``counters`` (ingest and storage
    counters). Rerunning with the same input and batch id leaves every table
    as it was, also after a run that was killed. Without ``batch_id`` the batch
    is named after its messages. ``devices_from`` is the device table that the
    batch before has written; without it the landed history is the start.
    Returns the stored readings of this batch.
    """
    out = IngestOutputs(out_root)
    given = {"device_history": spark.read.parquet(devices_from)} if devices_from else {}
    t = Tables(spark, tables_dir, params, **given)
    batch_id = batch_id or batch_name(t.messages)
    stored, unregistered, unauthorised = t.stored()

    late = rejected_readings(t, unregistered, "unregistered").unionByName(rejected_readings(t, unauthorised, "unauthorised"))
    write_rejects(t, rejects(t).unionByName(late), "ingest", out.rejects, batch_id)

    t.devices().select(*DEVICE_COLUMNS).write.mode("overwrite").parquet(out.devices(batch_id))

    write_facts(stored, out.readings, batch_id)
    counters = store_counts_of(t).unionByName(_ingest_counters_long(t))
    counters.write.mode("overwrite").parquet(out.counters(batch_id))
    return read_facts(spark, out.readings, batch_id, stored.schema)


def _ingest_counters_long(t: Tables) -> DataFrame:
    c = ST.ingest_counts(t.outcomes())
    return c.select(
        F.lit("ingest").alias("stage"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("outcome"), F.col(n).alias("count")) for n in ST.COUNTER_COLUMNS])
        ).alias("_c"),
    ).select("stage", "_c.outcome", "_c.count")


def store_counts_of(t: Tables) -> DataFrame:
    """Registration and storage outcome counts per stage (count > 0)."""
    out = t.outcomes()
    reg_rejected = out.filter(
        (F.col("kind") == "register") & F.col("reason").isin("missing_field", "invalid_value", "low_zero_point")
    ).select(F.lit("register").alias("stage"), F.lit("rejected").alias("outcome"))
    changes = D.device_changes(t.history(), t.registration_records()).select(
        F.lit("register").alias("stage"), F.col("state").alias("outcome")
    )
    read_rejected = out.filter(
        (F.col("kind") == "reading") & F.col("reason").isin("missing_field", "invalid_value")
    ).select(F.lit("readings").alias("stage"), F.lit("rejected").alias("outcome"))
    accepted = t.reading_records().select("msg_id")
    kept = t.versioned().select("msg_id")
    filtered = accepted.join(kept, "msg_id", "left_anti").select(
        F.lit("readings").alias("stage"), F.lit("filtered").alias("outcome")
    )
    stored, unregistered, unauthorised = t.stored()
    parts = [
        reg_rejected,
        changes,
        read_rejected,
        filtered,
        unregistered.select(F.lit("readings").alias("stage"), F.lit("unregistered").alias("outcome")),
        unauthorised.select(F.lit("readings").alias("stage"), F.lit("unauthorised").alias("outcome")),
        stored.select(F.lit("readings").alias("stage"), F.lit("stored").alias("outcome")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("stage", "outcome").agg(F.count(F.lit(1)).cast("long").alias("count"))


def store_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration and storage outcome counts, with default settings."""
    return store_counts_of(Tables(spark, tables_dir))


def ingest_batch(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the whole batch job with default settings into a fresh (or the
    given) output folder; returns the stored readings."""
    root = out_root or new_work_dir(spark, "ingest")
    return run_ingest_batch(spark, tables_dir, root)


# Reference SQL (DuckDB): filter settings with the latest command applied.
MERGED_SETTINGS_SQL = """
WITH c AS (
  SELECT name,
         arg_max(divisor, msg_id) FILTER (WHERE divisor IS NOT NULL) AS c_div,
         arg_max(buffered, msg_id) FILTER (WHERE buffered IS NOT NULL) AS c_buf,
         bool_or(coalesce(flush, false)) AS c_flush,
         max(msg_id) AS last_msg_id
  FROM controls GROUP BY name
)
SELECT coalesce(s.name, c.name) AS name,
       CAST(coalesce(c.c_div, s.divisor) AS INTEGER) AS divisor,
       coalesce(c.c_buf, s.buffered) AS buffered,
       coalesce(c.c_flush, false) AS flushing,
       c.last_msg_id
FROM filter_settings s FULL OUTER JOIN c ON s.name = c.name
"""
