"""Ingest queries: scan, screening, typed records and counters.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; see the
docstrings of :mod:`skyglow.operators.screening` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.operators import screening as S
from skyglow.operators import stats as ST
from skyglow.plans.common import DEFAULTS, JobParams, Tables, batch_name
from skyglow.schemas import MESSAGE_COLUMNS, READING_COLUMNS, REGISTRATION_COLUMNS
from skyglow.session import new_work_dir
from skyglow.sinks import read_facts, write_facts


def message_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed broker log, schema-checked, one row per msg_id."""
    return S.one_per_message(Tables(spark, tables_dir).messages)


def topic_select(spark: SparkSession, tables_dir: str, params: S.ScreenParams = S.DEFAULTS) -> DataFrame:
    """Messages on the registration topic or a reading topic."""
    t = Tables(spark, tables_dir)
    return S.one_per_message(S.select_topics(t.messages, params))


def _ok(t: Tables) -> DataFrame:
    return t.decoded().filter(F.col("status") == "ok")


def payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """status (ok or the decoding fault) and the decoded name per message."""
    return Tables(spark, tables_dir).decoded().select("msg_id", "status", "name")


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages routed to 'register' or 'reading' by topic."""
    return _ok(Tables(spark, tables_dir)).select("msg_id", "name", "kind", "received_at")


def _screen_stage(spark: SparkSession, tables_dir: str, stage: str) -> DataFrame:
    d = _ok(Tables(spark, tables_dir)).filter(~F.col("retain"))
    if stage in ("allow", "deny"):
        d = d.filter(F.col("allowed"))
    if stage == "deny":
        d = d.filter(~F.col("denied"))
    return d.select("msg_id", "name", "kind")


def drop_retained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed messages that are not broker re-deliveries."""
    return _screen_stage(spark, tables_dir, "retained")


def allow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of names on the allow list (all when the list is empty)."""
    return _screen_stage(spark, tables_dir, "allow")


def deny_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed messages of names not on the deny list."""
    return _screen_stage(spark, tables_dir, "deny")


def message_outcomes(spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS) -> DataFrame:
    """One outcome per selected message: reason null (accepted) or the
    first discard reason."""
    return Tables(spark, tables_dir, params).outcomes().select("msg_id", "received_at", "kind", "name", "reason")


def rejects(t: Tables) -> DataFrame:
    """Discarded messages as landed (bytes untouched) with their reason."""
    rej = t.decoded().filter(F.col("reason").isNotNull())
    return rej.select(
        "msg_id", "received_at", "topic", "retain", F.col("reject_payload").alias("payload"), "reason"
    )


def write_rejects(
    t: Tables, rejected: DataFrame, stage: str, root: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Append messages that one ``stage`` has discarded to the rejects table,
    partitioned by day, and return these rows. Stages share the table: each
    replaces only what it wrote for this batch before. Without ``root`` the table
    is a working one, without ``batch_id`` the batch is named after its messages."""
    root, batch_id = root or new_work_dir(t.spark, "rejects"), f"{batch_id or batch_name(t.messages)}.{stage}"
    rejected = rejected.withColumn("day", ST.utc_date(F.col("received_at")))
    write_facts(rejected, root, batch_id, ("day",))
    return read_facts(t.spark, root, batch_id, rejected.schema).drop("day")


def rejected_readings(t: Tables, dropped: DataFrame, reason: str) -> DataFrame:
    """The messages of readings that a later stage drops, as landed."""
    found = t.messages.join(dropped.select("msg_id").distinct(), "msg_id", "left_semi")
    return S.one_per_message(found.select(*MESSAGE_COLUMNS, F.lit(reason).alias("reason")))


def reject_log(
    spark: SparkSession, tables_dir: str, rejects_root: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Every discarded selected message with its reason, added to the rejects
    table."""
    t = Tables(spark, tables_dir)
    return write_rejects(t, rejects(t), "screening", rejects_root, batch_id)


def _listed(t: Tables) -> DataFrame:
    return _ok(t).filter(~F.col("retain") & F.col("allowed") & ~F.col("denied"))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """missing_field / invalid_value / null per message passing the lists."""
    return _listed(Tables(spark, tables_dir)).select("msg_id", "kind", "outcome")


def timestamp_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen timestamp and its source per accepted message."""
    acc = Tables(spark, tables_dir).decoded().filter(F.col("reason").isNull())
    return acc.select("msg_id", "tstamp", "tstamp_src")


def detect_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'4C' when the payload has key F4, else '1C', per decodable message."""
    return _ok(Tables(spark, tables_dir)).select("msg_id", "kind", "model")


def flatten_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat channel columns of four-channel messages (F1..F4 only)."""
    d = _ok(Tables(spark, tables_dir)).filter(F.col("model") == "4C")
    cols = [f"{k}{i}" for i in range(1, 5) for k in ("freq", "mag", "zp", "filter", "offset")]
    return d.select("msg_id", "kind", *cols)


def _readings(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    recs = Tables(spark, tables_dir).reading_records()
    return recs.filter(F.col("model") == model).select(*READING_COLUMNS)


def reading_1c(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accepted one-channel readings."""
    return _readings(spark, tables_dir, "1C")


def reading_4c(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accepted four-channel readings."""
    return _readings(spark, tables_dir, "4C")


def _registrations(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    recs = Tables(spark, tables_dir).registration_records()
    return recs.filter(F.col("model") == model).select(*REGISTRATION_COLUMNS)


def register_1c(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accepted one-channel registrations."""
    return _registrations(spark, tables_dir, "1C")


def register_4c(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accepted four-channel registrations."""
    return _registrations(spark, tables_dir, "4C")


def firmware_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firmware label of every decodable registration."""
    return _ok(Tables(spark, tables_dir)).filter(F.col("kind") == "register").select("msg_id", "firmware")


def zero_point_floor(spark: SparkSession, tables_dir: str, threshold: float | None = 10.0) -> DataFrame:
    """Valid registrations whose zero points are not below the threshold."""
    t = Tables(spark, tables_dir)
    regs = _listed(t).filter((F.col("kind") == "register") & F.col("outcome").isNull())
    zps = [F.col(f"zp{i}") for i in range(1, 5)]
    return regs.filter(~S.below_floor(zps, threshold)).select("msg_id", "name", *[f"zp{i}" for i in range(1, 5)])


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's four counters."""
    return ST.ingest_counts(Tables(spark, tables_dir).outcomes())


def interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four counters per epoch-aligned hour."""
    return ST.interval_counts(Tables(spark, tables_dir).outcomes())


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per UTC day and reason."""
    out = Tables(spark, tables_dir).outcomes().filter(F.col("reason").isNotNull())
    return ST.reject_summary(out)


def device_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decoded name: what it sent, accepted, rejected; first/last seen."""
    return ST.device_activity(Tables(spark, tables_dir).outcomes())


def active_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices with accepted readings per hour."""
    out = Tables(spark, tables_dir).outcomes()
    acc = out.filter(F.col("reason").isNull() & (F.col("kind") == "reading"))
    return ST.active_devices(acc)


# Reference SQL (DuckDB, landed tables as views): one row per distinct message.
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT msg_id, received_at, topic, retain, payload
FROM messages
"""

# Reference SQL (DuckDB): distinct messages on the subscribed topics.
SUBSCRIBED_MESSAGES_SQL = """
SELECT DISTINCT msg_id, received_at, topic, retain, payload
FROM messages
WHERE regexp_full_match(topic, 'NSKY/register')
   OR regexp_full_match(topic, 'NSKY/[^/]*/reading')
"""
