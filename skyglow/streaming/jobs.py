"""Streaming jobs over a folder of landed envelope files.

Every job reads with a fixed schema, drops repeated deliveries of a msg_id however
late they come, screens with the batch column expressions and writes through
checkpointed queries, so a stop and restart neither loses nor repeats anything.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyglow.operators import devices as D
from skyglow.operators import records as R
from skyglow.operators import screening as S
from skyglow.operators import stats as ST
from skyglow.operators.alarms import utc_time
from skyglow.operators.thinning import DEFAULT_DEPTH
from skyglow.plans.common import stored_rows
from skyglow.schemas import DEVICE_COLUMNS, MESSAGE_COLUMNS, READING_COLUMNS, REGISTRATION_COLUMNS
from skyglow.session import prepare, written_out
from skyglow.sinks import read_facts, write_facts
from skyglow.sources import read_tables
from skyglow.streaming import device_filter as DF
from skyglow.streaming.records import ENVELOPE


@dataclass(frozen=True)
class StreamParams:
    """``resolve`` is 'as_of' (the same rows for any split into
    micro-batches) or 'latest' (the version current when a micro-batch runs,
    as a live collector does). With ``daylight`` false every reading is released
    on arrival: no thinning, no commands, none late. ``daylight_off`` holds times
    ``(from, until)`` in which readings received bypass the filter, which then goes on
    where it stopped; a restarted stream may have others. ``store_counts`` adds hourly
    counts of what became of readings and registrations. ``state_partitions`` is the
    number of partitions of a new stream's state (see :func:`start`)."""

    screen: S.ScreenParams = field(default_factory=S.ScreenParams)
    depth: int = DEFAULT_DEPTH
    daylight: bool = True
    daylight_off: tuple[tuple[dt.datetime, dt.datetime], ...] = ()
    watermark_delay: str = "10 minutes"
    max_files_per_trigger: int = 1
    resolve: str = "as_of"
    auth_filter: bool = False
    store_counts: bool = False
    state_partitions: int | None = None


DEFAULTS = StreamParams()


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
PARTITIONS_PER_CORE = 3


def start(spark: SparkSession, writer: DataStreamWriter, params: StreamParams = DEFAULTS) -> StreamingQuery:
    """Start a stream with as many partitions of its state as ``params`` say, else as
    the session sets for shuffles, else three for each core.

    Every micro-batch opens and saves each partition of each state, with rows or
    without, so that Spark's usual 200 cost a small cluster far more than the rows do.
    A stream keeps the number it began with; for a long one that will grow, choose more.
    """
    given = spark.conf.getAll.get(SHUFFLE_PARTITIONS)
    number = params.state_partitions or given or PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(SHUFFLE_PARTITIONS, number)
    try:
        return writer.start()
    finally:
        if given is None:
            spark.conf.unset(SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(SHUFFLE_PARTITIONS, given)


def read_envelopes(spark: SparkSession, source_dir: str, params: StreamParams = DEFAULTS) -> DataFrame:
    """Landed envelope files as a stream (fixed schema, never inferred)."""
    prepare(spark)
    return (
        spark.readStream.schema(ENVELOPE)
        .option("maxFilesPerTrigger", params.max_files_per_trigger)
        .parquet(source_dir)
    )


def deduplicated(envelopes: DataFrame, params: StreamParams = DEFAULTS) -> DataFrame:
    """One row per msg_id, however late it or its repetition comes.

    The ids seen stay in the state, since an id that is forgotten could be
    counted twice and a watermark before this step would drop late messages
    unseen. The watermark set here only closes intervals further down. For long
    streams choose the RocksDB state store, which keeps the ids on disk.
    """
    return envelopes.dropDuplicates(["msg_id"]).withWatermark("received_at", params.watermark_delay)


def split_envelopes(
    envelopes: DataFrame, params: StreamParams = DEFAULTS, name_lists: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(messages, operator commands), one row per msg_id. They are told apart before
    repetitions are dropped, since every branch of a stream reads and remembers its
    own rows: the few commands need not wait for all messages. With ``name_lists`` the
    messages are screened."""
    messages = messages_of(envelopes)
    messages = deduplicated(messages, params) if name_lists is None else screened_once(messages, name_lists, params)
    return messages, deduplicated(controls_of(envelopes), params)


def messages_of(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter(F.col("ctl_name").isNull()).select(*MESSAGE_COLUMNS)


def controls_of(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter(F.col("ctl_name").isNotNull()).select(
        "msg_id",
        "received_at",
        F.col("ctl_name").alias("name"),
        F.col("ctl_divisor").alias("divisor"),
        F.col("ctl_buffered").alias("buffered"),
        F.col("ctl_flush").alias("flush"),
    )


def screened(messages: DataFrame, name_lists: DataFrame, params: StreamParams = DEFAULTS) -> DataFrame:
    """Decoded-table rows of a message stream (stream-static joins with the
    name lists), with the landed payload kept for late readings."""
    return R.decoded_columns(S.classify(messages, name_lists, params.screen), keep_payload=True)


def screened_once(messages: DataFrame, name_lists: DataFrame, params: StreamParams = DEFAULTS) -> DataFrame:
    """Screened messages, one row per msg_id.

    They are decoded where the files are read, before repetitions are dropped: each
    partition of the state is a task in every micro-batch, however few its rows, and
    preparing the decoder takes longer than such a task's own work.
    """
    return deduplicated(screened(messages, name_lists, params), params)


# Column layout of the rows that reach the per-batch sink.
SINK_COLUMNS = [
    "part",
    "reason",
    *READING_COLUMNS,
    "topic",
    "retain",
    "payload",
    *[c for c in REGISTRATION_COLUMNS if c not in READING_COLUMNS],
]


def _sink_rows(df: DataFrame, types: dict) -> DataFrame:
    """Rows in the sink layout; their outcome is their part."""
    have = set(df.columns)
    return df.select(
        F.col("outcome").alias("part"),
        *[
            (F.col(c) if c in have else F.lit(None)).cast(types[c]).alias(c)
            for c in SINK_COLUMNS[1:]
        ],
    )


def _sink_types() -> dict:
    from skyglow.streaming.records import READING_SCHEMA

    types = {f.name: f.dataType for f in READING_SCHEMA.fields}
    types.update({"reason": "string", "topic": "string", "retain": "boolean", "payload": "binary"})
    types.update({"mac_address": "string", "firmware": "string", "authorised": "boolean", "registered": "string"})
    for i in range(1, 5):
        types.update({f"zp{i}": "double", f"filter{i}": "string", f"offset{i}": "double"})
    return types


def released_readings(readings: DataFrame, controls: DataFrame, settings: DataFrame, params: StreamParams) -> DataFrame:
    """Readings that leave the filter stage, with their ``outcome``."""
    if not params.daylight:
        return readings.select(F.lit("kept").alias("outcome"), *READING_COLUMNS, "topic", "payload")
    for begin, end in params.daylight_off:
        off = (F.col("received_at") >= utc_time(begin)) & (F.col("received_at") < utc_time(end))
        readings = readings.withColumn("row_kind", F.when(off, "bypass").otherwise(F.col("row_kind")))
    rows = readings.unionByName(DF.control_rows(controls))
    return DF.filter_stream(DF.with_initial_settings(rows, settings), params.depth, params.store_counts)


def ingest_stream(
    spark: SparkSession, source_dir: str, tables_dir: str, params: StreamParams = DEFAULTS
) -> DataFrame:
    """The streaming ingest plan up to the sink: one stream of rows tagged
    ``part`` = 'kept' (released by the filter stage), 'late', 'register'
    (accepted registrations) or 'reject' (screening rejects)."""
    name_lists, settings = read_tables(spark, tables_dir, "name_lists", "filter_settings")
    env = read_envelopes(spark, source_dir, params)
    dec, controls = split_envelopes(env, params, name_lists)
    readings = DF.reading_rows(dec.filter(F.col("reason").isNull() & (F.col("kind") == "reading")))
    filtered = released_readings(readings, controls, settings, params)
    types = _sink_types()
    # Registrations and rejects share a branch, and so one memory of the ids seen.
    others = dec.filter(F.col("reason").isNotNull() | (F.col("kind") == "register")).select(
        F.when(F.col("reason").isNull(), "register").otherwise("reject").alias("outcome"), "reason",
        "msg_id", "received_at", "topic", "retain", F.col("reject_payload").alias("payload"),
        "name", "mac_address", "model", "firmware", F.lit(False).alias("authorised"),
        F.lit("AUTO").alias("registered"), "tstamp", "tstamp_src",
        *[f"{k}{i}" for i in range(1, 5) for k in ("zp", "filter", "offset")],
    )
    released = filtered.withColumn(
        "reason", F.when(F.col("outcome") == "late", F.lit("late"))
    ).withColumn("retain", F.lit(False))
    return _sink_rows(released, types).unionByName(_sink_rows(others, types))


@dataclass(frozen=True)
class StreamOutputs:
    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def store_counts(self) -> str:
        return f"{self.root}/store_counts"

    @property
    def devices_root(self) -> str:
        return f"{self.root}/devices"

    def devices(self, batch_id: int) -> str:
        return f"{self.devices_root}/batch_id={batch_id:012d}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest"


class IngestBatchWriter:
    """The per-micro-batch sink of :func:`ingest_stream`.

    In each micro-batch, registrations are merged into the device table
    first (a new version per batch, computed from the previous batch's
    version, never written over it), then the batch's released readings are
    resolved against it and stored; rejects (screening, late, unregistered,
    unauthorised) are written too. Writes are keyed by batch id, so a
    replayed batch replaces its own rows.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out: StreamOutputs, params: StreamParams = DEFAULTS):
        self.spark = spark
        self.out = out
        self.params = params
        self.tables_dir = tables_dir

    def _previous_devices(self, batch_id: int) -> DataFrame:
        if batch_id > 0:
            return self.spark.read.parquet(self.out.devices(batch_id - 1)).select(*DEVICE_COLUMNS)
        (history,) = read_tables(self.spark, self.tables_dir, "device_history")
        return history.select(*DEVICE_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with written_out(batch, self.spark, "micro-batch") as rows:
            self._write(rows, batch_id)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        regs = batch.filter(F.col("part") == "register").select(*REGISTRATION_COLUMNS)
        previous = self._previous_devices(batch_id)
        devices = D.register_devices(previous, regs)
        devices.write.mode("overwrite").parquet(self.out.devices(batch_id))
        devices = self.spark.read.parquet(self.out.devices(batch_id))

        kept = batch.filter(F.col("part") == "kept").select(*READING_COLUMNS)
        if self.params.resolve == "latest":
            resolved, unregistered = D.resolve_latest(kept, devices)
        else:
            resolved, unregistered = D.resolve_as_of(kept, devices)
        (auth,) = read_tables(self.spark, self.tables_dir, "authorisations")
        stored, unauthorised = D.authorised_only(resolved, auth, self.params.auth_filter)
        write_facts(stored_rows(stored), self.out.readings, batch_id)

        landed = batch.filter(F.col("part").isin("reject", "late")).select(*MESSAGE_COLUMNS, "reason")
        later = unregistered.select("msg_id", F.lit("unregistered").alias("reason")).unionByName(
            unauthorised.select("msg_id", F.lit("unauthorised").alias("reason"))
        )
        raw = batch.filter(F.col("part") == "kept").select("msg_id", "received_at", "topic", "retain", "payload")
        rejects = landed.unionByName(raw.join(later, "msg_id").select(*MESSAGE_COLUMNS, "reason"))
        write_facts(
            rejects.withColumn("day", ST.utc_date(F.col("received_at"))), self.out.rejects, batch_id, ("day",)
        )
        if self.params.store_counts:
            changes = D.device_changes(previous, regs).join(batch.filter(F.col("part") == "register").select("msg_id", "received_at"), "msg_id")
            ends = [
                changes.select("received_at", F.lit("register").alias("stage"), F.col("state").alias("outcome")),
                self._rejected_records(batch),
                *(
                    df.select("received_at", F.lit("readings").alias("stage"), F.lit(outcome).alias("outcome"))
                    for df, outcome in (
                        (stored, "stored"), (unregistered, "unregistered"), (unauthorised, "unauthorised"),
                        (batch.filter(F.col("part") == "filtered"), "filtered"), (batch.filter(F.col("part") == "late"), "late"),
                    )
                ),
            ]
            write_facts(ST.hourly_outcomes(reduce(DataFrame.unionByName, ends)), self.out.store_counts, batch_id, ())

    def _rejected_records(self, batch: DataFrame) -> DataFrame:
        """Messages that passed the lists but hold no valid record."""
        faults = batch.filter((F.col("part") == "reject") & F.col("reason").isin(*S.VALIDATION_REASONS, "low_zero_point"))
        stage = F.when(F.col("kind") == "register", "register").otherwise("readings")
        return S.with_kind(faults, self.params.screen).select("received_at", stage.alias("stage"), F.lit("rejected").alias("outcome"))


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    out_root: str,
    params: StreamParams = DEFAULTS,
    available_now: bool = True,
):
    """Start the streaming ingest; returns the StreamingQuery."""
    out = StreamOutputs(out_root)
    writer = (
        ingest_stream(spark, source_dir, tables_dir, params)
        .writeStream.foreachBatch(IngestBatchWriter(spark, tables_dir, out, params))
        .option("checkpointLocation", out.checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start(spark, writer, params)


def stored_readings(spark: SparkSession, out_root: str) -> DataFrame:
    """The readings table written by the streaming ingest."""
    return read_facts(spark, StreamOutputs(out_root).readings)


def rejects_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The rejects table written by the streaming ingest."""
    return read_facts(spark, StreamOutputs(out_root).rejects).drop("day")


def store_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """What became of readings and registrations, by hour of arrival, as far as the
    stream has come: ``interval_start``, ``stage``, ``outcome`` and ``count``. Each
    micro-batch has added its own counts, also to hours long past; one that is
    repeated replaces them. Readings that the filter still holds count nowhere yet."""
    added = read_facts(spark, StreamOutputs(out_root).store_counts)
    return added.groupBy("interval_start", "stage", "outcome").agg(F.sum("count").alias("count"))


def counters_stream(
    spark: SparkSession, source_dir: str, tables_dir: str, params: StreamParams = DEFAULTS
) -> DataFrame:
    """Screened one-per-msg_id outcomes of the message stream (for counters)."""
    (name_lists,) = read_tables(spark, tables_dir, "name_lists")
    env = deduplicated(read_envelopes(spark, source_dir, params), params)
    return screened(messages_of(env), name_lists, params).select("msg_id", "received_at", "kind", "reason")


def start_interval_counts(
    spark: SparkSession, source_dir: str, tables_dir: str, out_root: str, params: StreamParams = DEFAULTS
):
    """Hourly counters, each interval emitted once when the watermark closes
    it (append mode), into a Parquet table at ``out_root/interval_counts``."""
    counts = ST.interval_counts(counters_stream(spark, source_dir, tables_dir, params))
    writer = (
        counts.writeStream.format("parquet")
        .option("path", f"{out_root}/interval_counts")
        .option("checkpointLocation", f"{out_root}/_checkpoints/interval_counts")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    return start(spark, writer, params)


def start_running_totals(
    spark: SparkSession, source_dir: str, tables_dir: str, out_root: str, params: StreamParams = DEFAULTS
):
    """The four counters as running totals (complete mode); after each
    micro-batch the totals so far replace ``out_root/ingest_counts``."""
    totals = ST.ingest_counts(counters_stream(spark, source_dir, tables_dir, params))
    path = f"{out_root}/ingest_counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (
        totals.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_root}/_checkpoints/ingest_counts")
        .outputMode("complete")
        .trigger(availableNow=True)
    )
    return start(spark, writer, params)


def filter_chain_stream(
    spark: SparkSession, source_dir: str, tables_dir: str, params: StreamParams = DEFAULTS
) -> DataFrame:
    """Released ('kept') and 'late' readings of the filter stage on a stream
    of landed envelopes (messages and operator commands)."""
    name_lists, settings = read_tables(spark, tables_dir, "name_lists", "filter_settings")
    dec, controls = split_envelopes(read_envelopes(spark, source_dir, params), params, name_lists)
    readings = DF.reading_rows(dec.filter(F.col("reason").isNull() & (F.col("kind") == "reading")))
    out = released_readings(readings, controls, settings, params)
    return out.select("outcome", "msg_id", "name")


def start_filter_chain(
    spark: SparkSession, source_dir: str, tables_dir: str, out_root: str, params: StreamParams = DEFAULTS
):
    """Run the filter stage into a Parquet table (exactly-once file sink)."""
    writer = (
        filter_chain_stream(spark, source_dir, tables_dir, params)
        .writeStream.format("parquet")
        .option("path", f"{out_root}/filtered")
        .option("checkpointLocation", f"{out_root}/_checkpoints/filtered")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    return start(spark, writer, params)
