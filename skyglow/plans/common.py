"""Shared building blocks of the query plans: loading the landed tables and
the stages every query starts from (screening, records, thinning, devices)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.operators import devices as D
from skyglow.operators import records as R
from skyglow.operators import resumed as RS
from skyglow.operators import screening as S
from skyglow.operators import thinning as TH
from skyglow.operators.stats import utc_date
from skyglow.schemas import DEVICE_COLUMNS, READING_COLUMNS, REGISTRATION_COLUMNS, STORED_READING_COLUMNS
from skyglow.session import new_work_dir, prepare
from skyglow.sources import read_tables


@dataclass(frozen=True)
class JobParams:
    """Parameters of the ingest and thinning stages (defaults of the
    collector). ``resolve`` is 'latest' or 'as_of'. With ``commands`` the
    operator commands in ``controls`` take effect where they stand in the log."""

    screen: S.ScreenParams = field(default_factory=S.ScreenParams)
    daylight: bool = True
    depth: int = TH.DEFAULT_DEPTH
    chunk_rows: int = TH.DEFAULT_CHUNK_ROWS
    resolve: str = "latest"
    auth_filter: bool = False
    commands: bool = False


DEFAULTS = JobParams()


class Tables:
    """The landed tables of one folder, read (and schema-checked) on demand.

    Tables given by name take the place of those in the folder: the device
    table or alarm ledger that the run before has left, for instance."""

    def __init__(self, spark: SparkSession, tables_dir: str, params: JobParams = DEFAULTS, **given: DataFrame):
        self.spark = prepare(spark)
        self.dir = tables_dir
        self.params = params
        self._cache: dict[str, DataFrame] = dict(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "dir", "params"):
            raise AttributeError(name)
        if name not in self._cache:
            (self._cache[name],) = read_tables(self.spark, self.dir, name)
        return self._cache[name]

    # Screening -------------------------------------------------------------

    def classified(self) -> DataFrame:
        """Every selected landed row with its outcome and parsed payload
        (copies included). The landed rows are dealt by msg_id first: a compact
        log has few row groups, each decoded by one task otherwise, and copies
        of a message then meet without another shuffle."""
        return S.classify(self.messages.repartition("msg_id"), self.name_lists, self.params.screen)

    def decoded(self) -> DataFrame:
        """The decoded table: one row per selected msg_id with screening
        columns and typed values, computed once and written as Parquet in
        the shared checkpoint folder. Every later stage reads it, so the
        JSON is parsed once per job however many branches a plan has, and
        reads prune to the columns and rows each branch needs."""
        if "_decoded" not in self._cache:
            df = S.one_per_message(R.decoded_columns(self.classified()))
            path = new_work_dir(self.spark, "decoded")
            df.write.parquet(path)
            self._cache["_decoded"] = self.spark.read.parquet(path)
        return self._cache["_decoded"]

    def outcomes(self) -> DataFrame:
        """One row per selected msg_id: msg_id, received_at, kind, name,
        model, status, reason. Read from the decoded table if a job has one;
        a job that needs no more than this does not write it."""
        columns = ["msg_id", "received_at", "kind", "name", "model", "status", "reason"]
        if "_decoded" in self._cache:
            return self.decoded().select(*columns)
        return S.one_per_message(self.classified().select(*columns))

    def accepted(self, kind: str) -> DataFrame:
        return self.decoded().filter(F.col("reason").isNull() & (F.col("kind") == kind))

    def reading_records(self) -> DataFrame:
        """Typed accepted readings (one per msg_id)."""
        return self.accepted("reading").select(*READING_COLUMNS)

    def registration_records(self) -> DataFrame:
        """Typed accepted registrations (one per msg_id)."""
        regs = self.accepted("register").select(
            "msg_id", "name", "mac_address", "model", "firmware",
            F.lit(False).alias("authorised"), F.lit("AUTO").alias("registered"),
            "tstamp", "tstamp_src",
            *[f"{k}{i}" for i in range(1, 5) for k in ("zp", "filter", "offset")],
        )
        return regs.select(*REGISTRATION_COLUMNS)

    # Thinning --------------------------------------------------------------

    def thinned(self) -> DataFrame:
        """Decimated readings with settings and window flags."""
        p = self.params
        return TH.thin(self.reading_records(), self.filter_settings, p.depth, p.chunk_rows)

    def kept(self) -> DataFrame:
        """Readings kept by the filter chain (with their record columns)."""
        p = self.params
        if not p.daylight:
            return self.reading_records()
        return RS.thin(self.reading_records(), self.settings_steps(), p.depth, p.chunk_rows)

    def settings_steps(self) -> DataFrame:
        """Each device's filter settings in the order in which they took effect."""
        return RS.settings_steps(self.filter_settings, self.controls if self.params.commands else None)

    # Devices ---------------------------------------------------------------

    def history(self) -> DataFrame:
        return self.device_history.select(*DEVICE_COLUMNS)

    def devices(self) -> DataFrame:
        """The device table after merging this input's registrations,
        written as a new table version in the shared checkpoint folder and
        read back (so joins see its real size and broadcast it when small)."""
        if "_devices" not in self._cache:
            merged = D.register_devices(self.history(), self.registration_records())
            path = new_work_dir(self.spark, "devices")
            merged.write.parquet(path)
            self._cache["_devices"] = self.spark.read.parquet(path).select(*DEVICE_COLUMNS)
        return self._cache["_devices"]

    def versioned(self) -> DataFrame:
        """Kept readings with the ``version`` of their device, if ``known``.
        Written once in the shared checkpoint folder: stored rows, rejects and
        counters all start here, and readings are thinned only once a job."""
        if "_versioned" not in self._cache:
            attach = D.with_version_as_of if self.params.resolve == "as_of" else D.with_latest_version
            path = new_work_dir(self.spark, "versioned")
            attach(self.kept().select(*READING_COLUMNS), self.devices()).write.parquet(path)
            self._cache["_versioned"] = self.spark.read.parquet(path)
        return self._cache["_versioned"]

    def resolved(self) -> tuple[DataFrame, DataFrame]:
        """(kept readings with ``version``, unregistered kept readings)."""
        return D.split_known(self.versioned())

    def stored(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(stored readings, unregistered, unauthorised)."""
        resolved, unregistered = self.resolved()
        kept, unauthorised = D.authorised_only(resolved, self.authorisations, self.params.auth_filter)
        return stored_rows(kept), unregistered, unauthorised


def stored_rows(resolved: DataFrame) -> DataFrame:
    """Resolved readings in the stored-readings layout: source 'DIRECT' and
    ``date``, the UTC calendar date of tstamp."""
    return resolved.withColumn("source", F.lit("DIRECT")).withColumn(
        "date", utc_date(F.col("tstamp"))
    ).select(*STORED_READING_COLUMNS)


def batch_name(messages: DataFrame) -> str:
    """A name for a batch that follows from its messages: the same input gets
    the same one, another input another."""
    ids = F.xxhash64("msg_id").cast("decimal(20,0)")
    low, high, total = messages.agg(F.min("msg_id"), F.max("msg_id"), F.sum(ids)).first()
    return f"{low}-{high}-{int(total or 0) % (1 << 32):08x}"
