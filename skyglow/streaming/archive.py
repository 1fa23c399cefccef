"""A lasting archive of the broker log, each message once.

A message is looked up in the archive itself, and only in the hours of arrival that a
micro-batch brings. So neither memory nor checkpoints grow with the length of the
stream, however late a copy comes. Folders are ``date=/hour=/batch_id=`` below the
table; a micro-batch that is replayed ignores and replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.operators.stats import hour_number, utc_date
from skyglow.schemas import MESSAGE_COLUMNS, MESSAGES
from skyglow.session import prepare
from skyglow.sinks.tables import found_paths

_SLICE = ("date", "hour", "batch_id")


class ArchiveWriter:
    """The per-micro-batch sink: new messages to ``messages``, and how many were new
    or repeated, by hour of arrival, to ``tally``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        moment = F.col("received_at")
        batch = batch.select(*MESSAGE_COLUMNS, utc_date(moment).alias("date"), F.hour(moment).alias("hour"), F.lit(batch_id).alias("batch_id")).persist()
        try:
            slices = [(row.date, row.hour) for row in batch.select("date", "hour").distinct().collect()]
            new = batch.dropDuplicates(["msg_id"])
            if paths := self._archived(slices, batch_id):
                new = new.join(self.spark.read.schema(MESSAGES).parquet(*paths).select("msg_id"), "msg_id", "left_anti")
            self._write(new.select(*MESSAGE_COLUMNS, *_SLICE), "messages")

            start = F.timestamp_seconds(hour_number("received_at") * 3600).alias("interval_start")
            of_hour = [start, *_SLICE]
            rows = batch.groupBy(*of_hour).agg(F.count("*").alias("rows"))
            stored = self.spark.read.schema(MESSAGES).parquet(*own) if (own := self._own(slices, batch_id)) else new.limit(0)
            fresh = stored.groupBy(start).agg(F.count("*").alias("messages"))
            messages = F.coalesce("messages", F.lit(0))
            tally = rows.join(fresh, "interval_start", "left").select("interval_start", messages.alias("messages"), (F.col("rows") - messages).alias("repeats"), *_SLICE)
            self._write(tally, "tally")
        finally:
            batch.unpersist()

    def _write(self, df: DataFrame, table: str) -> None:
        # An hour's rows go to few files; hours that are too large for one task are split.
        writer = df.hint("rebalance", "date", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*_SLICE).parquet(f"{self.root}/{table}")

    def _slices(self, slices: list, batch: str) -> list[str]:
        patterns = [f"{self.root}/messages/date={date}/hour={hour}/batch_id={batch}" for date, hour in slices]
        return [path for pattern in patterns for path in found_paths(self.spark, pattern)]

    def _own(self, slices: list, batch_id: int) -> list[str]:
        return self._slices(slices, str(batch_id))

    def _archived(self, slices: list, batch_id: int) -> list[str]:
        return [path for path in self._slices(slices, "*") if not path.endswith(f"/batch_id={batch_id}")]


def start_archive(spark: SparkSession, source_dir: str, out_root: str, max_files_per_trigger: int = 1):
    """Archive landed message files as they come in, under ``out_root``."""
    prepare(spark)
    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(ArchiveWriter(spark, out_root))
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def archived_messages(spark: SparkSession, out_root: str) -> DataFrame:
    """The archive: every message once."""
    return spark.read.parquet(f"{out_root}/messages").select(*MESSAGE_COLUMNS)


def arrivals(spark: SparkSession, out_root: str) -> DataFrame:
    """Per hour of arrival, as far as the stream has come: distinct ``messages`` and
    ``repeats``, the further copies of them."""
    counts = spark.read.parquet(f"{out_root}/tally").groupBy("interval_start")
    return counts.agg(F.sum("messages").alias("messages"), F.sum("repeats").alias("repeats"))
