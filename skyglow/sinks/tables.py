"""Table writers.

Facts (stored readings, rejects) are written batch by batch. Every write of a batch
goes to a folder of its own, ``batch_id=<id>/write=<number>``, and the last complete
one counts. So a batch that is written again (a retry, a replayed micro-batch, a rerun
with other settings) is replaced as a whole, readers never see half of it, and a run
that dies leaves the rows of the write before. A table that is always written whole is
one batch.

Dimensions (the device table, filter settings, the alarm ledger) are written
whole as a new version at a new path, never over the path being read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WHOLE = "all"


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on any file system that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in files.globStatus(path) or []]


def _write_number(path: str) -> int:
    return int(re.search(r"/write=(\d+)", path).group(1))


def write_facts(df: DataFrame, root: str, batch_id: str | int = WHOLE, partition_by: tuple[str, ...] = ("date",)) -> None:
    """Add one batch to a fact table, or replace it if it is there. Readers see
    the new rows once all are written. A batch has one writer at a time."""
    if not re.fullmatch(r"[\w.-]+", str(batch_id)):
        raise ValueError(f"a batch id has letters, digits, '.', '_' and '-' only, got {batch_id!r}")
    folder = f"{root.rstrip('/')}/batch_id={batch_id}"
    number = max(map(_write_number, found_paths(df.sparkSession, f"{folder}/write=*")), default=0) + 1
    df.write.partitionBy(*partition_by).parquet(f"{folder}/write={number:06d}")


def finished_batches(spark: SparkSession, root: str) -> set[str]:
    """Ids of the batches that have been written to their end."""
    found = found_paths(spark, f"{root.rstrip('/')}/batch_id=*/write=*/_SUCCESS")
    return {re.search(r"/batch_id=([^/]+)/", path).group(1) for path in found}


def read_facts(
    spark: SparkSession, root: str, batch_id: str | int | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Read a fact table written by :func:`write_facts`, optionally one
    batch only. With the ``schema`` of the rows, a table without any can be
    read too."""
    root = root.rstrip("/")
    last: dict[str, str] = {}
    for path in found_paths(spark, f"{root}/batch_id={'*' if batch_id is None else batch_id}/write=*/_SUCCESS"):
        folder = path.removesuffix("/_SUCCESS")
        batch = folder.rsplit("/", 1)[0]
        last[batch] = max(last.get(batch, folder), folder, key=_write_number)
    if not last and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*sorted(last.values())).drop("batch_id", "write")


def write_new_version(df: DataFrame, path: str, read_from: tuple[str, ...] = ()) -> str:
    """Write a whole table at a new path; refuses to overwrite anything,
    including the inputs it was computed from."""
    norm = path.rstrip("/")
    if any(norm == p.rstrip("/") for p in read_from if p):
        raise ValueError(f"refusing to write {path} over a table being read")
    df.write.mode("errorifexists").parquet(path)
    return path
