"""Landed tables: read with their fixed schema, never inferred or coerced.

Parquet files carry their own schema. Those of all files are merged and compared
field by field with the expected one, and any difference fails the job before work
starts; so does a file of the broker log that lacks a column. The broker
log may hold the same delivery twice (same ``msg_id``, identical row); every
query counts one row per ``msg_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyglow import schemas
from skyglow.session import prepare, table_path


class SchemaMismatch(ValueError):
    """An input does not have the schema a job expects."""


def validate_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has exactly the expected column names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(
            f"{what}: expected columns {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )
    return df


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table by its name in :data:`schemas.INPUT_TABLES`."""
    prepare(spark)
    expected = schemas.INPUT_TABLES[name]
    return validate_schema(spark.read.option("mergeSchema", True).parquet(path), expected, f"{name} at {path}")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed broker log, unchanged, with its schema checked.

    Repeated deliveries are *not* removed here so that callers can collapse
    them after narrowing to the columns they need (see
    :func:`skyglow.operators.screening.distinct_messages`).
    """
    messages = read_input(spark, path, "messages")
    # A file without a column reads as nulls, which the log never holds. The scan is
    # narrowed by the files' own statistics, so sound files cost their footers only.
    lacking = [F.when(F.col(c).isNull(), F.lit(c)) for c in messages.columns]
    nulls = messages.where(" or ".join(f"{c} is null" for c in messages.columns))
    found = nulls.select("_metadata.file_path", F.array_compact(F.array(*lacking)).alias("columns")).first()
    if found:
        raise SchemaMismatch(f"messages at {found.file_path}: no values in columns {found.columns}")
    return messages


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several landed tables from one folder, in the order named."""
    paths = {n: table_path(tables_dir, n) for n in names}
    return [read_messages(spark, path) if n == "messages" else read_input(spark, path, n) for n, path in paths.items()]
