"""Reading the corpus tables and staging intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyglow.session import new_work_dir, prepare


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder, read by Spark (any file system it knows)."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` into the shared working folder and read it back.

    Cuts the lineage at a point that survives lost executors. The folder goes
    when the session ends.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
