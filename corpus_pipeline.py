"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before has kept, written as Parquet
in between, and hands on documents with the same columns; the last one returns
their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm import bpe, line_dedup, mixing, near_duplicates, quality
from skyglow.llm.tables import read_table, staged


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents drawn for their likeness to those labelled good."""
    return quality.selected_documents(docs, read_table(spark, tables_dir, "labels").where("quality = 1"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share, but for the first of each."""
    return _recounted(line_dedup.drop_shared_lines(docs, keep_first=True).select("doc.*", "text"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents until sources have their target weights."""
    return _recounted(mixing.mixed_documents(docs), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    encoded = bpe.encode(docs, bpe.vocabulary())
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the text's new length."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
