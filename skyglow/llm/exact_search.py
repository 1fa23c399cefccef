"""Exact top-k search by inner product of integer vectors.

Queries and candidates are cut into tiles; each pair of tiles is one matrix
product, of which only every query's best few leave the task. A tree of merges
brings the lists together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.tables import read_table
from skyglow.llm.vector_tiles import merge_top, part_of, select_top, split_count, tile_search, usable_vectors

_LONG = (1 << 63) - 1


def _whole_scores(queries: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact products of whole numbers: in doubles while they fit, else with
    Python's integers, held to the range of a long."""
    largest = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if largest < 2.0**53:
        scores = queries @ candidates.T
    else:
        whole = [np.array([[int(x) for x in row] for row in m.tolist()], object) for m in (queries, candidates)]
        scores = np.clip(whole[0] @ whole[1].T, -_LONG, _LONG).astype(np.int64)
    rows, columns = select_top(scores, candidates, k)
    return rows, columns, scores[rows, columns].astype(np.int64)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """Each query's ``k`` candidates of the highest integer inner product:
    ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.

    A component x counts as floor(``scale`` * x). Queries are the rows where
    ``is_query`` holds, candidates all rows but the query's own. Vectors that
    are null, empty or hold null or non-finite components take no part.
    """
    whole = usable_vectors(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    total, asked = whole.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    tiles, blocks = split_count(total), split_count(asked)
    candidates = whole.withColumn("part", part_of("vec_id", tiles)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = (
        whole.where(is_query)
        .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), part_of("vec_id", blocks).alias("query_block"))
        .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    )
    lists = (
        queries.groupBy(F.col("query_part").cast("long"), "query_block")
        .cogroup(candidates.groupBy("part", F.col("block").cast("long")))
        .applyInArrow(tile_search(_whole_scores, k, pa.int64()), "query_id long, part long, found array<struct<below: long, vec_id: long>>")
    )
    return merge_top(lists, k, tiles)


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact search of all embeddings for every hundredth one."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
