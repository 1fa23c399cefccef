"""Comparing queries with tiles of vectors, and merging their top lists."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 4096
_FAN_IN = 16


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose ``embedding`` is
    not null or empty and holds only finite numbers. All must have one length;
    those shorter than the longest are left out. Repeated rows come once, as
    they would take the places of other neighbours."""
    infinite = F.lit(float("inf"))
    sound = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinite), F.lit(False))
    kept = vectors.where("vec_id is not null and size(embedding) > 0").where(F.forall("embedding", sound))
    kept = kept.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    length = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    return kept.where(F.size("vector") == length).distinct()


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def split_count(rows: int) -> int:
    """Number of tiles for so many rows."""
    return max(1, -(-rows // TILE))


def part_of(column: str, parts: int | Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts))


def select_top(scores: np.ndarray, ids: np.ndarray, k: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores, with all that tie
    with the last or come within ``slack`` of it."""
    if scores.shape[1] > k:
        last = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        return np.nonzero(scores >= last[:, None] - slack)
    return np.nonzero(np.ones(scores.shape, bool))


def tile_search(score: Callable, k: int, kind: pa.DataType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a tile of queries and a tile of candidates: each query's ``k`` best.

    ``score(queries, candidates, ids, k)`` gives the rows, columns and exact
    scores that may be among them.
    """

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = pa.struct([("below", kind), ("vec_id", pa.int64())])
        schema = pa.schema([("query_id", pa.int64()), ("part", pa.int64()), ("found", pa.list_(found))])
        if not len(queries) or not len(candidates):
            return schema.empty_table()
        query_ids, ids = queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy()
        left, right = matrix(queries["query"], len(query_ids)), matrix(candidates["vector"], len(ids))
        rows, columns, scores = score(left, right, k + 1)
        other = query_ids[rows] != ids[columns]
        rows, columns, scores = rows[other], columns[other], scores[other]
        order = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        starts = np.searchsorted(rows, np.arange(len(query_ids) + 1))
        keep = np.arange(len(rows)) - starts[rows] < k
        counts = np.minimum(np.diff(starts), k)
        best = pa.StructArray.from_arrays([pa.array(-scores[keep], kind), pa.array(ids[columns[keep]])], fields=list(found))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), best)
        part = pa.array(np.full(len(query_ids), candidates["part"][0].as_py()))
        return pa.Table.from_arrays([pa.array(query_ids), part, lists.cast(schema.field("found").type)], schema=schema)

    return search


def merge_top(lists: DataFrame, k: int, parts: int) -> DataFrame:
    """Merge each query's top lists in a tree of fan-in 16, so that no task
    gathers more than a few lists of a query: ``query_id, rank, vec_id, score``."""
    while True:
        parts = -(-parts // _FAN_IN)
        together = F.array_sort(F.array_distinct(F.flatten(F.collect_list("found"))))
        lists = lists.groupBy("query_id", F.floor(F.col("part") / _FAN_IN).alias("part")).agg(F.slice(together, 1, k).alias("found"))
        if parts <= 1:
            break
    ranked = lists.select("query_id", F.posexplode("found").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score"))
