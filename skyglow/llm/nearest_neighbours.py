"""Approximate nearest neighbours along shifted space-filling curves.

Each curve projects the vectors to a few dimensions, shifts them and orders them
along a Hilbert curve, which keeps near points near each other except at the
borders of its cells; every curve has those elsewhere. A curve's order is cut
into key ranges of equal size, and a query is compared with its own range and
both neighbours. The lists of all curves are merged by the exact product.

For the largest inner product, vectors get one more component that brings them
all to the same length, which turns it into plain nearness. Much longer vectors
would leave little else than that component, so vectors are searched in bands,
each with curves of its own, in which the longest is at most twice as long as
the shortest. Those of bands with few vectors are all compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.tables import read_table
from skyglow.llm.vector_tiles import matrix, merge_top, part_of, select_top, split_count, tile_search, usable_vectors

_DIMENSIONS, _BITS = 12, 4
_LEAST_RANGE = 128
_LEAST_SAMPLE = 1000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of integer points along the Hilbert curve (rows of ``cells``, each
    coordinate below ``2 ** bits``), by Skilling's transform."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            turned = (x[i] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    keys = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> level) & 1)
    return keys


class Curves:
    """Projections, shifts and key ranges of all curves, fitted on a sample."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int, ranges: int, seed: int):
        rng = np.random.default_rng(seed)
        self.longest = longest
        points = self.lengthen(sample)
        size = min(_DIMENSIONS, points.shape[1])
        self.axes = [np.linalg.qr(rng.normal(size=(points.shape[1], size)))[0] for _ in range(curves)]
        spans = [np.quantile(points @ axes, (0.001, 0.999), axis=0) for axes in self.axes]
        self.low = [low for low, _ in spans]
        self.width = [np.maximum(high - low, 1e-12) for low, high in spans]
        self.shift = [rng.random(size) for _ in range(curves)]
        at = np.arange(1, ranges) / ranges
        self.cuts = [np.quantile(self.keys(points, c), at, method="nearest") for c in range(curves)]

    def lengthen(self, vectors: np.ndarray) -> np.ndarray:
        """Candidates of one band, all brought to its longest one's length."""
        missing = np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1))
        return np.column_stack([vectors, np.sqrt(missing)])

    def stretch(self, vectors: np.ndarray) -> np.ndarray:
        """Queries: their length does not change what is nearest."""
        scaled = vectors * (self.longest / np.linalg.norm(vectors, axis=1))[:, None]
        return np.column_stack([scaled, np.zeros(len(vectors))])

    def keys(self, points: np.ndarray, curve: int) -> np.ndarray:
        placed = (points @ self.axes[curve] - self.low[curve]) / self.width[curve] + self.shift[curve]
        return hilbert_keys(np.clip(placed / 2 * (1 << _BITS), 0, (1 << _BITS) - 1), _BITS)

    def ranges_of(self, points: np.ndarray) -> np.ndarray:
        """Key range of each point (rows) on each curve (columns)."""
        return np.column_stack([np.searchsorted(cuts, self.keys(points, c), side="right") for c, cuts in enumerate(self.cuts)])


def _place(curves: list[Curves], queries: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the key range on each curve of the row's band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, bands = matrix(batch.column("vector"), len(batch)), batch.column("band").to_numpy()
            ranges = [None] * len(batch)
            for band in np.unique(bands):
                rows, own = np.flatnonzero(bands == band), curves[band]
                points = own.stretch(vectors[rows]) if queries else own.lengthen(vectors[rows])
                for row, found in zip(rows, own.ranges_of(points).astype(np.int32)):
                    ranges[row] = found
            yield pa.record_batch([*batch.columns, pa.array(ranges, pa.list_(pa.int32()))], ["vec_id", "vector", "band", "ranges"])

    return run


def _products(queries: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select by matrix product, then sum each product in one fixed order, so
    that equal vectors get equal scores in every tile."""
    scores = queries @ candidates.T
    rows, columns = select_top(scores, candidates, k, slack=1e-12 * max(1.0, float(np.abs(scores).max())))
    return rows, columns, (queries[rows] * candidates[columns]).sum(axis=1)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 24, ranges: int = 48, most_sample: int = 20_000, seed: int = 3
) -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id, rank, vec_id, score``, by
    the inner product in doubles, ties to the smaller ``vec_id``.

    Queries are the rows where ``is_query`` holds, candidates all rows but the
    query's own. The curves are fitted on about ``most_sample`` vectors and
    hold all. ``ranges`` sets the share of them that a curve compares with a
    query, 3 / ``ranges``, so recall does not fall as the table grows; vectors
    with more structure than noise allow more ranges and fewer curves. Bands
    with under 128 vectors a range get fewer ranges. Vectors that are null,
    zero, empty or hold null or non-finite components take no part.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # Bands meet halfway between powers of two, so that vectors of length 1 share one.
    octave = F.floor(F.log2("length") + 0.5)
    found = usable_vectors(vectors).withColumn("length", length).where("length > 0").withColumn("octave", octave)
    sizes = found.groupBy("octave").agg(F.count("*").alias("total"), F.count(F.when(is_query, 1)).alias("asked"), F.max("length").alias("longest")).collect()
    asked = sum(row.asked for row in sizes)
    if not asked:
        return found.limit(0).selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0D as score")
    few = [row for row in sizes if row.total < 2 * _LEAST_RANGE]
    bands = [[row] for row in sizes if row.total >= 2 * _LEAST_RANGE] + ([few] if few else [])
    band_of = F.create_map(*(F.lit(x) for band, rows in enumerate(bands) for row in rows for x in (row.octave, band)))
    found = found.select("vec_id", "vector", band_of[F.col("octave")].alias("band"))

    totals = [sum(row.total for row in rows) for rows in bands]
    cuts = [1 if rows is few else max(1, min(ranges, total // _LEAST_RANGE)) for rows, total in zip(bands, totals)]
    turns = [1 if cut == 1 else curves for cut in cuts]
    tiles = [split_count(total // cut) for total, cut in zip(totals, cuts)]
    blocks = [split_count(asked // cut) for cut in cuts]
    first = np.cumsum([0] + [turn * cut * tile for turn, cut, tile in zip(turns, cuts, tiles)]).tolist()
    of_band = lambda values: F.element_at(F.array(*(F.lit(x).cast("long") for x in values)), F.col("band") + 1)

    share = max(most_sample // len(bands), _LEAST_SAMPLE)
    drawn = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 52)) * of_band(totals).cast("double") <= float(share << 52)
    sample = found.where(drawn).orderBy("vec_id", "vector").toArrow()
    points, sampled = matrix(sample["vector"], len(sample)), sample["band"].to_numpy()
    fitted = [
        Curves(points[sampled == band], max(row.longest for row in rows), turns[band], cuts[band], seed) for band, rows in enumerate(bands)
    ]

    placed = "vec_id long, vector array<double>, band int, ranges array<int>"
    on_curves = F.posexplode("ranges").alias("curve", "range")
    part = lambda tile: of_band(first[:-1]) + (F.col("curve") * of_band(cuts) + F.col("range")) * of_band(tiles) + tile
    up_to = lambda last: F.sequence(F.lit(0).cast("long"), last - 1)
    candidates = (
        found.mapInArrow(_place(fitted, queries=False), placed)
        .select("vec_id", "vector", "band", on_curves)
        .select("vec_id", "vector", part(part_of("vec_id", of_band(tiles))).alias("part"), F.explode(up_to(of_band(blocks))).alias("block"))
    )
    near = F.sequence(F.greatest(F.col("range") - 1, F.lit(0)), F.least(F.col("range") + 1, (of_band(cuts) - 1).cast("int")))
    queries = (
        found.where(is_query)
        .select("vec_id", "vector", F.explode(F.array(*(F.lit(band) for band in range(len(bands))))).alias("band"))
        .mapInArrow(_place(fitted, queries=True), placed)
        .select("vec_id", "vector", "band", on_curves)
        .select("vec_id", "vector", "band", "curve", F.explode(near).alias("range"))
        .select("*", F.explode(up_to(of_band(tiles))).alias("tile"))
        .select(
            F.col("vec_id").alias("query_id"),
            F.col("vector").alias("query"),
            part(F.col("tile")).alias("query_part"),
            part_of("vec_id", of_band(blocks)).alias("query_block"),
        )
    )
    lists = (
        queries.groupBy("query_part", "query_block")
        .cogroup(candidates.groupBy("part", "block"))
        .applyInArrow(tile_search(_products, k, pa.float64()), "query_id long, part long, found array<struct<below: double, vec_id: long>>")
    )
    return merge_top(lists, k, first[-1])


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all of them."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
