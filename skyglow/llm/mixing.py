"""Mix sources to target weights by Sainte-Laguë apportionment.

The mix is counted in blocks of equal token numbers. Sources get blocks by
highest quotients (block share over 1, 3, 5, ...), and each source's blocks go
to its shards the same way, so quotas are integers that add up. A shard holds a
bounded number of documents in a seeded order, laid end to end and cut into
blocks; it takes every block as often as its quota goes round, and the rest as
one seeded run of blocks. Only the documents at the ends of that run are cut.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3


def apportion(weights: np.ndarray, seats: int, most: np.ndarray | None = None) -> np.ndarray:
    """Sainte-Laguë: ``seats`` seats to the highest quotients
    ``weight / (2 * seats held + 1)``, ties to the earlier entry.

    ``most`` caps the seats of each entry. Rounding at a common divisor gives
    all but a few seats at once; quotients decide those.
    """
    weights = np.asarray(weights, float)
    most = np.full(len(weights), seats) if most is None else np.asarray(most, np.int64)
    most = np.where(weights > 0, most, 0)
    seats = min(int(seats), int(most.sum()))
    given = np.zeros(len(weights), np.int64)
    if not seats:
        return given
    low, high = 0.0, (2.0 * seats + 2) / weights[weights > 0].min()
    for _ in range(200):
        rate = (low + high) / 2
        tried = np.minimum(np.floor(weights * rate + 0.5), most)
        low, high = (rate, high) if tried.sum() <= seats else (low, rate)
    given = np.minimum(np.floor(weights * low + 0.5), most).astype(np.int64)
    best = [(-w / (2 * g + 1), i) for i, (w, g, m) in enumerate(zip(weights, given, most)) if g < m]
    heapq.heapify(best)
    for _ in range(seats - int(given.sum())):
        _, i = heapq.heappop(best)
        given[i] += 1
        if given[i] < most[i]:
            heapq.heappush(best, (-weights[i] / (2 * given[i] + 1), i))
    return given


def source_targets(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share the sum of ``sizes`` by ``weights``; a share stops at three times
    its size, and the excess goes to the others by weight until none is above."""
    most = sizes * float(MOST_REPEATS)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        share = weights * left / weights[open_].sum()
        above = open_ & (share > most)
        if not above.any():
            targets[open_] = share[open_]
            break
        targets[above] = most[above]
        open_ &= ~above
    return targets


def _source_quotas(weights: tuple[float, ...], block: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def plan(sources: pd.DataFrame) -> pd.DataFrame:
        # "" stands for the null source and "=name" for a name: null goes last.
        sources = sources.sort_values("source_key", key=lambda k: k.map(lambda name: (name == "", name)), ignore_index=True)
        weight = np.resize(np.asarray(weights, float), len(sources))
        sources["target"] = source_targets(sources.source_size.to_numpy(float), weight)
        sources["source_quota"] = apportion(sources.target.to_numpy(), round(sources.target.sum() / block))
        return sources[["source_key", "source_size", "target", "source_quota", "shards"]]

    return plan


def _shard_quotas(block: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def plan(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard", ignore_index=True)
        blocks = np.maximum(1, np.rint(shards.shard_size / block)).astype(np.int64)
        shards["blocks"] = blocks
        shards["quota"] = apportion(shards.shard_size.to_numpy(), int(shards.source_quota[0]), blocks * MOST_REPEATS)
        return shards[["source_key", "shard", "source_size", "target", "blocks", "quota"]]

    return plan


def _take(docs: pa.Table) -> pa.Table:
    """What a shard's quota takes from each of its documents."""
    docs = docs.sort_by([("place", "ascending"), ("size", "ascending")])
    size = docs["size"].to_numpy()
    blocks, quota, shard, seed = (docs[name][0].as_py() for name in ("blocks", "quota", "shard", "seed"))
    ends = np.cumsum(size)
    starts, total = ends - size, int(ends[-1])
    copies, extra = divmod(quota, blocks)
    first = int(np.random.default_rng([seed, shard, blocks]).integers(blocks - extra + 1))
    low, high = first * total // blocks, (first + extra) * total // blocks
    cut_from = np.clip(low - starts, 0, size)
    cut_to = np.maximum(np.clip(high - starts, 0, size), cut_from)
    more = {"taken": copies * size + cut_to - cut_from, "copies": np.full(len(size), copies), "cut_from": cut_from, "cut_to": cut_to}
    kept = docs.select(["doc", "size", "source_size", "target"])
    for name, values in more.items():
        kept = kept.append_column(name, pa.array(values, pa.int64()))
    return kept


def with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of the text (null: 0)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def shards(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block: int = 8, shard: int = 1 << 21, seed: int = 17
) -> GroupedData:
    """The documents in shards, each with the blocks it holds and its quota.

    ``shard`` bounds the words, and the documents, that one task handles.
    """
    key = F.when(F.col("source").isNotNull(), F.concat(F.lit("="), "source")).otherwise(F.lit(""))
    keyed = docs.select("doc", "size", key.alias("source_key"), F.xxhash64(F.lit(seed), "doc.doc_id", "size").alias("place"))
    by_source = keyed.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.ceil(F.greatest(F.sum("size"), F.count("*")) / shard).alias("shards")
    )
    sources = by_source.groupBy().applyInPandas(
        _source_quotas(weights, block), "source_key string, source_size long, target double, source_quota long, shards long"
    )
    placed = keyed.join(sources, "source_key").withColumn("shard", F.pmod(F.shiftright("place", 20), "shards"))
    quotas = (
        placed.groupBy("source_key", "shard", "source_size", "target", "source_quota")
        .agg(F.sum("size").alias("shard_size"))
        .groupBy("source_key")
        .applyInPandas(_shard_quotas(block), "source_key string, shard long, source_size long, target double, blocks long, quota long")
    )
    return (
        placed.select("doc", "size", "place", "source_key", "shard")
        .join(quotas, ["source_key", "shard"])
        .withColumn("seed", F.lit(seed))
        .groupBy("source_key", "shard")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes from every document.

    ``docs`` has ``doc`` (any struct with a ``doc_id``), ``source`` and
    ``size``. Sources by code point, null last, take ``weights`` in turn. The
    result has ``doc``, ``size``, ``source_size``, the source's ``target``, and
    ``taken`` words: ``copies`` of the whole document and once more its words
    ``cut_from`` to ``cut_to``. A document is taken three times at most, and
    repeated rows each count on their own. An empty table gives an empty mix.
    ``options`` are those of ``shards``.
    """
    kind = docs.schema["doc"].dataType.simpleString()
    return shards(docs, **options).applyInArrow(
        _take, f"doc {kind}, size long, source_size long, target double, taken long, copies long, cut_from long, cut_to long"
    )


def _taken_texts(shard: pa.Table) -> pa.Table:
    """The documents of a shard as often, and as long, as its quota takes them."""
    word, tables = re.compile(WORD), []
    for batch in _take(shard).to_batches():
        docs = batch.column("doc")
        rows, texts = [], []
        counts = [batch.column(name).to_pylist() for name in ("size", "copies", "cut_from", "cut_to")]
        for i, (size, copies, low, high) in enumerate(zip(*counts)):
            if not copies and low == high:
                continue
            whole = docs.field("text")[i].as_py()
            taken = [whole] * (copies + (high - low == size > 0))
            if 0 < high - low < size:
                spans = [m.span() for m in word.finditer(whole)]
                taken.append(whole[spans[low][0] : spans[high - 1][1]])
            rows += [i] * len(taken)
            texts += taken
        at = pa.array(rows, pa.int64())
        columns = {f.name: pa.array(texts, f.type) if f.name == "text" else docs.field(f.name).take(at) for f in docs.type}
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document comes as often
    as the mix takes it, cut to the words taken where a run of blocks ends.
    ``options`` are those of ``shards``."""
    rows = with_size(docs.select(F.struct("*").alias("doc"), "source", "text")).drop("text")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return shards(rows, **options).applyInArrow(_taken_texts, schema)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words that a mix of weights 1, 2, 3 takes."""
    docs = with_size(read_table(spark, tables_dir, "documents"))
    mixed = mix(docs.select(F.struct("doc_id").alias("doc"), "source", "size"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "copies", "cut_from", "cut_to")
