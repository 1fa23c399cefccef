"""Draw documents that read like a target text, by importance resampling.

Two bags of hashed word n-grams are counted: one over all documents, one over
the target. A bucket's gain is the logarithm of how much likelier the target is
to hold it, and a document's weight is the sum of the gains of its n-grams. A
Gumbel draw on these weights takes documents without replacement.

N-grams are looked up by occurrence, worked out by kind: a batch interns its
n-grams in an open-addressed table, whose slots keep each one's bucket and how
often it came. Both passes over the texts use that table.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyglow.llm.tables import read_table, staged
from skyglow.llm.words import SYMBOLS, alphabet, hash_words, text_slices

_SLICE = 2 << 20


class GramTable:
    """The distinct byte strings among spans of ``text``, in open addressing.

    ``slot`` tells each span's slot. Equal spans share one, different spans never
    do: hashes only say where to look, and the bytes decide. ``bucket`` and
    ``count`` belong to slots; unused slots count 0.
    """

    def __init__(self, text: bytes, start: np.ndarray, end: np.ndarray, buckets: int):
        size = 1 << max(3, int(2 * len(start)).bit_length())
        last = np.uint64(size - 1)
        spans = map(slice, start.tolist(), end.tolist())
        keys = np.fromiter(map(xxh64_intdigest, map(text.__getitem__, spans)), np.uint64, len(start))
        owner = np.full(size, -1, np.int64)
        self.slot = (keys & last).astype(np.int64)
        todo = np.arange(len(start))
        while len(todo):
            at = self.slot[todo]
            free = owner[at] < 0
            owner[at[free]] = todo[free]  # of several that want a slot, one gets it
            holder = owner[at]
            alike = np.flatnonzero(keys[holder] == keys[todo])
            settled = np.zeros(len(todo), bool)
            settled[alike] = _same_bytes(text, start, end, holder[alike], todo[alike])
            todo = todo[~settled]
            self.slot[todo] = (self.slot[todo] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        first = owner[used]
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [zlib.crc32(text[a:b]) % buckets for a, b in zip(start[first].tolist(), end[first].tolist())]
        self.count = np.bincount(self.slot, minlength=size)


def _same_bytes(text: bytes, start: np.ndarray, end: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether spans ``left`` and ``right`` hold the same bytes, eight at a time.
    ``text`` must go on for seven bytes after the last span."""
    eights = np.ndarray(max(0, len(text) - 7), "<u8", text, strides=(1,))
    same = end[left] - start[left] == end[right] - start[right]
    live = np.flatnonzero(same & (left != right))
    a, b, rest = start[left[live]], start[right[live]], (end - start)[left[live]]
    while len(live):
        beyond = (64 - 8 * np.minimum(rest, 8)).astype(np.uint64)
        differ = ((eights[a] ^ eights[b]) << beyond) != 0
        same[live[differ]] = False
        more = ~differ & (rest > 8)
        live, a, b, rest = live[more], a[more] + 8, b[more] + 8, rest[more] - 8
    return same


def _interned(column: pa.Array, codes: np.ndarray, n: int, buckets: int) -> tuple[GramTable, np.ndarray, np.ndarray]:
    """Table of a column's n-grams, the row of each of them, and words by row."""
    words = hash_words(column, codes)
    low = int(words.start[0]) if len(words.start) else 0
    raw = words.data[low : int(words.end[-1]) if len(words.end) else 0].tobytes().lower()
    tokens = [raw[a:b] for a, b in zip((words.start - low).tolist(), (words.end - low).tolist())]
    text = b" ".join(tokens) + bytes(8)
    length = np.fromiter(map(len, tokens), np.int64, len(tokens))
    end = np.cumsum(length + 1) - 1
    start, counts = end - length, np.diff(words.first)
    row = np.repeat(np.arange(len(column)), counts)
    starts, ends, rows = [], [], []
    for k in range(1, n + 1):
        inside = np.flatnonzero(row[: max(0, len(row) - k + 1)] == row[k - 1 :])
        starts.append(start[inside])
        ends.append(end[inside + k - 1])
        rows.append(row[inside])
    return GramTable(text, np.concatenate(starts), np.concatenate(ends), buckets), np.concatenate(rows), counts


def gram_counts(texts: DataFrame, n: int, buckets: int) -> np.ndarray:
    """How many n-grams (1 to ``n`` words) of all ``text`` fall in each bucket.
    One number for each bucket comes to the driver, whatever the size of the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = alphabet(SYMBOLS, fold_case=True), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                table = _interned(part.column("text"), codes, n, buckets)[0]
                np.add.at(total, table.bucket, table.count)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "grams"])

    counted = texts.select("text").mapInArrow(count, "bucket long, grams long").groupBy("bucket").agg(F.sum("grams"))
    total = np.zeros(buckets, np.int64)
    for bucket, grams in counted.collect():
        total[bucket] = grams
    return total


def gains(given: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio of each bucket, smoothed by one."""
    more, fewer = int(given.sum()) + len(given), int(target.sum()) + len(given)
    ratio = [(t + 1) * more / ((s + 1) * fewer) for s, t in zip(given.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)


def _weigh(gain: np.ndarray, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = alphabet(SYMBOLS, fold_case=True)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                table, rows, words = _interned(part.column("text"), codes, n, len(gain))
                weight = np.zeros(len(part), np.int64)
                np.add.at(weight, rows, gain[table.bucket][table.slot])
                grams = np.bincount(rows, minlength=len(part))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(words), pa.array(grams), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    return run


def resample(
    docs: DataFrame, target: DataFrame, n: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row.

    Words are runs of a-z (A-Z count as such), digits and characters beyond
    ASCII; features are all runs of 1 to ``n`` words. ``score`` is the weight plus
    Gumbel noise that follows from ``seed`` and ``doc_id``, in thousandths. Of the
    rows with ``least_words`` words or more, ``percent`` in a hundred are drawn:
    those with the highest scores, ties to the smaller ``doc_id``. ``rank`` counts
    them from 1 and is null for the others. Null texts have no features; rows
    without ``doc_id`` have no score and are never drawn. Repeated rows are
    documents of their own.
    """
    gain = gains(gram_counts(docs, n, buckets), gram_counts(target, n, buckets))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(_weigh(gain, n), f"doc_id {kind}, n_words long, n_features long, weight long")
    weighed = staged(weighed, "weights")  # sorting reads it twice
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("able", able)

    # Sorted as a whole, a row's place is its partition's offset and its own place in it.
    ordered = scored.orderBy(F.desc("able"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id())
    ordered = staged(ordered.withColumn("part", F.shiftright("place", 33)), "scores")
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("able").alias("able_rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    many = F.floor(F.sum("able_rows").over(Window.partitionBy()) * percent / 100)
    offsets = parts.select("part", before.alias("before"), many.alias("many"))
    rank = F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1
    ranked = ordered.join(offsets, "part").withColumn("rank", F.when(F.col("able") & (rank <= F.col("many")), rank))
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark texts by single words."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, n=1).drop("n_words")
