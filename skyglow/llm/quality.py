"""Choose documents that look like a target corpus, by importance resampling.

Two generative models of hashed n-grams, one of the target text and one of all
text, give each document a log ratio: how much likelier it is as target text.
Adding Gumbel noise and taking the k largest draws k documents in proportion to
that ratio, without putting any back.

What tells prose from junk is less which words a text has than how they are
written, so the n-grams run over word shapes: capitals, symbols, digits, length
and whether the word repeats the one before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.tables import read_table, staged
from skyglow.llm.words import SPACES, Words, alphabet, hash_words, mix, text_slices, word_grams

BUCKETS = 1 << 16
_FEW = 10_000


def word_shapes(words: Words) -> np.ndarray:
    """A small code for how each word is written."""
    values = np.arange(256)
    upper = (values >= 0x41) & (values <= 0x5A)
    digit = (values >= 0x30) & (values <= 0x39)
    letter = upper | ((values >= 0x61) & (values <= 0x7A)) | (values >= 0x80)

    def count(kind: np.ndarray) -> np.ndarray:
        if not len(words.start):
            return np.zeros(0, np.int64)
        low, high = words.start[0], words.end[-1]
        total = np.append(0, np.cumsum(kind[words.data[low:high]], dtype=np.int32))
        return total[words.end - low] - total[words.start - low]

    uppers, digits, letters = count(upper), count(digit), count(letter)
    length = words.end - words.start
    again = np.zeros(len(length), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    parts = (
        (np.minimum(uppers, 2), 3),
        (np.minimum(length - digits - letters, 3), 4),
        (digits > 0, 2),
        (letters > 0, 2),
        (np.searchsorted((3, 6, 10, 15), length, side="right"), 5),
        (again, 2),
    )
    code = np.zeros(len(length), np.int64)
    for value, kinds in parts:
        code = code * kinds + value
    return code


def shape_grams(words: Words) -> Iterator[np.ndarray]:
    """Hashed buckets of the 1-, 2- and 3-grams of each row's word shapes."""
    shapes = mix(word_shapes(words).astype(np.uint64) + np.uint64(1))
    grams = [(word_grams(shapes, n) % np.uint64(BUCKETS)).astype(np.int64) for n in (1, 2, 3)]
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        yield np.concatenate([g[low : max(low, high - n)] for n, g in enumerate(grams)])


def _count(target_ids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = alphabet(SPACES, fold_case=True)
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                chosen = np.isin(part.column("doc_id").to_numpy(zero_copy_only=False), target_ids)
                for grams, target in zip(shape_grams(hash_words(part.column("text"), codes)), chosen):
                    np.add.at(totals[1], grams, 1)
                    if target:
                        np.add.at(totals[0], grams, 1)
        seen = np.flatnonzero(totals[1])
        yield pa.record_batch([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], ["bucket", "target", "everything"])

    return run


def _score(log_ratio: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = alphabet(SPACES, fold_case=True)
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = [log_ratio[grams].sum() for grams in shape_grams(hash_words(part.column("text"), codes))]
                yield pa.record_batch([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "log_ratio"])

    return run


def log_ratios(docs: DataFrame, target: DataFrame, most_target: int = 20_000) -> DataFrame:
    """``doc_id`` and ``log_ratio`` of every row: log likelihood as target text
    less that as any text; 0 without words.

    ``target`` lists the ``doc_id`` of target documents. Its model is fitted on
    at most ``most_target`` of them (those of the smallest hashes), the other
    model on all documents. Without target documents every ratio is 0.
    """
    docs = docs.select("doc_id", "text")
    sample = target.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_target)
    ids = np.array([row.doc_id for row in sample.collect()], np.int64)
    counts = docs.mapInArrow(_count(ids), "bucket long, target long, everything long")
    counts = counts.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("everything").alias("everything"))
    totals = np.zeros((2, BUCKETS))
    for row in counts.collect():  # BUCKETS rows at most
        totals[:, row.bucket] = row.target, row.everything
    model = np.log((totals + 0.1) / (totals + 0.1).sum(axis=1, keepdims=True))
    ratio = model[0] - model[1] if totals[0].any() else np.zeros(BUCKETS)
    return docs.mapInArrow(_score(ratio), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, log_ratio double")


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by counting in ever finer ranges."""
    low, high, above = *values.agg(F.min(column), F.max(column)).first(), 0
    while True:
        inside = values.where(F.col(column).between(low, high))
        step = (high - low) / 1024
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(1023)) if step > 0 else F.lit(0)
        counts = inside.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counts.collect(), key=lambda r: -r.place):
            if above + row.n >= k:
                break
            above += row.n
        low, high = row.low, row.high
        if low == high:
            return low
        if row.n <= _FEW:
            inside = values.where(F.col(column).between(low, high)).select(column).collect()
            return sorted((r[0] for r in inside), reverse=True)[k - above - 1]


def resample(docs: DataFrame, target: DataFrame, keep: int | None = None, doubt: float = 10.0, seed: int = 11) -> DataFrame:
    """``doc_id``, ``log_ratio``, ``draw`` and ``selected`` of every row.

    ``draw`` is the log ratio plus seeded Gumbel noise, and the ``keep`` largest
    draws are selected, ties with the last one included. By default ``keep`` is
    the number of documents that are not clearly unlike the target: those whose
    log ratio is above ``-doubt``. Documents without words count as likely as
    not; repeated rows get the same draw.
    """
    chance = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND((1 << 52) - 1) + F.lit(0.5)) / float(1 << 52)
    scored = staged(log_ratios(docs, target).withColumn("draw", F.col("log_ratio") - F.log(-F.log(chance))), "draws")
    if keep is None:
        keep = scored.where(F.col("log_ratio") > -doubt).count()
    cut = kth_largest(scored, "draw", keep) if 0 < keep <= scored.count() else float("-inf" if keep else "inf")
    return scored.withColumn("selected", F.col("draw") >= F.lit(cut))


def selected_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``resample`` selects; rows without ``doc_id``
    stay. ``options`` are those of ``resample``."""
    rejected = resample(docs.where("doc_id is not null"), target, **options).where("not selected").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, scored and drawn by likeness to those labelled good."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return resample(read_table(spark, tables_dir, "documents"), good)
