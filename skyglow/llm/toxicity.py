"""Score documents for toxicity, learnt from positive and unlabelled text.

Few documents are confirmed toxic; the others are unlabelled, not clean. The
non-negative positive-unlabelled risk estimator takes the toxic share of the
unlabelled text out of its loss by the class prior, and stops that correction
where it would make the loss negative, which is where a flexible model starts
to overfit. The model is logistic over the distinct words, and word beginnings,
that a document holds, so one telling word counts the same in any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.tables import read_table
from skyglow.llm.words import SYMBOLS, alphabet, hash_words, text_slices

_BEGINNINGS = (4, 5, 6)


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed words and word beginnings of each row."""
    codes = alphabet(SYMBOLS, fold_case=True)
    kinds = [hash_words(column, codes, most) for most in (None, *_BEGINNINGS)]
    first = kinds[0].first.tolist()
    hashes = [words.hashes + np.uint64(i) for i, words in enumerate(kinds)]
    for low, high in zip(first[:-1], first[1:]):
        yield np.unique(np.concatenate([h[low:high] for h in hashes]))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = [f.tobytes() for f in _features(part.column("text"))]
            yield pa.record_batch([part.column("toxic"), pa.array(found, pa.binary())], ["toxic", "features"])


def _holds(features: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are among a document's sorted features."""
    if not len(features):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(features, keys)
    at[at == len(features)] = 0
    return features[at] == keys


def telling_features(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int) -> np.ndarray:
    """The features that most set the positive documents apart, sorted: found
    in 1 % of them and in three at least, and relatively more often than elsewhere."""
    keys, counts = np.unique(np.concatenate(positive), return_counts=True)
    enough = counts >= max(3, 0.01 * len(positive))
    keys, counts = keys[enough], counts[enough]
    others = np.zeros(len(keys))
    for features in unlabelled:
        others += _holds(features, keys)
    p, u = (counts + 0.5) / (len(positive) + 1), (others + 0.5) / (len(unlabelled) + 1)
    gain = counts * np.log(p / u)
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(keys[best[p[best] > 2 * u[best]]])


def _matrix(documents: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    has = np.zeros((len(documents), len(keys) + 1), np.float32)
    has[:, -1] = 1
    for row, features in zip(has, documents):
        row[:-1] = _holds(features, keys)
    return has


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model under the non-negative risk
    ``prior * loss(positive, 1) + max(0, loss(unlabelled, 0) - prior * loss(positive, 0))``.

    When the corrected part is negative, the step goes back up that part alone.
    """
    weights = np.zeros(positive.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_p, at_u = positive @ weights, unlabelled @ weights
        p, u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope_negative = u @ unlabelled / len(u) - prior * (p @ positive) / len(p)
        slope = prior * ((p - 1) @ positive) / len(p) + slope_negative if negative >= 0 else -slope_negative
        slope = slope + decay * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= np.float32(rate) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _score(keys: np.ndarray, weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = []
                for features in _features(part.column("text")):
                    level = weights[-1] + weights[:-1][_holds(features, keys)].sum()
                    scores.append(1 / (1 + np.exp(-level)))
                yield pa.record_batch([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    most_toxic: int = 2_000,
    most_unlabelled: int = 6_000,
    most_features: int = 512,
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row.

    ``labels`` has ``doc_id`` and ``toxic``; only rows where ``usable`` (a
    condition on ``doc_id``) holds are learnt from, be it as toxic or as
    unlabelled text. The classifier is fitted on at most ``most_toxic`` toxic
    and ``most_unlabelled`` other documents, those of the smallest hashes; the
    class prior is the toxic share of all usable labels. Texts without words get
    the score of a document without telling words; without toxic examples every
    score is 0.
    """
    usable = F.lit(True) if usable is None else usable
    docs = docs.select("doc_id", "text")
    marked = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = marked.agg(F.avg("toxic")).first()[0] or 0.0
    by_hash = (F.xxhash64("doc_id"), F.col("doc_id"))
    toxic = marked.where("toxic = 1").select("doc_id").distinct().orderBy(*by_hash).limit(most_toxic)
    others = docs.where(usable).select("doc_id").orderBy(*by_hash).limit(most_unlabelled)
    chosen = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = sample.mapInArrow(_describe, "toxic boolean, features binary").collect()
    found = {kind: [np.frombuffer(r.features, np.uint64) for r in rows if r.toxic is kind] for kind in (True, False)}
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not found[True] or not found[False]:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    keys = telling_features(found[True], found[False], most_features)
    weights = fit(_matrix(found[True], keys), _matrix(found[False], keys), min(max(share, 0.001), 0.9))
    return docs.mapInArrow(_score(keys, weights), f"doc_id {kind}, score double")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored for toxicity; a fixed quarter of the labels, by the
    checksum of ``doc_id``, is held out to measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
