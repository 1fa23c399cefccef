"""Near duplicates by minhash: an inverted index of signature coordinates.

Two texts agree in each coordinate of their signatures with a probability that
equals the similarity of their sets. Every set is posted under its pairs of
coordinate and value, and sets that collide under 16 of 40 pairs or more are
compared in full. At a similarity of 0.8 a pair of sets falls short of that about
five times in 10**9.

Sets with 16 common pairs share one of the 25 rarest of either, so only those are
posted (prefix), and pairs that stand in one set alone leave the index first. Hot
values therefore stay out of it unless a text has nothing rarer. Within a posting
list a set that is already linked is compared no further (skip), which keeps a
large group of near copies from being compared, or written out, pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.components import connected_components
from skyglow.llm.linking import gram_sets, linked_texts, links_of_meetings, meetings
from skyglow.llm.tables import read_table, staged
from skyglow.llm.words import SPACES, alphabet, hash_words, mix, text_slices

COORDINATES = 40
LEAST_COMMON = 16
_LIST_ROWS = 8192
_SEEN = 1 << 20
_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(grams: np.ndarray) -> np.ndarray:
    """The least value of a set under each of 40 hash functions, mixed with the
    coordinate so that one number names both."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for low in range(0, len(grams), 4096):
        np.minimum(least, (grams[low : low + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    return mix(least ^ _FACTORS)


def _describe(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, identity and signature of each text's set; a task signs equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = alphabet(SPACES, fold_case=True), set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, names, signed, marks = [], [], [], []
                for grams in gram_sets(hash_words(part.column("text"), codes), n):
                    name = int(mix(grams).sum(dtype=np.uint64) ^ np.uint64(len(grams))) if len(grams) else None
                    sizes.append(len(grams))
                    names.append(name)
                    made = None if name is None or name in seen else signature(grams)
                    signed.append(None if made is None else made.view(np.int64))
                    marks.append(None if made is None else made.astype(np.uint8).tobytes())
                    if len(seen) >= _SEEN:
                        seen.clear()
                    seen.add(name)
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(names, pa.uint64()).cast(pa.int64(), safe=False),
                        pa.array(signed, pa.list_(pa.int64())),
                        pa.array(marks, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature", "marks"],
                )

    return run


def _colliding(postings: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which sets agree in enough coordinates. A byte of each tells, so a few
    too many may pass here."""
    marks = np.frombuffer(b"".join(postings["marks"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    return lambda i, others: (marks[others] == marks[i]).sum(axis=1) >= LEAST_COMMON


def _candidates(sets: DataFrame) -> DataFrame:
    """Sets that agree in enough coordinates, as links that connect them."""
    posted = sets.select("set_id", F.explode("signature").alias("pair"))
    shared = posted.groupBy("pair").agg(F.count("*").alias("sets")).where("sets > 1")
    rarest = F.sort_array(F.collect_list(F.struct("sets", "pair")))
    kept = posted.join(shared, "pair").groupBy("set_id").agg(rarest.alias("pairs")).where(F.size("pairs") >= LEAST_COMMON)
    prefix = F.explode(F.slice("pairs", 1, F.size("pairs") - LEAST_COMMON + 1)).alias("posting")
    postings = kept.select("set_id", prefix).join(sets.select("set_id", "marks"), "set_id").select("set_id", "marks", "posting.*")
    lists = meetings(postings, "pair", F.ceil(F.col("sets") / _LIST_ROWS)).select("meeting", "set_id", "marks")
    return links_of_meetings(lists, _colliding)


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row with a ``doc_id``.

    Words are runs without white space, A-Z lower-cased; a document's set holds its
    distinct ``n``-word shingles, or with fewer words all of them as one. Documents
    link when the sets' Jaccard similarity is ``percent`` / 100 (80 or more, which
    the index is made for). The component is the smallest ``doc_id`` that links
    reach, and ``kept`` marks that document. Documents without words link with
    nothing; repeated rows are copies of each other.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must be from 80 to 100, got {percent}")
    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, set_id long, signature array<long>, marks binary"
    described = staged(found.mapInArrow(_describe(n), schema), "signatures")
    firsts = [F.first(name, ignorenulls=True).alias(name) for name in ("signature", "marks")]
    named = described.where("set_id is not null").groupBy("set_id")
    sets = staged(named.agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("size"), *firsts), "sets")
    clusters = connected_components(_candidates(sets))

    groups = connected_components(linked_texts(clusters, sets, found, n, percent))

    least = groups.join(sets.select("set_id", "first_doc"), groups.node == sets.set_id).select("set_id", "component", "first_doc")
    least = least.join(least.groupBy("component").agg(F.min("first_doc").alias("component_id")), "component").select("set_id", "component_id")
    whole = described.select("doc_id", "n_shingles", "set_id").join(sets.select("set_id", "first_doc"), "set_id", "left").join(least, "set_id", "left")
    component = F.coalesce("component_id", "first_doc", "doc_id")
    return whole.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 2-word shingles, 0.8 or more."""
    return similar_groups(read_table(spark, tables_dir, "documents"), n=2, percent=80)
