"""Jaccard join of word n-gram sets by PartEnum signatures.

The join is exact for sets of up to 361 elements at 80 % (875 at 90 %). Larger
ones are matched with a probability: a link at the threshold is missed about
once in 10**10 (see ``signatures``).

A set's size puts it in a band; sets similar enough lie in the same or in
neighbouring bands, and in a band they differ in at most ``k`` elements. The
feature domain is cut into ``(k + 1) / 2`` parts: in one of them two such sets
differ in at most one element. That part is cut into three again, and each two
of the three make a signature, so the sets share one of those exactly (see
``signatures`` for other sizes).

Loosely alike or unrelated sets share signatures too. A sketch of 1,024 bits tells
most of them apart: each element flips one bit, so two sets have no more bits in
which they differ than elements. Sets that share a signature and could be similar by
their sketches form clusters, near copies of one text as a rule. Inside a cluster, blocks of sets are compared exactly, and each two blocks return
only the links that connect their documents. So neither a group of equal sets
(compared once) nor a large group of near copies is ever written out as pairs, and
no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyglow.llm.components import connected_components
from skyglow.llm.linking import gram_sets, linked_texts, links_of_meetings, meetings
from skyglow.llm.tables import read_table, staged
from skyglow.llm.words import SPACES, alphabet, hash_words, mix, text_slices

_MOST_PARTS = 48
_SEEN = 1 << 20
_SKETCH_BITS = 1024
_GROUP_ROWS = 8192
# Signatures are by far the most rows that are shuffled. With 48 bits they compress
# better; the few that unrelated sets then share by chance are told apart by sketches.
_UNUSED_BITS = np.uint64(16)


def _band_tops(percent: int, most: int) -> np.ndarray:
    tops, low = [], 1
    while not tops or tops[-1] < most:
        tops.append(low * 100 // percent)
        low = tops[-1] + 1
    return np.array(tops)


def _signed(grams: np.ndarray, level: int, k: int, apart: int, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all parts for sets that differ in ``k`` elements at most, and
    whether each has elements behind it."""
    parts = -(-(k + 1) // (apart + 1))
    place = (mix(grams ^ np.uint64((level << 8) + pieces)) % np.uint64(pieces * parts)).astype(np.int64)
    if k + 1 >= 2 * _MOST_PARTS:
        parts = _MOST_PARTS
        grams, place = grams[place < pieces * parts], place[place < pieces * parts]
    sums = np.zeros(pieces * parts, np.uint64)
    np.add.at(sums, place, mix(grams))
    names = np.arange(pieces * parts, dtype=np.uint64) + np.uint64((level << 40) + (pieces << 32))
    chosen = np.array(list(combinations(range(pieces), pieces - apart)))
    made = mix(mix(sums + mix(names)).reshape(parts, pieces)[:, chosen].sum(axis=2)).ravel()
    return made, sums.reshape(parts, pieces)[:, chosen].any(axis=2).ravel()


def signatures(grams: np.ndarray, percent: int, tops: np.ndarray) -> np.ndarray:
    """Signatures of a set of hashed elements in its own size band and the next.

    In a band two similar sets differ in at most ``k`` elements, so in one of
    ``(k + 1) / (t + 1)`` parts they differ in ``t`` at most, and of the ``m``
    pieces of that part ``m - t`` are equal. Larger ``t`` and ``m`` put more
    elements behind a signature and cost more of them.

    Unrelated sets can share a signature without any element. So each of these is
    signed again, with fewer and larger parts: two similar sets that share it share
    one of those too. Large sets have many parts that agree: the first 48 do (all
    disagree once in 10**10 pairs at the threshold), and signatures without any
    element are left out.
    """
    own = int(np.searchsorted(tops, len(grams)))
    made = []
    for level in (own, own + 1):
        top = int(tops[level])
        k = (100 - percent) * 2 * top // (100 + percent)
        if k == 0:
            continue  # such sets are similar only if equal
        many = k + 1 >= 2 * _MOST_PARTS
        names, filled = _signed(grams, level, k, *((1, 3) if many or 4 * top >= 24 * (k + 1) else (min(k, 2), 5)))
        made.append(names[filled])
        if not many and not filled.all():
            again, _ = _signed(grams, level, k, min(k, 3), 6)
            made.append(mix(names[~filled][:, None] + again).ravel())
    return np.concatenate(made) if made else np.zeros(0, np.uint64)


def sketch(grams: np.ndarray) -> bytes:
    """A bit for each of 1,024 classes of elements: whether their number is odd."""
    counts = np.bincount((grams % np.uint64(_SKETCH_BITS)).astype(np.int64), minlength=_SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _maybe_similar(percent: int) -> Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]:
    """Tells which sets could be similar by size and sketch; never misses one."""

    def near(rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        size = rows["size"].to_numpy()
        bits = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(-1, _SKETCH_BITS // 64)

        def test(i: int, others: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            alike = (100 + percent) * apart <= (100 - percent) * (size[others] + size[i])
            return alike & (100 * size[others] >= percent * size[i]) & (100 * size[i] >= percent * size[others])

        return test

    return near


def _describe(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, identity, signatures and sketch of each text's set. A task signs
    equal sets once, so large groups of copies add few signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, tops, seen = alphabet(SPACES, fold_case=True), _band_tops(percent, 1 << 12), set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, names, signed, sketches = [], [], [], []
                for grams in gram_sets(hash_words(part.column("text"), codes), n):
                    name = int(mix(grams).sum(dtype=np.uint64) ^ np.uint64(len(grams))) if len(grams) else None
                    sizes.append(len(grams))
                    names.append(name)
                    if name is None or name in seen:
                        signed.append(None)
                        sketches.append(None)
                        continue
                    if len(seen) >= _SEEN:
                        seen.clear()
                    seen.add(name)
                    if len(grams) > tops[-2]:
                        tops = _band_tops(percent, 2 * len(grams))
                    signed.append((signatures(grams, percent, tops) >> _UNUSED_BITS).view(np.int64))
                    sketches.append(sketch(grams))
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(names, pa.uint64()).cast(pa.int64(), safe=False),
                        pa.array(signed, pa.list_(pa.int64())),
                        pa.array(sketches, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signatures", "sketch"],
                )

    return run


def _candidates(described: DataFrame, percent: int) -> DataFrame:
    """Sets that share a signature and could be similar, as links that connect them.

    Near copies share many signatures, so signatures of the same sets count once.
    """
    signed = described.where("signatures is not null").select("set_id", F.explode("signatures").alias("signature"))
    sharing = Window.partitionBy("signature")
    least, most = F.min("set_id").over(sharing), F.max("set_id").over(sharing)
    rows, mixed = F.count("*").over(sharing), F.bit_xor(F.xxhash64("set_id")).over(sharing)
    held = signed.select("set_id", least.alias("least"), most.alias("most"), rows.alias("rows"), mixed.alias("mixed"))
    groups = held.where("least != most").select("set_id", "rows", F.xxhash64("least", "most", "rows", "mixed").alias("sharing")).distinct()
    sketches = described.where("sketch is not null").groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    placed = meetings(groups.join(sketches, "set_id"), "sharing", F.ceil(F.col("rows") / _GROUP_ROWS))
    return links_of_meetings(placed.select("meeting", "set_id", "size", "sketch"), _maybe_similar(percent))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Words are runs without white space, A-Z lower-cased; a document's set holds
    its distinct ``n``-word shingles, or with fewer words all of them as one.
    Two documents link when the sets' Jaccard similarity is ``percent`` / 100 or
    more; the component is the smallest ``doc_id`` that links reach. Documents
    without words link with nothing. Rows without ``doc_id`` are left out.
    """
    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    described = staged(
        found.mapInArrow(_describe(n, percent), "doc_id long, n_shingles long, set_id long, signatures array<long>, sketch binary"),
        "sets",
    )
    sets = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("size"))
    clusters = connected_components(_candidates(described, percent))

    groups = connected_components(linked_texts(clusters, sets, found, n, percent))

    members = groups.join(sets, groups.node == sets.set_id).select("set_id", "component", "first_doc")
    first = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = members.join(first, "component").select("set_id", "component_id")
    whole = described.select("doc_id", "n_shingles", "set_id").join(sets.select("set_id", "first_doc"), "set_id", "left").join(named, "set_id", "left")
    return whole.select("doc_id", "n_shingles", F.coalesce("component_id", "first_doc", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the
    smallest ``doc_id``; rows without ``doc_id`` stay."""
    groups = near_duplicate_groups(docs, n, percent)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 0.9 or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), n=3, percent=90)
