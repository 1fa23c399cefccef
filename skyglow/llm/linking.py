"""Linking texts whose sets of word n-grams are alike, within groups of candidates.

Groups may be large, so they are cut into blocks that meet two by two, and a text
that is linked already is compared no further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyglow.llm.words import SPACES, Words, alphabet, hash_words, word_grams

_BLOCK_SHINGLES = 1 << 21


def gram_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Distinct n-grams of each row, sorted; with fewer words all of them as
    one element, without words none."""
    grams = word_grams(words.hashes, n)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= n:
            yield np.unique(grams[low : high - n + 1])
        else:
            yield word_grams(words.hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def linking_pairs(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Enough of the links among ``count`` items to connect what all of them connect.

    ``linked(i, others)`` tells which of the others item i links with. An item that
    has been reached is not asked for again.
    """
    apart, found = np.arange(count), []
    while len(apart):
        todo, apart = [int(apart[0])], apart[1:]
        while todo and len(apart):
            i = todo.pop()
            hit = linked(i, apart)
            found += [(i, j) for j in apart[hit].tolist()]
            todo += apart[hit].tolist()
            apart = apart[~hit]
    return found


def meetings(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Cut large groups into ``blocks`` and name a ``meeting`` for each two blocks,
    so that every two rows of a group meet, and no task gets a whole large group."""
    cut = rows.withColumn("blocks", blocks.cast("long")).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return met.withColumn("meeting", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``meeting``, cut anew so that no meeting is cut."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if len(table):
            meeting = table["meeting"].to_numpy()
            last = int(np.searchsorted(meeting, meeting[-1]))
            yield table.slice(0, last)
            held = table.slice(last)
    if held is not None:
        yield held


def links_of_meetings(placed: DataFrame, near: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links ``a, b`` between sets that meet and are near each other, so many as
    connect what all of them connect.

    ``placed`` has ``meeting``, ``set_id`` and what ``near`` needs: from a table of
    such rows it makes a function that tells which of some rows are near row i.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_meetings(batches):
            meeting, ids, test = table["meeting"].to_numpy(), table["set_id"].to_numpy(), near(table)
            starts = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1])[: len(meeting)])
            found: list[tuple[int, int]] = []
            for low, high in zip(starts.tolist(), np.append(starts[1:], len(meeting)).tolist()):
                pairs = linking_pairs(high - low, lambda i, others: test(low + i, low + others))
                found += [(low + i, low + j) for i, j in pairs]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])

    return placed.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def _similar(n: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between texts that meet, by their full sets."""

    def compare(met: pa.Table) -> pa.Table:
        ids, text = met["set_id"].to_numpy(), pa.concat_arrays(met["text"].chunks)
        sets = list(gram_sets(hash_words(text, alphabet(SPACES, fold_case=True)), n))
        size = np.array([*map(len, sets)])
        grams, place = np.unique(np.concatenate(sets), return_inverse=True)
        place = np.split(place, np.cumsum(size)[:-1])
        marked = np.zeros(len(grams), bool)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            marked[place[i]] = True
            near = (100 * size[others] >= percent * size[i]) & (100 * size[i] >= percent * size[others])
            common = np.zeros(len(others), np.int64)
            common[near] = [np.count_nonzero(marked[place[j]]) for j in others[near].tolist()]
            marked[place[i]] = False
            return 100 * common >= percent * (size[i] + size[others] - common)

        pairs = np.array(linking_pairs(len(ids), linked), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return compare


def linked_texts(clusters: DataFrame, sets: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` between sets of one cluster that are similar enough, so many as
    connect what all of them connect.

    ``clusters`` has ``node`` (a set) and ``component``, ``sets`` has ``set_id``,
    ``first_doc`` (a document that holds it) and ``size``, ``texts`` has ``doc_id``
    and ``text``. Texts are shuffled twice: to their clusters' members and to the
    meetings.
    """
    members = clusters.join(sets.select("set_id", "first_doc", "size"), F.col("node") == F.col("set_id"))
    total = members.groupBy("component").agg(F.sum("size").alias("shingles"))
    placed = meetings(members.join(total, "component"), "component", F.ceil(F.col("shingles") / _BLOCK_SHINGLES))
    met = placed.select("meeting", "set_id", "first_doc").join(texts, F.col("first_doc") == F.col("doc_id"))
    return met.select("meeting", "set_id", "text").groupBy("meeting").applyInArrow(_similar(n, percent), "a long, b long")
