"""Remove passages that occur more than once, by super-k-mer partitioning.

Every window of 35 words is counted, but windows do not travel one by one. The
smallest hash among a window's 8-word runs is its minimiser; neighbouring
windows mostly share it, and go to its bucket as one packed string of window
hashes. Equal windows have equal minimisers, so they meet in one bucket, where
sorting brings equal strings, and then equal windows, next to each other. Both
passes stream: a bucket is never held in memory, however common its text. Of
strings that repeat within two megabytes of text, one stands for all in its
bucket, so a passage in very many documents does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.tables import read_table
from skyglow.llm.words import SPACES, alphabet, hash_words, mix, run_hashes, text_slices, word_grams

_RUN = 8
_PLACE = np.uint64((1 << 24) - 1)
_BYTES = 6
# Bytes of text packed at a time: a dozen numbers of 8 bytes are held for each word.
_SLICE = 2 << 20


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pack(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows that share a minimiser, packed: 6 bytes of hash for each.

    Equal strings of one slice of text are known to repeat. The first goes to
    its bucket; all go on as rows without a string, spread over the buckets by a
    key whose low bits, zero in minimisers, hold the number of windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = alphabet(SPACES, fold_case=False)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                words = hash_words(part.column("text"), codes)
                if len(words.hashes) < window:
                    continue
                grams = word_grams(words.hashes, _RUN)
                # The place in the low bits makes the leftmost of equal runs win.
                places = np.arange(len(grams), dtype=np.uint64) & _PLACE
                lowest = _sliding_minimum((grams & ~_PLACE) | places, window - _RUN + 1)
                row = np.repeat(np.arange(len(part)), np.diff(words.first))
                inside = np.flatnonzero(row[: len(lowest)] == row[window - 1 :])
                if not len(inside):
                    continue
                lowest = lowest[inside]
                breaks = (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1] + 1)
                starts = np.append(0, np.flatnonzero(breaks) + 1)
                whole = run_hashes(words.hashes, window)[inside]
                hashes = np.ascontiguousarray(whole.view(np.uint8).reshape(-1, 8)[:, :_BYTES])
                ends = np.append(starts, len(inside))
                packed = pa.Array.from_buffers(
                    pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32) * _BYTES), pa.py_buffer(hashes)]
                )
                # The first and the last window of a string hold all its words.
                names = mix(whole[starts]) + whole[ends[1:] - 1]
                _, sent, name, copies = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
                known = np.flatnonzero(copies[name] > 1)
                first = inside[starts]
                spread = mix(first[known].astype(np.uint64) + whole[starts[known]]) & ~_PLACE
                keys = np.append(lowest[starts[sent]] & ~_PLACE, spread | np.diff(ends)[known].astype(np.uint64))
                first = first[np.append(sent, known)]
                yield pa.record_batch(
                    [
                        pa.array(keys.view(np.int64)),
                        pa.concat_arrays([packed.take(pa.array(sent)), pa.nulls(len(known), pa.binary())]),
                        part.column("doc_id").take(pa.array(row[first])),
                        pa.array((first - words.first[row[first]]).astype(np.int32)),
                    ],
                    ["minimiser", "packed", "doc", "start"],
                )

    return run


def _equal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From strings sorted by minimiser: those that repeat, as spans, and the
    single windows of different strings that share a minimiser."""
    group = first = None
    packed, others, repeated = b"", False, False
    for batch in batches:
        spans: list[tuple[int, int, int]] = []
        split: list[tuple[int, bytes, int, int]] = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[1] is None:
                spans.append((row[2], row[3], row[0] & int(_PLACE)))
            elif row[0] != group:
                group, packed, first, others, repeated = row[0], row[1], row, False, False
            elif row[1] == packed:
                if not repeated:
                    spans.append((first[2], first[3], len(packed) // _BYTES))
                    repeated = True
                spans.append((row[2], row[3], len(packed) // _BYTES))
            else:
                if not others:
                    split.append(first)
                split.append(row)
                packed, first, others, repeated = row[1], row, True, False
        counts = np.array([len(s[1]) // _BYTES for s in split], np.int64)
        windows = np.zeros((int(counts.sum()), 8), np.uint8)
        windows[:, :_BYTES] = np.frombuffer(b"".join(s[1] for s in split), np.uint8).reshape(-1, _BYTES)
        inner = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
        column = lambda i, kind: np.array([s[i] for s in split], kind)
        alone = [
            np.repeat(column(0, np.int64), counts),
            windows.view(np.int64).ravel(),
            np.repeat(column(2, np.int64), counts),
            np.repeat(column(3, np.int64), counts) + inner,
            np.ones(len(windows), np.int64),
        ]
        whole = np.array(spans, np.int64).reshape(-1, 3)
        # Repeated spans go first in the sort, with no window hash.
        yield pa.record_batch(
            [
                pa.array(np.append(np.zeros(len(whole), np.int64), alone[0])),
                pa.concat_arrays([pa.nulls(len(whole), pa.int64()), pa.array(alone[1])]),
                *(pa.array(np.append(whole[:, i], alone[i + 2])) for i in range(3)),
            ],
            ["minimiser", "window", "doc", "start", "windows"],
        )


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by hash: those that equal a neighbour."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        window = table["window"]
        keys = [table["minimiser"].to_numpy(), window.fill_null(0).to_numpy()]
        known = window.is_null().to_numpy()
        same = (keys[0][1:] == keys[0][:-1]) & (keys[1][1:] == keys[1][:-1]) & ~known[1:] & ~known[:-1]
        kept = known | np.append(same, False) | np.append(False, same)
        # The last row meets its next neighbour in the next batch.
        held = table.slice(len(table) - 1).to_batches()[0] if len(table) else None
        for found in table.filter(pa.array(kept)).select(["doc", "start", "windows"]).to_batches():
            yield found


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """``(doc_id, start, windows)``: runs of windows, from word ``start``, whose
    words also stand elsewhere, in the same document or another. Runs may come
    twice. Rows need a ``doc_id``; null texts have no windows."""
    found = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    strings = found.mapInArrow(_pack(window), "minimiser long, packed binary, doc long, start int")
    buckets = strings.repartition("minimiser").sortWithinPartitions("minimiser", "packed")
    windows = buckets.mapInArrow(_equal_strings, "minimiser long, window long, doc long, start long, windows long")
    equal = windows.sortWithinPartitions("minimiser", "window").mapInArrow(_equal_windows, "doc long, start long, windows long")
    return equal.withColumnRenamed("doc", "doc_id")


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts, counts, removed = [], [], []
                for text, spans in zip(part.column("text"), part.column("spans")):
                    words = (text.as_py() or "").encode().split()
                    counts.append(len(words))
                    if spans.is_valid:
                        starts, runs = (spans.values.field(i).to_numpy() for i in range(2))
                        steps = np.zeros(len(words) + 1, np.int64)
                        np.add.at(steps, starts, 1)
                        np.add.at(steps, starts + runs - 1 + window, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
                    removed.append(counts[-1] - len(words))
                    texts.append(b" ".join(words).decode())
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return run


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, the words left (``text``, joined by spaces), ``n_words``
    before and ``n_removed``, for every row.

    Every word under a window whose words also stand elsewhere goes, the first
    occurrence too. Words are runs without white space; a null text has none.
    """
    spans = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long"
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(_cut(window), schema)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 35 words or more that repeat."""
    kept = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
