"""Drop lines that many documents share.

Line hashes are range-partitioned with a secondary sort by document and
position, so one streaming pass over each partition sees the documents of a
line one after the other and never holds more than the threshold's worth of
them. What comes back is a compressed bitmap of kept lines per document, not
text. A line so common that it fills whole partitions is split by document;
the pieces at partition edges are added up in a small second step.

A shared line goes everywhere, or stays where it stands first.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from skyglow.llm.tables import read_table

_BLANK = b" \t\n\x0b\x0c\r"


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lines, keys = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for i, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                if key := line.strip(_BLANK).lower():
                    ids.append(doc)
                    lines.append(i)
                    keys.append(xxhash.xxh3_64_intdigest(key))
        yield pa.record_batch(
            [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64()), pa.array(lines, pa.int32())],
            ["line_key", "doc", "line"],
        )


def _repeats(min_docs: int, keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stream sorted (line_key, doc, line) rows; see ``shared_lines``."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int]] = []  # first occurrences of the current key
        key, last_doc, docs, first_key = None, None, 0, True
        spared: tuple[int | None, int | None] = (None, None)  # the key's first place here, if that may stay
        out: list[tuple[int, int | None, int | None, int, bool]] = []

        def close(at_edge: bool) -> None:
            if key is None or not at_edge:
                return
            if docs >= min_docs:
                out.append((key, *spared, docs, False))
            else:
                seen = None
                for doc, line in held:
                    out.append((key, doc, line, int(doc != seen), False))
                    seen = doc

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_())
            made = pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["line_key", "doc", "line", "docs", "settled"])
            out.clear()
            return made

        for rows in batches:
            for k, doc, line in zip(*(rows.column(i).to_pylist() for i in range(3))):
                if k != key:
                    close(first_key)
                    first_key = key is None
                    key, last_doc, docs, held = k, None, 0, []
                    spared = (doc, line) if keep_first else spared
                if doc != last_doc:
                    docs, last_doc = docs + 1, doc
                    if docs == min_docs:
                        out.extend((k, d, i, 0, True) for d, i in held if (d, i) != spared)
                        held = []
                if docs < min_docs:
                    held.append((doc, line))
                elif (doc, line) != spared:
                    out.append((k, doc, line, 0, True))
            yield batch()
        close(True)
        yield batch()

    return stream


def shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """``(doc_id, line)`` of every line whose key stands in at least
    ``min_docs`` documents; with ``keep_first`` without each key's first place,
    by ``doc_id`` and line.

    A line's key is the line without white space at its ends, A-Z lower-cased;
    lines without a key are never shared. Rows with the same ``doc_id`` count
    as one document; rows without one have no say and lose nothing.
    """
    found = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    rows = found.mapInArrow(_line_hashes, "line_key long, doc long, line int")
    ranged = rows.repartitionByRange("line_key", "doc").sortWithinPartitions("line_key", "doc", "line")
    seen = ranged.mapInArrow(_repeats(min_docs, keep_first), "line_key long, doc long, line int, docs long, settled boolean")
    # Only keys that touch a partition's edge are unsettled: a few rows a partition.
    same_key = Window.partitionBy("settled", F.when(F.col("settled"), F.col("doc")).otherwise(F.col("line_key")))
    seen = seen.withColumn("all_docs", F.sum("docs").over(same_key))
    shared = F.col("all_docs") >= min_docs
    if keep_first:
        place = F.struct("doc", "line")
        seen = seen.withColumn("first", F.min(place).over(same_key))
        shared &= place != F.col("first")
    return seen.where(F.col("doc").isNotNull() & (F.col("settled") | shared)).select(F.col("doc").alias("doc_id"), "line")


@pandas_udf(BinaryType())
def _bitmap(lines):
    def pack(dropped) -> bytes:
        keep = np.ones((int(max(dropped)) // 8 + 1) * 8, bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return lines.map(pack)


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """``(doc_id, keep)`` for each document that loses lines: a zlib-packed
    bitmap with one bit a line, 1 for kept; lines past its end are kept."""
    lines = shared_lines(docs, min_docs, keep_first).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    return lines.select("doc_id", _bitmap("lines").alias("keep"))


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, drops = [], [], []
        for text, keep in zip(batch.column("text"), batch.column("keep")):
            text = text.as_py()
            lines = (text or "").split("\n")
            counts.append(len(lines))
            if keep.is_valid:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))
                dropped = set(np.flatnonzero(bits == 0).tolist())
                lines = [line for i, line in enumerate(lines) if i not in dropped]
                text = "\n".join(lines)
            drops.append(counts[-1] - len(lines))
            texts.append(text)
        columns = [batch.column("doc"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(drops, pa.int64())]
        yield pa.record_batch(columns, ["doc", "text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """``doc`` (the other columns as a struct), the ``text`` left, ``n_lines``
    before and ``n_dropped``. With ``keep_first`` a shared line stays where it
    stands first, by ``doc_id`` and line, so no text is lost altogether.

    Every input row comes back; a null text stays null with one empty line.
    """
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("doc")
    kept = docs.select("doc_id", others, "text").join(keep_bitmaps(docs, min_docs, keep_first), "doc_id", "left").select("doc", "text", "keep")
    schema = f"doc {kept.schema['doc'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    return kept.mapInArrow(_kept_text, schema)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
