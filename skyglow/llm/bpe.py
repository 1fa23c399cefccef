"""BPE encoding and decoding with a pair occurrence index.

The distinct words of a partition are laid out as one array of symbols. An
index maps each pair that the vocabulary can merge to all its positions. The
lowest rank that is still active is applied to all its positions at once, and
only the lists of the pairs that this changes are updated. Every word is merged
once, however often and in however many documents it occurs.

The vocabulary file (``tokenizers`` JSON, BPE with an end-of-word mark) also
names the normaliser and the split into words; those two steps are done by the
``tokenizers`` library so that they match it for any script.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyglow.llm.tables import read_table
from skyglow.llm.words import text_slices

#: Python counts these as white space, Unicode and the vocabulary do not.
_NO_SPACES = "\x1c\x1d\x1e\x1f"
_SPACES = re.compile(rf"[^\S{_NO_SPACES}]+")
_MOST_KNOWN = 250_000
_SLICE = 4 << 20

#: Below U+0180 the normaliser only lower-cases, and these are the letters, the
#: digits and the rest of the vocabulary's pattern; other text is left to the library.
_LATIN = re.compile("[\x00-\u017f]*")
_LETTERS, _DIGITS = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe"
_LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte value in a byte-level
    vocabulary: printable Latin-1 stands for itself, the rest follows U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PairIndex:
    """Merge rules of a vocabulary, applied to many words at a time."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str):
        self._inner, self._last = (
            np.array([vocabulary[c + mark] for c in byte_characters()], np.int64) for mark in ("", end)
        )
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        self._order = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._order]
        self._left, self._right = pairs >> 32, pairs & 0xFFFFFFFF
        self._made = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where there is no merge."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._order[at], -1)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word (not empty), as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(lengths)
        text = np.frombuffer(b"".join(words), np.uint8)
        # Position n stands for "none"; its symbol -1 is in no pair.
        n = len(text)
        symbols = np.append(self._inner[text], -1)
        symbols[stops - 1] = self._last[text[stops - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[stops - 1] = before[stops - lengths] = after[n] = before[n] = n

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """Enter the pairs that begin at these positions."""
            ranks = self._ranks(symbols[at], symbols[after[at]])
            found = ranks >= 0
            at, ranks = at[found], ranks[found]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low < high:
                    rank = int(ranks[low])
                    if rank not in index:
                        heapq.heappush(active, rank)
                    index[rank].append(at[low:high])

        add(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            at = np.concatenate(index.pop(rank))
            left, right = self._left[rank], self._right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:
                at = _alternate(np.unique(at), after)
            gone = after[at]
            symbols[at], symbols[gone] = self._made[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            before[n] = n
            previous = before[at]
            add(np.concatenate([at, previous[previous < n]]))
        alive = symbols[:n] >= 0
        ids = symbols[:n][alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(alive)[stops - 1]).tolist() if n else []
        return [ids[low:high] for low, high in zip([0, *ends], ends)]


def _alternate(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """In a run like ``aaaa`` merge from the left: no position merges with one
    that has just been merged away."""
    kept, gone = [], -1
    for i, following in zip(at.tolist(), after[at].tolist()):
        if i != gone:
            kept.append(i)
            gone = following
    return np.array(kept, np.int64)


class Codec:
    """Encodes and decodes whole texts; built once in each Python worker."""

    def __init__(self, vocabulary_json: str):
        rules = json.loads(vocabulary_json)
        model = rules["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._library = Tokenizer.from_str(vocabulary_json)
        self._index = PairIndex(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self._bytes = {ord(c): b for b, c in enumerate(byte_characters())}
        self._special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        vocabulary = model["vocab"] | self._special
        self._tokens = np.full(max(vocabulary.values()) + 1, "", object)
        for token, i in vocabulary.items():
            self._tokens[i] = token
        self._known: dict[str, bytes] = {"": b""}

    def _words(self, chunks: list[str]) -> Iterator[list[bytes]]:
        """Words of stretches without white space, normalised."""
        plain = self._library.normalizer.normalize_str(" ".join(chunks))
        for chunk in plain.split(" "):
            found = self._library.pre_tokenizer.pre_tokenize_str(chunk)
            yield [word.translate(self._bytes).encode("latin-1") for word, _ in found]

    def _learn(self, chunks: list[str]) -> None:
        latin = [chunk for chunk in chunks if _LATIN.fullmatch(chunk)]
        parts = {chunk: _LATIN_WORDS.findall(chunk.lower()) for chunk in latin}
        words = {word: word.encode() for word in set().union(*parts.values())}
        if len(latin) < len(chunks):
            rest = [chunk for chunk in chunks if chunk not in parts]
            parts.update(zip(rest, self._words(rest)))
            words.update((word, word) for chunk in rest for word in parts[chunk])
        ids = dict(zip(words, self._index.encode(list(words.values()))))
        for chunk, found in parts.items():
            self._known[chunk] = ids[found[0]] if len(found) == 1 else b"".join([ids[word] for word in found])

    def _learn_special(self, chunk: str) -> None:
        """A stretch that holds special tokens, which stay as they are."""
        parts = [part for part in self._special_split.split(chunk) if part]
        if plain := [part for part in parts if part not in self._special]:
            self._learn(plain)
        ids = (self._special[p].to_bytes(4, "little") if p in self._special else self._known[p] for p in parts)
        self._known[chunk] = b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [_SPACES.split(t) if any(c in t for c in _NO_SPACES) else t.split() for t in texts]
        used = set().union(*split)
        if len(self._known) > _MOST_KNOWN:
            # Frequent stretches are in use now and stay; the rest is forgotten.
            self._known = {chunk: self._known[chunk] for chunk in used if chunk in self._known} | {"": b""}
        known = self._known
        new = used.difference(known)
        special = {chunk for chunk in new if "<" in chunk and self._special_split and self._special_split.search(chunk)}
        if plain := list(new - special):
            self._learn(plain)
        for chunk in special:
            self._learn_special(chunk)
        return [b"".join([known[chunk] for chunk in chunks]) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by spaces, end-of-word marks included."""
        return " ".join(self._tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=1)
def _codec(vocabulary_json: str) -> Codec:
    return Codec(vocabulary_json)


def _encode(vocabulary_json: str, decoded: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary_json)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                ids = codec.encode([text or "" for text in part.column("text").to_pylist()])
                columns = [part.column("doc_id"), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(codec.decode, ids), pa.string()))
                yield pa.record_batch(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return run


def _decode(vocabulary_json: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary_json)
        for batch in batches:
            texts = (codec.decode(ids or b"") for ids in batch.column("ids").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "decoded"])

    return run


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary_json: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: the token ids of its whole text as
    little-endian unsigned 32-bit integers; a null text has none.

    With ``decoded``, also the text that the ids decode to, made in the same pass.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary" + ", decoded string" * decoded
    return docs.select("doc_id", "text").mapInArrow(_encode(vocabulary_json, decoded), schema)


def decode(encoded: DataFrame, vocabulary_json: str) -> DataFrame:
    """``doc_id`` and the ``decoded`` text of each row of ``encode``."""
    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, decoded string"
    return encoded.select("doc_id", "ids").mapInArrow(_decode(vocabulary_json), schema)


def round_trip(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """Token number and digests of every document's ids and decoded text."""
    both = encode(docs, vocabulary_json, decoded=True)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded and decoded with the vocabulary in TOKENIZER_DIR."""
    return round_trip(read_table(spark, tables_dir, "documents"), vocabulary())
