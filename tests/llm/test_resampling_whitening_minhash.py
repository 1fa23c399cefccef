"""Importance resampling, whitening and the minhash join against brute force."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skyglow.llm import importance, linking, minhash, whitening

# Columns named like the operators' own must do no harm.
DOCS = "doc_id long, text string, score string, rank string, set_id string, meeting string"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def texts(seed: int) -> list[str | None]:
    """Invented texts: near copies in chains and in a large group, and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abCdeé-", k=rng.randint(1, 12))) for _ in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(60)]
    for text in made[:20]:
        words = text.split(" ")
        for _ in range(4):  # each a step further from the first
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            made.append("  ".join(words))
    base = rng.choices(vocabulary, k=120)
    made += [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(120)]
    return [*made, None, "", " \n\t", "one", "ONE", "a a a a", "\x1c　\x85", "x" * 70_000, " ".join(rng.choices(vocabulary, k=30_000)), made[0]]


def table(spark, rows):
    return spark.createDataFrame([(i, text, "x", "y", "z", "m") for i, text in rows], DOCS).repartition(4)


# Importance resampling ------------------------------------------------------


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def grams(text, n):
    found = words(text)
    return [" ".join(found[i : i + k]) for k in range(1, n + 1) for i in range(len(found) - k + 1)]


def expected_draw(rows, target, n, buckets, percent, least):
    bucket = lambda gram: zlib.crc32(gram.encode()) % buckets
    given, wanted = ([bucket(g) for t in some for g in grams(t, n)] for some in ([t for _, t in rows], target))
    s, t = (np.bincount(some, minlength=buckets).tolist() for some in (given, wanted))
    gain = [math.floor(1000 * math.log((b + 1) * (len(given) + buckets) / ((a + 1) * (len(wanted) + buckets)))) for a, b in zip(s, t)]
    scored = []
    for i, text in rows:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(g)] for g in grams(text, n))
        scored.append((i, len(words(text)), len(grams(text, n)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-row[4], row[0]) for row in scored if row[1] >= least)
    ranks = {i: place + 1 for place, (_, i) in enumerate(able[: len(able) * percent // 100])}
    return {row + (ranks.get(row[0]),) for row in scored}


@pytest.mark.parametrize(("n", "buckets"), [(1, 10_000), (3, 50)])
def test_resampling_equals_brute_force(spark, n, buckets):
    rows, target = list(enumerate(texts(1))), [*texts(2)[:5], None]
    found = importance.resample(table(spark, rows), table(spark, enumerate(target)), n=n, buckets=buckets, percent=30)
    assert {tuple(row) for row in found.collect()} == expected_draw(rows, target, n, buckets, 30, 20)


def test_resampling_without_rows_target_or_id(spark):
    some, none = table(spark, [(None, "a b"), (3, "a b"), (3, "a b")]), table(spark, [])
    assert importance.resample(none, some).count() == 0
    rows = importance.resample(some, none, percent=100, least_words=1).collect()
    assert sorted((row.doc_id or 0, row["rank"] or 0) for row in rows) == [(0, 0), (3, 1), (3, 2)]
    assert len({row.weight for row in rows}) == 1


def test_interned_spans_are_told_apart_by_their_bytes(monkeypatch):
    """Also when all hashes collide."""
    pieces = [b"a", b"b", b"aaaaaaaa", b"aaaaaaaab", b"aaaaaaaac", b"b" * 40, b"b" * 39 + b"c", b""]
    spans = [*pieces, *reversed(pieces)]
    end = np.cumsum([len(piece) for piece in spans])
    start = end - [len(piece) for piece in spans]
    for digest in (xxh64_intdigest, lambda piece: 7):
        monkeypatch.setattr(importance, "xxh64_intdigest", digest)
        interned = importance.GramTable(b"".join(spans) + bytes(8), start, end, 1000)
        assert len(set(interned.slot.tolist())) == len(pieces)
        assert (interned.slot == interned.slot[::-1]).all() and (interned.count[interned.slot] == 2).all()
        assert interned.bucket[interned.slot].tolist() == [zlib.crc32(piece) % 1000 for piece in spans]


# Whitening ------------------------------------------------------------------


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, place string, n int").repartition(3)


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_whitening_equals_numpy(spark, size):
    rng = np.random.default_rng(3)
    made = size * (rng.normal(size=(400, 7)) @ rng.normal(size=(7, 7)) + 5)
    odd = [(900, None), (901, []), (902, [None] * 7), (903, [float("nan")] * 7), (904, [float("inf")] * 7), (905, [1e300] * 7), (906, [1.0])]
    rows = [*enumerate(made.tolist()), (0, made[0].tolist()), *odd]
    found = whitening.whiten(vectors(spark, rows), 5).toPandas().sort_values(["vec_id", "deviation"])
    x = np.floor(64 * np.vstack([made[:1], made])).astype(np.int64) + 1_000_000
    exact = [sum((len(x) * int(a) - s) ** 2 for a, s in zip(row, x.astype(object).sum(axis=0))) for row in x]
    assert found.vec_id.tolist() == [0, *range(400)] and set(found.n) == {401}
    if size == 1.0:
        assert found.deviation.tolist() == exact
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    white = (centred @ axes / np.sqrt(values))[:, ::-1][:, :5]
    got = np.array(found.whitened.tolist())
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-6)
    assert np.allclose(found.explained.iloc[0], (values / values.sum())[::-1][:5])
    assert found.identity_error.max() < 1e-9


def test_whitening_leaves_out_what_does_not_vary(spark):
    flat = vectors(spark, [(i, [float(i % 3), 2.0, 2.0 * (i % 3)]) for i in range(9)])
    assert {len(row.whitened) for row in whitening.whiten(flat).collect()} == {1}
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [0.0]), (2, [0.0])]):
        assert whitening.whiten(vectors(spark, rows)).collect() == []


# Minhash join ---------------------------------------------------------------


def expected_groups(rows, n, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(found[j : j + n]) for j in range(max(1, len(found) - n + 1))} if found else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize(("n", "percent", "rows_at_once"), [(2, 80, 8192), (5, 80, 16), (1, 90, 8192)])
def test_minhash_groups_equal_all_pairs(spark, monkeypatch, n, percent, rows_at_once):
    """Also where large groups are cut into blocks."""
    monkeypatch.setattr(minhash, "_LIST_ROWS", rows_at_once)
    monkeypatch.setattr(linking, "_BLOCK_SHINGLES", 250 * rows_at_once)
    rows = list(enumerate(texts(3)))
    found = minhash.similar_groups(table(spark, [*rows, rows[5], (None, "a b")]), n, percent).collect()
    assert {tuple(row) for row in found} == expected_groups(rows, n, percent)
    assert len(found) == len(rows) + 1


def test_minhash_groups_of_nothing(spark):
    assert minhash.similar_groups(table(spark, [])).collect() == []
    assert [tuple(row) for row in minhash.similar_groups(table(spark, [(4, None)])).collect()] == [(4, 0, 4, True)]
