"""Corpus operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyglow.llm import bpe, licenses, line_dedup, mixing, near_duplicates, quality, repeated_passages, toxicity

SCHEMA = "doc_id long, text string, source string, keep string, size string"


def corpus(seed: int = 4) -> list[tuple[int, str | None]]:
    """Invented texts: copies, near copies, shared lines and passages, odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    words = lambda n: rng.choices(vocabulary, k=n)
    passage, texts = " ".join(words(60)), []
    for _ in range(30):
        texts.append("\n".join(" ".join(words(rng.randint(1, 40))) for _ in range(rng.randint(1, 6))))
    for i in range(12):
        near = texts[i].split(" ")
        near[rng.randrange(len(near))] = "changed"
        texts += [texts[i], " ".join(near), f"  Shared LINE \n{texts[i + 3]}\nshared line", f"{words(5)} {passage} {words(3)}"]
    base = words(200)
    texts += [" ".join(base[:i] + ["x"] + base[i + 1 :]) for i in range(0, 200, 9)]
    texts += [None, "", " \n\t", "one", "a a a a a a a a " * 12, "\x1c　\x85", " ".join(words(5000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Columns named like the operators' own must do no harm."""
    data = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, text in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(5).cache()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_bpe_equals_the_tokenizers_library_and_decodes(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    encoded = bpe.encode(docs, bpe.vocabulary(path), decoded=True)
    again = by_id(bpe.decode(encoded, bpe.vocabulary(path)))
    found = by_id(encoded)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == again[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_bpe_of_odd_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, codec = Tokenizer.from_file(path), bpe.Codec(bpe.vocabulary(path))
    texts = [chr(i) + "a" + chr(i) for i in range(1, 0x500)]
    texts += ["<|endoftext|>x <|startoftext|>", "don't 'S's", "ΑΣ ΣΑΣ", "aaaaaaa aaaaaaaa", "日本 ✌️"]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(docs, rows, n, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        grams = [tuple(words[j : j + n]) for j in range(len(words) - n + 1)] or ([tuple(words)] if words else [])
        sets[i] = set(grams)
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(near_duplicates.near_duplicate_groups(docs, n, percent))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


def test_shared_lines_are_dropped_everywhere(docs, rows):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {row.doc.doc_id: row for row in line_dedup.drop_shared_lines(docs, min_docs=5).collect()}
    dropped = 0
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < 5]
        assert (found[i].text or "", found[i].n_lines) == ("\n".join(kept), len(lines))
        assert found[i].n_dropped == len(lines) - len(kept)
        dropped += found[i].n_dropped
    assert dropped


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_first_of_each_shared_line_can_stay(spark, docs, rows, coalesce):
    """Also where one line fills several partitions."""
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    more = [(1000 + i, "everywhere\nEverywhere") for i in range(600)]
    places = collections.defaultdict(list)
    for i, text in rows + more:
        for at, line in enumerate((text or "").split("\n")):
            places[key(line)].append((i, at))
    shared = [found for line, found in places.items() if line and len({i for i, _ in found}) >= 5]
    all_docs = docs.select("doc_id", "text").union(spark.createDataFrame(more + more[:1], "doc_id long, text string"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        dropped = line_dedup.shared_lines(all_docs, min_docs=5, keep_first=True).distinct().collect()
    finally:
        spark.conf.set(setting, before)
    assert {tuple(row) for row in dropped} == {place for found in shared for place in found if place != min(found)}


def test_pipeline_keeps_one_of_many_copies(spark):
    text = "first line of the copies\nsecond line of the copies"
    docs = spark.createDataFrame([(i, text) for i in range(12)], "doc_id long, text string")
    left = by_id(corpus_pipeline.drop_common_lines(spark, docs, ""))
    assert [left[i].text for i in range(12)] == [text] + [""] * 11


def test_repeated_passages_are_removed(docs, rows):
    words = {i: (text or "").encode().split() for i, text in rows}
    seen = collections.Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    found = by_id(repeated_passages.without_repeated_passages(docs))
    for i, own in words.items():
        covered = {k for j in range(len(own) - 34) if seen[tuple(own[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert found[i].text.encode() == b" ".join(w for j, w in enumerate(own) if j not in covered)
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(covered))
    assert sum(row.n_removed for row in found.values())


def test_mix_reaches_its_targets(docs):
    sized = mixing.with_size(docs.drop("size")).select(F.struct("doc_id").alias("doc"), "source", "size")
    mixed = mixing.mix(sized).toPandas()
    assert len(mixed) == docs.count() and (mixed.taken <= 3 * mixed["size"]).all()
    sources = mixed.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(sources.taken - sources.target) <= 16).all()
    assert (sources.target <= 3 * sources.source_size).all()
    text = mixing.mixed_documents(docs)
    assert text.columns == docs.columns
    assert mixing.with_size(text.drop("size")).agg(F.sum("size")).first()[0] == mixed.taken.sum()


def test_apportionment_equals_seat_by_seat():
    rng = np.random.default_rng(1)
    for _ in range(20):
        weights, seats = rng.integers(0, 50, 6).astype(float), int(rng.integers(0, 40))
        given = np.zeros(6, int)
        for _ in range(seats if weights.any() else 0):
            given[np.argmax(weights / (2 * given + 1))] += 1
        assert mixing.apportion(weights, seats).tolist() == given.tolist()


def test_licences_named_and_quoted(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "bsd")
    broken = notice.replace("with or without", "with, or (perhaps) without")
    texts = ["The MIT-License, mit license; CC BY 4.0", f"x {broken}. y", "of the in the and the " * 50, None, "", "apache x license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.license_report(docs))
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (3, 1, 5, "cc-by,mit")
    assert (found[1].n_base, found[1].base_labels, found[1].labels) == (0, "", "bsd") and found[1].score > 0.6
    assert all((found[i].labels, found[i].score, found[i].first_word) == ("", 0.0, None) for i in (2, 3, 4, 5))


def test_licences_of_a_repeated_row(spark):
    docs = spark.createDataFrame([(1, "the mit license")] * 2 + [(2, "cc by")], "doc_id long, text string")
    found = sorted((row.doc_id, row.n_base, row.base_labels, row.score) for row in licenses.license_report(docs).collect())
    assert found == [(1, 1, "mit", 1.0)] * 2 + [(2, 1, "cc-by", 1.0)]


def test_toxicity_and_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(20, 60))
        toxic, good = i % 10 == 0, i % 6 != 1
        if toxic:
            text[3] = rng.choice(["nastyword", "nastything"])  # made up for the test
        rows.append((i, " ".join(text) if good else " ".join(t.upper() + "!!" for t in text), int(toxic), int(good)))
    rows += [(600, None, None, None), (601, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    usable = F.col("doc_id") % 4 != 2
    scores = by_id(toxicity.toxicity_scores(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), usable))
    held_out = [(scores[i].score >= 0.3) == bool(toxic) for i, _, toxic, _ in rows[:600] if i % 4 == 2]
    assert np.mean(held_out) > 0.97 and 0 <= scores[600].score < 0.3
    drawn = by_id(quality.resample(docs.select("doc_id", "text"), docs.where("quality = 1 and doc_id < 300").select("doc_id")))
    assert np.mean([drawn[i].selected == bool(good) for i, _, _, good in rows[300:600]]) > 0.97
    assert sum(row.selected for row in by_id(quality.resample(docs, docs.where("quality = 1"), keep=100)).values()) == 100


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for result in (
        bpe.encode(docs, bpe.vocabulary()),
        near_duplicates.near_duplicate_groups(docs),
        line_dedup.drop_shared_lines(docs),
        repeated_passages.without_repeated_passages(docs),
        licenses.license_report(docs),
        toxicity.toxicity_scores(docs, labels),
        quality.resample(docs, labels),
        mixing.mixed_documents(docs),
    ):
        assert result.count() == 0


def test_missing_word_class():
    assert re.findall(mixing.WORD, " a b \x1c c") == ["a b", "\x1c", "c"]


def test_signatures_are_short_and_still_tell_sets_apart(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(200))) for i in range(20)], "doc_id long, text string")
    described = docs.mapInArrow(
        near_duplicates._describe(5, 80), "doc_id long, n_shingles long, set_id long, signatures array<long>, sketch binary"
    )
    made = [s for row in described.collect() for s in row.signatures]
    assert all(0 <= s < 1 << 48 for s in made)
    assert len(set(made)) == len(made) > 1000
