"""Find licences in documents by diagonal voting.

Every run of two words of every document is joined to the places where the same
run stands in a template. A match at document word i and template word j votes
for the diagonal i - j; a template that stands in the text unchanged puts all
its votes on one diagonal, and each word left out or put in moves the rest to a
neighbouring one. Neighbouring diagonals are merged, and the span they cover is
verified by its votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyglow.llm.tables import read_table
from skyglow.llm.words import SYMBOLS, alphabet, hash_words, text_slices, word_grams

#: Names of licences; each place where one stands in full counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences that the licences ask to be kept; most of one is enough.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

_ENOUGH = 0.6


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = alphabet(SYMBOLS, fold_case=True)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = hash_words(part.column("text"), codes)
            pairs = word_grams(words.hashes, 2).view(np.int64)
            first = words.first
            # A row's last word begins no pair of that row.
            counts = np.maximum(np.diff(first) - 1, 0)
            inside = np.ones(len(pairs), bool)
            ends = first[1:-1] - 1
            inside[ends[(ends >= 0) & (ends < len(pairs)) & (np.diff(first)[:-1] > 0)]] = False
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(pairs[inside]))
            yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(first)), lists], ["doc_id", "n_words", "pairs"])


def _templates(spark: SparkSession) -> DataFrame:
    """``(pair, template, label, whole, length, at)`` for each pair of words."""
    rows = []
    for number, (text, label) in enumerate((PHRASES | NOTICES).items()):
        words = hash_words(pa.array([text]), alphabet(SYMBOLS, fold_case=True)).hashes
        for at, pair in enumerate(word_grams(words, 2).view(np.int64).tolist()):
            rows.append((pair, number, label, text in PHRASES, len(words) - 1, at))
    return spark.createDataFrame(rows, "pair long, template int, label string, whole boolean, length int, at int")


def license_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, template, label, whole, start, score`` of every licence found.

    Words are runs of letters and digits (and anything beyond ASCII), A-Z
    lower-cased. Names (``whole``) must stand in full; of a notice, 60 % of the
    word pairs must be found in order, on diagonals that differ by three words at
    most. ``start`` is the first word, counted from 0. Repeated rows count once.
    """
    templates = F.broadcast(_templates(docs.sparkSession))  # a few hundred rows
    runs = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_pairs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, pairs array<long>")
    matches = runs.select("doc_id", F.posexplode("pairs").alias("place", "pair")).join(templates, "pair")
    found = ["doc_id", "template", "label", "whole", "length"]
    place, at = F.col("place"), F.col("at")
    diagonals = matches.groupBy(*found, (place - at).alias("diagonal")).agg(
        F.count_distinct("place").alias("votes"), F.min("place").alias("start"), F.max("place").alias("end")
    )
    # A lone vote for a notice is a pair of common words.
    diagonals = diagonals.where(F.when(F.col("whole"), F.col("votes") == F.col("length")).otherwise(F.col("votes") > 1))
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(in_order) > 3)
    bands = diagonals.withColumn("band", F.sum(apart.cast("long")).over(in_order))
    spans = bands.groupBy(*found, "band").agg(
        F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end")
    )
    score = F.least(F.lit(1.0), F.col("votes") / F.col("length"))
    together = F.col("end") - F.col("start") < 2 * F.col("length")
    return spans.where((score >= _ENOUGH) & together).select("doc_id", "template", "label", "whole", "start", score.alias("score"))


def license_report(docs: DataFrame) -> DataFrame:
    """One row a document: ``n_words``; ``n_base`` places where a licence is
    named, the ``first_word`` and ``last_word`` of them; ``base_labels`` of the
    names, ``labels`` of names and notices (sorted, comma-joined); ``score``,
    the largest share of a template found. Without any: 0, nulls and ""."""
    named = F.when(F.col("whole"), F.col("start"))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = license_spans(docs).groupBy("doc_id").agg(
        F.count(named).alias("n_base"),
        F.min(named).cast("long").alias("first_word"),
        F.max(named).cast("long").alias("last_word"),
        joined(F.when(F.col("whole"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")
    everything = docs.select("doc_id", words.alias("n_words")).join(found, "doc_id", "left")
    return everything.na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return license_report(read_table(spark, tables_dir, "documents"))
