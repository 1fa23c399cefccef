"""Thinning: worked sequences and a brute-force comparison across chunk edges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from skyglow.operators import thinning as TH

SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("mag1", T.DoubleType()),
        T.StructField("sequence_number", T.LongType()),
    ]
)
SETTINGS = "name string, divisor int, buffered boolean"


def brute_keep(rows, settings, depth):
    """Kept msg_ids by the rules, one device at a time."""
    h = (depth - 1) // 2
    by_name = {}
    for msg_id, name, mag, seq in rows:
        by_name.setdefault(name, {})[msg_id] = (mag, seq)
    kept = set()
    for name, msgs in by_name.items():
        divisor, buffered = settings.get(name, (None, None))
        divisor = divisor or 1
        buffered = True if buffered is None else buffered
        ordered = sorted(msgs.items())
        dec = ordered[::divisor]
        for j, (msg_id, _) in enumerate(dec):
            full = j >= h and j + h < len(dec)
            window = dec[j - h : j + h + 1] if full else []
            sat = full and all(m == 0 for _, (m, _) in window)
            mono = full and all(window[k][1][1] > window[k - 1][1][1] for k in range(1, len(window)))
            if not (buffered and sat and mono):
                kept.add(msg_id)
    return kept


def run(spark, rows, settings, depth=7, chunk_rows=TH.DEFAULT_CHUNK_ROWS):
    df = spark.createDataFrame(rows, SCHEMA)
    st = spark.createDataFrame([(k, *v) for k, v in settings.items()], SETTINGS)
    out = TH.filter_chain(df, st, depth=depth, chunk_rows=chunk_rows)
    return {r.msg_id for r in out.select("msg_id").collect()}


def sequence(pattern, restart_at=None):
    """Rows of one device from a pattern like [('V', 3), ('S', 10)]."""
    rows, seq = [], 100
    pos = 0
    for kind, n in pattern:
        for _ in range(n):
            pos += 1
            seq = 0 if pos == restart_at else seq + 1
            rows.append((pos, "dev", 0.0 if kind == "S" else 20.5, seq))
    return rows


@pytest.mark.parametrize(
    "pattern,depth,divisor,restart,dropped",
    [
        ([("V", 3), ("S", 10), ("V", 3)], 7, 1, None, {7, 8, 9, 10}),
        ([("V", 3), ("S", 10), ("V", 3)], 5, 1, None, {6, 7, 8, 9, 10, 11}),
        ([("V", 3), ("S", 10), ("V", 3)], 3, 1, None, {5, 6, 7, 8, 9, 10, 11, 12}),
        ([("V", 3), ("S", 6), ("V", 3)], 7, 1, None, set()),
        ([("V", 3), ("S", 7), ("V", 3)], 7, 1, None, {7}),
        ([("S", 10)], 7, 1, None, {4, 5, 6, 7}),
        ([("V", 3), ("S", 14), ("V", 3)], 7, 1, 10, {13, 14}),
        ([("V", 4), ("S", 16), ("V", 4)], 7, 2, None, {11, 13}),
    ],
)
@pytest.mark.parametrize("chunk_rows", [TH.DEFAULT_CHUNK_ROWS, 3])
def test_worked_sequences(spark, pattern, depth, divisor, restart, dropped, chunk_rows):
    rows = sequence(pattern, restart)
    got = run(spark, rows, {"dev": (divisor, True)}, depth, chunk_rows)
    decimated = {r[0] for r in rows[::divisor]}
    assert decimated - got == dropped


def test_unbuffered_device_keeps_every_decimated_reading(spark):
    rows = sequence([("V", 4), ("S", 16), ("V", 4)])
    got = run(spark, rows, {"dev": (2, False)})
    assert got == {r[0] for r in rows[::2]}


def test_random_devices_match_brute_force_across_chunk_edges(spark):
    rnd = random.Random(7)
    rows = []
    msg = 0
    names = ["hot"] * 12 + [f"d{i}" for i in range(8)]
    for _ in range(1500):
        msg += rnd.randint(1, 5)
        name = rnd.choice(names)
        sat = rnd.random() < 0.6
        seq = rnd.randint(0, 3) if rnd.random() < 0.03 else msg
        rows.append((msg, name, 0.0 if sat else 19.0, seq))
    rows += [r for r in rows if rnd.random() < 0.05]  # repeated deliveries
    rnd.shuffle(rows)
    settings = {"hot": (None, None), "d1": (3, True), "d2": (2, False), "d3": (1, None), "ghost": (5, True)}
    want = brute_keep(rows, settings, 7)
    for chunk_rows in (TH.DEFAULT_CHUNK_ROWS, 5, 17, 60):
        assert run(spark, rows, settings, 7, chunk_rows) == want
    assert run(spark, rows, settings, 3, 4) == brute_keep(rows, settings, 3)


def test_divisor_below_one_fails(spark):
    rows = sequence([("V", 3)])
    with pytest.raises(Exception):
        run(spark, rows, {"dev": (0, True)})
