"""Screening and records compared with the brute-force model on the odd
tables (nulls, repeated rows, repeated keys) and on hand-made payloads."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyglow.functions import payload as P
from skyglow.functions.topics import mqtt_regex
from skyglow.operators import screening as S
from skyglow.plans import ingest
from skyglow.plans.common import Tables
from skyglow.schemas import MESSAGES
from tests import model


def model_outcomes(tables_dir):
    msgs = pq.read_table(f"{tables_dir}/messages.parquet").to_pylist()
    lists = pq.read_table(f"{tables_dir}/name_lists.parquet").to_pylist()
    allow = {r["name"] for r in lists if r["list"] == "allow"}
    deny = {r["name"] for r in lists if r["list"] == "deny"}
    out = {}
    for row in msgs:
        selected, kind, name, reason = model.outcome(row, allow, deny)
        if selected:
            out[row["msg_id"]] = (kind, name, reason)
    return out


@pytest.mark.parametrize("which", ["odd", "small"])
def test_outcomes_match_model(spark, odd_dir, small_dir, which):
    d = odd_dir if which == "odd" else small_dir
    want = model_outcomes(d)
    got = {
        r.msg_id: (r.kind, r.name, r.reason)
        for r in ingest.message_outcomes(spark, d).collect()
    }
    assert len(got) == len(want)
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not diff, list(diff.items())[:10]


def test_counter_identity_and_one_outcome(spark, odd_dir):
    out = Tables(spark, odd_dir).outcomes()
    assert out.count() == out.select("msg_id").distinct().count()
    c = ingest.ingest_counts(spark, odd_dir).first()
    undecodable = out.filter(F.col("reason").isin(*S.DECODE_REASONS)).count()
    assert c.num_published == c.num_filtered + c.num_readings + c.num_register + undecodable


def test_topic_patterns():
    rx = re.compile(mqtt_regex("NSKY/+/reading"))
    assert rx.match("NSKY/a/reading") and rx.match("NSKY//reading")
    for bad in ["nsky/a/reading", "NSKY/a/reading/raw", "NSKY/a/status", "NSKY/a"]:
        assert not rx.match(bad)
    multi = re.compile(mqtt_regex("NSKY/#"))
    assert multi.match("NSKY") and multi.match("NSKY/a/b") and not multi.match("NSKYX")
    assert re.compile(mqtt_regex("a.b/+")).match("a.b/c") and not re.compile(mqtt_regex("a.b/+")).match("aXb/c")


R1 = {"name": "stars1", "seq": 41, "freq": 4.5, "mag": 18.75, "tamb": 9.5, "tsky": -12.25, "wdBm": -61}
R4 = {
    "name": "stars4", "seq": 7, "wdBm": -70, "hash": "a1f", "tstamp": "2024-01-01T23:00:00",
    "F1": {"freq": 4.0, "mag": 19.0}, "F2": {"freq": 3.0, "mag": 19.25},
    "F3": {"freq": 2.0, "mag": 19.75}, "F4": {"freq": 1.0, "mag": 20.5},
}
G1 = {"name": "stars1", "mac": "02:00:00:00:00:01", "calib": 20.5, "firmware": "1.0", "date": "Jan 2 2024"}
G4 = {
    "name": "stars4", "mac": "02:00:00:00:00:04", "F1": {"calib": 20.0, "band": "A"},
    "F2": {"calib": 20.25, "band": "B", "offsethz": 0.5}, "F3": {"calib": 20.5, "band": "C"},
    "F4": {"calib": 20.75, "band": "D"},
}


def _with(base, **changes):
    out = dict(base)
    for k, v in changes.items():
        if v is _DROP:
            out.pop(k, None)
        else:
            out[k] = v
    return out


_DROP = object()
T0 = dt.datetime(2026, 9, 1, 12, 0, 0)

# Made-up payloads covering each variant, fault and discard reason.
CASES = [
    ("reading", R1, None),
    ("reading", R4, None),
    ("register", G1, None),
    ("register", G4, None),
    ("register", _with(G1, date=""), None),
    ("register", _with(G1, band="X"), None),
    ("register", _with(G1, calib=2), "low_zero_point"),
    ("register", _with(G1, calib=10), None),
    ("reading", _with(R1, tamb=_DROP), "missing_field"),
    ("reading", _with(R4, F2=_DROP), "missing_field"),
    ("reading", _with(R1, F4=None), "missing_field"),
    ("reading", _with(R1, seq="x"), "invalid_value"),
    ("reading", _with(R1, seq=1.5), "invalid_value"),
    ("reading", _with(R1, seq=True), "invalid_value"),
    ("reading", _with(R1, seq="7"), None),
    ("reading", _with(R1, extra={"k": [1, 2]}), None),
    ("reading", _with(R1, seq=None), "invalid_value"),
    ("reading", _with(R1, hash=None), None),
    ("reading", _with(R1, tstamp="2026-13-45T99:00:00"), "invalid_value"),
    ("reading", _with(R1, mag="18.5"), None),
    ("reading", _with(R1, mag="NaN"), "invalid_value"),
    ("reading", _with(R1, mag=False), "invalid_value"),
    ("register", _with(G4, F3={"calib": 20.5}), "missing_field"),
    ("register", _with(G4, F3="x"), "missing_field"),
]
RAW = [
    (b"\xffA", "bad_encoding"),
    (b"{bad", "bad_json"),
    (b"", "bad_json"),
    (b'{"name":"a","seq":NaN}', "bad_json"),
    (b'{"name":"a","name":"b"}', "bad_json"),
    (b"{'name':'a'}", "bad_json"),
    (b'{"name":"a"} trailing', "bad_json"),
    (b'{"name":"a"}{"name":"b"}', "bad_json"),
    (b'{"name":"a"}]', "bad_json"),
    (b"42 43", "bad_json"),
    (b"[1]", "not_object"),
    (b'"reading"', "not_object"),
    (b"null", "not_object"),
    (b'{"seq":1}', "missing_name"),
    (b'{"name":7}', "missing_name"),
    (b'{"name":null}', "missing_name"),
    (b'  {"name":"a{b}","seq":1}  ', "missing_field"),
]


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGES)


def test_payload_cases_match_model_and_expectations(spark):
    rows = []
    for i, (kind, payload, _) in enumerate(CASES):
        topic = "NSKY/register" if kind == "register" else f"NSKY/{payload['name']}/reading"
        rows.append((i, T0, topic, False, json.dumps(payload).encode()))
    for j, (raw, _) in enumerate(RAW):
        rows.append((1000 + j, T0, "NSKY/x/reading", False, raw))
    lists = spark.createDataFrame([], "name string, list string")
    got = {r.msg_id: r.reason for r in S.classify(_messages(spark, rows), lists).select("msg_id", "reason").collect()}
    for i, (_, _, want) in enumerate(CASES):
        assert got[i] == want, (i, CASES[i])
    for j, (raw, want) in enumerate(RAW):
        assert got[1000 + j] == want, raw
        assert model.outcome({"topic": "NSKY/x/reading", "payload": raw, "retain": False}, set(), set())[3] == want


def test_screening_order_and_lists(spark):
    rows = [
        (1, T0, "NSKY/stars1/reading", True, json.dumps(R1).encode()),
        (2, T0, "NSKY/stars1/reading", False, json.dumps(R1).encode()),
        (3, T0, "NSKY/stars9/reading", False, json.dumps(_with(R1, name="stars9")).encode()),
        (4, T0, "NSKY/x/reading", False, json.dumps(_with(R1, name="stars1 ")).encode()),
    ]
    lists = spark.createDataFrame(
        [("stars1", "allow"), ("stars1", "deny"), ("stars9", "deny"), ("STARS9", "allow")], "name string, list string"
    )
    got = {r.msg_id: r.reason for r in S.classify(_messages(spark, rows), lists).collect()}
    assert got == {1: "retained", 2: "denied", 3: "not_allowed", 4: "not_allowed"}


def test_records_of_worked_payloads(spark, tmp_path):
    rows = [
        (1, T0, "NSKY/stars1/reading", False, json.dumps(R1).encode()),
        (2, T0, "NSKY/stars4/reading", False, json.dumps(R4).encode()),
        (3, T0, "NSKY/register", False, json.dumps(G1).encode()),
        (4, T0, "NSKY/register", False, json.dumps(G4).encode()),
        (5, T0, "NSKY/register", False, json.dumps(_with(G1, date="")).encode()),
        (6, T0, "NSKY/register", False, json.dumps(_with(G1, firmware=_DROP)).encode()),
    ]
    d = str(tmp_path)
    _messages(spark, rows).write.parquet(f"{d}/messages.parquet")
    spark.createDataFrame([], "name string, list string").write.parquet(f"{d}/name_lists.parquet")
    r1 = {r.msg_id: r for r in ingest.reading_1c(spark, d).collect()}[1]
    assert (r1.freq1, r1.mag1, r1.tstamp_src, r1.tstamp, r1.model) == (4.5, 18.75, "SUBSCRIBER", T0, "1C")
    r4 = {r.msg_id: r for r in ingest.reading_4c(spark, d).collect()}[2]
    assert r4.box_temperature is None and r4.tstamp_src == "PUBLISHER" and r4.mag4 == 20.5
    assert r4.tstamp == dt.datetime(2024, 1, 1, 23, 0, 0)
    g = {r.msg_id: r for r in ingest.register_1c(spark, d).collect()}
    assert (g[3].filter1, g[3].offset1, g[3].firmware, g[3].authorised) == ("UV/IR-740", 0.0, "1.0 (Jan 2 2024)", False)
    assert g[5].firmware == "1.0" and g[6].firmware is None
    g4 = ingest.register_4c(spark, d).first()
    assert (g4.offset1, g4.offset2, g4.offset3, g4.offset4, g4.firmware) == (0.0, 0.5, 0.0, 0.0, None)
    assert ingest.message_scan(spark, d).count() == 6


def test_payload_fields_are_read_in_one_pass(spark):
    payload = '{"seq": "7", "F1": {"mag": null}, "F2": 3}'
    parsed = spark.createDataFrame([("reading", "4C", payload)], "kind string, model string, text string")
    fields = P.with_fields(parsed.select("kind", "model", F.try_parse_json("text").alias("v")))
    row = fields.first()
    assert (row._val_seq, row._p_mag, row._p_F1_mag, row._n_F1_mag) == (7, False, True, False)
    assert (row._val_F1, row._val_F2, row._val_F3) == (True, None, None)
    assert fields._jdf.queryExecution().analyzed().toString().count("try_variant_get(v#") == 1


def test_fields_are_read_from_the_landed_text_with_their_types(spark):
    # Payloads made up for this test: values whose text alone does not tell their type.
    payloads = {
        1: _with(R1, seq=5),
        2: _with(R1, seq=5.0),
        3: _with(R1, mag="Infinity"),
        4: _with(R1, hash=12),
        5: _with(R1, mag=None),
        6: _with(R1, mag=_DROP),
        7: _with(R4, hash="{null} Infinity"),
    }
    rows = [(i, T0, f"NSKY/{p['name']}/reading", False, json.dumps(p).encode()) for i, p in payloads.items()]
    rows.append((8, T0, "NSKY/stars1/reading", False, json.dumps(_with(R1, mag=0)).replace('"mag": 0', '"mag": 1e400').encode()))
    rows.append((9, T0, "NSKY/stars4/reading", False, json.dumps(R4).encode() + b' {"a": {}}'))
    classified = S.classify(_messages(spark, rows), spark.createDataFrame([], "name string, list string"))
    got = {r.msg_id: r for r in classified.select("msg_id", "reason", "_val_mag").collect()}
    assert {i: r.reason for i, r in got.items()} == {
        1: None, 2: "invalid_value", 3: "invalid_value", 4: "invalid_value", 5: "invalid_value",
        6: "missing_field", 7: None, 8: None, 9: "bad_json",
    }
    assert got[8]._val_mag == float("inf")
    # Taking the parsed payload apart value by value costs more than parsing it.
    assert classified._jdf.queryExecution().analyzed().toString().count("from_json(") == 1


def test_types_are_looked_up_only_where_text_leaves_them_open(spark):
    # Payloads made up for this test: names that look like other values, and an escaped key.
    payloads = {
        1: b'{"name": "12"}', 2: b'{"name": 12}', 3: b'{"name": "true"}', 4: b'{"name": true}', 5: b'{"name": "{}"}',
        6: b'{"name": {}}', 7: b'{"name": ""}', 8: b'{"name": 1e999}', 9: b'{"name": "Infinity"}', 10: b'{"name": null}',
        11: b'{"name": "a"}}', 12: b' {"name": "a}"} ', 13: b'{"name": "a", "F\\u0034": 1}', 14: b'{"name": "F4"}', 15: b'"a"',
    }
    rows = [(i, T0, "NSKY/a/reading", False, p) for i, p in payloads.items()]
    classified = S.classify(_messages(spark, rows), spark.createDataFrame([], "name string, list string"))
    got = {r.msg_id: r for r in classified.select("msg_id", "status", "name", "model").collect()}
    for i, payload in payloads.items():
        status, value, name = model.decode(payload)
        kind = ("4C" if "F4" in value else "1C") if status == "ok" else None
        assert (got[i].status, got[i].name, got[i].model) == (status, name, kind), payload
    plan = classified._jdf.queryExecution().analyzed().toString()
    looked_up = set(re.findall(r"schema_of_variant\(variant_get\(v#\d+, \$\.(\w+)", plan))
    assert "freq" in looked_up and not looked_up & {"seq", "wdBm"}
