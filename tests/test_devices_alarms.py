"""Device versions, resolution, settings merge, alarms and counter laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyglow.operators import alarms as A
from skyglow.operators import devices as D
from skyglow.operators import stats as ST
from skyglow.plans import ingest, thinning
from skyglow.plans.common import Tables
from skyglow.schemas import DEVICE_COLUMNS, DEVICE_COMPARED

REG_COLS = ["msg_id", "name", *DEVICE_COMPARED]


def _reg(msg_id, zp, name="dev"):
    vals = {c: None for c in DEVICE_COMPARED}
    vals.update(mac_address="02:00", model="1C", zp1=zp, filter1="UV/IR-740", offset1=0.0)
    return (msg_id, name, *[vals[c] for c in DEVICE_COMPARED])


def _regs(spark, rows):
    schema = "msg_id long, name string, " + ", ".join(
        f"{c} {'double' if c[:2] in ('zp', 'of') else 'string'}" for c in DEVICE_COMPARED
    )
    return spark.createDataFrame(rows, schema)


def _empty_devices(spark):
    return _regs(spark, []).select(
        "name",
        F.lit(None).cast("long").alias("version"),
        F.lit(None).cast("long").alias("valid_from"),
        F.lit(None).cast("long").alias("valid_to"),
        F.lit(None).cast("boolean").alias("is_current"),
        *DEVICE_COMPARED,
        F.lit(None).cast("string").alias("registered"),
    ).select(*DEVICE_COLUMNS)


def test_versions_and_resolution(spark):
    regs = _regs(spark, [_reg(10, 20.5), _reg(20, 20.5), _reg(30, 20.25)])
    hist = _empty_devices(spark)
    changes = {r.msg_id: (r.state, r.version) for r in D.device_changes(hist, regs).collect()}
    assert changes == {10: ("new", 1), 20: ("unchanged", 1), 30: ("changed", 2)}
    devices = D.register_devices(hist, regs)
    got = sorted((r.version, r.valid_from, r.valid_to, r.is_current) for r in devices.collect())
    assert got == [(1, 10, 30, False), (2, 30, None, True)]
    readings = spark.createDataFrame([(5, "dev"), (25, "dev"), (35, "dev")], "msg_id long, name string")
    as_of, unreg = D.resolve_as_of(readings, devices)
    assert {(r.msg_id, r.version) for r in as_of.collect()} == {(25, 1), (35, 2)}
    assert [r.msg_id for r in unreg.collect()] == [5]
    latest, _ = D.resolve_latest(readings, devices)
    assert {(r.msg_id, r.version) for r in latest.collect()} == {(5, 2), (25, 2), (35, 2)}
    stored = spark.createDataFrame(devices.collect(), devices.schema)  # as the table is read back from storage
    again = D.register_devices(stored, regs)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, devices.collect()))


def test_history_versions_continue(spark):
    hist = _empty_devices(spark).unionByName(
        spark.createDataFrame(
            [("dev", 1, 1, 3, False, "02:00", "1C", None, 20.0, "UV/IR-740", 0.0, None, None, None, None, None, None,
              None, None, None, "MANUAL"),
             ("dev", 2, 3, None, True, "02:00", "1C", None, 20.5, "UV/IR-740", 0.0, None, None, None, None, None, None,
              None, None, None, "AUTO")],
            _empty_devices(spark).schema,
        )
    )
    regs = _regs(spark, [_reg(10, 20.5), _reg(20, 21.0), _reg(2, 19.0)])
    ch = {r.msg_id: (r.state, r.version) for r in D.device_changes(hist, regs).collect()}
    assert ch == {10: ("unchanged", 2), 20: ("changed", 3), 2: ("unchanged", 2)}
    dev = {r.version: (r.valid_from, r.valid_to, r.is_current, r.registered) for r in D.register_devices(hist, regs).collect()}
    assert dev == {1: (1, 3, False, "MANUAL"), 2: (3, 20, False, "AUTO"), 3: (20, None, True, "AUTO")}


def test_settings_merge_latest_command_wins(spark):
    settings = spark.createDataFrame([("a", 2, None), ("b", None, False)], "name string, divisor int, buffered boolean")
    controls = spark.createDataFrame(
        [(1, "a", 3, None, False), (2, "a", None, True, False), (3, "c", None, None, True), (4, "a", 5, None, False)],
        "msg_id long, name string, divisor int, buffered boolean, flush boolean",
    )
    got = {r.name: tuple(r)[1:] for r in D.settings_merge(settings, controls).collect()}
    assert got == {"a": (5, True, False, 4), "b": (None, False, False, None), "c": (None, None, True, 3)}


GRID = A.CheckGrid(start=dt.datetime(2026, 9, 1, 0, 0), end=dt.datetime(2026, 9, 1, 1, 0))


def _stored(spark, times):
    return spark.createDataFrame([(dt.datetime(2026, 9, 1, *t),) for t in times], "received_at timestamp")


def test_stall_worked_example(spark):
    stored = _stored(spark, [(0, 5), (0, 45)])
    got = [r.detected_at for r in A.stall_detect(spark, stored, GRID).collect()]
    assert got == [dt.datetime(2026, 9, 1, 0, 39)]
    assert A.zero_counter(spark, stored, GRID).count() == 0
    more = stored.unionByName(_stored(spark, [(0, 25)]))
    assert A.stall_detect(spark, more, GRID).count() == 0


def test_zero_counter_fires_without_readings_in_interval(spark):
    stored = _stored(spark, [(0, 30)])
    got = sorted(r.detected_at for r in A.zero_counter(spark, stored, GRID).collect())
    assert got == [dt.datetime(2026, 9, 1, 0, 20)]


def test_ledger_pass_is_idempotent_and_failed_delivery_stays_pending(spark):
    ledger = spark.createDataFrame([(dt.datetime(2026, 8, 30, 1, 0), None)], "detected_at timestamp, notified_at timestamp")
    cands = A.candidate_detections(spark, _stored(spark, [(0, 5), (0, 45)]), GRID)
    once = A.append_alarms(ledger, cands)
    twice = A.append_alarms(once, cands)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert A.new_alarms(cands, once).count() == 0
    now = dt.datetime(2026, 9, 2, 0, 0, 0, 500)
    failed = A.mark_notified(once, now, delivered=False)
    assert failed.filter(F.col("notified_at").isNull()).count() == 2
    done = A.mark_notified(once, now, delivered=True)
    assert {r.notified_at for r in done.collect()} == {dt.datetime(2026, 9, 2, 0, 0, 0)}
    body = A.digest(once.filter(F.col("notified_at").isNull())).first().body
    assert body == "stopped writing measurements at:\n2026-08-30 01:00:00\n2026-09-01 00:39:00"
    assert A.digest(done.filter(F.col("notified_at").isNull())).count() == 0


def test_counter_and_thinning_laws(spark, small_dir):
    t = Tables(spark, small_dir)
    ratio = thinning.thinning_ratio(spark, small_dir).collect()
    settings = {r.name: r.divisor or 1 for r in t.filter_settings.collect()}
    for r in ratio:
        assert r.stored <= r.decimated <= r.accepted
        assert r.decimated == -(-r.accepted // settings.get(r.name, 1))
    counts = ingest.interval_counts(spark, small_dir).agg(*[F.sum(c).alias(c) for c in ST.COUNTER_COLUMNS]).first()
    total = ingest.ingest_counts(spark, small_dir).first()
    assert tuple(counts) == tuple(total)
    act = ingest.device_activity(spark, small_dir).collect()
    assert all(r.messages == r.readings_accepted + r.registrations_accepted + r.rejected for r in act)


def test_quantiles_are_observed_values_within_rank_bound(spark, small_dir):
    kept = Tables(spark, small_dir).kept()
    mags = {}
    for r in kept.filter(F.col("mag1") > 0).select("name", "mag1").collect():
        mags.setdefault(r.name, []).append(r.mag1)
    for r in thinning.magnitude_quantiles_approx(spark, small_dir).collect():
        vals = sorted(mags[r.name])
        assert r.n == len(vals) and r.p10 <= r.p50 <= r.p90
        for tenths, v in ((1, r.p10), (5, r.p50), (9, r.p90)):
            exact = max(1, -(-len(vals) * tenths // 10))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_active_devices_exact_per_hour(spark, small_dir):
    out = Tables(spark, small_dir).outcomes()
    acc = out.filter(F.col("reason").isNull() & (F.col("kind") == "reading"))
    want = {
        r.h: r.n
        for r in acc.groupBy(F.window("received_at", "1 hour")["start"].alias("h"))
        .agg(F.countDistinct("name").alias("n"))
        .collect()
    }
    got = {r.hour_start: r.devices_est for r in ingest.active_devices_approx(spark, small_dir).collect()}
    assert got == {k: float(v) for k, v in want.items()}
