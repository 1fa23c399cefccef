"""Runs that follow one another, late messages, and times without a zone."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from skyglow.functions.topics import matches_any
from skyglow.operators.alarms import mark_notified
from skyglow.plans import alarms, devices
from skyglow.plans.common import Tables
from skyglow.sinks import read_facts
from skyglow.streaming.jobs import ENVELOPE, StreamParams, deduplicated, start_filter_chain


def test_a_topic_ends_where_its_pattern_ends(spark):
    topics = spark.createDataFrame([("NSKY/register",), ("NSKY/register\n",), ("NSKY/a\nb/c",)], "topic string")
    found = topics.select(matches_any(F.col("topic"), ["NSKY/register"]).alias("one"), matches_any(F.col("topic"), ["NSKY/#"]).alias("all"))
    assert [tuple(row) for row in found.collect()] == [(True, True), (False, True), (False, True)]


def test_a_time_without_zone_is_utc(spark):
    ledger = spark.createDataFrame([(dt.datetime(2026, 9, 1), None)], "detected_at timestamp, notified_at timestamp")
    marked = mark_notified(ledger, dt.datetime(2026, 9, 2, 0, 0, 7, 5))
    assert marked.select(F.unix_seconds("notified_at")).first()[0] == 1788307207


def test_two_inputs_both_stay_and_a_rerun_adds_nothing(spark, small_dir, tmp_path):
    halves = [str(tmp_path / name) for name in ("first", "second")]
    for i, folder in enumerate(halves):
        os.mkdir(folder)  # not copied whole: the tables may be read-only, their copies' folder may not
        for name in os.listdir(small_dir):
            if name != "messages.parquet":
                shutil.copyfile(os.path.join(small_dir, name), os.path.join(folder, name))
        messages = spark.read.parquet(os.path.join(small_dir, "messages.parquet"))
        messages.where(F.pmod(F.xxhash64("msg_id"), F.lit(2)) == i).write.parquet(os.path.join(folder, "messages.parquet"))
    root = str(tmp_path / "out")
    counts = [devices.readings_write(spark, folder, root).count() for folder in halves]
    assert all(counts) and read_facts(spark, root).count() == sum(counts)
    devices.readings_write(spark, halves[0], root)
    assert read_facts(spark, root).count() == sum(counts)


def test_a_stream_keeps_late_messages_once(spark, tmp_path):
    source, start = str(tmp_path / "in"), dt.datetime(2026, 9, 1, 12)
    rows = [(1, 0), (2, 60), (3, 120), (4, 180), (5, -120), (5, -120), (1, 0)]
    schema = "msg_id long, received_at timestamp"
    for i, (msg_id, minutes) in enumerate(rows):
        row = spark.createDataFrame([(msg_id, start + dt.timedelta(minutes=minutes))], schema)
        row.coalesce(1).write.mode("append").parquet(f"{source}/{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    query = (
        deduplicated(stream).writeStream.format("parquet").option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sorted(r.msg_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2, 3, 4, 5]


def test_readings_without_a_version_are_in_the_rejects_once(spark, small_dir, tmp_path):
    root = str(tmp_path / "rejects")
    resolved = {r.msg_id for r in devices.resolve_as_of(spark, small_dir, root).collect()}
    rejected = read_facts(spark, root).collect()
    kept = {r.msg_id for r in Tables(spark, small_dir).kept().select("msg_id").collect()}
    assert rejected and {r.reason for r in rejected} == {"unregistered"}
    assert sorted(r.msg_id for r in rejected) == sorted(kept - resolved)


def test_an_alarm_pass_goes_on_from_the_one_before(spark, small_dir, tmp_path):
    failed, _ = alarms.run_alarm_pass(spark, small_dir, str(tmp_path / "1"), delivered=False)
    pending = failed.where("notified_at is null").count()
    again, outbox = alarms.run_alarm_pass(spark, small_dir, str(tmp_path / "2"), ledger_from=str(tmp_path / "1" / "ledger"))
    assert pending and again.count() == failed.count()
    assert again.where("notified_at is null").count() == 0
    assert outbox.first().body.count("\n") == pending


def test_a_device_of_one_batch_is_known_in_the_next(spark, small_dir):
    first = Tables(spark, small_dir)
    seen = first.devices().join(first.history(), "name", "left_anti").select("name").distinct()
    messages = first.messages.where("topic != 'NSKY/register'")
    later = Tables(spark, small_dir, messages=messages, device_history=first.devices())
    resolved, _ = later.resolved()
    assert resolved.join(seen, "name", "left_semi").count()


def test_a_stream_without_daylight_filter_releases_every_reading(spark, small_dir, tmp_path):
    messages = spark.read.parquet(os.path.join(small_dir, "messages.parquet"))
    columns = [F.col(f.name) if f.name in messages.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ENVELOPE]
    messages.select(columns).write.parquet(str(tmp_path / "in"))
    query = start_filter_chain(spark, str(tmp_path / "in"), small_dir, str(tmp_path / "out"), StreamParams(daylight=False))
    query.awaitTermination()
    released = spark.read.parquet(str(tmp_path / "out" / "filtered")).collect()
    expected = [r.msg_id for r in Tables(spark, small_dir).reading_records().select("msg_id").collect()]
    assert expected and {r.outcome for r in released} == {"kept"}
    assert sorted(r.msg_id for r in released) == sorted(expected)
