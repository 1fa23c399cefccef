"""Runs that keep the readings table: cuts of the log, repeats, and the rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyglow.plans import devices, ingest, runs, thinning
from skyglow.plans.common import JobParams, Tables, stored_rows
from skyglow.sinks import read_facts, write_facts


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_daily_runs_equal_one_run_and_the_rebuild_without_commands(spark, small_dir, tmp_path):
    daily = runs.ingest_daily(spark, small_dir, str(tmp_path / "daily"))
    once = runs.run_ingest(spark, small_dir, str(tmp_path / "once"), "all", last=True)
    resolved = thinning.filter_chain(spark, small_dir).join(devices.resolve_as_of(spark, small_dir), ["msg_id", "name"])
    found = rows(daily)
    assert found and found == rows(once)
    assert sorted((row[0], row[1], row[19]) for row in found) == sorted((r.msg_id, r.name, r.version) for r in resolved.collect())

    rejects = [read_facts(spark, str(tmp_path / name / "rejects")).select("msg_id", "payload", "reason") for name in ("daily", "once")]
    assert rows(rejects[0]) == rows(rejects[1]) and rejects[0].where("reason = 'unregistered' and payload is not null").count()


def test_a_run_that_is_repeated_changes_nothing(spark, small_dir, tmp_path):
    log, root = Tables(spark, small_dir).messages, str(tmp_path / "out")
    middle = log.agg(F.percentile_approx("msg_id", 0.5)).first()[0]
    parts = {"1": log.where(F.col("msg_id") < middle), "2": log.where(F.col("msg_id") >= middle)}
    for run in ("1", "2"):
        runs.run_ingest(spark, small_dir, root, run, parts[run], last=run == "2")
    before = rows(read_facts(spark, f"{root}/readings")), rows(read_facts(spark, f"{root}/rejects"))
    # A run that died left readings, but nothing for the next one.
    write_facts(read_facts(spark, f"{root}/readings", "1"), f"{root}/readings", "2")
    runs.run_ingest(spark, small_dir, root, "2", parts["2"], last=True)
    assert (rows(read_facts(spark, f"{root}/readings")), rows(read_facts(spark, f"{root}/rejects"))) == before


def test_commands_change_the_rebuilt_table(spark, small_dir, tmp_path):
    """Made-up commands: one device is thinned to its first reading, another is flushed."""
    t = Tables(spark, small_dir)
    busy = [r.name for r in t.resolved()[0].groupBy("name").count().orderBy(F.desc("count")).limit(2).collect()]
    start = t.messages.agg(F.min("msg_id")).first()[0]
    schema = t.controls.schema
    commands = spark.createDataFrame([(start - 2, None, busy[0], 10**9, None, False), (start - 1, None, busy[1], 1, None, True)], schema)
    params = JobParams(resolve="as_of", commands=True)
    kept = Tables(spark, small_dir, params, controls=commands).kept().groupBy("name").count()
    counts = {r.name: r["count"] for r in kept.collect()}
    accepted = {r.name: r["count"] for r in t.reading_records().groupBy("name").count().collect()}
    assert counts[busy[0]] == 1 and counts[busy[1]] == accepted[busy[1]]

    root = str(tmp_path / "readings")
    write_facts(stored_rows(t.resolved()[0]).limit(3), root)  # what stood there before
    rebuilt = rows(runs.rebuild_readings(spark, small_dir, root))
    assert len(rebuilt) > 3 and rebuilt == rows(read_facts(spark, root))


def test_writers_share_the_rejects_table(spark, small_dir, tmp_path):
    root = str(tmp_path / "rejects")
    ingest.reject_log(spark, small_dir, root)
    alone = read_facts(spark, root).count()
    devices.resolve_as_of(spark, small_dir, root)
    devices.resolve_latest(spark, small_dir, root)
    devices.authorised_only(spark, small_dir, rejects_root=root)
    reasons = {r.reason: r["count"] for r in read_facts(spark, root).groupBy("reason").count().collect()}
    assert sum(n for reason, n in reasons.items() if not reason.startswith("una") and reason != "unregistered") == alone
    assert reasons["unregistered"] and reasons["unauthorised"]
    before = sum(reasons.values())
    ingest.reject_log(spark, small_dir, root)
    assert read_facts(spark, root).count() == before


def test_a_batch_that_is_written_again_leaves_no_old_date(spark, tmp_path):
    table = spark.createDataFrame([(1, "2026-09-01"), (2, "2026-09-02")], "n int, date string").withColumn("date", F.to_date("date"))
    root = str(tmp_path / "facts")
    write_facts(table, root, "a")
    write_facts(table, root, "b")
    write_facts(table.where("n = 1"), root, "a")
    assert sorted(r.n for r in read_facts(spark, root).collect()) == [1, 1, 2]
    write_facts(table.where("n = 0"), root, "a")
    assert read_facts(spark, root, "a", table.schema).collect() == []
    assert read_facts(spark, root).count() == 2
