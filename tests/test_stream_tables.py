"""The log archive and the filter's state, as tables that streams keep."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import pandas as pd

from skyglow.session import written_out
from skyglow.streaming import archive
from skyglow.streaming.archive import ArchiveWriter
from skyglow.schemas import MESSAGES

START = dt.datetime(2026, 9, 1, 21)


def _hour(at):
    return at.replace(minute=0, second=0)


def test_the_archive_takes_each_message_once_over_restarts_and_replays(spark, tmp_path):
    rng, source, out = random.Random(2), f"{tmp_path}/source", f"{tmp_path}/out"
    log = [(i, START + dt.timedelta(minutes=rng.randrange(900)), "NSKY/a/reading", False, b"x") for i in range(60)]
    rows = log + rng.choices(log, k=40)
    rng.shuffle(rows)
    land = lambda part: spark.createDataFrame(part, MESSAGES).repartition(2).write.mode("append").parquet(source)
    copies = Counter(_hour(r[1]) for r in rows)
    want = {(h, n, copies[h] - n) for h, n in Counter(_hour(r[1]) for r in log).items()}
    for part in (rows[:50], rows[50:]):
        land(part)
        archive.start_archive(spark, source, out).awaitTermination()
    assert {tuple(r) for r in archive.arrivals(spark, out).collect()} == want
    assert sorted(r.msg_id for r in archive.archived_messages(spark, out).collect()) == list(range(60))

    write, again = ArchiveWriter(spark, f"{tmp_path}/replayed"), (0, 0, 1, 1, 0)
    for batch in again:
        write(spark.createDataFrame(rows[50 * batch : 50 * batch + 50], MESSAGES), batch)
    assert {tuple(r) for r in archive.arrivals(spark, f"{tmp_path}/replayed").collect()} == want


class _State:
    """One device's state, outside a stream."""

    exists = False

    def update(self, values):
        self.exists, self.get = True, values


def test_rows_written_out_are_read_back_until_the_block_ends(spark):
    with written_out(spark.range(5).selectExpr("id", "id * 2 AS twice"), spark, "test") as rows:
        (path, *_) = rows.inputFiles()
        assert {tuple(r) for r in rows.collect()} == {(i, 2 * i) for i in range(5)}
        assert "Range" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert not os.path.exists(os.path.dirname(path.removeprefix("file://")))
