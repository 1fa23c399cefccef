"""Queries compared with the reference SQL kept beside them (run in DuckDB)."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from skyglow.plans import alarms, devices, ingest

TABLES = ["messages", "alarm_ledger", "controls", "filter_settings"]


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


CASES = [
    (ingest.message_scan, ingest.DISTINCT_MESSAGES_SQL),
    (ingest.topic_select, ingest.SUBSCRIBED_MESSAGES_SQL),
    (alarms.pending_alarms, alarms.PENDING_ALARMS_SQL),
    (alarms.retry_pending_alarms, alarms.PENDING_DIGEST_SQL),
    (alarms.mark_notified, alarms.LEDGER_MARKED_SQL),
    (devices.settings_merge, devices.MERGED_SETTINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    got = _rows(query(spark, small_dir).collect())
    want = _rows(_duck(small_dir, sql))
    assert got == want
