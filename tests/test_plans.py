"""Physical-plan checks: batch plans stay JVM-side, readings are shuffled
once on (name, chunk), and small dimensions are broadcast."""

from __future__ import annotations

import re

from skyglow.operators.devices import resolve_latest
from skyglow.plans import devices, ingest, thinning
from skyglow.plans.common import Tables

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_batch_plans_have_no_python(spark, small_dir):
    for query in (ingest.message_outcomes, ingest.ingest_counts, thinning.filter_chain, devices.resolve_latest):
        assert not PYTHON_NODES.search(_plan(query(spark, small_dir))), query.__name__


def test_thinning_shuffles_readings_on_name_and_chunk(spark, small_dir):
    plan = _plan(thinning.filter_chain(spark, small_dir))
    assert re.search(r"Exchange hashpartitioning\(name#\d+, chunk#\d+L", plan)
    # the per-device chunk bounds join never shuffles the readings by name
    assert not re.search(r"SortMergeJoin \[name#\d+\], \[name#\d+\], Inner, isnotnull\(FLOOR", plan)
    assert "BroadcastHashJoin" in plan


def test_device_resolution_broadcasts_the_device_table(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = _plan(resolve_latest(t.kept(), t.devices())[0])
    assert not PYTHON_NODES.search(plan)
    assert re.search(r"BroadcastHashJoin \[name#\d+\], \[name#\d+\], Inner", plan)


def test_the_log_is_dealt_by_message_before_it_is_decoded(spark, small_dir):
    outcomes = Tables(spark, small_dir).outcomes()._jdf.queryExecution()
    plan = outcomes.analyzed().toString()
    assert plan.index("from_json") < plan.index("RepartitionByExpression [msg_id")
    # Copies are dropped where their message was dealt to.
    assert outcomes.executedPlan().toString().count("hashpartitioning(msg_id") == 1
