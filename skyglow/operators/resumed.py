"""Thinning that goes on from run to run, under settings that change on the way.

The rules are those of :mod:`skyglow.operators.thinning`, for readings with one row
per ``msg_id``. Two things are added:

* Operator commands change a device's divisor or ``buffered`` flag for what comes
  after them, or flush it. A reading is dropped only if its device was buffered
  through its whole window, and not flushed before its end.
* A run may end while readings still wait for the ``h`` readings after them. These,
  and the ``h`` before them as context, go to the next run together with each device's
  count of readings, so any cut of the log gives the same rows.

Scale: a device's readings are cut into chunks of about ``chunk_rows`` by counts per
short range of ``msg_id``, so a burst fills no chunk beyond that. One shuffle, on
(name, chunk), serves positions and windows. Only readings within ``2h`` of a chunk's
ends meet again by device.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyglow.operators.thinning import DEFAULT_CHUNK_ROWS, DEFAULT_DEPTH, MAX_BROADCAST_DEVICES, half_window

WAITING_COLUMNS = ["armed", "pauses", "settled"]


class Waiting(NamedTuple):
    """What a run leaves to the next: ``counts`` (name, seen) and ``readings``, each
    device's last ones with the columns of ``WAITING_COLUMNS``."""

    counts: DataFrame
    readings: DataFrame


def settings_steps(settings: DataFrame, controls: DataFrame | None = None) -> DataFrame:
    """Per name, ``steps``: the settings in force after each command, in order.

    ``pauses`` counts the times the device was found unbuffered so far, so it differs
    between two readings with such a time in between. Commands are given by hand: a
    device has few.
    """
    events = settings.select("name", F.lit(None).cast("long").alias("msg_id"), "divisor", "buffered", F.lit(False).alias("flush"))
    if controls is not None:
        events = events.unionByName(controls.select("name", "msg_id", "divisor", "buffered", "flush"))
    so_far = Window.partitionBy("name").orderBy(F.asc_nulls_first("msg_id")).rowsBetween(Window.unboundedPreceding, 0)
    filled = events.select(
        "name",
        F.coalesce("msg_id", F.lit(-(1 << 63))).alias("since"),
        F.coalesce(F.last("divisor", ignorenulls=True).over(so_far), F.lit(1)).cast("int").alias("divisor"),
        F.coalesce(F.last("buffered", ignorenulls=True).over(so_far), F.lit(True)).alias("buffered"),
        F.coalesce(F.max("flush").over(so_far), F.lit(False)).alias("flushing"),
    )
    paused = filled.withColumn("pauses", F.count_if(~F.col("buffered")).over(so_far.orderBy("since")))
    step = F.struct("since", "divisor", (F.col("buffered") & ~F.col("flushing")).alias("armed"), "pauses")
    return paused.groupBy("name").agg(F.sort_array(F.collect_list(step)).alias("steps"))


def _last_before(steps: Column, until: Column, field: str, inclusive: bool) -> Column:
    """The last of some ordered structs that begins before ``until``; null if none does."""
    begun = F.filter(steps, lambda step: step[field] <= until if inclusive else step[field] < until)
    return F.try_element_at(begun, F.lit(-1))


def _by_device(readings: DataFrame, steps: DataFrame, counts: DataFrame | None, width: int, chunk_rows: int) -> DataFrame:
    """One row per device: ``cuts`` (where its chunks begin, and how many of its
    readings come before), ``steps``, the number ``seen`` in earlier runs and ``now``."""
    slots = readings.groupBy("name", F.floor(F.col("msg_id") / width).alias("slot")).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("name").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    chunks = slots.groupBy("name", F.floor(F.col("before") / chunk_rows)).agg(F.min(F.struct("slot", "before")).alias("cut"), F.sum("rows").alias("rows"))
    devices = chunks.groupBy("name").agg(F.sort_array(F.collect_list("cut")).alias("cuts"), F.sum("rows").alias("now"))
    if counts is not None:
        devices = devices.join(counts, "name", "full_outer")
    else:
        devices = devices.withColumn("seen", F.lit(0).cast("long"))
    return devices.fillna(0, ["seen", "now"]).join(steps, "name", "left")


def _judged(kept: DataFrame, keys: list[str], h: int) -> DataFrame:
    """Add ``dropped``, and how many readings (up to 2h) are known ``ahead`` of each
    and ``behind`` it."""
    order = Window.partitionBy(*keys).orderBy("msg_id")
    rising = (F.col("sequence_number") > F.lag("sequence_number").over(order)) & (F.col("pauses") == F.lag("pauses").over(order))
    marked = kept.withColumns({"_bright": ((F.col("mag1") != 0) | F.col("mag1").isNull() | ~F.col("armed")).cast("int"), "_rises": rising})
    rises = F.count_if("_rises").over(order.rowsBetween(1 - h, h))
    ahead, behind = (F.count(F.lit(1)).over(order.rowsBetween(*span)) for span in ((-2 * h, -1), (1, 2 * h)))
    judged = marked.withColumns({"ahead": ahead, "behind": behind, "_brights": F.sum("_bright").over(order.rowsBetween(-h, h)), "_rises": rises})
    full = (F.col("ahead") >= h) & (F.col("behind") >= h)
    return judged.withColumn("dropped", full & (F.col("_brights") == 0) & (F.col("_rises") == 2 * h)).drop("_bright", "_brights", "_rises")


def thin_run(
    readings: DataFrame,
    steps: DataFrame,
    before: Waiting | None = None,
    last: bool = True,
    depth: int = DEFAULT_DEPTH,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Thin one run of readings: ``(thinned, counts)``.

    ``thinned`` has the readings' columns, ``WAITING_COLUMNS``, and says which rows are
    ``released`` by this run and which are ``waiting`` for the next (some are both, as
    context). Decimated and dropped readings are not in it. The ``last`` run releases
    everything. ``counts`` (name, seen) is for the next run.
    """
    h, width = half_window(depth), max(1, chunk_rows // 4)
    devices = _by_device(readings, steps, before and before.counts, width, chunk_rows)
    counts = devices.select("name", (F.col("seen") + F.col("now")).alias("seen"))
    found = devices.where("now > 0").select("name", "cuts", "steps", "seen")
    if found.count() <= MAX_BROADCAST_DEVICES:
        found = F.broadcast(found)
    cut = _last_before(F.col("cuts"), F.floor(F.col("msg_id") / width), "slot", inclusive=True)
    placed = readings.join(found, "name").withColumns(
        {"_cut": cut, "_step": _last_before(F.col("steps"), F.col("msg_id"), "since", inclusive=False)}
    )
    divisor = F.coalesce("_step.divisor", F.lit(1))
    columns = [*readings.columns, "armed", "pauses"]
    placed = placed.select(
        *readings.columns,
        F.coalesce("_step.armed", F.lit(True)).alias("armed"),
        F.coalesce("_step.pauses", F.lit(0)).alias("pauses"),
        F.when(divisor < 1, F.raise_error(F.concat(F.lit("divisor below 1 for device "), F.col("name")))).otherwise(divisor).alias("divisor"),
        F.col("_cut.slot").alias("chunk"),
        (F.col("seen") + F.col("_cut.before")).alias("_before"),
    )
    position = F.col("_before") + F.row_number().over(Window.partitionBy("name", "chunk").orderBy("msg_id"))
    kept = placed.withColumn("_position", position).where("(_position - 1) % divisor = 0")
    judged = _judged(kept.select(*columns, "chunk"), ["name", "chunk"], h)
    inner = (F.col("ahead") >= h) & (F.col("behind") >= h)
    inside = judged.where(inner & ~F.col("dropped")).select(*columns, F.lit(True).alias("settled"), F.lit(True).alias("released"), F.lit(False).alias("waiting"))

    # What is near a chunk's ends meets the neighbouring chunks and the run before.
    near = judged.where((F.col("ahead") < 2 * h) | (F.col("behind") < 2 * h)).select(*columns, inner.alias("settled"))
    if before is not None:
        near = near.unionByName(before.readings.select(near.columns))
    edges = _judged(near, ["name"], h)
    known = F.lit(last) | (F.col("behind") >= h) | (F.col("ahead") < h) | ~F.col("armed")
    released = ~F.col("settled") & known & ~F.col("dropped")
    edges = edges.select(*columns, (F.col("settled") | known).alias("settled"), released.alias("released"), (F.col("behind") < 2 * h).alias("waiting"))
    return inside.unionByName(edges.where("released or waiting")), counts


def thin(readings: DataFrame, steps: DataFrame, depth: int = DEFAULT_DEPTH, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The readings that thinning keeps of a whole history, with their columns."""
    thinned, _ = thin_run(readings, steps, None, True, depth, chunk_rows)
    return thinned.where("released").select(readings.columns)
