"""Per-device thinning: decimation, then the look-ahead daylight filter.

Rules (per device ``name``, readings in ``msg_id`` order):

* decimation keeps positions 1, N+1, 2N+1, ... where N is the device's
  divisor (default 1);
* among the kept readings, a reading's window is itself with the ``h`` kept
  readings before and after it (``depth = 2h + 1``); it is *saturated* when
  the window is full and every ``mag1`` is 0, *monotonic* when it is full and
  ``sequence_number`` strictly increases through it;
* a reading of a buffered device is dropped when its window is saturated and
  monotonic. The first and last ``h`` readings of a device always survive.

Scale: a single device may hold a large share of all rows, so nothing here
puts one device in one task. Each device's readings are cut into chunks of
contiguous ``msg_id`` ranges sized from a per-device count; positions come
from a window per (device, chunk) plus the chunk's offset, taken from a small
table of chunk counts. Window flags are computed inside each chunk; the few
readings whose window crosses a chunk edge are recomputed from an *edge set*
(the readings within ``2h`` of an inner chunk edge), which is tiny compared
with the data. The whole chain costs one shuffle of the readings, on
(name, chunk); everything else moves only counts or edge rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DEPTH = 7
# Target readings per chunk of one device: large enough that edge rows are a
# negligible share, small enough that one chunk is a modest task.
DEFAULT_CHUNK_ROWS = 1_000_000
# Most devices whose per-device chunk bounds (three numbers each) are
# broadcast; beyond that the bounds are joined with a shuffle, where adaptive
# execution splits the partition of a hot device.
MAX_BROADCAST_DEVICES = 2_000_000


def half_window(depth: int) -> int:
    if depth < 3 or depth % 2 == 0:
        raise ValueError(f"depth must be odd and at least 3, got {depth}")
    return (depth - 1) // 2


def device_settings(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Attach each device's ``divisor`` (default 1) and ``buffered`` flag
    (default true); names match exactly. A divisor below 1 fails the job.

    ``settings`` has one row per name and grows with the devices, so Spark
    broadcasts it when small and otherwise joins with skew splitting.
    """
    s = settings.select(
        "name",
        F.col("divisor").cast("int").alias("_divisor"),
        F.col("buffered").alias("_buffered"),
    )
    divisor = F.coalesce(F.col("_divisor"), F.lit(1))
    checked = F.when(
        divisor < 1, F.raise_error(F.concat(F.lit("divisor below 1 for device "), F.col("name")))
    ).otherwise(divisor)
    return (
        readings.join(s, on="name", how="left")
        .withColumn("divisor", checked.cast("int"))
        .withColumn("buffered", F.coalesce(F.col("_buffered"), F.lit(True)))
        .drop("_divisor", "_buffered")
    )


def _chunk_of(readings: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``chunk``: a number rising with msg_id inside each device, cutting
    the device's msg_id span into about ``count / chunk_rows`` equal ranges.

    The bounds table has one row per device; its row count is checked before
    it is broadcast, so the readings are never shuffled by device alone."""
    stats = readings.groupBy("name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("msg_id").alias("_lo"),
        F.max("msg_id").alias("_hi"),
    )
    chunks = F.greatest(F.ceil(F.col("_n") / F.lit(chunk_rows)), F.lit(1))
    stats = stats.select(
        "name",
        "_lo",
        ((F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double") / chunks).alias("_width"),
    )
    if stats.count() <= MAX_BROADCAST_DEVICES:
        stats = F.broadcast(stats)
    return (
        readings.join(stats, on="name", how="inner")
        .withColumn(
            "chunk",
            F.floor((F.col("msg_id") - F.col("_lo")).cast("double") / F.col("_width")).cast("long"),
        )
        .drop("_lo", "_width")
    )


def positions(readings: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number each device's readings 1, 2, 3, ... in msg_id order.

    Adds ``chunk``, ``position`` and ``total`` (the device's reading count).
    Repeated deliveries of one msg_id (identical rows) are collapsed here.
    Output stays partitioned by (name, chunk) and sorted by msg_id.
    """
    df = _chunk_of(readings, chunk_rows)
    counts = (
        df.select("name", "chunk", "msg_id")
        .distinct()
        .groupBy("name", "chunk")
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    by_device = Window.partitionBy("name").orderBy("chunk")
    counts = counts.select(
        "name",
        "chunk",
        F.coalesce(
            F.sum("_cnt").over(by_device.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy("name")).alias("total"),
    )
    in_chunk = Window.partitionBy("name", "chunk").orderBy("msg_id")
    df = df.join(counts, on=["name", "chunk"], how="inner")
    df = df.withColumn("_copy", F.lag("msg_id").over(in_chunk) == F.col("msg_id"))
    df = df.withColumn("position", F.col("_offset") + F.dense_rank().over(in_chunk))
    return df.filter(~F.coalesce(F.col("_copy"), F.lit(False))).drop("_copy", "_offset")


def decimate(positioned: DataFrame) -> DataFrame:
    """Keep positions with (position - 1) mod divisor = 0; add ``index``, the
    0-based rank among the device's kept readings, and ``kept_total``."""
    p = F.col("position") - 1
    return (
        positioned.filter(p % F.col("divisor") == 0)
        .withColumn("index", (p / F.col("divisor")).cast("long"))
        .withColumn("kept_total", F.ceil(F.col("total") / F.col("divisor")).cast("long"))
    )


def _is_saturated() -> Column:
    return F.coalesce(F.col("mag1") == 0, F.lit(False)).cast("int")


def window_flags(
    decimated: DataFrame, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Add ``saturated`` and ``monotonic`` over each kept reading's centred
    window of ``depth`` kept readings (both false when it is not full)."""
    h = half_window(depth)
    in_chunk = Window.partitionBy("name", "chunk").orderBy("msg_id")
    whole_chunk = Window.partitionBy("name", "chunk")
    df = decimated.withColumn("_sat", _is_saturated())
    df = df.withColumn(
        "_rise",
        F.coalesce(
            (F.col("sequence_number") > F.lag("sequence_number").over(in_chunk)).cast("int"),
            F.lit(0),
        ),
    )
    df = (
        df.withColumn("_n", F.count(F.lit(1)).over(in_chunk.rowsBetween(-h, h)))
        .withColumn("_s", F.sum("_sat").over(in_chunk.rowsBetween(-h, h)))
        .withColumn("_m", F.sum("_rise").over(in_chunk.rowsBetween(-h + 1, h)))
        .withColumn("_first", F.min("index").over(whole_chunk))
        .withColumn("_last", F.max("index").over(whole_chunk))
    )
    first, last, idx = F.col("_first"), F.col("_last"), F.col("index")
    inner_front = first > 0
    inner_back = last < F.col("kept_total") - 1
    crosses = ((idx - h < first) & inner_front) | ((idx + h > last) & inner_back)
    near_edge = ((idx - first < 2 * h) & inner_front) | ((last - idx < 2 * h) & inner_back)

    def flagged(frame: DataFrame) -> DataFrame:
        full = F.col("_n") == depth
        return frame.withColumn("saturated", full & (F.col("_s") == depth)).withColumn(
            "monotonic", full & (F.col("_m") == depth - 1)
        )

    interior = flagged(df.filter(~crosses))

    # Readings whose window crosses a chunk edge: recompute over the edge set,
    # which holds every member of such windows, ordered by index per device.
    edge = df.filter(near_edge).withColumn("_crosses", crosses)
    drop = ["_n", "_s", "_m", "_rise"]
    edge = edge.drop(*drop)
    by_index = Window.partitionBy("name").orderBy("index")
    edge = edge.withColumn(
        "_rise",
        F.when(
            F.lag("index").over(by_index) == idx - 1,
            (F.col("sequence_number") > F.lag("sequence_number").over(by_index)).cast("int"),
        ).otherwise(F.lit(0)),
    )
    edge = (
        edge.withColumn("_n", F.count(F.lit(1)).over(by_index.rangeBetween(-h, h)))
        .withColumn("_s", F.sum("_sat").over(by_index.rangeBetween(-h, h)))
        .withColumn("_m", F.sum(F.coalesce("_rise", F.lit(0))).over(by_index.rangeBetween(-h + 1, h)))
    )
    crossing = flagged(edge.filter(F.col("_crosses"))).drop("_crosses")
    helper = ["_sat", "_rise", "_n", "_s", "_m", "_first", "_last"]
    return interior.drop(*helper).unionByName(crossing.drop(*helper))


def daylight_keep(flags: DataFrame) -> DataFrame:
    """Kept readings of the daylight filter: drop a reading of a buffered
    device whose window is saturated and monotonic."""
    drop = F.col("buffered") & F.col("saturated") & F.col("monotonic")
    return flags.filter(~drop)


def thin(
    readings: DataFrame,
    settings: DataFrame,
    depth: int = DEFAULT_DEPTH,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Decimated readings with settings, positions and window flags."""
    positioned = positions(device_settings(readings, settings), chunk_rows)
    return window_flags(decimate(positioned), depth)


def filter_chain(
    readings: DataFrame,
    settings: DataFrame,
    daylight: bool = True,
    depth: int = DEFAULT_DEPTH,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Readings kept by the filter stage (batch: each device's tail is
    released). With ``daylight`` false every reading is kept, without
    decimation either; repeated deliveries are still collapsed."""
    if not daylight:
        return readings.dropDuplicates(["msg_id"])
    return daylight_keep(thin(readings, settings, depth, chunk_rows))


def tail(decimated: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """The last ``h`` decimated readings of each buffered device: the ones a
    running filter still holds and a flush releases unfiltered."""
    h = half_window(depth)
    return decimated.filter(
        F.col("buffered") & (F.col("index") >= F.col("kept_total") - h)
    )


def latest_window(decimated: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Per device, whether its last ``depth`` decimated readings are all
    saturated and strictly rising in sequence number (false with fewer)."""
    last = decimated.filter(F.col("index") >= F.col("kept_total") - depth)
    by_index = Window.partitionBy("name").orderBy("index")
    last = last.withColumn(
        "_rise",
        F.when(
            F.lag("index").over(by_index).isNull(), F.lit(None).cast("boolean")
        ).otherwise(F.col("sequence_number") > F.lag("sequence_number").over(by_index)),
    )
    return last.groupBy("name").agg(
        (F.count(F.lit(1)) == depth).alias("_full"),
        F.bool_and(F.coalesce(F.col("mag1") == 0, F.lit(False))).alias("_all_sat"),
        F.bool_and(F.coalesce(F.col("_rise"), F.lit(True))).alias("_all_rise"),
    ).select(
        "name",
        (F.col("_full") & F.col("_all_sat")).alias("saturated"),
        (F.col("_full") & F.col("_all_rise")).alias("monotonic"),
    )
