"""The device dimension: a type-2 table of device versions keyed by name.

Registrations are merged per device in msg_id order. A registration that
differs from the device's latest version in any compared column (nulls equal
nulls) opens a version; validity is half-open in msg_id numbering. Because an
unchanged registration equals the latest version, comparing each registration
with the row just before it (history's latest version first) is exact, so the
merge is one window per device over registrations only, never over readings.

Registrations at or below a device's latest ``valid_from`` have already been
applied and are skipped, which makes replaying registrations a no-op.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyglow.schemas import DEVICE_COLUMNS, DEVICE_COMPARED


def latest_versions(devices: DataFrame) -> DataFrame:
    """The highest version of each device name."""
    cols = ["version", "valid_from", *DEVICE_COMPARED]
    best = F.max_by(F.struct(*cols), F.col("version"))
    return devices.groupBy("name").agg(best.alias("_l")).select("name", *[F.col(f"_l.{c}").alias(c) for c in cols])


def _changes(devices: DataFrame, registrations: DataFrame) -> DataFrame:
    """Registrations with ``state`` (new/changed/unchanged/replayed) and the
    device's ``version`` right after each one is applied."""
    latest = latest_versions(devices).select(
        "name", F.col("version").alias("_base"), F.col("valid_from").alias("_applied_to")
    )
    regs = registrations.select("msg_id", "name", *DEVICE_COMPARED).join(latest, "name", "left")
    replayed = F.col("_applied_to").isNotNull() & (F.col("msg_id") <= F.col("_applied_to"))
    fresh = regs.filter(~replayed).withColumn("_seed", F.lit(False))
    seeds = latest_versions(devices).select(
        "name",
        F.lit(None).cast("long").alias("msg_id"),
        *DEVICE_COMPARED,
        F.col("version").alias("_base"),
        F.col("valid_from").alias("_applied_to"),
        F.lit(True).alias("_seed"),
    )
    seq = Window.partitionBy("name").orderBy(F.col("_seed").desc(), "msg_id")
    both = fresh.unionByName(seeds)
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(seq)) for c in DEVICE_COMPARED],
    )
    had_prev = F.lag(F.lit(1)).over(seq).isNotNull()
    state = F.when(~had_prev, "new").when(~same, "changed").otherwise("unchanged")
    both = both.withColumn("state", state)
    opens = F.when(~F.col("_seed") & F.col("state").isin("new", "changed"), 1).otherwise(0)
    base = F.coalesce(F.max("_base").over(Window.partitionBy("name")), F.lit(0))
    both = both.withColumn(
        "version",
        (base + F.sum(opens).over(seq.rowsBetween(Window.unboundedPreceding, 0))).cast("long"),
    )
    out = both.filter(~F.col("_seed")).drop("_seed", "_base", "_applied_to")
    skipped = regs.filter(replayed).select(
        "msg_id", "name", *DEVICE_COMPARED, F.lit("replayed").alias("state"), F.col("_base").alias("version")
    )
    return out.unionByName(skipped)


def device_changes(devices: DataFrame, registrations: DataFrame) -> DataFrame:
    """One row per registration: msg_id, name, state (new, changed or
    unchanged; an already-applied replay counts as unchanged) and the
    device's version right after it."""
    ch = _changes(devices, registrations)
    return ch.select(
        "msg_id",
        "name",
        F.when(F.col("state") == "replayed", "unchanged").otherwise(F.col("state")).alias("state"),
        "version",
    )


def register_devices(devices: DataFrame, registrations: DataFrame) -> DataFrame:
    """Merge accepted registrations into the device table.

    New and changed registrations open a version (valid from their msg_id,
    registered 'AUTO'); the version before it is closed at that msg_id.
    Other rows stay as stored. One row per (name, version).
    """
    ch = _changes(devices, registrations).filter(F.col("state").isin("new", "changed"))
    by_name = Window.partitionBy("name").orderBy("msg_id")
    opened = ch.select(
        "name",
        "version",
        F.col("msg_id").alias("valid_from"),
        F.lead("msg_id").over(by_name).alias("valid_to"),
        *DEVICE_COMPARED,
        F.lit("AUTO").alias("registered"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    first_open = ch.groupBy("name").agg(F.min("msg_id").alias("_closes_at"))
    latest = latest_versions(devices).select("name", F.col("version").alias("_latest"))
    old = devices.join(latest, "name", "left").join(first_open, "name", "left")
    closing = (F.col("version") == F.col("_latest")) & F.col("_closes_at").isNotNull()
    old = old.withColumn("valid_to", F.when(closing, F.col("_closes_at")).otherwise(F.col("valid_to")))
    old = old.withColumn("is_current", F.when(closing, F.lit(False)).otherwise(F.col("is_current")))
    return old.select(*DEVICE_COLUMNS).unionByName(opened.select(*DEVICE_COLUMNS))


def with_latest_version(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Every reading with its device's current ``version``, whatever the
    reading's own time; ``known`` is null where the device has none."""
    current = devices.filter(F.col("is_current")).select("name", "version", F.lit(True).alias("known"))
    return readings.join(current, "name", "left")


def with_version_as_of(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Every reading with the ``version`` valid when it arrived:
    valid_from <= msg_id < valid_to (null valid_to is open), the highest if
    several match. ``known`` is null where there was none, also before a device's
    first version. A device's versions come as one list, so a reading is joined
    once however many there are."""
    version = F.struct("version", "valid_from", "valid_to")
    lists = devices.groupBy("name").agg(F.collect_list(version).alias("_versions"))

    def valid(v: Column) -> Column:
        return (v["valid_from"] <= F.col("msg_id")) & (v["valid_to"].isNull() | (F.col("msg_id") < v["valid_to"]))

    found = F.array_max(F.filter("_versions", valid))["version"]
    joined = readings.join(lists, "name", "left").withColumn("version", found)
    return joined.withColumn("known", F.when(F.col("version").isNotNull(), True)).drop("_versions")


def with_next_version(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Every reading with the first ``version`` of its device that began after the
    reading arrived, the highest if several began together; ``known`` is null where
    none did."""
    version = F.struct("valid_from", (-F.col("version")).alias("_order"))
    lists = devices.groupBy("name").agg(F.collect_list(version).alias("_versions"))
    found = F.array_min(F.filter("_versions", lambda v: v["valid_from"] > F.col("msg_id")))
    joined = readings.join(lists, "name", "left").withColumn("version", -found["_order"])
    return joined.withColumn("known", F.when(F.col("version").isNotNull(), True)).drop("_versions")


def split_known(versioned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resolved, unregistered) readings of one of the two joins above."""
    resolved = versioned.filter(F.col("known")).drop("known")
    return resolved, versioned.filter(F.col("known").isNull()).drop("known", "version")


def resolve_latest(readings: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resolved, unregistered) readings by their device's current version."""
    return split_known(with_latest_version(readings, devices))


def resolve_as_of(readings: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resolved, unregistered) readings by the version valid on arrival."""
    return split_known(with_version_as_of(readings, devices))


def authorised_only(
    resolved: DataFrame, authorisations: DataFrame, auth_filter: bool = False
) -> tuple[DataFrame, DataFrame]:
    """With ``auth_filter`` on, keep readings of names authorised by hand
    (exact name, ``authorised`` true; absent names are not authorised).
    Returns (kept, unauthorised)."""
    if not auth_filter:
        return resolved, resolved.limit(0)
    ok = authorisations.filter(F.col("authorised")).select("name").distinct()
    return resolved.join(ok, "name", "left_semi"), resolved.join(ok, "name", "left_anti")


def device_catalog(devices: DataFrame, authorisations: DataFrame) -> DataFrame:
    """Current version of every registered device with its hand-granted
    authorisation (false when the name has no authorisation row)."""
    auth = authorisations.select("name", F.col("authorised").alias("_auth"))
    return (
        devices.filter(F.col("is_current"))
        .join(auth, "name", "left")
        .select(
            "name",
            "version",
            "model",
            "mac_address",
            "firmware",
            "zp1",
            "registered",
            F.coalesce(F.col("_auth"), F.lit(False)).alias("authorised"),
        )
    )


def _latest_non_null(col: str):
    """Value of ``col`` on the highest msg_id where it is not null."""
    keyed = F.struct(F.when(F.col(col).isNotNull(), F.col("msg_id")).alias("k"), F.col(col).alias("v"))
    return F.max(keyed)["v"]


def settings_merge(settings: DataFrame, controls: DataFrame) -> DataFrame:
    """Apply operator commands to the filter settings; the latest wins.

    Per name: a non-null divisor or buffered replaces the current value,
    flush sets ``flushing`` for good, ``last_msg_id`` is the last command.
    An aggregate per name, so commands are combined map-side first.
    """
    ctl = controls.groupBy("name").agg(
        _latest_non_null("divisor").alias("_div"),
        _latest_non_null("buffered").alias("_buf"),
        F.bool_or(F.coalesce(F.col("flush"), F.lit(False))).alias("_flush"),
        F.max("msg_id").alias("last_msg_id"),
    )
    return settings.join(ctl, "name", "full_outer").select(
        "name",
        F.coalesce(F.col("_div"), F.col("divisor")).cast("int").alias("divisor"),
        F.coalesce(F.col("_buf"), F.col("buffered")).alias("buffered"),
        F.coalesce(F.col("_flush"), F.lit(False)).alias("flushing"),
        "last_msg_id",
    )
