"""Screening of landed broker messages.

Every selected message gets exactly one outcome: accepted (``reason`` null) or
the first reason it is discarded, in this order::

    bad_encoding, bad_json, not_object, missing_name   (payload decoding)
    retained                                           (broker re-delivery)
    not_allowed, denied                                (name lists)
    missing_field, invalid_value                       (record validation)
    low_zero_point                                     (registrations only)

All of it is row-local (projections and a join with the small name lists), so
it runs inside the scan stage; repeated deliveries of one ``msg_id`` are
collapsed only after the rows have been narrowed to what a query needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyglow.functions import payload as P
from skyglow.functions.topics import matches, matches_any

DEFAULT_FILTER1 = "UV/IR-740"

# Discard reasons of the screening stage, in the order they are tested.
DECODE_REASONS = ("bad_encoding", "bad_json", "not_object", "missing_name")
FILTER_REASONS = ("retained", "not_allowed", "denied")
VALIDATION_REASONS = ("missing_field", "invalid_value")


@dataclass(frozen=True)
class ScreenParams:
    """Subscription topics and the zero-point floor of registrations.

    An empty ``register_topic`` turns registration off. ``zp_threshold``
    None turns the floor off.
    """

    register_topic: str = "NSKY/register"
    reading_topics: tuple[str, ...] = dc_field(default_factory=lambda: ("NSKY/+/reading",))
    zp_threshold: float | None = 10.0


DEFAULTS = ScreenParams()


def one_per_message(df: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: one row per ``msg_id``.

    Copies of a delivery are identical rows, so any of them may stand for it.
    Callers narrow their columns first so the shuffle on ``msg_id`` carries as
    little as possible (never the payload unless it is needed).
    """
    return df.dropDuplicates(["msg_id"])


def select_topics(messages: DataFrame, params: ScreenParams = DEFAULTS) -> DataFrame:
    """Keep messages on the registration topic or any reading topic."""
    topics = [params.register_topic, *params.reading_topics]
    return messages.filter(matches_any(F.col("topic"), topics))


def with_kind(df: DataFrame, params: ScreenParams = DEFAULTS) -> DataFrame:
    """``kind`` = 'register' on the registration topic, else 'reading'."""
    if params.register_topic:
        is_reg = matches(F.col("topic"), params.register_topic)
    else:
        is_reg = F.lit(False)
    return df.withColumn("kind", F.when(is_reg, "register").otherwise("reading"))


def decode(df: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed payload), ``status`` and ``name``.

    status is bad_encoding, bad_json, not_object, missing_name or ok; name is
    the 'name' string exactly as sent when status is ok.
    """
    text = F.col("_text")
    df = df.withColumn("_text", P.json_trim(P.payload_text(F.col("payload"))))
    df = df.withColumn("v", F.when(P.single_json_value(text), F.try_parse_json(text)))
    is_obj = F.startswith(text, F.lit("{"))
    df = df.withColumn("_name", F.when(is_obj, F.try_variant_get("v", "$.name", "string")))
    status = (
        F.when(text.isNull(), "bad_encoding")
        .when(F.col("v").isNull(), "bad_json")
        .when(~is_obj, "not_object")
        .when(~F.expr(P.is_string("_name", "name")), "missing_name")
        .otherwise("ok")
    )
    df = df.withColumn("status", status)
    return df.withColumn("name", F.when(F.col("status") == "ok", F.col("_name"))).drop("_text", "_name")


def with_model(df: DataFrame) -> DataFrame:
    """``model`` = '4C' when the payload object has key F4 (any value, null
    included; the test is case-sensitive), else '1C'."""
    text = F.col("payload").cast("string")
    # The parsed payload is searched only where the key can be: as it is, or escaped.
    possible = F.contains(text, F.lit("F4")) | F.contains(text, F.lit("\\"))
    return df.withColumn(
        "model",
        F.when(F.col("status") != "ok", F.lit(None).cast("string"))
        .when(~possible, "1C")
        .when(P.field(F.col("v"), "$.F4").isNotNull(), "4C")
        .otherwise("1C"),
    )


def name_set(name_lists: DataFrame, which: str) -> DataFrame:
    """Distinct names on one list ('allow' or 'deny'), exact text."""
    return name_lists.filter(F.col("list") == which).select("name").distinct()


def with_list_flags(df: DataFrame, name_lists: DataFrame) -> DataFrame:
    """Add ``allowed`` and ``denied`` flags from the screening lists.

    An empty allow list admits every name. Names match exactly (case, spaces
    and code points). The lists grow with the devices, not with the messages;
    Spark broadcasts them when their size allows, and otherwise shuffles with
    adaptive skew splitting.
    """
    allow = name_set(name_lists, "allow")
    deny = name_set(name_lists, "deny")
    allow_all = allow.limit(1).count() == 0
    if allow_all:
        df = df.withColumn("allowed", F.lit(True))
    else:
        df = df.join(
            allow.withColumn("allowed", F.lit(True)), on="name", how="left"
        ).withColumn("allowed", F.coalesce("allowed", F.lit(False)))
    df = df.join(deny.withColumn("denied", F.lit(True)), on="name", how="left")
    return df.withColumn("denied", F.coalesce("denied", F.lit(False)))


# Field rules per (kind, model): (json path, type, required).
_READING_1C = [
    ("seq", "int", True),
    ("wdBm", "int", True),
    ("freq", "num", True),
    ("mag", "num", True),
    ("tamb", "num", True),
    ("tsky", "num", True),
    ("hash", "str", False),
    ("tstamp", "ts", False),
]
_READING_4C = [
    ("seq", "int", True),
    ("wdBm", "int", True),
    ("tamb", "num", False),
    ("tsky", "num", False),
    ("hash", "str", False),
    ("tstamp", "ts", False),
    *[(f"F{i}.{k}", "num", True) for i in range(1, 5) for k in ("freq", "mag")],
]
_REGISTER_1C = [
    ("mac", "str", True),
    ("calib", "num", True),
    ("filter1", "str", False),
    ("offsethz", "num", False),
    ("firmware", "str", False),
    ("date", "str", False),
    ("tstamp", "ts", False),
]
_REGISTER_4C = [
    ("mac", "str", True),
    ("firmware", "str", False),
    ("date", "str", False),
    ("tstamp", "ts", False),
    *[
        (f"F{i}.{k}", t, req)
        for i in range(1, 5)
        for k, t, req in (("calib", "num", True), ("band", "str", True), ("offsethz", "num", False))
    ],
]
RULES = {
    ("reading", "1C"): _READING_1C,
    ("reading", "4C"): _READING_4C,
    ("register", "1C"): _REGISTER_1C,
    ("register", "4C"): _REGISTER_4C,
}


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _rule_outcome(rules, needs_objects: bool) -> str:
    """SQL of the first fault by some rules, over the materialised fields."""
    missing = [f"_val_F{i} IS NULL" for i in range(1, 5)] if needs_objects else []
    invalid = []
    for path, _, required in rules:
        slug = path.replace(".", "_")
        if required:
            missing.append(f"NOT _p_{slug}")
            invalid.append(f"NOT _n_{slug}")
        invalid.append(f"(_n_{slug} AND _val_{slug} IS NULL)")
    return f"CASE WHEN {' OR '.join(missing)} THEN 'missing_field' WHEN {' OR '.join(invalid)} THEN 'invalid_value' END"


def validation_outcome() -> Column:
    """missing_field, invalid_value or null for a decoded message, by its kind and
    model (needs the materialised payload fields)."""
    cases = [f"WHEN kind = '{k}' AND model = '{m}' THEN {_rule_outcome(rules, m == '4C')}" for (k, m), rules in RULES.items()]
    return F.expr(f"CASE {' '.join(cases)} END")


def zero_points(model: Column) -> list[Column]:
    """zp1..zp4 of a registration: calib (one channel) or Fi.calib."""
    one = P.Field("calib").number_value()
    return [
        F.when(model == "4C", P.Field(f"F{i}.calib").number_value()).otherwise(
            one if i == 1 else F.lit(None).cast("double")
        )
        for i in range(1, 5)
    ]


def below_floor(zps: list[Column], threshold: float | None) -> Column:
    """True when a non-null zero point is strictly below the threshold."""
    if threshold is None:
        return F.lit(False)
    return _any([F.coalesce(z < F.lit(float(threshold)), F.lit(False)) for z in zps])


def classify(
    messages: DataFrame, name_lists: DataFrame, params: ScreenParams = DEFAULTS
) -> DataFrame:
    """Selected messages with kind, status, name, model, validation outcome
    and the final ``reason`` (null = accepted). One row per landed row; the
    parsed payload and its materialised fields stay for the record builders."""
    df = decode(with_kind(select_topics(messages, params), params))
    # The lists are joined before the rows get a column for every field.
    df = with_list_flags(with_model(df), name_lists)
    df = P.with_fields(df, "CASE WHEN status = 'ok' THEN CAST(payload AS STRING) END")
    df = df.withColumn(
        "outcome",
        F.when(F.col("status") == "ok", validation_outcome()),
    )
    zps = zero_points(F.col("model"))
    low = (F.col("kind") == "register") & below_floor(zps, params.zp_threshold)
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("retain"), "retained")
        .when(~F.col("allowed"), "not_allowed")
        .when(F.col("denied"), "denied")
        .when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(low, "low_zero_point")
    )
    return df.withColumn("reason", reason)


def is_filtered(reason: Column) -> Column:
    return reason.isin(*FILTER_REASONS)
