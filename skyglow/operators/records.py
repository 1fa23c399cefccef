"""Typed records built from decoded payloads.

Readings and registrations of both models share one wide schema each
(channels 2-4 null for one-channel devices). Values are taken with the type
rules of validation: integers stay exact, numeric strings are converted,
four-channel values come from the nested objects F1..F4 only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyglow.functions import payload as P
from skyglow.operators.screening import DEFAULT_FILTER1


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def _f(path: str) -> P.Field:
    return P.Field(path)


def firmware_label() -> Column:
    """'F (D)' when the date D is a non-empty string, F alone otherwise, null
    without a firmware string. Text is kept exactly as sent."""
    fw = _f("firmware").string_value()
    date = _f("date").string_value()
    return F.when(fw.isNull(), _null("string")).when(
        date.isNull() | (date == ""), fw
    ).otherwise(F.concat(fw, F.lit(" ("), date, F.lit(")")))


# Typed columns kept in the decoded table, for every decodable message.
DECODED_VALUE_COLUMNS = [
    "tstamp",
    "tstamp_src",
    "sequence_number",
    "box_temperature",
    "sky_temperature",
    "signal_strength",
    "hash",
    *[f"{k}{i}" for i in range(1, 5) for k in ("freq", "mag")],
    "mac_address",
    "firmware",
    *[f"{k}{i}" for i in range(1, 5) for k in ("zp", "filter", "offset")],
]


def decoded_columns(classified: DataFrame, keep_payload: bool = False) -> DataFrame:
    """The narrow, typed projection of classified messages: screening
    columns, the payload of rejected messages only, and every typed value
    (lenient: null when a value has the wrong type), so that later stages
    never touch the JSON again.

    Reading values (freq/mag per channel) are filled for readings, device
    values (mac, firmware, zp/filter/offset per channel) for registrations.
    Four-channel values come from F1..F4 only; offsets are 0.0 when absent
    or null; channel values are null when their object is not an object.
    With ``keep_payload`` the landed payload of every message is kept too.
    """
    four = F.col("model") == "4C"
    reading = F.col("kind") == "reading"
    register = F.col("kind") == "register"
    ok = F.col("status") == "ok"
    vals = {}
    for i in range(1, 5):
        obj = _f(f"F{i}").is_object()
        for k in ("freq", "mag"):
            nested = F.when(obj, _f(f"F{i}.{k}").number_value())
            flat = _f(k).number_value() if i == 1 else _null("double")
            vals[f"{k}{i}"] = F.when(ok & reading, F.when(four, nested).otherwise(flat))
        off = _f(f"F{i}.offsethz")
        nested_off = F.when(obj, F.when(off.has_value(), off.number_value()).otherwise(F.lit(0.0)))
        one_off = _f("offsethz")
        flat_off = (
            F.when(one_off.has_value(), one_off.number_value()).otherwise(F.lit(0.0)) if i == 1 else _null("double")
        )
        vals[f"zp{i}"] = F.when(
            ok & register,
            F.when(four, F.when(obj, _f(f"F{i}.calib").number_value())).otherwise(
                _f("calib").number_value() if i == 1 else _null("double")
            ),
        )
        vals[f"filter{i}"] = F.when(
            ok & register,
            F.when(four, F.when(obj, _f(f"F{i}.band").string_value())).otherwise(
                F.coalesce(_f("filter1").string_value(), F.lit(DEFAULT_FILTER1)) if i == 1 else _null("string")
            ),
        )
        vals[f"offset{i}"] = F.when(ok & register, F.when(four, nested_off).otherwise(flat_off))
    sent = _f("tstamp").has_value()
    vals["tstamp"] = F.when(ok, F.when(sent, _f("tstamp").timestamp_value()).otherwise(F.col("received_at")))
    vals["tstamp_src"] = F.when(ok, F.when(sent, "PUBLISHER").otherwise("SUBSCRIBER"))
    vals["sequence_number"] = F.when(ok & reading, _f("seq").int_value())
    vals["signal_strength"] = F.when(ok & reading, _f("wdBm").int_value())
    vals["box_temperature"] = F.when(ok & reading, _f("tamb").number_value())
    vals["sky_temperature"] = F.when(ok & reading, _f("tsky").number_value())
    vals["hash"] = F.when(ok & reading, _f("hash").string_value())
    vals["mac_address"] = F.when(ok & register, _f("mac").string_value())
    vals["firmware"] = F.when(ok & register, firmware_label())
    return classified.select(
        "msg_id",
        "received_at",
        "topic",
        "retain",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("reject_payload"),
        "kind",
        "status",
        "name",
        "model",
        "allowed",
        "denied",
        "outcome",
        "reason",
        *[vals[c].alias(c) for c in DECODED_VALUE_COLUMNS],
        *(["payload"] if keep_payload else []),
    )
