"""Fixed schemas of the landed inputs and of the tables these jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("retain", T.BooleanType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

FILTER_SETTINGS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("divisor", T.IntegerType()),
        T.StructField("buffered", T.BooleanType()),
    ]
)

AUTHORISATIONS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("authorised", T.BooleanType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

NAME_LISTS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("list", T.StringType())]
)

CONTROLS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("divisor", T.IntegerType()),
        T.StructField("buffered", T.BooleanType()),
        T.StructField("flush", T.BooleanType()),
    ]
)

# Columns of a device version that decide whether a registration changes it.
DEVICE_COMPARED = [
    "mac_address",
    "model",
    "firmware",
    "zp1",
    "filter1",
    "offset1",
    "zp2",
    "filter2",
    "offset2",
    "zp3",
    "filter3",
    "offset3",
    "zp4",
    "filter4",
    "offset4",
]

_DEVICE_TYPES = {
    "mac_address": T.StringType(),
    "model": T.StringType(),
    "firmware": T.StringType(),
    **{f"zp{i}": T.DoubleType() for i in range(1, 5)},
    **{f"filter{i}": T.StringType() for i in range(1, 5)},
    **{f"offset{i}": T.DoubleType() for i in range(1, 5)},
}

DEVICE_HISTORY = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("valid_from", T.LongType()),
        T.StructField("valid_to", T.LongType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("mac_address", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("firmware", T.StringType()),
        *[
            T.StructField(f"{kind}{i}", _DEVICE_TYPES[f"{kind}{i}"])
            for i in range(1, 5)
            for kind in ("zp", "filter", "offset")
        ],
        T.StructField("registered", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

ALARM_LEDGER = T.StructType(
    [
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("notified_at", T.TimestampType()),
    ]
)

# Landed tables and their schemas, by table name.
INPUT_TABLES = {
    "messages": MESSAGES,
    "filter_settings": FILTER_SETTINGS,
    "authorisations": AUTHORISATIONS,
    "name_lists": NAME_LISTS,
    "controls": CONTROLS,
    "device_history": DEVICE_HISTORY,
    "alarm_ledger": ALARM_LEDGER,
}

# Columns of one typed reading, in table order.
READING_COLUMNS = [
    "msg_id",
    "name",
    "model",
    "received_at",
    "tstamp",
    "tstamp_src",
    "sequence_number",
    "box_temperature",
    "sky_temperature",
    "signal_strength",
    "hash",
    "freq1",
    "mag1",
    "freq2",
    "mag2",
    "freq3",
    "mag3",
    "freq4",
    "mag4",
]

STORED_READING_COLUMNS = READING_COLUMNS + ["version", "source", "date"]

REGISTRATION_COLUMNS = [
    "msg_id",
    "name",
    "mac_address",
    "model",
    "firmware",
    "authorised",
    "registered",
    "tstamp",
    "tstamp_src",
    *[f"{kind}{i}" for i in range(1, 5) for kind in ("zp", "filter", "offset")],
]

DEVICE_COLUMNS = [
    "name",
    "version",
    "valid_from",
    "valid_to",
    "is_current",
    *DEVICE_COMPARED,
    "registered",
]

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]
