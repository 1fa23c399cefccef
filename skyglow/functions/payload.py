"""Strict decoding of JSON payloads and typed access to their fields.

Payloads are parsed once into a VARIANT. Spark's parser already rejects
duplicate keys, bare NaN/Infinity, single quotes and leading zeros, but it
stops after the first value, so text after it is detected separately: string
literals are collapsed, and the value must end exactly where its outermost
bracket closes.

Where the text of a value leaves its type open, the type is read from the variant
itself (``schema_of_variant``), so a JSON integer, a fraction, a boolean and a
numeric string stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON insignificant whitespace at either end of the text.
_JSON_WS_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"
# One JSON string literal (possessive, so long strings never backtrack).
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# An object that closes only at its end, with flat objects in it at most.
_FLAT = rf'[^{{}}"]++|{_STRING_LITERAL}'
_SHALLOW_OBJECT = rf"^\{{(?:{_FLAT}|\{{(?:{_FLAT})*+\}})*+\}}$"
# A whole JSON scalar that is not a string.
_BARE_SCALAR = r"^(?:-?[0-9][0-9.eE+-]*|true|false|null)$"
# Text that values of other types have too, so that it does not prove a string.
_UNSURE_TEXT = r'^(?:[-+.0-9eE]*$|true$|false$|[{\["])|Infinity'
# An object's JSON text, written out from its variant.
_WRITTEN_OUT = "try_variant_get(v, '$', 'string')"
# Integer and decimal text accepted for numeric fields.
INTEGER_TEXT = r"^[ \t]*[+-]?[0-9]+[ \t]*$"
DECIMAL_TEXT = r"^[ \t]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*$"
# An ISO-8601 date-time: a date, a time to at least the minute, optional zone.
ISO_DATETIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def payload_text(payload: Column) -> Column:
    """UTF-8 text of the payload bytes, or null when they are not UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def _closes_once(brackets: Column) -> Column:
    """True when a bracket sequence first returns to depth 0 at its last char."""

    def step(c: Column) -> Column:
        return F.when(c.isin("{", "["), F.lit(1)).otherwise(F.lit(-1))

    init = F.struct(F.lit(0).alias("d"), F.lit(0).alias("i"), F.lit(0).alias("z"))
    scan = F.aggregate(
        F.split(brackets, ""),
        init,
        lambda acc, c: F.struct(
            (acc["d"] + step(c)).alias("d"),
            (acc["i"] + 1).alias("i"),
            F.when((acc["z"] == 0) & (acc["d"] + step(c) == 0), acc["i"] + 1)
            .otherwise(acc["z"])
            .alias("z"),
        ),
    )
    # An object or array whose children are all flat closes only at the end;
    # that is nearly every payload, so the scan runs only for the rest.
    flat = r"^(?:\{(?:\{\}|\[\])*\}|\[(?:\{\}|\[\])*\])$"
    return F.when(brackets.rlike(flat), F.lit(True)).otherwise(scan["z"] == F.length(brackets))


def json_trim(text: Column) -> Column:
    """Text without JSON whitespace at either end."""
    return F.trim(text, F.lit(" \t\n\r"))


def single_json_value(trimmed: Column) -> Column:
    """True when the trimmed text (already accepted by ``try_parse_json``)
    holds nothing after its first JSON value."""
    collapsed = F.regexp_replace(trimmed, _STRING_LITERAL, '"')
    first = F.substring(collapsed, 1, 1)
    last = F.substring(collapsed, -1, 1)
    brackets = F.regexp_replace(collapsed, r"[^\[\]{}]", "")
    container = first.isin("{", "[") & last.isin("}", "]") & _closes_once(brackets)
    scalar = (collapsed == F.lit('"')) | trimmed.rlike(_BARE_SCALAR)
    # An object closes at its only closing brace, so nothing follows one at the end.
    before = F.rtrim(trimmed, F.lit("}"))
    flat = F.startswith(trimmed, F.lit("{")) & (F.octet_length(before) + 1 == F.octet_length(trimmed)) & ~F.contains(before, F.lit("}"))
    return F.when(flat, F.lit(True)).when(trimmed.rlike(_SHALLOW_OBJECT), F.lit(True)).when(first.isin("{", "["), container).otherwise(scalar)


def field(v: Column, path: str) -> Column:
    """The value at a JSON path as a variant; null when the key is absent,
    a variant null when the key holds JSON null."""
    return F.try_variant_get(v, path, "variant")


def vtype(x: Column) -> Column:
    """Type name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(x)


def is_string(text: str, path: str) -> str:
    """SQL for whether the value at a path, whose text is given, is a string. Most
    text tells; for the rest the type is looked up, which costs as much as parsing."""
    return f"CASE WHEN {text} IS NULL THEN false WHEN NOT {text} RLIKE r'{_UNSURE_TEXT}' THEN true ELSE {_type_of(path)} = 'STRING' END"


# Every payload key the jobs read, with the one type each must have:
# int (JSON integer or integer text), num (number or decimal text),
# str (string), ts (string holding an ISO-8601 date-time), obj (object).
FIELD_TYPES = {
    "seq": "int",
    "wdBm": "int",
    "freq": "num",
    "mag": "num",
    "tamb": "num",
    "tsky": "num",
    "hash": "str",
    "tstamp": "ts",
    "mac": "str",
    "calib": "num",
    "filter1": "str",
    "offsethz": "num",
    "firmware": "str",
    "date": "str",
    **{f"F{i}": "obj" for i in range(1, 5)},
    **{
        f"F{i}.{k}": t
        for i in range(1, 5)
        for k, t in (("freq", "num"), ("mag", "num"), ("calib", "num"), ("band", "str"), ("offsethz", "num"))
    },
}


def _slug(path: str) -> str:
    return path.replace(".", "_")


def _type_of(path: str) -> str:
    return f"schema_of_variant(variant_get(v, '$.{path}', 'variant'))"


def _typed(path: str, kind: str, landed: bool) -> str:
    """SQL for a field's value in its type. Expressions of the many fields are
    text, since building each of them call by call takes seconds a plan. The type
    name of a value is looked up only where its text leaves the type open: in a branch
    of its own, since Spark may evaluate both sides of an AND for every row. In ``landed``
    text a fraction keeps its point, so an integer there needs no look at its type."""
    text = f"_fields.{path}"
    if kind == "int" and landed:
        return f"CASE WHEN {text} RLIKE r'{INTEGER_TEXT}' THEN try_cast(trim({text}) AS BIGINT) END"
    if kind == "int":
        return (
            f"CASE WHEN {text} RLIKE r'{INTEGER_TEXT}' THEN "
            f"CASE WHEN {_type_of(path)} IN ('BIGINT', 'STRING') THEN try_cast(trim({text}) AS BIGINT) END END"
        )
    if kind == "num":
        # A number too large for a double is infinite; text that says so is no number.
        return (
            f"CASE WHEN {text} RLIKE r'{DECIMAL_TEXT}' THEN try_cast(trim({text}) AS DOUBLE) "
            f"WHEN contains({text}, 'Infinity') THEN CASE WHEN {_type_of(path)} = 'DOUBLE' THEN variant_get(v, '$.{path}', 'double') END END"
        )
    if kind == "str":
        return f"CASE WHEN {is_string(text, path)} THEN {text} END"
    return f"CASE WHEN {text} RLIKE r'{ISO_DATETIME_TEXT}' THEN try_cast({text} AS TIMESTAMP) END"


def _object_type(prefix: str = "") -> str:
    """SQL type of an object whose fields of :data:`FIELD_TYPES` are text,
    but for objects within it."""
    fields = []
    for path, kind in FIELD_TYPES.items():
        parent, _, key = path.rpartition(".")
        if parent == prefix:
            fields.append(f"{key}: {_object_type(path) if kind == 'obj' else 'STRING'}")
    return f"STRUCT<{', '.join(fields)}>"


def with_fields(df: DataFrame, text: str = _WRITTEN_OUT) -> DataFrame:
    """Materialise the payload fields, once, from a message's variant ``v``: the text
    of all values in one pass over the object, then
    ``_p_<path>`` (key present), ``_n_<path>`` (present and not JSON null)
    and ``_val_<path>`` (the value in its type, null when it has another
    type). Objects have ``_val_<path>`` alone. Rules and record builders read these
    columns, which keeps generated code small and work single. ``text`` is SQL for the
    object's JSON text: where it is at hand, the variant need not be written out again."""
    df = df.selectExpr("*", f"{text} AS _json")
    # Keys that hold null have no text either, so they are looked for where there is any null.
    df = df.selectExpr("*", f"from_json(_json, '{_object_type()}') AS _fields", "contains(_json, 'null') AS _nulls")
    out = []
    for p, kind in FIELD_TYPES.items():
        s = _slug(p)
        if kind == "obj":
            out.append(f"CASE WHEN _fields.{p} IS NOT NULL THEN true END AS _val_{s}")
            continue
        out += [
            f"CASE WHEN _fields.{p} IS NOT NULL THEN true WHEN _nulls THEN variant_get(v, '$.{p}', 'variant') IS NOT NULL ELSE false END AS _p_{s}",
            f"_fields.{p} IS NOT NULL AS _n_{s}",
            f"{_typed(p, kind, text != _WRITTEN_OUT)} AS _val_{s}",
        ]
    return df.selectExpr("*", *out).drop("_json", "_fields", "_nulls")


def drop_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[f"_{k}_{_slug(p)}" for p in FIELD_TYPES for k in ("p", "n", "val")])


class Field:
    """A materialised payload field (see :func:`with_fields`)."""

    def __init__(self, path: str):
        self.slug = _slug(path)

    def has_value(self) -> Column:
        """Key present with a non-null value."""
        return F.col(f"_n_{self.slug}")

    def is_object(self) -> Column:
        return self.value().isNotNull()

    def value(self) -> Column:
        """The value in the field's type, null when it has another one."""
        return F.col(f"_val_{self.slug}")

    number_value = int_value = string_value = timestamp_value = value
