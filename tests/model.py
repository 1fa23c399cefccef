"""Brute-force, row-at-a-time model of the screening rules, for tests.

It follows the written rules directly with Python's json module made strict
(no NaN/Infinity, no repeated keys, no trailing text) and is compared with
the Spark operators on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

REGISTER_RE = re.compile(r"^NSKY/register$")
READING_RE = re.compile(r"^NSKY/[^/]*/reading$")

INT_TEXT = re.compile(r"^[ \t]*[+-]?[0-9]+[ \t]*$")
DEC_TEXT = re.compile(r"^[ \t]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*$")
ISO_TEXT = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)

_ABSENT = object()


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def strict_loads(text: str):
    return json.loads(text, object_pairs_hook=_no_dups, parse_constant=_no_constants)


def decode(payload: bytes):
    """(status, value, name)."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None, None
    try:
        value = strict_loads(text)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(value, dict):
        return "not_object", value, None
    name = value.get("name", _ABSENT)
    if not isinstance(name, str):
        return "missing_name", value, None
    return "ok", value, name


def get(obj, path):
    cur = obj
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return _ABSENT
        cur = cur[part]
    return cur


def int_value(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -(2**63) <= x < 2**63 else None
    if isinstance(x, str) and INT_TEXT.match(x):
        return int(x.strip())
    return None


def num_value(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str) and DEC_TEXT.match(x):
        return float(x.strip())
    return None


def ts_value(x):
    if not isinstance(x, str) or not ISO_TEXT.match(x):
        return None
    text = x.replace("Z", "+00:00")
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def typed(x, kind):
    if kind == "int":
        return int_value(x)
    if kind == "num":
        return num_value(x)
    if kind == "str":
        return x if isinstance(x, str) else None
    if kind == "ts":
        return ts_value(x)
    raise ValueError(kind)


R1 = [("seq", "int", 1), ("wdBm", "int", 1), ("freq", "num", 1), ("mag", "num", 1),
      ("tamb", "num", 1), ("tsky", "num", 1), ("hash", "str", 0), ("tstamp", "ts", 0)]
R4 = [("seq", "int", 1), ("wdBm", "int", 1), ("tamb", "num", 0), ("tsky", "num", 0),
      ("hash", "str", 0), ("tstamp", "ts", 0)] + [
    (f"F{i}.{k}", "num", 1) for i in range(1, 5) for k in ("freq", "mag")]
G1 = [("mac", "str", 1), ("calib", "num", 1), ("filter1", "str", 0), ("offsethz", "num", 0),
      ("firmware", "str", 0), ("date", "str", 0), ("tstamp", "ts", 0)]
G4 = [("mac", "str", 1), ("firmware", "str", 0), ("date", "str", 0), ("tstamp", "ts", 0)] + [
    (f"F{i}.{k}", t, r) for i in range(1, 5)
    for k, t, r in (("calib", "num", 1), ("band", "str", 1), ("offsethz", "num", 0))]
RULES = {("reading", "1C"): R1, ("reading", "4C"): R4, ("register", "1C"): G1, ("register", "4C"): G4}


def validate(value, kind, model):
    rules = RULES[(kind, model)]
    if model == "4C" and any(not isinstance(value.get(f"F{i}", _ABSENT), dict) for i in range(1, 5)):
        return "missing_field"
    if any(req and get(value, p) is _ABSENT for p, _, req in rules):
        return "missing_field"
    for p, t, req in rules:
        x = get(value, p)
        if x is None and req:
            return "invalid_value"
        if x is not _ABSENT and x is not None and typed(x, t) is None:
            return "invalid_value"
    return None


def zero_points(value, model):
    if model == "4C":
        return [num_value(get(value, f"F{i}.calib")) for i in range(1, 5)]
    return [num_value(get(value, "calib"))]


def outcome(row, allow: set, deny: set, zp_threshold=10.0):
    """(selected, kind, name, reason) for one landed message row."""
    topic = row["topic"]
    if not (REGISTER_RE.match(topic) or READING_RE.match(topic)):
        return False, None, None, None
    kind = "register" if REGISTER_RE.match(topic) else "reading"
    status, value, name = decode(row["payload"])
    if status != "ok":
        return True, kind, None, status
    if row["retain"]:
        return True, kind, name, "retained"
    if allow and name not in allow:
        return True, kind, name, "not_allowed"
    if name in deny:
        return True, kind, name, "denied"
    model = "4C" if "F4" in value else "1C"
    bad = validate(value, kind, model)
    if bad:
        return True, kind, name, bad
    if kind == "register" and zp_threshold is not None:
        if any(z is not None and z < zp_threshold for z in zero_points(value, model)):
            return True, kind, name, "low_zero_point"
    return True, kind, name, None
