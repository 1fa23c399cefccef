"""MQTT topic filters as Java regular expressions.

Levels are separated by ``/``; ``+`` matches exactly one level (any text
without ``/``, possibly empty); a final ``#`` matches any number of levels,
including none; every other character matches itself, case-sensitively.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: The very end of a topic; "$" would also match before a final line feed.
_END = r"(?![\s\S])"


def _quote(level: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in level)


def mqtt_regex(pattern: str) -> str:
    """Anchored regex equivalent to one MQTT topic filter."""
    levels = pattern.split("/")
    multi = levels[-1] == "#"
    if multi:
        levels = levels[:-1]
    parts = ["[^/]*" if lvl == "+" else _quote(lvl) for lvl in levels]
    if not multi:
        return "^" + "/".join(parts) + _END
    if not parts:
        return r"^[\s\S]*"
    return "^" + "/".join(parts) + r"(/[\s\S]*)?" + _END


def matches(topic: Column, pattern: str) -> Column:
    """True when ``topic`` matches an MQTT filter."""
    levels = pattern.split("/")
    if "+" in levels or levels[-1] == "#":
        return topic.rlike(mqtt_regex(pattern))
    return topic == F.lit(pattern)


def matches_any(topic: Column, patterns: Iterable[str]) -> Column:
    """True when ``topic`` matches one of the (non-empty) MQTT filters."""
    cond = F.lit(False)
    for pattern in patterns:
        if pattern:
            cond = cond | matches(topic, pattern)
    return cond
