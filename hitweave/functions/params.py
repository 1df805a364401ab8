"""Typed access to the key/value parameter arrays of event exports.

Event parameters arrive as ``array<struct<key, value<string_value, int_value>>>``.
A key may be absent, repeated or hold NULL. The first entry whose key equals
the name exactly wins; ``map_from_entries`` is avoided because it raises on
repeated keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSION_ID = "ga_session_id"
COUNTRY = "v01"
PURCHASE_COUNTRY = "v1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_entry(entries: Column | str, key_field: str, key) -> Column:
    """The first struct of ``entries`` whose ``key_field`` equals ``key``, else NULL."""
    return F.get(F.filter(_col(entries), lambda e: e[key_field] == F.lit(key)), 0)


def event_param(params: Column | str, key: str, kind: str = "string_value") -> Column:
    """Value of parameter ``key``: ``kind`` is ``string_value`` or ``int_value``."""
    return first_entry(params, "key", key)["value"][kind]


def session_id(params: Column | str = "event_params") -> Column:
    """Session start in epoch seconds, the integer ``ga_session_id`` parameter."""
    return event_param(params, SESSION_ID, "int_value")


def param_count(params: Column | str = "event_params") -> Column:
    """Number of parameter entries; 0 for an empty or NULL array."""
    p = _col(params)
    return F.when(p.isNull(), F.lit(0)).otherwise(F.size(p)).cast("int")


def param_repeated(params: Column | str, key: str) -> Column:
    """True when more than one entry carries ``key``."""
    n = F.size(F.filter(_col(params), lambda e: e["key"] == F.lit(key)))
    return F.coalesce(n > 1, F.lit(False))
