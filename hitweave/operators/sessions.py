"""Event sessions, their last country, and the country view of events.

A session is the set of events that share ``user_pseudo_id`` and the
``ga_session_id`` parameter, which is also the session start in epoch
seconds. Its country is the country parameter of its latest event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitweave.functions import params, timekeys

SESSION_KEYS = ["region", "user_pseudo_id", "visitStartTime"]


def with_session_keys(events: DataFrame, country_key: str = params.COUNTRY) -> DataFrame:
    """Add ``visitStartTime`` (the session id) and ``_country`` (one parameter)."""
    return events.withColumns(
        {
            "visitStartTime": params.session_id("event_params"),
            "_country": params.event_param("event_params", country_key, "string_value"),
        }
    )


def session_last_value(keyed: DataFrame, value: str = "_country", name: str = "Country") -> DataFrame:
    """One row per (region, user, session) with ``value`` of its latest event.

    Latest means greatest ``event_timestamp``; ties go to the greater value,
    NULL lowest, and a NULL result is kept. ``max_by`` over a struct keeps one
    candidate per group during partial aggregation, so a visitor holding a
    large share of all events adds no more shuffle than any other.
    """
    order = F.struct(F.col("event_timestamp"), F.col(value))
    return keyed.groupBy(*SESSION_KEYS).agg(
        F.max_by(F.col(value), order).alias(name),
        F.count(F.lit(1)).alias("events"),
    )


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Country zones keyed for joins: (``_zone_region``, ``_zone_country``, ``time_zone``)."""
    return zones.select(
        F.col("region").alias("_zone_region"),
        F.col("country").alias("_zone_country"),
        F.col("time_zone"),
    )


def attach_zone(df: DataFrame, zones: DataFrame, region: str, country: str, how: str = "left") -> DataFrame:
    """Join the time zone of ``country`` when the zone table lists it for ``region``.

    The match is exact text; an unlisted country gets a NULL zone (``how='left'``)
    or is dropped (``how='inner'``).
    """
    lookup = zone_lookup(zones)
    cond = (F.col(region) == F.col("_zone_region")) & (F.col(country) == F.col("_zone_country"))
    return df.join(lookup, cond, how).drop("_zone_region", "_zone_country")


def session_local_dates(sessions: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``UTC_Date``, ``Local_Date`` and ``Local_Datetime`` of each session start."""
    zoned = attach_zone(sessions, zones, "region", "Country", "left")
    start = F.col("visitStartTime")
    return zoned.withColumns(
        {
            "UTC_Date": timekeys.utc_date(start),
            "Local_Date": timekeys.local_date(start, "time_zone"),
            "Local_Datetime": timekeys.local_datetime(start, "time_zone"),
        }
    ).drop("time_zone")


def country_view(
    events: DataFrame,
    zones: DataFrame,
    country: str | None = None,
    country_key: str = params.COUNTRY,
) -> DataFrame:
    """Every event of the sessions whose last country is listed for their region.

    With ``country`` set, only sessions of that exact country are kept. The
    country filter is applied after the last value is chosen; moving it
    earlier would change which value is last. Output: the event columns, then
    ``visitStartTime``, ``Country``, ``Local_Date`` and ``UTC_Date``.
    """
    event_columns = [c for c in events.columns]
    keyed = with_session_keys(events, country_key)
    sessions = session_last_value(
        keyed.where(F.col("user_pseudo_id").isNotNull() & F.col("visitStartTime").isNotNull())
    ).drop("events")
    if country is not None:
        sessions = sessions.where(F.col("Country") == F.lit(country))
    sessions = attach_zone(sessions, zones, "region", "Country", "inner")
    start = F.col("visitStartTime")
    sessions = sessions.select(
        *SESSION_KEYS,
        "Country",
        timekeys.local_date(start, "time_zone").alias("Local_Date"),
        timekeys.utc_date(start).alias("UTC_Date"),
    )
    joined = keyed.drop("_country").join(sessions, SESSION_KEYS, "inner")
    return joined.select(*event_columns, "visitStartTime", "Country", "Local_Date", "UTC_Date")
