"""Country views of event sessions, and the session summaries around them.

Each job is a function of ``(spark, tables)``, ``tables`` being the folder
that holds the exports. Parameters default to the regular production call.
The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their export names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.functions import params, timekeys
from hitweave.operators import sessions as sess
from hitweave.session import configure, workspace
from hitweave.sources.shards import scan_shard_range
from hitweave.sources.sinks import replace_table
from hitweave.sources.tables import columns_of, read_table

# First shard the country views cover.
VIEW_START_SHARD = "20230603"
VIEW_AS_OF = "2024-03-31"


def country_session_view(
    spark: SparkSession,
    tables: str,
    region: str = "LAM",
    country: str = "us",
    start: str = VIEW_START_SHARD,
    as_of: dt.date | str = VIEW_AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Events of the sessions that ended in ``country`` within ``region``'s export.

    Rebuilds the view table at ``out`` on every run and returns it.
    """
    configure(spark)
    events = scan_shard_range(read_table(spark, tables, "web_events"), start, as_of)
    events = events.where(F.col("region") == F.lit(region))
    zones = read_table(spark, tables, "country_zones").where(F.col("region") == F.lit(region))
    view = sess.country_view(events, zones, country=country)
    return replace_table(view, out or workspace(spark, "country_session_view"))


def all_country_session_view(
    spark: SparkSession,
    tables: str,
    start: str = VIEW_START_SHARD,
    as_of: dt.date | str = VIEW_AS_OF,
    out: str | None = None,
) -> DataFrame:
    """The country view of every listed country of every region, in one pass.

    One scan and one session aggregate serve all countries; the result is
    written partitioned by ``region`` and ``Country`` so that a reader of one
    country's view prunes to its folder.
    """
    configure(spark)
    events = scan_shard_range(read_table(spark, tables, "web_events"), start, as_of)
    zones = read_table(spark, tables, "country_zones")
    view = sess.country_view(events, zones, country=None)
    path = out or workspace(spark, "all_country_session_view")
    # Rebalancing by the partition columns groups each country's rows into few
    # files; adaptive execution splits a country holding many rows over several
    # tasks and merges small ones, without the sampling pass of a range exchange.
    arranged = view.hint("rebalance", "region", "Country")
    arranged.write.mode("overwrite").partitionBy("region", "Country").parquet(path)
    back = spark.read.schema(view.schema).parquet(path)  # a view without rows has no file to take it from
    return back.select(*columns_of("web_events"), "visitStartTime", "Country", "Local_Date", "UTC_Date")


def session_last_country(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (region, user, session id) with the country of its latest event."""
    configure(spark)
    keyed = sess.with_session_keys(read_table(spark, tables, "web_events"))
    return sess.session_last_value(keyed).select(
        "region", "user_pseudo_id", "visitStartTime", "Country", "events"
    )


def event_param_values(spark: SparkSession, tables: str) -> DataFrame:
    """Typed session id and country parameters of every event."""
    configure(spark)
    events = read_table(spark, tables, "web_events")
    p = F.col("event_params")
    return events.select(
        "event_id",
        params.session_id(p).alias("ga_session_id"),
        params.event_param(p, params.COUNTRY).alias("v01"),
        params.event_param(p, params.PURCHASE_COUNTRY).alias("v1"),
        params.param_count(p).alias("param_count"),
        params.param_repeated(p, params.SESSION_ID).alias("session_id_repeated"),
    )


def _sessions_with_dates(spark: SparkSession, tables: str) -> DataFrame:
    keyed = sess.with_session_keys(read_table(spark, tables, "web_events"))
    sessions = sess.session_last_value(keyed.where(F.col("visitStartTime").isNotNull()))
    return sess.session_local_dates(sessions, read_table(spark, tables, "country_zones"))


def session_local_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Each session's start as UTC date, local date and local wall-clock time."""
    configure(spark)
    return _sessions_with_dates(spark, tables).select(
        "region", "user_pseudo_id", "visitStartTime", "Country",
        "UTC_Date", "Local_Date", "Local_Datetime",
    )


def shard_range_scan(
    spark: SparkSession,
    tables: str,
    region: str = "LAM",
    start: str = "20240310",
    as_of: dt.date | str = "2024-03-20",
) -> DataFrame:
    """Events of one region from shard ``start`` to the ``as_of`` day."""
    configure(spark)
    events = read_table(spark, tables, "web_events")
    return scan_shard_range(events, start, as_of).where(F.col("region") == F.lit(region))


def sessions_by_country_day(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions, distinct visitors and events per region, country and local session date."""
    configure(spark)
    dated = _sessions_with_dates(spark, tables).where(
        F.col("Country").isNotNull() & F.col("Local_Date").isNotNull()
    )
    return dated.groupBy("region", "Country", "Local_Date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.sum("events").cast("bigint").alias("events"),
    )


def approx_distinct_visitors_by_country_day(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per country and UTC event day.

    The sketch holds a fixed-size register array per group, so memory does not
    grow with the number of visitors and the merge happens map-side.
    """
    configure(spark)
    events = read_table(spark, tables, "web_events")
    return (
        events.select(
            params.event_param("event_params", params.COUNTRY).alias("country"),
            timekeys.utc_date_of_micros("event_timestamp").alias("day"),
            "user_pseudo_id",
        )
        .groupBy("country", "day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_pseudo_id", F.lit(14))).alias("visitors"))
    )


def visitor_session_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per visitor: sessions, events, purchases, first and last session start."""
    configure(spark)
    events = read_table(spark, tables, "web_events").where(F.col("user_pseudo_id").isNotNull())
    keyed = events.select(
        "user_pseudo_id", "event_name", params.session_id("event_params").alias("s")
    )
    return keyed.groupBy("user_pseudo_id").agg(
        F.count_distinct("s").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == F.lit("purchase")).alias("purchases"),
        F.min("s").alias("first_session"),
        F.max("s").alias("last_session"),
    )


# A session counts as engaged with this much engagement time, this many page views,
# or any purchase.
ENGAGED_MSEC = 10_000
ENGAGED_PAGE_VIEWS = 2


def session_engagement_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions, engaged sessions and engagement time per region, country and local date.

    A session is engaged when its ``engagement_time_msec`` parameters add up to
    at least ten seconds, it has two or more page views, or it has a purchase.
    Re-delivered events count once. Everything per session is one aggregate next
    to the last country, so the events are read once.
    """
    configure(spark)
    keyed = sess.with_session_keys(read_table(spark, tables, "web_events")).where(
        F.col("visitStartTime").isNotNull()
    )
    engagement = params.event_param("event_params", "engagement_time_msec", "int_value")
    order = F.struct(F.col("event_timestamp"), F.col("_country"))
    once = keyed.select(
        "event_id", *sess.SESSION_KEYS, "event_timestamp", "event_name", "_country", engagement.alias("msec")
    ).dropDuplicates(["event_id"])
    per_session = once.groupBy(*sess.SESSION_KEYS).agg(
        F.max_by(F.col("_country"), order).alias("Country"),
        F.coalesce(F.sum("msec"), F.lit(0)).alias("engagement_msec"),
        F.count_if(F.col("event_name") == F.lit("page_view")).alias("page_views"),
        F.count_if(F.col("event_name") == F.lit("purchase")).alias("purchases"),
    )
    engaged = (
        (F.col("engagement_msec") >= ENGAGED_MSEC)
        | (F.col("page_views") >= ENGAGED_PAGE_VIEWS)
        | (F.col("purchases") > 0)
    )
    dated = sess.session_local_dates(per_session, read_table(spark, tables, "country_zones")).where(
        F.col("Country").isNotNull() & F.col("Local_Date").isNotNull()
    )
    return dated.groupBy("region", "Country", "Local_Date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(engaged).alias("engaged_sessions"),
        F.sum("engagement_msec").cast("bigint").alias("engagement_msec"),
    )


# --- Reference SQL (DuckDB dialect) over tables registered by export name ---

_EVENT_KEYS_SQL = """
    SELECT *,
      list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s,
      list_filter(event_params, lambda p: p.key = 'v01')[1].value.string_value AS v
    FROM web_events
"""

_LAST_COUNTRY_SQL = """
    SELECT region, user_pseudo_id, s, v AS Country, n AS events FROM (
      SELECT region, user_pseudo_id, s, v,
        count(*) OVER (PARTITION BY region, user_pseudo_id, s) AS n,
        row_number() OVER (PARTITION BY region, user_pseudo_id, s
                           ORDER BY event_timestamp DESC, v DESC NULLS LAST) AS rn
      FROM ev) WHERE rn = 1
"""

COUNTRY_SESSION_VIEW_SQL = f"""
WITH ev AS ({_EVENT_KEYS_SQL}
    WHERE region = 'LAM' AND shard BETWEEN '20230603' AND '20240331'),
last AS ({_LAST_COUNTRY_SQL}),
kept AS (
    SELECT l.*, z.time_zone FROM last l
    JOIN country_zones z ON z.region = l.region AND z.country = l.Country
    WHERE l.Country = 'us' AND l.user_pseudo_id IS NOT NULL AND l.s IS NOT NULL)
SELECT ev.event_id, ev.shard, ev.region, ev.event_date, ev.event_timestamp, ev.event_name,
       ev.user_pseudo_id, ev.event_params, ev.ecommerce,
       ev.s AS visitStartTime, k.Country,
       CAST(timezone(k.time_zone, to_timestamp(ev.s)) AS DATE) AS Local_Date,
       CAST(timezone('UTC', to_timestamp(ev.s)) AS DATE) AS UTC_Date
FROM ev JOIN kept k ON k.region = ev.region AND k.user_pseudo_id = ev.user_pseudo_id AND k.s = ev.s
"""

ALL_COUNTRY_SESSION_VIEW_SQL = f"""
WITH ev AS ({_EVENT_KEYS_SQL} WHERE shard BETWEEN '20230603' AND '20240331'),
last AS ({_LAST_COUNTRY_SQL}),
kept AS (
    SELECT l.*, z.time_zone FROM last l
    JOIN country_zones z ON z.region = l.region AND z.country = l.Country
    WHERE l.user_pseudo_id IS NOT NULL AND l.s IS NOT NULL)
SELECT ev.event_id, ev.shard, ev.region, ev.event_date, ev.event_timestamp, ev.event_name,
       ev.user_pseudo_id, ev.event_params, ev.ecommerce,
       ev.s AS visitStartTime, k.Country,
       CAST(timezone(k.time_zone, to_timestamp(ev.s)) AS DATE) AS Local_Date,
       CAST(timezone('UTC', to_timestamp(ev.s)) AS DATE) AS UTC_Date
FROM ev JOIN kept k ON k.region = ev.region AND k.user_pseudo_id = ev.user_pseudo_id AND k.s = ev.s
"""

SESSION_LAST_COUNTRY_SQL = f"""
WITH ev AS ({_EVENT_KEYS_SQL}), last AS ({_LAST_COUNTRY_SQL})
SELECT region, user_pseudo_id, s AS visitStartTime, Country, events FROM last
"""

EVENT_PARAM_VALUES_SQL = """
SELECT event_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
  list_filter(event_params, lambda p: p.key = 'v01')[1].value.string_value AS v01,
  list_filter(event_params, lambda p: p.key = 'v1')[1].value.string_value AS v1,
  CAST(coalesce(len(event_params), 0) AS INTEGER) AS param_count,
  coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) > 1, false)
    AS session_id_repeated
FROM web_events
"""

_SESSION_DATES_SQL = f"""
WITH ev AS ({_EVENT_KEYS_SQL}), last AS ({_LAST_COUNTRY_SQL})
SELECT l.region, l.user_pseudo_id, l.s AS visitStartTime, l.Country, l.events,
  CAST(timezone('UTC', to_timestamp(l.s)) AS DATE) AS UTC_Date,
  CAST(timezone(z.time_zone, to_timestamp(l.s)) AS DATE) AS Local_Date,
  timezone(z.time_zone, to_timestamp(l.s)) AS Local_Datetime
FROM last l LEFT JOIN country_zones z ON z.region = l.region AND z.country = l.Country
WHERE l.s IS NOT NULL
"""

SESSION_LOCAL_DATES_SQL = f"""
SELECT region, user_pseudo_id, visitStartTime, Country, UTC_Date, Local_Date, Local_Datetime
FROM ({_SESSION_DATES_SQL})
"""

SHARD_RANGE_SCAN_SQL = """
SELECT * FROM web_events
WHERE region = 'LAM' AND shard >= '20240310' AND shard <= '20240320'
"""

SESSIONS_BY_COUNTRY_DAY_SQL = f"""
SELECT region, Country, Local_Date, count(*) AS sessions,
       count(DISTINCT user_pseudo_id) AS visitors, sum(events) AS events
FROM ({_SESSION_DATES_SQL})
WHERE Country IS NOT NULL AND Local_Date IS NOT NULL
GROUP BY region, Country, Local_Date
"""

VISITOR_SESSION_HISTORY_SQL = """
WITH ev AS (
  SELECT user_pseudo_id, event_name,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s
  FROM web_events WHERE user_pseudo_id IS NOT NULL)
SELECT user_pseudo_id, count(DISTINCT s) AS sessions, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       min(s) AS first_session, max(s) AS last_session
FROM ev GROUP BY user_pseudo_id
"""

# Exact distinct counts; the approximate job must stay within 5% of these.
DISTINCT_VISITORS_BY_COUNTRY_DAY_SQL = """
SELECT list_filter(event_params, lambda p: p.key = 'v01')[1].value.string_value AS country,
       CAST(make_timestamp(event_timestamp) AS DATE) AS day,
       count(DISTINCT user_pseudo_id) AS visitors
FROM web_events GROUP BY ALL
"""

SESSION_ENGAGEMENT_BY_COUNTRY_SQL = f"""
WITH ev AS (
  SELECT *, list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS eng
  FROM (SELECT DISTINCT ON (event_id) * FROM ({_EVENT_KEYS_SQL})) WHERE s IS NOT NULL),
last AS ({_LAST_COUNTRY_SQL}),
per AS (
  SELECT region, user_pseudo_id, s, coalesce(sum(eng), 0) AS eng,
    count(*) FILTER (WHERE event_name = 'page_view') AS pv,
    count(*) FILTER (WHERE event_name = 'purchase') AS buys
  FROM ev GROUP BY ALL),
dated AS (
  SELECT l.region, l.Country, CAST(timezone(z.time_zone, to_timestamp(l.s)) AS DATE) AS Local_Date,
    p.eng, p.pv, p.buys
  FROM last l
  JOIN per p ON p.region = l.region AND p.user_pseudo_id IS NOT DISTINCT FROM l.user_pseudo_id AND p.s = l.s
  JOIN country_zones z ON z.region = l.region AND z.country = l.Country)
SELECT region, Country, Local_Date, count(*) AS sessions,
  count(*) FILTER (WHERE eng >= 10000 OR pv >= 2 OR buys > 0) AS engaged_sessions,
  sum(eng) AS engagement_msec
FROM dated GROUP BY ALL
"""
