"""Checks on the event export: hours in which sales stopped, and events that later jobs cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitweave.functions import params
from hitweave.session import configure, workspace
from hitweave.sources.tables import read_table

BASELINE_DAYS = 7


def purchase_outage_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which a region sells less than half of its mean at the same hour of the seven days before.

    Hours without any event are filled in. An hour's purchases are added to
    the baselines of the seven later days that they count for, so the hours
    are grouped once and never joined with themselves.
    """
    configure(spark)
    hour = F.date_trunc("hour", F.timestamp_micros("event_timestamp")).alias("hour_start")
    bought = F.when(F.col("event_name") == "purchase", F.col("event_id"))
    hourly = read_table(spark, tables, "web_events").groupBy("region", hour).agg(F.count_distinct(bought).alias("purchases"))

    later = F.transform(
        F.sequence(F.lit(0), F.lit(BASELINE_DAYS)),
        lambda d: F.struct(
            (F.col("hour_start") + F.make_dt_interval(days=d)).alias("hour_start"),
            F.when(d == 0, F.col("purchases")).otherwise(0).alias("purchases"),
            F.when(d > 0, F.col("purchases")).otherwise(0).alias("before"),
            F.lit(False).alias("checked"),
        ),
    )
    first = F.min("hour_start") + F.make_dt_interval(days=F.lit(BASELINE_DAYS))
    span = hourly.groupBy("region").agg(first.alias("first"), F.max("hour_start").alias("last")).where("first <= last")
    hours = span.select("region", F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour_start"))
    nothing = F.lit(0).cast("long")
    hours = hours.select("*", nothing.alias("purchases"), nothing.alias("before"), F.lit(True).alias("checked"))
    counted = hourly.select("region", F.inline(later)).unionByName(hours).groupBy("region", "hour_start").agg(
        F.sum("purchases").alias("purchases"), F.sum("before").alias("before"), F.max("checked").alias("checked")
    )
    low = F.col("checked") & (2 * BASELINE_DAYS * F.col("purchases") < F.col("before"))
    return counted.where(low).select("region", "hour_start", "purchases", (F.col("before") / BASELINE_DAYS).alias("expected"))


def judge_events(events: DataFrame) -> DataFrame:
    """``events`` with ``outcome``: admitted, or the first reason why a row cannot be used.

    Of the copies of one event, one is judged and the others are repeated.
    """
    copy = F.row_number().over(Window.partitionBy("event_id").orderBy("region", "shard", "event_timestamp"))
    bought = F.coalesce(F.col("event_name") == "purchase", F.lit(False))
    outcome = (
        F.when(copy > 1, "repeated")
        .when(F.col("user_pseudo_id").isNull(), "no visitor")
        .when(params.session_id().isNull(), "no session")
        .when(bought & F.col("ecommerce.transaction_id").isNull(), "no transaction")
        .when(bought & F.col("ecommerce.purchase_revenue_in_usd").isNull(), "no revenue")
        .otherwise("admitted")
    )
    return events.withColumn("outcome", outcome)


def split_events(events: DataFrame, out: str) -> None:
    """Write two tables below ``out`` in one pass: ``table=admitted`` and ``table=quarantined``, with the outcome."""
    table = F.when(F.col("outcome") == "admitted", "admitted").otherwise("quarantined")
    judge_events(events).withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(out)


def event_quality_gate(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Admit the events that the session and revenue jobs can use, quarantine the rest, and count both per shard."""
    configure(spark)
    out = out or workspace(spark, "event_quality_gate")
    events = read_table(spark, tables, "web_events")
    split_events(events, out)
    kept = spark.read.schema("region string, shard string, outcome string, table string").parquet(out)
    return kept.groupBy("region", "shard", "outcome").agg(F.count("*").alias("events"))


PURCHASE_OUTAGE_ALERTS_SQL = """
WITH event AS (
  SELECT DISTINCT region, event_id, event_name, date_trunc('hour', make_timestamp(event_timestamp)) AS hour FROM web_events),
hour AS (
  SELECT region, unnest(generate_series(min(hour), max(hour), INTERVAL 1 hour)) AS hour FROM event GROUP BY region),
sold AS (
  SELECT h.region, h.hour, count(e.event_id) AS purchases
  FROM hour h LEFT JOIN event e ON e.region = h.region AND e.hour = h.hour AND e.event_name = 'purchase' GROUP BY ALL)
SELECT s.region, s.hour AS hour_start, s.purchases, sum(b.purchases) / 7.0 AS expected
FROM sold s JOIN sold b ON b.region = s.region AND b.hour IN (
  s.hour - INTERVAL 1 day, s.hour - INTERVAL 2 day, s.hour - INTERVAL 3 day, s.hour - INTERVAL 4 day,
  s.hour - INTERVAL 5 day, s.hour - INTERVAL 6 day, s.hour - INTERVAL 7 day)
GROUP BY ALL HAVING count(*) = 7 AND s.purchases < sum(b.purchases) / 14.0
"""

EVENT_QUALITY_GATE_SQL = """
WITH judged AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY region, shard, event_timestamp) AS copy,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session FROM web_events)
SELECT region, shard,
  CASE WHEN copy > 1 THEN 'repeated' WHEN user_pseudo_id IS NULL THEN 'no visitor' WHEN session IS NULL THEN 'no session'
    WHEN event_name = 'purchase' AND ecommerce.transaction_id IS NULL THEN 'no transaction'
    WHEN event_name = 'purchase' AND ecommerce.purchase_revenue_in_usd IS NULL THEN 'no revenue'
    ELSE 'admitted' END AS outcome, count(*) AS events
FROM judged GROUP BY ALL
"""
