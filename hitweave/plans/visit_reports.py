"""Reports on visits: the pages they start on, end on and read, who comes back, and what was refunded.

Re-exported copies of a visit count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitweave.functions import params
from hitweave.operators import flatten as fl
from hitweave.session import configure
from hitweave.sources.tables import read_table

REFUND_ACTION = "7"


def entrance_exit_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and first path level: visits that start and end there, and how many of the former transact.

    First and last page come from array functions on the visit row, so hits
    are never unnested.
    """
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions")
    visits = visits.select("session_id", "date", fl.narrow_hits(["hitNumber", "type", "page"]).alias("hits"))
    visits = visits.dropDuplicates(["session_id"])
    numbered = F.transform("hits", lambda h, i: F.struct(h["hitNumber"], i, h["type"].alias("type"), h["page"]["pagePath"].alias("path")))
    visits = visits.withColumn("pages", F.filter(numbered, lambda h: h["type"] == "PAGE"))
    visits = visits.where(F.size("pages") > 0)
    sold = F.exists("hits", lambda h: F.coalesce(h["type"] == "TRANSACTION", F.lit(False)))
    end = lambda page, enters: F.struct(
        fl.page_path_level(page["path"], 1).alias("page_path_level1"), F.lit(enters).alias("enters")
    )
    ends = visits.select(
        "date", sold.alias("sold"),
        F.explode(F.array(end(F.array_min("pages"), True), end(F.array_max("pages"), False))).alias("e"),
    )
    counted = ends.groupBy("date", "e.page_path_level1").agg(
        F.count_if("e.enters").alias("entrances"),
        F.count_if(~F.col("e.enters")).alias("exits"),
        F.count_if(F.col("e.enters") & F.col("sold")).alias("converting_entrances"),
    )
    rate = F.when(F.col("entrances") > 0, F.col("converting_entrances") / F.col("entrances"))
    return counted.withColumn("conversion_rate", rate)


def refunds_by_product_category(spark: SparkSession, tables: str) -> DataFrame:
    """Refunded units and amounts per day and top-level product category.

    A refund without products returns a whole order; its amount goes to the
    day's NULL category.
    """
    configure(spark)
    visits = spark.read.parquet(f"{tables}/visit_refunds.parquet").select("session_id", "date", "hits")
    hits = visits.dropDuplicates(["session_id"]).select("date", F.explode("hits").alias("hit"))
    refunds = hits.where(F.col("hit.eCommerceAction.action_type") == REFUND_ACTION)
    line = lambda category, units, amount: F.struct(
        F.substring_index(category, "/", 1).alias("category"), F.coalesce(units, F.lit(0)).alias("units"),
        F.coalesce(amount, F.lit(0)).alias("amount"),
    )
    products = F.transform(
        "hit.product", lambda p: line(p["productCategory"], p["productQuantity"], p["productRefundAmount"])
    )
    whole = F.array(line(F.lit(None).cast("string"), F.lit(0).cast("bigint"), F.col("hit.refund.refundAmount")))
    lines = refunds.select("date", F.explode(F.when(F.size("hit.product") > 0, products).otherwise(whole)).alias("l"))
    micros = F.sum("l.amount").cast("decimal(20,0)")
    return lines.groupBy("date", "l.category").agg(
        F.sum("l.units").alias("refunded_units"),
        (micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)").alias("refunded_amount"),
    )


def page_report_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Page views, visits and reading time per day and page.

    A page is read until the visit's next page hit. The times come from array
    functions on the visit row, so hits are unnested without a window over them.
    """
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions")
    visits = visits.select("session_id", "date", fl.narrow_hits(["hitNumber", "type", "time", "page"]).alias("hits"))
    numbered = F.transform(
        "hits",
        lambda h, i: F.struct(
            h["hitNumber"].alias("number"), i.alias("at"), h["type"].alias("type"), h["time"].alias("time"),
            h["page"]["hostname"].alias("host_name"), fl.path_without_query(h["page"]["pagePath"]).alias("page_path"),
        ),
    )
    pages = F.array_sort(F.filter(numbered, lambda h: h["type"] == "PAGE"))
    visits = visits.dropDuplicates(["session_id"]).withColumn("pages", pages)
    read = F.transform(
        "pages",
        lambda p, i: F.struct(
            p["host_name"].alias("host_name"), p["page_path"].alias("page_path"),
            F.coalesce(F.get("pages", i + 1)["time"] - p["time"], F.lit(0)).alias("time_on_page"),
        ),
    )
    views = visits.select("session_id", "date", F.inline(read))
    report = views.groupBy("date", "host_name", "page_path").agg(
        F.count("*").alias("page_views"), F.count_distinct("session_id").alias("visits"),
        F.sum("time_on_page").alias("time_on_page_ms"),
    )
    levels = [fl.page_path_level(F.col("page_path"), level).alias(f"page_path_level{level}") for level in range(1, 5)]
    url = F.concat("host_name", "page_path").alias("url_no_query_string")
    return report.select("date", "host_name", "page_path", url, *levels, "page_views", "visits", "time_on_page_ms")


def visitor_retention_by_week(spark: SparkSession, tables: str) -> DataFrame:
    """Of the visitors first seen in a week, the share that comes back in each later week."""
    configure(spark)
    week = F.date_trunc("week", F.to_date("date", "yyyyMMdd")).cast("date").alias("week")
    seen = read_table(spark, tables, "visit_sessions").select("fullVisitorId", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("fullVisitorId")).alias("cohort_week")
    later = F.expr("cast(datediff(week, cohort_week) div 7 as int)").alias("weeks_later")
    counted = seen.select("week", cohort).groupBy("cohort_week", later).agg(F.count("*").alias("visitors"))
    # Every visitor of a cohort is seen in its first week.
    size = F.first("visitors").over(Window.partitionBy("cohort_week").orderBy("weeks_later")).alias("cohort_size")
    return counted.select("*", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


def export_comparison_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Visits, orders and revenue of the visit export beside those of the event export, per region and day.

    Each measure is grouped by itself and the small results are added up, so
    no side multiplies the other's rows and one without rows gives 0.
    """
    configure(spark)
    day = ["region", "date"]
    visits = read_table(spark, tables, "visit_sessions").select(
        *day, "session_id", fl.narrow_hits(["transaction"]).alias("hits")
    ).dropDuplicates(["session_id"])
    revenue = F.aggregate(
        F.coalesce(F.col("hits.transaction.transactionRevenue"), F.array().cast("array<bigint>")),
        F.lit(0).cast("long"), lambda total, x: total + F.coalesce(x, F.lit(0)),
    )
    orders = visits.select(*day, F.explode("hits.transaction.transactionId").alias("id"))
    events = read_table(spark, tables, "web_events").withColumn("date", F.col("event_date"))
    session = F.when(F.col("user_pseudo_id").isNotNull(), params.session_id())
    purchases = events.where("event_name = 'purchase'").select(*day, "event_id", "ecommerce").dropDuplicates(["event_id"])
    parts = [
        visits.groupBy(*day).agg(F.count("*").alias("visits"), (F.sum(revenue) / 1e6).alias("visit_revenue")),
        events.select(*day, "user_pseudo_id", session.alias("session")).groupBy(*day).agg(
            F.count_distinct("user_pseudo_id", "session").alias("event_sessions")
        ),
        orders.groupBy(*day).agg(F.count_distinct("id").alias("visit_transactions")),
        purchases.groupBy(*day).agg(
            F.count_distinct("ecommerce.transaction_id").alias("event_transactions"),
            F.sum("ecommerce.purchase_revenue_in_usd").alias("event_revenue"),
        ),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    measures = [
        "visits", "event_sessions", "visit_transactions", "event_transactions", "visit_revenue", "event_revenue"
    ]
    return rows.groupBy(*day).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


ENTRANCE_EXIT_PAGES_SQL = """
WITH visits AS (SELECT DISTINCT ON (session_id) session_id, date, hits FROM visit_sessions),
hit AS (
  SELECT session_id, date, unnest(hits) AS h, generate_subscripts(hits, 1) AS i FROM visits),
page AS (
  SELECT session_id, date, split_part(regexp_replace(split_part(h.page.pagePath, '?', 1), '^/', ''), '/', 1) AS level1,
    row_number() OVER (PARTITION BY session_id ORDER BY h.hitNumber NULLS FIRST, i) AS nth,
    count(*) OVER (PARTITION BY session_id) AS pages
  FROM hit WHERE h.type = 'PAGE'),
sold AS (SELECT DISTINCT session_id FROM hit WHERE h.type = 'TRANSACTION')
SELECT date, level1 AS page_path_level1,
  count(*) FILTER (WHERE nth = 1) AS entrances,
  count(*) FILTER (WHERE nth = pages) AS exits,
  count(*) FILTER (WHERE nth = 1 AND session_id IN (FROM sold)) AS converting_entrances,
  CASE WHEN entrances > 0 THEN converting_entrances / entrances END AS conversion_rate
FROM page WHERE nth = 1 OR nth = pages GROUP BY date, level1
"""

REFUNDS_BY_PRODUCT_CATEGORY_SQL = """
WITH refund AS (
  SELECT date, h FROM (
    SELECT date, unnest(hits) AS h FROM (SELECT DISTINCT ON (session_id) * FROM visit_refunds))
  WHERE h.eCommerceAction.action_type = '7'),
line AS (
  SELECT date, split_part(p.productCategory, '/', 1) AS category, coalesce(p.productQuantity, 0) AS units,
    coalesce(p.productRefundAmount, 0) AS amount
  FROM (SELECT date, unnest(h.product) AS p FROM refund)
  UNION ALL
  SELECT date, NULL, 0, coalesce(h.refund.refundAmount, 0) FROM refund WHERE coalesce(len(h.product), 0) = 0)
SELECT date, category, CAST(sum(units) AS BIGINT) AS refunded_units,
  CAST(CAST(sum(amount) AS DECIMAL(30,6)) / 1000000 AS DECIMAL(18,6)) AS refunded_amount
FROM line GROUP BY date, category
"""

PAGE_REPORT_DAILY_SQL = """
WITH page AS (
  SELECT session_id, date, h.page.hostname AS host_name, split_part(h.page.pagePath, '?', 1) AS page_path,
    lead(h.time) OVER (PARTITION BY session_id ORDER BY h.hitNumber NULLS FIRST, i) - h.time AS read_ms
  FROM (SELECT session_id, date, unnest(hits) AS h, generate_subscripts(hits, 1) AS i
        FROM (SELECT DISTINCT ON (session_id) * FROM visit_sessions)) WHERE h.type = 'PAGE'),
report AS (
  SELECT date, host_name, page_path, string_split(regexp_replace(page_path, '^/', ''), '/') AS parts,
    count(*) AS page_views, count(DISTINCT session_id) AS visits, CAST(sum(coalesce(read_ms, 0)) AS BIGINT) AS time_on_page_ms
  FROM page GROUP BY ALL)
SELECT date, host_name, page_path, host_name || page_path AS url_no_query_string, parts[1] AS page_path_level1,
  parts[2] AS page_path_level2, parts[3] AS page_path_level3, parts[4] AS page_path_level4,
  page_views, visits, time_on_page_ms FROM report
"""

VISITOR_RETENTION_BY_WEEK_SQL = """
WITH visit AS (
  SELECT fullVisitorId AS v, CAST(date_trunc('week', strptime(date, '%Y%m%d')) AS DATE) AS week FROM visit_sessions),
cohort AS (SELECT v, min(week) AS cohort_week FROM visit GROUP BY v),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(DISTINCT v) AS visitors, cohort_size,
  count(DISTINCT v) / cohort_size AS retention
FROM visit JOIN cohort USING (v) JOIN size USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

EXPORT_COMPARISON_BY_DAY_SQL = """
WITH visit AS (SELECT DISTINCT ON (session_id) * FROM visit_sessions),
hit AS (SELECT region, date, unnest(hits) AS h FROM visit),
event AS (
  SELECT DISTINCT ON (event_id) *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s
  FROM web_events),
day AS (SELECT region, date FROM visit UNION SELECT region, event_date FROM event),
v AS (SELECT region, date, count(*) AS visits FROM visit GROUP BY ALL),
t AS (SELECT region, date, count(DISTINCT h.transaction.transactionId) AS orders,
    sum(coalesce(h.transaction.transactionRevenue, 0)) / 1e6 AS revenue FROM hit GROUP BY ALL),
e AS (SELECT region, event_date AS date,
    count(DISTINCT (user_pseudo_id, s)) FILTER (WHERE user_pseudo_id IS NOT NULL AND s IS NOT NULL) AS sessions,
    count(DISTINCT ecommerce.transaction_id) FILTER (WHERE event_name = 'purchase') AS orders,
    sum(ecommerce.purchase_revenue_in_usd) FILTER (WHERE event_name = 'purchase') AS revenue FROM event GROUP BY ALL)
SELECT region, date, coalesce(v.visits, 0) AS visits, coalesce(e.sessions, 0) AS event_sessions,
  coalesce(t.orders, 0) AS visit_transactions, coalesce(e.orders, 0) AS event_transactions,
  CAST(coalesce(t.revenue, 0) AS DOUBLE) AS visit_revenue, CAST(coalesce(e.revenue, 0) AS DOUBLE) AS event_revenue
FROM day LEFT JOIN v USING (region, date) LEFT JOIN t USING (region, date) LEFT JOIN e USING (region, date)
"""
