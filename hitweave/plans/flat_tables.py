"""Flat hit, product and promotion tables, and the unnesting jobs around them.

Visits are read once per job with only the fields the requested columns
need; ``explode`` turns hits and their child arrays into rows. The three
flat tables are written partitioned by ``date`` and clustered by country,
site sub-type and local date, and a daily load replaces exactly the days it
wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hitweave.functions.timekeys import shard_suffix
from hitweave.operators import flatten as fl
from hitweave.session import configure, workspace
from hitweave.sources.shards import scan_lagged_shard
from hitweave.sources.sinks import write_clustered_days
from hitweave.sources.tables import read_table

REGIONS = ["APJ", "LAM", "EMEA"]
CLUSTER_BY = ["country", "site_sub_type", "local_date"]
# Extra range keys so that one hot (date, country, ...) value spreads over several files.
TIE_BREAKERS = ["session_id", "hit_number"]
FLAT_AS_OF = "2024-03-30"


class FreshnessError(RuntimeError):
    """A regional export has no rows for the day a job needs."""


def flat_rows(spark: SparkSession, tables: str, table: str, day: str | None = None) -> DataFrame:
    """Rows of flat ``table`` ('hit', 'product' or 'promotion'), optionally of one shard."""
    visits = read_table(spark, tables, "visit_sessions")
    if day is not None:
        visits = visits.where(F.col("shard") == F.lit(day))
    zones = read_table(spark, tables, "country_zones")
    return fl.flatten(visits, fl.FLAT_TABLES[table], zones)


def write_flat_table(df: DataFrame, path: str, shard: str | None = None, **observe) -> None:
    """Write flat rows by date; with ``shard`` they replace all that an earlier load of that shard wrote."""
    folder = f"{path}/shard={shard}" if shard else path
    write_clustered_days(
        df, folder, "date", CLUSTER_BY, whole=shard is not None, tie_breakers=TIE_BREAKERS, **observe
    )


def read_flat_table(spark: SparkSession, path: str, table: str, schema) -> DataFrame:
    """A written flat table read back with its column types and order."""
    return spark.read.schema(schema).parquet(path).select(*fl.FLAT_TABLES[table])


def _flat_table_job(spark: SparkSession, tables: str, table: str, out: str | None) -> DataFrame:
    configure(spark)
    rows = flat_rows(spark, tables, table)
    path = out or workspace(spark, f"{table}_flat_table")
    write_flat_table(rows, path)
    return read_flat_table(spark, path, table, rows.schema)


def hit_flat_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One row per hit of every visit, written partitioned by date."""
    return _flat_table_job(spark, tables, "hit", out)


def product_flat_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One row per product of every hit, written partitioned by date."""
    return _flat_table_job(spark, tables, "product", out)


def promotion_flat_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One row per promotion of every hit, written partitioned by date."""
    return _flat_table_job(spark, tables, "promotion", out)


def region_counts(visits_day: DataFrame, regions: list[str] = REGIONS) -> DataFrame:
    """Rows per region of one day's visits; a region without rows shows 0."""
    spark = visits_day.sparkSession
    wanted = spark.createDataFrame([(r,) for r in regions], "region string")
    counts = visits_day.groupBy("region").agg(F.count(F.lit(1)).alias("rows"))
    joined = wanted.join(F.broadcast(counts.where(F.col("region").isin(regions))), "region", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select("region", rows.alias("rows"), (rows > 0).alias("ok"))


def check_freshness(spark: SparkSession, tables: str, as_of, regions=REGIONS, lag_days=2) -> DataFrame:
    """Count each region's shard ``lag_days`` back; raise if any region is empty."""
    visits = scan_lagged_shard(read_table(spark, tables, "visit_sessions"), as_of, lag_days)
    counts = region_counts(visits, regions)
    result = counts.collect()
    empty = [r["region"] for r in result if not r["ok"]]
    if empty:
        day = shard_suffix(as_of, lag_days)
        raise FreshnessError(f"no rows in shard {day} for regions {empty}")
    return spark.createDataFrame(result, counts.schema)


def region_freshness_check(
    spark: SparkSession, tables: str, as_of: dt.date | str = FLAT_AS_OF
) -> DataFrame:
    """Rows of the shard two days back per region; the run fails if one is empty."""
    configure(spark)
    return check_freshness(spark, tables, as_of)


def flat_tables_daily_load(
    spark: SparkSession,
    tables: str,
    as_of: dt.date | str = FLAT_AS_OF,
    out: str | None = None,
    regions: list[str] = REGIONS,
) -> DataFrame:
    """Daily job: freshness check, then the three flat tables for the day two days back.

    Each table has a folder per loaded ``shard``, partitioned by ``date``,
    so a rerun of the day replaces what the previous run of that day wrote
    (including late rows of the previous date) and nothing else. Row counts
    per region are observed while writing, without a second pass.
    """
    configure(spark)
    check_freshness(spark, tables, as_of, regions)
    day = shard_suffix(as_of, 2)
    root = out or workspace(spark, "flat_tables")
    report = []
    visits = read_table(spark, tables, "visit_sessions").where(F.col("shard") == F.lit(day))
    zones = read_table(spark, tables, "country_zones")
    for table, columns in fl.FLAT_TABLES.items():
        extra = [] if "region" in columns else ["region"]
        rows = fl.flatten(visits, columns + extra, zones)
        observation = Observation(f"{table}_rows")
        metrics = [F.count_if(F.col("region") == F.lit(r)).alias(r) for r in regions]
        write_flat_table(
            rows,
            f"{root}/{table}",
            shard=day,
            observation=observation,
            metrics=metrics,
            drop_after_observe=extra,
        )
        counts = observation.get
        report.extend((table, r, int(counts[r])) for r in regions)
    return spark.createDataFrame(report, "flat_table string, region string, rows bigint")


def partitioned_day_write(
    spark: SparkSession,
    tables: str,
    days: tuple[str, ...] = ("20240327", "20240327", "20240328"),
    out: str | None = None,
) -> DataFrame:
    """Load the hit table shard by shard (a day may repeat) and read the table back.

    A repeated load of a shard replaces its earlier copy.
    """
    configure(spark)
    path = out or workspace(spark, "partitioned_day_write")
    schema = None
    for day in days:
        rows = flat_rows(spark, tables, "hit", day)
        schema = rows.schema
        write_flat_table(rows, path, shard=day)
    return read_flat_table(spark, path, "hit", schema)


def session_hits(spark: SparkSession, tables: str) -> DataFrame:
    """One row per hit with the hit's own fields and the sizes of its child arrays."""
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions")
    hits = fl.explode_hits(
        visits,
        ["session_id", "fullVisitorId", "visitStartTime"],
        ["hitNumber", "time", "hour", "minute", "type", "page", "transaction",
         "product", "promotion", "experiment"],
    )

    def size0(field: str):
        arr = F.col(f"hit.{field}")
        return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")

    return hits.select(
        "session_id", "fullVisitorId", "visitStartTime",
        F.col("hit.hitNumber").alias("hitNumber"),
        F.col("hit.time").alias("time"),
        F.col("hit.hour").alias("hour"),
        F.col("hit.minute").alias("minute"),
        F.col("hit.type").alias("type"),
        F.col("hit.page.pagePath").alias("pagePath"),
        F.col("hit.transaction.transactionId").alias("transactionId"),
        size0("product").alias("n_products"),
        size0("promotion").alias("n_promotions"),
        size0("experiment").alias("n_experiments"),
    )


def hit_custom_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Custom dimensions 1 to 3 of each hit as columns, and whether dimension 1 repeats."""
    configure(spark)
    hits = fl.explode_hits(
        read_table(spark, tables, "visit_sessions"), ["session_id"], ["hitNumber", "customDimensions"]
    )
    return hits.select(
        "session_id",
        F.col("hit.hitNumber").alias("hitNumber"),
        fl.custom_dimension(1).alias("dim1"),
        fl.custom_dimension(2).alias("dim2"),
        fl.custom_dimension(3).alias("dim3"),
        fl.dimension_repeated(1).alias("dim1_repeated"),
    )


def _child_rows(
    spark: SparkSession, tables: str, child: str, keep: list[str], hit_fields: list[str]
) -> DataFrame:
    visits = read_table(spark, tables, "visit_sessions")
    return _child_rows_from(visits, child, keep, hit_fields)


def hit_experiments(spark: SparkSession, tables: str) -> DataFrame:
    """One row per experiment entry of every hit."""
    configure(spark)
    rows = _child_rows(
        spark, tables, "experiment", ["session_id", "fullVisitorId", "visitStartTime"],
        ["hitNumber", "experiment"],
    )
    return rows.select(
        "session_id", "fullVisitorId", "visitStartTime",
        F.col("hit.hitNumber").alias("hitNumber"),
        F.col("item.experimentId").alias("experimentId"),
        F.col("item.experimentVariant").alias("experimentVariant"),
    )


def hit_products(spark: SparkSession, tables: str) -> DataFrame:
    """One row per product entry of every hit, product fields unchanged."""
    configure(spark)
    rows = _child_rows(
        spark, tables, "product", ["session_id"], ["hitNumber", "type", "transaction", "product"]
    )
    return rows.select(
        "session_id",
        F.col("hit.hitNumber").alias("hitNumber"),
        F.col("hit.type").alias("hit_type"),
        F.col("hit.transaction.transactionId").alias("transactionId"),
        *[F.col(f"item.{f}").alias(f) for f in (
            "productSKU", "productName", "productCategory", "productPrice",
            "productQuantity", "isClick", "isImpression")],
    )


def hit_promotions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per promotion entry of every hit."""
    configure(spark)
    rows = _child_rows(
        spark, tables, "promotion", ["session_id"], ["hitNumber", "page", "promotion"]
    )
    return rows.select(
        "session_id",
        F.col("hit.hitNumber").alias("hitNumber"),
        F.col("hit.page.pagePath").alias("pagePath"),
        *[F.col(f"item.{f}").alias(f) for f in ("promoId", "promoName", "promoCreative", "promoPosition")],
    )


def product_category_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct product category path split into its six levels, with its product count.

    Categories are counted first, so the split runs once per distinct path.
    """
    configure(spark)
    rows = _child_rows(spark, tables, "product", [], ["product"])
    counts = (
        rows.select(F.col("item.productCategory").alias("productCategory"))
        .where(F.col("productCategory").isNotNull())
        .groupBy("productCategory")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    cat = F.col("productCategory")
    return counts.select(
        "productCategory",
        *[fl.category_level(cat, i).alias(f"level_{i}") for i in range(1, fl.CATEGORY_LEVELS + 1)],
        F.size(F.split(cat, "/")).cast("int").alias("depth"),
        "products",
    )


# Columns a user might request from the specification-driven flattener by default:
# visit, hit, custom-dimension and experiment fields, giving experiment grain.
DEFAULT_SPEC_REQUEST = [
    "date", "full_visitor_id", "visit_start_time", "hit_number", "hit_type", "country",
    "environment", "page_path", "experiment_id", "experiment_variant", "local_date", "client_id",
]


def spec_driven_flatten(
    spark: SparkSession,
    tables: str,
    columns: list[str] | None = None,
    spec: dict[str, fl.ColumnSpec] | None = None,
) -> DataFrame:
    """Flatten visits to whatever grain and columns ``columns`` request from ``spec``."""
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions")
    zones = read_table(spark, tables, "country_zones")
    return fl.flatten(visits, columns or DEFAULT_SPEC_REQUEST, zones, spec)


def product_performance_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and SKU: impressions, clicks, orders, units and revenue of product rows."""
    configure(spark)
    rows = flat_rows(spark, tables, "product")
    bought = F.col("transaction_id").isNotNull()
    return rows.groupBy("date", "product_sku").agg(
        F.count_if(F.coalesce("product_is_impression", F.lit(False))).alias("impressions"),
        F.count_if(F.coalesce("product_isclick", F.lit(False))).alias("clicks"),
        F.count_distinct("transaction_id").alias("orders"),
        F.sum(F.when(bought, F.col("product_quantity"))).cast("bigint").alias("units"),
        F.coalesce(
            F.sum(F.when(bought, F.col("product_price") * F.col("product_quantity"))),
            F.lit(0.0),
        ).alias("revenue"),
    )


def _converting():
    """True when any hit of the visit is a transaction."""
    return F.coalesce(F.array_contains(F.col("hits.type"), "TRANSACTION"), F.lit(False))


def promotion_reach_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and promotion: times shown, visits reached, and reached visits that transacted.

    The transaction flag is computed on the visit row before unnesting, so
    no join back to the visits is needed.
    """
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions").withColumn("_converting", _converting())
    spec = dict(fl.STANDARD_SPEC)
    spec["_converting"] = fl.ColumnSpec(
        "_converting", fl.SESSION, lambda: F.col("_converting"), session_fields=("_converting",)
    )
    zones = read_table(spark, tables, "country_zones")
    rows = fl.flatten(visits, ["date", "session_id", "promo_id", "_converting"], zones, spec)
    return rows.groupBy("date", "promo_id").agg(
        F.count(F.lit(1)).alias("shown"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("_converting"), F.col("session_id"))).alias("converting_sessions"),
    )


def experiment_variant_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Visits exposed to each experiment variant and the share of them that transacted."""
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions").withColumn("_converting", _converting())
    rows = _child_rows_from(visits, "experiment", ["session_id", "_converting"], ["experiment"])
    exposed = rows.select(
        "session_id", "_converting",
        F.col("item.experimentId").alias("experimentId"),
        F.col("item.experimentVariant").alias("experimentVariant"),
    )
    counts = exposed.groupBy("experimentId", "experimentVariant").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("_converting"), F.col("session_id"))).alias("converting"),
    )
    return counts.withColumn("conversion_rate", F.col("converting") / F.col("sessions"))


def _child_rows_from(visits: DataFrame, child: str, keep: list[str], hit_fields: list[str]) -> DataFrame:
    hits = fl.explode_hits(visits, keep, hit_fields)
    return hits.withColumn("item", F.explode(F.col(f"hit.{child}")))


def visit_page_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and device: visits, transacting visits and page hits before the first transaction.

    Computed with array functions on each visit row (the position of the first
    ``TRANSACTION`` hit and a filter over the hits before it), so hits are never
    unnested; repeated copies of a visit count once.
    """
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions")
    types = F.col("hits.type")
    first_purchase = F.array_position(F.coalesce(types, F.array().cast("array<string>")), "TRANSACTION")
    before = F.slice(types, F.lit(1), F.greatest(first_purchase - 1, F.lit(0)))
    per_visit = visits.select(
        "session_id", "date",
        F.col("device.deviceCategory").alias("device_category"),
        (first_purchase > 0).alias("transacted"),
        F.when(first_purchase > 0, F.size(F.filter(before, lambda t: t == F.lit("PAGE")))).alias("pages"),
    ).dropDuplicates(["session_id"])
    return per_visit.groupBy("date", "device_category").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("transacted").alias("transacting_visits"),
        F.avg("pages").alias("avg_pages_before_transaction"),
    )


# E-commerce action types of a hit in the visit export: product detail view, add to
# cart, checkout, completed purchase.
FUNNEL_STEPS = {"product_views": "2", "adds_to_cart": "3", "checkouts": "5", "purchases": "6"}


def checkout_funnel_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and device: visits, and visits reaching each checkout step.

    A visit reaches a step when any of its hits carries that action type;
    the test is an ``array_contains`` on the hits' action types, so only that
    nested field is read and hits are never unnested. Repeated copies of a
    visit count once.
    """
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions")
    actions = F.col("hits.eCommerceAction.action_type")
    per_visit = visits.select(
        "session_id", "date",
        F.col("device.deviceCategory").alias("device_category"),
        *[F.coalesce(F.array_contains(actions, code), F.lit(False)).alias(step)
          for step, code in FUNNEL_STEPS.items()],
    ).dropDuplicates(["session_id"])
    return per_visit.groupBy("date", "device_category").agg(
        F.count(F.lit(1)).alias("visits"), *[F.count_if(step).alias(step) for step in FUNNEL_STEPS]
    )


def approx_top_viewed_skus(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` SKUs with the most impressions.

    Counts are exact: a grouped count combines map-side to one row per SKU
    per task, so it is no more expensive than a sketch, and the top ``k``
    are taken per partition before the final merge rather than by a full
    sort.
    """
    configure(spark)
    rows = _child_rows(spark, tables, "product", [], ["product"])
    views = (
        rows.where(F.col("item.isImpression"))
        .groupBy(F.col("item.productSKU").alias("productSKU"))
        .agg(F.count(F.lit(1)).alias("views_estimate"))
    )
    return views.orderBy(F.col("views_estimate").desc(), F.col("productSKU")).limit(k)


# --- Reference SQL (DuckDB dialect) over tables registered by export name ---

_HITS_SQL = """
    SELECT v.*, h.hit AS hit FROM visit_sessions v, unnest(v.hits) AS h(hit)
"""


def _dim(i: int) -> str:
    return f"list_filter(hit.customDimensions, lambda d: d.index = {i})[1].value"


_SHARED_SQL = f"""
    session_id, date, fullVisitorId AS full_visitor_id, visitStartTime AS visit_start_time,
    hit.time AS hit_time, hit.hitNumber AS hit_number,
    {_dim(1)} AS country, {_dim(2)} AS site_sub_type, {_dim(3)} AS environment,
    CAST(timezone(z.time_zone, to_timestamp(visitStartTime)) AS DATE) AS local_date,
    timezone(z.time_zone, to_timestamp(visitStartTime)) AS local_datetime
"""

_ZONE_JOIN_SQL = f"LEFT JOIN country_zones z ON z.region = x.region AND z.country = {_dim(1).replace('hit.', 'x.hit.')}"

HIT_FLAT_TABLE_SQL = f"""
SELECT {_SHARED_SQL},
  hit.type AS hit_type, hit.hour AS hit_hour, hit.minute AS hit_minute,
  hit.page.pagePath AS page_path, hit.page.hostname AS hostname,
  hit.transaction.transactionId AS transaction_id,
  hit.transaction.transactionRevenue / 1e6 AS transaction_revenue,
  hit.eCommerceAction.action_type AS ecommerce_action_type,
  device.deviceCategory AS device_category, x.region AS region, clientId AS client_id
FROM ({_HITS_SQL}) x {_ZONE_JOIN_SQL}
"""

PRODUCT_FLAT_TABLE_SQL = f"""
SELECT {_SHARED_SQL},
  p.productSKU AS product_sku, p.productName AS product_name, p.productCategory AS product_category,
  p.productPrice / 1e6 AS product_price, p.productQuantity AS product_quantity,
  p.isClick AS product_isclick, p.isImpression AS product_is_impression,
  hit.transaction.transactionId AS transaction_id,
  string_split(p.productCategory, '/')[1] AS product_category_l1,
  string_split(p.productCategory, '/')[2] AS product_category_l2,
  string_split(p.productCategory, '/')[3] AS product_category_l3,
  string_split(p.productCategory, '/')[4] AS product_category_l4,
  string_split(p.productCategory, '/')[5] AS product_category_l5,
  string_split(p.productCategory, '/')[6] AS product_category_l6,
  clientId AS client_id
FROM ({_HITS_SQL}) x {_ZONE_JOIN_SQL}, unnest(x.hit.product) AS u(p)
"""

PROMOTION_FLAT_TABLE_SQL = f"""
SELECT {_SHARED_SQL},
  hit.page.pagePath AS page_path, p.promoId AS promo_id, p.promoName AS promo_name,
  p.promoCreative AS promo_creative, p.promoPosition AS promo_position, clientId AS client_id
FROM ({_HITS_SQL}) x {_ZONE_JOIN_SQL}, unnest(x.hit.promotion) AS u(p)
"""

PARTITIONED_DAY_WRITE_SQL = HIT_FLAT_TABLE_SQL.replace(
    "FROM visit_sessions v,",
    "FROM (SELECT * FROM visit_sessions WHERE shard IN ('20240327', '20240328')) v,",
)

REGION_FRESHNESS_CHECK_SQL = """
SELECT r.region, count(v.region) AS rows, count(v.region) > 0 AS ok
FROM (VALUES ('APJ'), ('LAM'), ('EMEA')) r(region)
LEFT JOIN visit_sessions v ON v.region = r.region AND v.shard = '20240328'
GROUP BY r.region
"""

SESSION_HITS_SQL = f"""
SELECT session_id, fullVisitorId, visitStartTime, hit.hitNumber AS hitNumber, hit.time AS time,
  hit.hour AS hour, hit.minute AS minute, hit.type AS type, hit.page.pagePath AS pagePath,
  hit.transaction.transactionId AS transactionId,
  CAST(coalesce(len(hit.product), 0) AS INTEGER) AS n_products,
  CAST(coalesce(len(hit.promotion), 0) AS INTEGER) AS n_promotions,
  CAST(coalesce(len(hit.experiment), 0) AS INTEGER) AS n_experiments
FROM ({_HITS_SQL})
"""

HIT_CUSTOM_DIMENSIONS_SQL = f"""
SELECT session_id, hit.hitNumber AS hitNumber, {_dim(1)} AS dim1, {_dim(2)} AS dim2, {_dim(3)} AS dim3,
  coalesce(len(list_filter(hit.customDimensions, lambda d: d.index = 1)) > 1, false) AS dim1_repeated
FROM ({_HITS_SQL})
"""

HIT_EXPERIMENTS_SQL = f"""
SELECT session_id, fullVisitorId, visitStartTime, hit.hitNumber AS hitNumber,
  e.experimentId AS experimentId, e.experimentVariant AS experimentVariant
FROM ({_HITS_SQL}) x, unnest(x.hit.experiment) AS u(e)
"""

HIT_PRODUCTS_SQL = f"""
SELECT session_id, hit.hitNumber AS hitNumber, hit.type AS hit_type,
  hit.transaction.transactionId AS transactionId,
  p.productSKU AS productSKU, p.productName AS productName, p.productCategory AS productCategory,
  p.productPrice AS productPrice, p.productQuantity AS productQuantity,
  p.isClick AS isClick, p.isImpression AS isImpression
FROM ({_HITS_SQL}) x, unnest(x.hit.product) AS u(p)
"""

HIT_PROMOTIONS_SQL = f"""
SELECT session_id, hit.hitNumber AS hitNumber, hit.page.pagePath AS pagePath,
  p.promoId AS promoId, p.promoName AS promoName, p.promoCreative AS promoCreative,
  p.promoPosition AS promoPosition
FROM ({_HITS_SQL}) x, unnest(x.hit.promotion) AS u(p)
"""

PRODUCT_CATEGORY_LEVELS_SQL = f"""
SELECT productCategory,
  string_split(productCategory, '/')[1] AS level_1, string_split(productCategory, '/')[2] AS level_2,
  string_split(productCategory, '/')[3] AS level_3, string_split(productCategory, '/')[4] AS level_4,
  string_split(productCategory, '/')[5] AS level_5, string_split(productCategory, '/')[6] AS level_6,
  CAST(len(string_split(productCategory, '/')) AS INTEGER) AS depth, count(*) AS products
FROM (SELECT p.productCategory FROM ({_HITS_SQL}) x, unnest(x.hit.product) AS u(p))
WHERE productCategory IS NOT NULL
GROUP BY productCategory
"""

PRODUCT_PERFORMANCE_DAILY_SQL = f"""
SELECT date, product_sku,
  count(*) FILTER (WHERE product_is_impression) AS impressions,
  count(*) FILTER (WHERE product_isclick) AS clicks,
  count(DISTINCT transaction_id) AS orders,
  sum(product_quantity) FILTER (WHERE transaction_id IS NOT NULL) AS units,
  coalesce(sum(product_price * product_quantity) FILTER (WHERE transaction_id IS NOT NULL), 0) AS revenue
FROM ({PRODUCT_FLAT_TABLE_SQL})
GROUP BY date, product_sku
"""

_CONVERTING_SQL = "coalesce(len(list_filter(hits, lambda h: h.type = 'TRANSACTION')) > 0, false)"

PROMOTION_REACH_BY_DAY_SQL = f"""
WITH rows AS (
  SELECT x.date, x.session_id, p.promoId AS promo_id, {_CONVERTING_SQL} AS converting
  FROM ({_HITS_SQL}) x, unnest(x.hit.promotion) AS u(p))
SELECT date, promo_id, count(*) AS shown, count(DISTINCT session_id) AS sessions,
  count(DISTINCT session_id) FILTER (WHERE converting) AS converting_sessions
FROM rows GROUP BY date, promo_id
"""

EXPERIMENT_VARIANT_CONVERSION_SQL = f"""
WITH rows AS (
  SELECT x.session_id, e.experimentId, e.experimentVariant, {_CONVERTING_SQL} AS converting
  FROM ({_HITS_SQL}) x, unnest(x.hit.experiment) AS u(e))
SELECT experimentId, experimentVariant, count(DISTINCT session_id) AS sessions,
  count(DISTINCT session_id) FILTER (WHERE converting) AS converting,
  count(DISTINCT session_id) FILTER (WHERE converting) / count(DISTINCT session_id) AS conversion_rate
FROM rows GROUP BY experimentId, experimentVariant
"""

# Exact impression counts per SKU; the top-k job is checked against these.
SKU_IMPRESSIONS_SQL = f"""
SELECT p.productSKU AS productSKU, count(*) AS views
FROM ({_HITS_SQL}) x, unnest(x.hit.product) AS u(p)
WHERE p.isImpression GROUP BY p.productSKU
"""

_DAY = "FROM (SELECT * FROM visit_sessions WHERE shard = '20240328') v,"

# Daily load for as_of 2024-03-30: rows per flat table and region of shard 20240328.
FLAT_TABLES_DAILY_LOAD_SQL = f"""
SELECT r.flat_table, r.region, coalesce(c.rows, 0) AS rows
FROM (SELECT * FROM (VALUES ('hit'), ('product'), ('promotion')) t(flat_table),
                    (VALUES ('APJ'), ('LAM'), ('EMEA')) g(region)) r
LEFT JOIN (
  SELECT 'hit' AS flat_table, region, count(*) AS rows
  FROM ({HIT_FLAT_TABLE_SQL.replace("FROM visit_sessions v,", _DAY)}) GROUP BY region
  UNION ALL
  SELECT 'product', x.region, count(*)
  FROM ({_HITS_SQL.replace("FROM visit_sessions v,", _DAY)}) x, unnest(x.hit.product) GROUP BY x.region
  UNION ALL
  SELECT 'promotion', x.region, count(*)
  FROM ({_HITS_SQL.replace("FROM visit_sessions v,", _DAY)}) x, unnest(x.hit.promotion) GROUP BY x.region
) c USING (flat_table, region)
"""

VISIT_PAGE_DEPTH_SQL = """
WITH v AS (
  SELECT DISTINCT ON (session_id) session_id, date, device.deviceCategory AS device_category,
    coalesce(list_position(list_transform(hits, lambda h: h.type), 'TRANSACTION'), 0) AS pos,
    list_transform(hits, lambda h: h.type) AS types
  FROM visit_sessions)
SELECT date, device_category, count(*) AS visits, count(*) FILTER (WHERE pos > 0) AS transacting_visits,
  avg(CASE WHEN pos > 0 THEN len(list_filter(types[1:pos - 1], lambda t: t = 'PAGE')) END)
    AS avg_pages_before_transaction
FROM v GROUP BY ALL
"""

CHECKOUT_FUNNEL_BY_DAY_SQL = """
WITH v AS (
  SELECT DISTINCT ON (session_id) session_id, date, device.deviceCategory AS device_category,
    list_transform(hits, lambda h: h.eCommerceAction.action_type) AS a
  FROM visit_sessions)
SELECT date, device_category, count(*) AS visits,
  count(*) FILTER (WHERE list_contains(a, '2')) AS product_views,
  count(*) FILTER (WHERE list_contains(a, '3')) AS adds_to_cart,
  count(*) FILTER (WHERE list_contains(a, '5')) AS checkouts,
  count(*) FILTER (WHERE list_contains(a, '6')) AS purchases
FROM v GROUP BY ALL
"""
