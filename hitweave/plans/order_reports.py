"""Reports on carts, orders and refunds.

Re-exported copies of a visit count once. Product codes and order ids are text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.operators import flatten as fl
from hitweave.session import configure
from hitweave.sources.tables import read_table

ADD, REMOVE, BUY, REFUND = "3", "4", "6", "7"
# Products of one order that a task pairs with all the others of that order.
PAIRED = 256


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products in the same order, from distinct (order_id, sku) rows, with their lift.

    A large order is dealt to several tasks: each pairs a part of its products
    with all of them.
    """
    sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    orders = sizes.count()
    dealt = items.join(sizes, "order_id").withColumn("parts", F.expr(f"size div {PAIRED} + 1"))
    first = dealt.select("order_id", F.col("sku").alias("sku_a"), F.pmod(F.xxhash64("sku"), "parts").alias("part"))
    second = dealt.select(
        "order_id", F.col("sku").alias("sku_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    pairs = first.join(second, ["order_id", "part"]).where("sku_a < sku_b")
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_together"))
    sold = items.groupBy("sku").agg(F.count("*").alias("orders"))
    of = lambda side: sold.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}"))
    lift = F.col("orders_together") * F.lit(orders) / (F.col("orders_a") * F.col("orders_b"))
    return together.join(of("a"), "sku_a").join(of("b"), "sku_b").select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than by chance, for cross-selling."""
    configure(spark)
    hits = fl.explode_hits(read_table(spark, tables, "visit_sessions"), [], ["transaction", "product"])
    hits = hits.where(F.col("hit.transaction.transactionId").isNotNull())
    items = hits.select(
        F.col("hit.transaction.transactionId").alias("order_id"), F.explode("hit.product.productSKU").alias("sku")
    )
    return bought_together(items.where(F.col("sku").isNotNull()).distinct())


def abandoned_carts(spark: SparkSession, tables: str) -> DataFrame:
    """Products that a visitor put in the cart and neither removed nor bought during the visit, for reminders."""
    configure(spark)
    visits = read_table(spark, tables, "visit_sessions")
    hits = fl.narrow_hits(["eCommerceAction", "product"]).alias("hits")
    visit = ["session_id", "date", "fullVisitorId", "clientId"]
    visits = visits.select(*visit, hits).dropDuplicates(["session_id"])
    action = F.col("hit.eCommerceAction.action_type")
    moves = visits.select(*visit, F.explode("hits").alias("hit")).where(action.isin(ADD, REMOVE, BUY))
    moves = moves.select(*visit, (action == ADD).alias("adds"), F.explode("hit.product").alias("product"))
    units = F.coalesce("product.productQuantity", F.lit(0))
    left = moves.where(F.col("product.productSKU").isNotNull()).groupBy(
        *visit, F.col("product.productSKU").alias("product_sku")
    ).agg(
        F.sum(F.when(F.col("adds"), units).otherwise(0)).alias("units_added"),
        F.sum(F.when(F.col("adds"), units).otherwise(-units)).alias("units_left"),
    )
    return left.where("units_left > 0").select(
        "session_id", "product_sku", "date", F.col("fullVisitorId").alias("full_visitor_id"),
        F.col("clientId").alias("client_id"), "units_added", "units_left",
    )


def _amount(micros: Column) -> Column:
    """A sum of micro-units as an exact amount, NULL counting as 0."""
    total = F.sum(F.coalesce(micros, F.lit(0))).cast("decimal(20,0)")
    return (total / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")


def refunds_against_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Refunded orders with their purchases: refunded in part, in full, beyond their revenue, or never purchased."""
    configure(spark)
    refunds = spark.read.parquet(f"{tables}/visit_refunds.parquet").select(
        "session_id", "date", fl.narrow_hits(["eCommerceAction", "transaction", "refund"]).alias("hits")
    )
    refunds = refunds.dropDuplicates(["session_id"]).select("date", F.explode("hits").alias("hit"))
    order = F.col("hit.transaction.transactionId").alias("transaction_id")
    refunds = refunds.where((F.col("hit.eCommerceAction.action_type") == REFUND) & order.isNotNull())
    refunds = refunds.groupBy(order).agg(
        F.count("*").alias("refunds"), F.min("date").alias("first_refund"),
        _amount(F.col("hit.refund.refundAmount")).alias("refunded_amount"),
    )
    visits = read_table(spark, tables, "visit_sessions").select("session_id", fl.narrow_hits(["type", "transaction"]).alias("hits"))
    sold = visits.dropDuplicates(["session_id"]).select(F.explode("hits").alias("hit")).where("hit.type = 'TRANSACTION'")
    sold = sold.groupBy(order).agg(_amount(F.col("hit.transaction.transactionRevenue")).alias("purchased_amount"))
    status = (
        F.when(F.col("purchased_amount").isNull(), "no purchase")
        .when(F.col("refunded_amount") > F.col("purchased_amount"), "excess")
        .when(F.col("refunded_amount") == F.col("purchased_amount"), "full")
        .otherwise("partial")
    )
    return refunds.join(sold, "transaction_id", "left").withColumn("status", status)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH item AS (
  SELECT DISTINCT h.transaction.transactionId AS id, unnest(h.product).productSKU AS sku
  FROM (SELECT unnest(hits) AS h FROM visit_sessions) WHERE h.transaction.transactionId IS NOT NULL),
sold AS (SELECT id, sku FROM item WHERE sku IS NOT NULL),
per_sku AS (SELECT sku, count(*) AS orders FROM sold GROUP BY sku)
SELECT p.sku_a, p.sku_b, p.n AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
  p.n * (SELECT count(DISTINCT id) FROM sold) / (a.orders * b.orders) AS lift
FROM (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS n
      FROM sold x JOIN sold y ON x.id = y.id AND x.sku < y.sku GROUP BY ALL) p
JOIN per_sku a ON a.sku = p.sku_a JOIN per_sku b ON b.sku = p.sku_b
"""

ABANDONED_CARTS_SQL = """
WITH hit AS (
  SELECT session_id, date, fullVisitorId, clientId, unnest(hits) AS h
  FROM (SELECT DISTINCT ON (session_id) * FROM visit_sessions)),
moved AS (
  SELECT * EXCLUDE (h), h.eCommerceAction.action_type AS kind, unnest(h.product) AS p
  FROM hit WHERE h.eCommerceAction.action_type IN ('3', '4', '6'))
SELECT session_id, p.productSKU AS product_sku, date, fullVisitorId AS full_visitor_id, clientId AS client_id,
  CAST(sum(CASE WHEN kind = '3' THEN coalesce(p.productQuantity, 0) ELSE 0 END) AS BIGINT) AS units_added,
  CAST(sum(CASE WHEN kind = '3' THEN 1 ELSE -1 END * coalesce(p.productQuantity, 0)) AS BIGINT) AS units_left
FROM moved WHERE p.productSKU IS NOT NULL GROUP BY ALL HAVING units_left > 0
"""

REFUNDS_AGAINST_PURCHASES_SQL = """
WITH refund AS (
  SELECT h.transaction.transactionId AS transaction_id, count(*) AS refunds, min(date) AS first_refund,
    CAST(sum(coalesce(h.refund.refundAmount, 0)) / CAST(1000000 AS DECIMAL(10,0)) AS DECIMAL(18,6)) AS refunded_amount
  FROM (SELECT date, unnest(hits) AS h FROM (SELECT DISTINCT ON (session_id) * FROM visit_refunds))
  WHERE h.eCommerceAction.action_type = '7' AND h.transaction.transactionId IS NOT NULL GROUP BY 1),
sale AS (
  SELECT h.transaction.transactionId AS transaction_id,
    CAST(sum(coalesce(h.transaction.transactionRevenue, 0)) / CAST(1000000 AS DECIMAL(10,0)) AS DECIMAL(18,6)) AS purchased_amount
  FROM (SELECT unnest(hits) AS h FROM (SELECT DISTINCT ON (session_id) * FROM visit_sessions))
  WHERE h.type = 'TRANSACTION' GROUP BY 1)
SELECT transaction_id, refunds, first_refund, refunded_amount, purchased_amount,
  CASE WHEN purchased_amount IS NULL THEN 'no purchase' WHEN refunded_amount > purchased_amount THEN 'excess'
    WHEN refunded_amount = purchased_amount THEN 'full' ELSE 'partial' END AS status
FROM refund LEFT JOIN sale USING (transaction_id)
"""
