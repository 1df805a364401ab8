"""Cart sync jobs: newest exports, staging, upsert, trimming, replays and restarts.

``CartSync`` keeps the current-day cart table and each property's mark (the
newest export id applied) in one versioned table, so the table and its marks
are always saved together: a stopped job resumes from the last committed
version and neither loses nor re-applies an export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.functions import timekeys
from hitweave.operators import cart as ct
from hitweave.operators.common import any_null
from hitweave.session import configure, workspace
from hitweave.sources.files import read_csv, write_csv
from hitweave.sources.state import VersionedTable
from hitweave.sources.tables import read_table, table_path


class CartSync:
    """The cart table, its staging table and the export marks under one folder."""

    def __init__(self, spark: SparkSession, root: str, countries: list[str] = ct.RETENTION_COUNTRIES):
        self.spark = spark
        self.table = VersionedTable(spark, f"{root}/cart", ct.CART_SCHEMA)
        self.staging = VersionedTable(spark, f"{root}/staging", ct.STAGING_SCHEMA)
        self.countries = countries

    def start_from(self, path: str) -> None:
        """Use the table at ``path`` as the current state if nothing was committed yet."""
        if self.table.head() is None:
            self.table.adopt([path], {"marks": {}})

    def marks(self) -> dict[str, int]:
        return {k: int(v) for k, v in self.table.props().get("marks", {}).items()}

    def stage(self, batch: DataFrame) -> int:
        """Empty the staging table, load ``batch`` and return its row count."""
        self.staging.replace(batch.select(*ct.STAGING_COLUMNS))
        rows = self.staging.read().count()
        self.staging.set_props({"rows": rows})
        return rows

    def sync_once(self, exports: DataFrame) -> int:
        """One sync: stage each property's newest export beyond its mark, merge, trim.

        The marks advance in the same commit as the new table. With nothing
        new, no table changes. Returns the staged row count.
        """
        marks = self.marks()
        batch, taken = ct.newest_batches(exports, marks)
        if not taken:
            return 0
        staged = self.stage(batch)
        rows = self.staging.read()
        merged = ct.merge_one_run(self.table.read(), rows, self.countries)
        marks.update(taken)
        self.table.replace(merged, {"marks": marks, "staged_rows": staged})
        return staged

    def catch_up(self, exports: DataFrame, until: int | None = None, run: int | None = None) -> dict[str, int]:
        """Apply every export beyond the marks (up to ``until``) as if synced one by one.

        ``run`` names the commit (for instance a micro-batch id); a run that
        is already committed is not applied again.
        """
        if run is not None and self.table.has_run(run):
            return self.marks()
        table, marks = ct.replay_syncs(self.table.read(), exports, self.marks(), until, self.countries)
        if marks != self.marks():
            self.table.replace(table, {"marks": marks}, run=run)
        elif run is not None:
            self.table.set_props({"marks": marks}, run=run)
        return marks


def _exports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cart_exports")


def _state(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cart_state")


def cart_export_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct cart export rows with how often each occurs."""
    configure(spark)
    return ct.row_copies(_exports(spark, tables))


def cart_quantity_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Cart exports with missing added-to-cart quantities set to 0."""
    configure(spark)
    return ct.fill_quantity_added(_exports(spark, tables))


def cart_high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """Per property: newest export id, number of exports, rows and distinct rows of the newest."""
    configure(spark)
    exports = _exports(spark, tables)
    summary = exports.groupBy("property").agg(
        F.max("export_id").alias("mark"), F.count_distinct("export_id").alias("exports")
    )
    newest = ct.exports_of(exports, ct.newest_exports(exports))
    rows = newest.groupBy("property").agg(F.count(F.lit(1)).alias("newest_rows"))
    distinct = newest.distinct().groupBy("property").agg(F.count(F.lit(1)).alias("newest_distinct"))
    return summary.join(rows, "property").join(distinct, "property")


def latest_cart_export(spark: SparkSession, tables: str, marks: dict[str, int] | None = None) -> DataFrame:
    """Distinct rows of each property's newest export beyond its mark.

    By default APJ's mark is its newest export (nothing new) and LAM has none.
    """
    configure(spark)
    exports = _exports(spark, tables)
    if marks is None:
        marks = {"APJ": ct.newest_exports(exports).get("APJ", 0), "LAM": 0}
    batch, _ = ct.newest_batches(exports, marks)
    return batch.select(*ct.EXPORT_COLUMNS)


def next_cart_batch(spark: SparkSession, tables: str) -> DataFrame:
    """What a sync would pull when each property's mark is its second newest export."""
    configure(spark)
    exports = _exports(spark, tables)
    ids = exports.select("property", "export_id").distinct().collect()
    marks = {}
    for prop in {r["property"] for r in ids}:
        ordered = sorted((r["export_id"] for r in ids if r["property"] == prop), reverse=True)
        if len(ordered) > 1:
            marks[prop] = ordered[1]
    batch, _ = ct.newest_batches(exports, marks)
    return batch.select(*ct.EXPORT_COLUMNS)


def newest_exports_union(spark: SparkSession, tables: str) -> DataFrame:
    """The newest batch of every property, unioned by name with duplicates kept."""
    configure(spark)
    batch, _ = ct.newest_batches(_exports(spark, tables))
    return batch.select(*ct.EXPORT_COLUMNS)


def cart_staging_load(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Reload the staging table with the newest batches; returns the staging table."""
    configure(spark)
    sync = CartSync(spark, out or workspace(spark, "cart_staging"))
    batch, _ = ct.newest_batches(_exports(spark, tables))
    sync.stage(batch)
    return sync.staging.read()


def cart_keys_replaced(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the cart table that the newest batches would replace."""
    configure(spark)
    batch, _ = ct.newest_batches(_exports(spark, tables))
    return ct.replaced_rows(_state(spark, tables), batch)


def cart_upsert(spark: SparkSession, tables: str, prop: str = "LAM") -> DataFrame:
    """The cart table after merging one property's newest batch, without trimming."""
    configure(spark)
    exports = _exports(spark, tables).where(F.col("property") == F.lit(prop))
    batch, _ = ct.newest_batches(exports)
    return ct.upsert(_state(spark, tables), batch)


def cart_keep_latest_date(spark: SparkSession, tables: str) -> DataFrame:
    """The cart table with each listed country cut to its newest date."""
    configure(spark)
    return ct.keep_latest_date(_state(spark, tables))


def latest_cart_date_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Newest date, rows and older rows per country of the cart table."""
    configure(spark)
    return ct.latest_date_per_country(_state(spark, tables))


def cart_state_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per cart key: rows in the table and in the next batch, and whether the batch replaces them."""
    configure(spark)
    batch, _ = ct.newest_batches(_exports(spark, tables))
    sides = (
        _state(spark, tables).select(*ct.UPSERT_KEYS, F.lit(True).alias("_state"))
        .unionByName(batch.select(*ct.UPSERT_KEYS, F.lit(False).alias("_state")))
    )
    counts = sides.groupBy(*ct.UPSERT_KEYS).agg(
        F.count_if(F.col("_state")).alias("state_rows"),
        F.count_if(~F.col("_state")).alias("batch_rows"),
    )
    replaced = (F.col("state_rows") > 0) & (F.col("batch_rows") > 0) & ~any_null(ct.UPSERT_KEYS)
    return counts.withColumn("replaced", replaced)


def cart_current_day_sync(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One sync run from the current cart table; returns the new table."""
    configure(spark)
    sync = CartSync(spark, out or workspace(spark, "cart_sync"))
    sync.start_from(table_path(tables, "cart_state"))
    sync.sync_once(_exports(spark, tables))
    return sync.table.read()


def cart_funnel_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Views, adds, removes and add rate per day, country and category after a sync."""
    table = cart_current_day_sync(spark, tables)
    views = F.sum("Product_Detail_Views")
    funnel = table.groupBy("Date", "Country", "Product_Category").agg(
        views.alias("views"),
        F.sum("Product_Adds_to_Cart").alias("adds"),
        F.sum("Product_Removes_From_Cart").alias("removes"),
        F.sum(F.coalesce("Quantity_Added_to_Cart", F.lit(0))).alias("quantity_added"),
    )
    rate = F.when(F.col("views") != 0, F.col("adds") / F.col("views"))
    return funnel.withColumn("add_rate", rate)


def cart_sync_backfill(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Replay a sync at every export time in order from the current table; returns the final table."""
    configure(spark)
    sync = CartSync(spark, out or workspace(spark, "cart_sync_backfill"))
    sync.start_from(table_path(tables, "cart_state"))
    sync.catch_up(_exports(spark, tables))
    return sync.table.read()


def cart_sync_restart(
    spark: SparkSession,
    tables: str,
    stop_after: dt.datetime | str = "2024-03-27 12:00:00",
    out: str | None = None,
) -> DataFrame:
    """Sync up to ``stop_after``, stop, then resume in a fresh job from the saved state."""
    configure(spark)
    root = out or workspace(spark, "cart_sync_restart")
    first = CartSync(spark, root)
    first.start_from(table_path(tables, "cart_state"))
    first.catch_up(_exports(spark, tables), until=timekeys.epoch_seconds(stop_after))
    resumed = CartSync(spark, root)
    resumed.start_from(table_path(tables, "cart_state"))
    resumed.catch_up(_exports(spark, tables))
    return resumed.table.read()


def cart_state_database_read(
    spark: SparkSession,
    tables: str,
    url: str,
    properties: dict[str, str],
    table: str = "cart_state",
    readers: int = 8,
) -> DataFrame:
    """Load the cart table into the serving database and read it back in ``readers`` ranges of ``Date``."""
    from hitweave.sources.jdbc import serve_and_read_back

    configure(spark)
    return serve_and_read_back(_state(spark, tables), url, table, properties, "Date", readers)


def cart_csv_round_trip(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the cart exports as CSV with a header and read them back unchanged."""
    configure(spark)
    path = out or workspace(spark, "cart_csv")
    write_csv(_exports(spark, tables), path, header=True)
    return read_csv(spark, path, ct.EXPORT_SCHEMA, header=True)


# --- Reference SQL (DuckDB dialect) over tables registered by export name ---

_CART = ", ".join(ct.CART_COLUMNS)
_EXPORT = ", ".join(ct.EXPORT_COLUMNS)
_KEY_MATCH = " AND ".join(f"b.{k} = s.{k}" for k in ct.UPSERT_KEYS)
_LISTED = ", ".join(f"'{c}'" for c in ct.RETENTION_COUNTRIES)

_BATCH_SQL = """
SELECT DISTINCT e.* FROM cart_exports e
JOIN (SELECT property, max(export_id) AS m FROM cart_exports GROUP BY property) n
  ON e.property = n.property AND e.export_id = n.m
{where}
"""

CART_EXPORT_DISTINCT_SQL = f"SELECT {_EXPORT}, count(*) AS copies FROM cart_exports GROUP BY ALL"

CART_QUANTITY_FILL_SQL = f"""
SELECT * REPLACE (coalesce(Quantity_Added_to_Cart, 0) AS Quantity_Added_to_Cart) FROM cart_exports
"""

CART_HIGH_WATER_MARK_SQL = """
WITH n AS (SELECT property, max(export_id) AS mark, count(DISTINCT export_id) AS exports
           FROM cart_exports GROUP BY property)
SELECT n.property, n.mark, n.exports,
  (SELECT count(*) FROM cart_exports e WHERE e.property = n.property AND e.export_id = n.mark) AS newest_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM cart_exports e
     WHERE e.property = n.property AND e.export_id = n.mark)) AS newest_distinct
FROM n
"""

LATEST_CART_EXPORT_SQL = f"SELECT {_EXPORT} FROM ({_BATCH_SQL.format(where="WHERE e.property = 'LAM'")})"

NEXT_CART_BATCH_SQL = f"SELECT {_EXPORT} FROM ({_BATCH_SQL.format(where='')})"

NEWEST_EXPORTS_UNION_SQL = NEXT_CART_BATCH_SQL

CART_STAGING_LOAD_SQL = f"SELECT export_id, {_CART} FROM ({_BATCH_SQL.format(where='')})"

CART_KEYS_REPLACED_SQL = f"""
SELECT s.* FROM cart_state s
WHERE EXISTS (SELECT 1 FROM ({_BATCH_SQL.format(where='')}) b WHERE {_KEY_MATCH})
"""

_MERGED_SQL = f"""
SELECT {_CART} FROM cart_state s
WHERE NOT EXISTS (SELECT 1 FROM ({{batch}}) b WHERE {_KEY_MATCH})
UNION ALL
SELECT {_CART} FROM ({{batch}})
"""

CART_UPSERT_SQL = _MERGED_SQL.format(batch=_BATCH_SQL.format(where="WHERE e.property = 'LAM'"))

_TRIM_SQL = f"""
SELECT m.* FROM ({{source}}) m
LEFT JOIN (SELECT Country, max(Date) AS d FROM ({{source}}) WHERE Country IN ({_LISTED}) GROUP BY Country) n
  USING (Country)
WHERE NOT coalesce(m.Date < n.d, false)
"""

CART_KEEP_LATEST_DATE_SQL = _TRIM_SQL.format(source="SELECT * FROM cart_state")

LATEST_CART_DATE_PER_COUNTRY_SQL = """
SELECT Country, max(Date) AS latest_date, count(*) AS rows,
  count(*) FILTER (WHERE Date < (SELECT max(Date) FROM cart_state c2 WHERE c2.Country = c.Country)) AS older_rows
FROM cart_state c GROUP BY Country
"""

CART_STATE_CHANGE_REPORT_SQL = f"""
WITH sides AS (
  SELECT {", ".join(ct.UPSERT_KEYS)}, 1 AS s, 0 AS b FROM cart_state
  UNION ALL
  SELECT {", ".join(ct.UPSERT_KEYS)}, 0 AS s, 1 AS b FROM ({_BATCH_SQL.format(where='')}))
SELECT *, state_rows > 0 AND batch_rows > 0
  AND {" AND ".join(f"{k} IS NOT NULL" for k in ct.UPSERT_KEYS)} AS replaced
FROM (SELECT {", ".join(ct.UPSERT_KEYS)}, sum(s) AS state_rows, sum(b) AS batch_rows
      FROM sides GROUP BY ALL)
"""

CART_CURRENT_DAY_SYNC_SQL = _TRIM_SQL.format(source=_MERGED_SQL.format(batch=_BATCH_SQL.format(where="")))

CART_FUNNEL_BY_CATEGORY_SQL = f"""
SELECT Date, Country, Product_Category, sum(Product_Detail_Views) AS views,
  sum(Product_Adds_to_Cart) AS adds, sum(Product_Removes_From_Cart) AS removes,
  sum(coalesce(Quantity_Added_to_Cart, 0)) AS quantity_added,
  CASE WHEN sum(Product_Detail_Views) <> 0 THEN sum(Product_Adds_to_Cart) / sum(Product_Detail_Views) END AS add_rate
FROM ({CART_CURRENT_DAY_SYNC_SQL}) GROUP BY ALL
"""

CART_CSV_ROUND_TRIP_SQL = "SELECT * FROM cart_exports"
