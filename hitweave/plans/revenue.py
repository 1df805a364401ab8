"""Revenue jobs: purchases, the revenue ledger with its clean copy and alerts, reconciliation.

The revenue check runs every half hour. It stages the newest snapshot of
yesterday's view (the day-before view at day rollover), withholds the
still-open newest minute, appends the rest to the ledger, rebuilds the
deduplicated clean copy when it grew, and raises alerts for negative
revenue. Reconciliation finds purchases of the final daily event export
that the ledger lacks.
"""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.functions import params, timekeys
from hitweave.operators import ledger as lg
from hitweave.operators import reconcile as rc
from hitweave.operators.common import tag, union_all
from hitweave.session import configure, shared_root, workspace
from hitweave.sources.shards import shard_counts, shard_landed
from hitweave.sources.state import VersionedTable
from hitweave.sources.tables import read_table, table_path

SNAPSHOT_SCHEMA = f"days_back int, {lg.LEDGER_SCHEMA}"
OUTPUT_COLUMNS = ["output", *lg.LEDGER_COLUMNS]
FINDINGS_SCHEMA = (
    "hour_of_the_day string, minute int, Country string, transaction_id string, revenue decimal(18,6)"
)


class RevenueLedger:
    """The ledger, its clean copy, the alerts and the audit copy under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.ledger = VersionedTable(spark, f"{root}/ledger", lg.LEDGER_SCHEMA)
        self.clean = VersionedTable(spark, f"{root}/clean", lg.LEDGER_SCHEMA)
        self.alerts = VersionedTable(spark, f"{root}/alerts", lg.LEDGER_SCHEMA)
        self.audit = VersionedTable(spark, f"{root}/audit", SNAPSHOT_SCHEMA)

    def refresh(
        self,
        snapshots: DataFrame,
        now: dt.datetime | str,
        rollover: str = "minute",
        retention_days: int = lg.RETENTION_DAYS,
    ) -> dict:
        """One run of the revenue check at ``now``; returns what it did.

        A retry of the same run does not append again, but rebuilds the clean copy and alerts.
        """
        run = timekeys.epoch_seconds(now)
        staged = lg.stage_snapshot(snapshots, now, rollover).persist()
        rolled = timekeys.is_day_rollover(now, rollover)
        closed = lg.hold_back(staged).select(*lg.LEDGER_COLUMNS)
        if rolled:
            # Expiry and the append become one rewrite of the ledger.
            cutoff = timekeys.retention_cutoff(timekeys.as_utc_datetime(now).date(), retention_days)
            self.ledger.replace(lg.expire(self.ledger.read(), cutoff).unionByName(closed), run=run)
            self.clean.replace(lg.expire(self.clean.read(), cutoff))
        else:
            self.ledger.append(closed, run=run)
        candidate = lg.first_seen(self.ledger.read()).persist()
        grown = candidate.count() > self.clean.read().count()
        if grown:
            self.clean.replace(lg.absolute(candidate))
            self.alerts.append(lg.new_rows_only(lg.negative(candidate), self.alerts.read()))
        candidate.unpersist()
        staged.unpersist()
        return {"rollover": rolled, "published": grown}

    def audited_refresh(self, snapshots: DataFrame, now: dt.datetime | str) -> None:
        """Trial variant: rollover is all of hour 0, the delay is the clock minute modulo 30,
        every staged row is copied to the audit table, and nothing expires or is deduplicated. A retry appends nothing."""
        run = timekeys.epoch_seconds(now)
        staged = lg.stage_snapshot(snapshots, now, rollover="hour").persist()
        delay = timekeys.as_utc_datetime(now).minute % 30
        self.ledger.append(lg.hold_back(staged, delay).select(*lg.LEDGER_COLUMNS), run=run)
        self.audit.append(staged.select("days_back", *lg.LEDGER_COLUMNS), run=run)
        staged.unpersist()

    def tagged(self) -> DataFrame:
        return union_all(
            [
                tag(self.ledger.read().select(*lg.LEDGER_COLUMNS), "output", "ledger"),
                tag(self.clean.read().select(*lg.LEDGER_COLUMNS), "output", "clean"),
                tag(self.alerts.read().select(*lg.LEDGER_COLUMNS), "output", "alert"),
            ]
        )


def _snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "revenue_snapshots")


def revenue_ledger_refresh(
    spark: SparkSession, tables: str, now: dt.datetime | str = "2024-03-29 00:00:00", out: str | None = None
) -> DataFrame:
    """One revenue check over the existing ledger; returns ledger, clean and alert rows."""
    configure(spark)
    book = RevenueLedger(spark, out or workspace(spark, "revenue_ledger"))
    book.ledger.adopt([table_path(tables, "revenue_ledger")])
    book.refresh(_snapshots(spark, tables), now)
    return book.tagged()


def audited_revenue_ledger(
    spark: SparkSession, tables: str, now: dt.datetime | str = "2024-03-28 00:17:00", out: str | None = None
) -> DataFrame:
    """Trial revenue check; returns the new ledger and the audit copy of the staged rows."""
    configure(spark)
    book = RevenueLedger(spark, out or workspace(spark, "audited_revenue_ledger"))
    book.ledger.adopt([table_path(tables, "revenue_ledger")])
    book.audited_refresh(_snapshots(spark, tables), now)
    return union_all(
        [
            tag(book.ledger.read().select(*lg.LEDGER_COLUMNS), "output", "ledger"),
            tag(book.audit.read().select(*lg.LEDGER_COLUMNS), "output", "audit"),
        ]
    )


def replay_schedule(
    snapshots: DataFrame, rollover: str = "minute", retention_days: int = lg.RETENTION_DAYS
) -> DataFrame:
    """What a revenue check at every export time stages, and when those rows expire.

    One row per run time ``run``: the ``export_id`` and ``days_back`` it
    stages (the newest export of the chosen view not after ``run``), and
    ``expires_at``, the first later rollover run whose retention cutoff is
    past that export, or NULL. Only the list of exports is collected; it
    grows by 48 rows a day whatever the data volume.
    """
    spark = snapshots.sparkSession
    exports = snapshots.select("export_id", "days_back").distinct().collect()
    views: dict[int, list[int]] = {}
    for row in exports:
        views.setdefault(row["days_back"], []).append(row["export_id"])
    for ids in views.values():
        ids.sort()
    runs = sorted({row["export_id"] for row in exports})

    def moment(seconds: int) -> dt.datetime:
        return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)

    rollovers = [t for t in runs if timekeys.is_day_rollover(moment(t), rollover)]
    cutoffs = [timekeys.retention_cutoff(moment(s).date(), retention_days) for s in rollovers]
    plan = []
    for t in runs:
        days_back = lg.staged_days_back(moment(t), rollover)
        ids = views.get(days_back, [])
        pos = bisect.bisect_right(ids, t)
        if pos == 0:
            continue
        staged = ids[pos - 1]
        first_after = bisect.bisect_right(rollovers, t)
        first_past = bisect.bisect_right(cutoffs, staged)
        at = max(first_after, first_past)
        plan.append((t, staged, days_back, rollovers[at] if at < len(rollovers) else None))
    return spark.createDataFrame(plan, "run bigint, export_id bigint, days_back int, expires_at bigint")


def backfill_ledger(
    snapshots: DataFrame, rollover: str = "minute", retention_days: int = lg.RETENTION_DAYS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final ledger, clean copy and alerts after a revenue check at every export time.

    Equivalent to running ``RevenueLedger.refresh`` at each export time in
    order from empty tables, but computed in one pass:

    * every row a run appends is a held-back row of the export it stages,
      tagged with the run and the run at which retention drops it;
    * the final ledger is the appended rows never dropped;
    * the clean copy always equals the first-seen rows of the ledger after a
      run (a run that changes any entry's first row also grows the entry
      count, so the copy is republished), hence the final clean copy is the
      first-seen of the final ledger;
    * the alerts are every distinct negative first-seen row the ledger had
      after any run.
    """
    spark = snapshots.sparkSession
    schedule = replay_schedule(snapshots, rollover, retention_days)
    held = lg.hold_back(snapshots)
    # Three results read the appended rows; write them once to the shared
    # checkpoint folder rather than recompute the staging for each.
    shared_root(spark)
    appended = held.join(schedule, ["export_id", "days_back"], "inner").checkpoint(eager=True)
    ledger = appended.where(F.col("expires_at").isNull()).select(*lg.LEDGER_COLUMNS)
    clean = lg.absolute(lg.first_seen(ledger))
    return ledger, clean, _replayed_alerts(appended)


def _replayed_alerts(appended: DataFrame) -> DataFrame:
    """Negative rows that were their entry's first seen row after some run.

    An entry's versions are taken by export. Each is in the ledger from its
    ``run`` until it expires, and comes first at some time unless earlier
    exports were there all that while. Versions of one entry are at most as many
    as the exports that hold it, whatever the data volume.
    """
    never = F.lit(2**62)
    version = F.struct("export_id", F.col("run").alias("since"), F.coalesce("expires_at", never).alias("until"))
    # An entry's rows share one amount, so only negative rows can raise alerts.
    entries = lg.negative(appended).groupBy(*lg.ENTRY_KEYS, "revenue").agg(
        F.array_sort(F.collect_set(version)).alias("_versions")
    )

    def step(acc: Column, new: Column) -> Column:
        meets = lambda old: (old["since"] <= new["until"]) & (new["since"] <= old["until"])
        met = F.filter(acc["taken"], meets)
        whole = F.struct(
            F.least(new["since"], F.array_min(met["since"])).alias("since"),
            F.greatest(new["until"], F.array_max(met["until"])).alias("until"),
        )
        hidden = F.exists(met, lambda old: (old["since"] <= new["since"]) & (new["until"] <= old["until"]))
        return F.struct(
            F.array_append(F.filter(acc["taken"], lambda old: ~meets(old)), whole).alias("taken"),
            F.when(hidden, acc["firsts"]).otherwise(F.array_append(acc["firsts"], new["export_id"])).alias("firsts"),
        )

    # Times taken by earlier exports, as spans that do not meet, and the exports that came first.
    start = F.struct(
        F.array().cast("array<struct<since:bigint,until:bigint>>").alias("taken"),
        F.array().cast("array<bigint>").alias("firsts"),
    )
    firsts = F.aggregate("_versions", start, step, lambda acc: F.array_distinct(acc["firsts"]))
    return entries.withColumn("export_id", F.explode(firsts)).select(*lg.LEDGER_COLUMNS)


def revenue_ledger_backfill(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Ledger, clean copy and alerts after replaying the revenue check at every export time.

    The final tables are written to ``out`` and read back.
    """
    configure(spark)
    ledger, clean, alerts = backfill_ledger(_snapshots(spark, tables))
    book = RevenueLedger(spark, out or workspace(spark, "revenue_ledger_backfill"))
    book.ledger.replace(ledger)
    book.clean.replace(clean)
    book.alerts.replace(alerts)
    return book.tagged()


def stage_revenue_snapshot(
    spark: SparkSession,
    tables: str,
    nows: tuple[str, ...] = ("2024-03-28 00:00:00", "2024-03-28 13:47:00"),
) -> DataFrame:
    """The snapshot rows each run time ``now`` would stage, with that ``now``."""
    configure(spark)
    snapshots = _snapshots(spark, tables)
    frames = []
    for now in nows:
        staged = lg.stage_snapshot(snapshots, now)
        moment = timekeys.as_utc_datetime(now).replace(tzinfo=None)
        frames.append(staged.select(F.lit(moment).cast("timestamp").alias("now"), *lg.SNAPSHOT_COLUMNS))
    return union_all(frames)


def snapshot_hold_back(spark: SparkSession, tables: str, delay_minutes: int = 0) -> DataFrame:
    """Snapshot rows without each export's newest (still open) minutes."""
    configure(spark)
    return lg.hold_back(_snapshots(spark, tables), delay_minutes).select(*lg.SNAPSHOT_COLUMNS)


def snapshot_latest_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Newest transaction minute and row count of each snapshot export."""
    configure(spark)
    return lg.latest_minute(_snapshots(spark, tables))


def ledger_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """The deduplicated ledger: earliest export of each transaction minute and amount."""
    configure(spark)
    return lg.first_seen(read_table(spark, tables, "revenue_ledger"))


def negative_revenue_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated ledger rows with negative revenue, sign kept."""
    configure(spark)
    return lg.negative(lg.first_seen(read_table(spark, tables, "revenue_ledger")))


def ledger_expire(spark: SparkSession, tables: str, as_of: dt.date | str = "2024-03-29") -> DataFrame:
    """The ledger without rows exported before midnight seven days back."""
    configure(spark)
    cutoff = timekeys.retention_cutoff(as_of, lg.RETENTION_DAYS)
    return lg.expire(read_table(spark, tables, "revenue_ledger"), cutoff)


def ledger_publish_if_grown(
    spark: SparkSession, tables: str, current_as_of: dt.datetime | str = "2024-03-20 00:00:00"
) -> DataFrame:
    """Publish the rebuilt clean copy only if it has strictly more rows than the current one."""
    configure(spark)
    ledger = read_table(spark, tables, "revenue_ledger")
    limit = timekeys.epoch_seconds(current_as_of)
    current = lg.absolute(lg.first_seen(ledger.where(F.col("export_id") <= F.lit(limit))))
    candidate = lg.first_seen(ledger)
    published = candidate.count() > current.count()
    chosen = lg.absolute(candidate) if published else current
    return chosen.select(F.lit(published).alias("published"), *lg.LEDGER_COLUMNS)


def purchase_events(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase events with transaction id, revenue and purchase country."""
    configure(spark)
    events = read_table(spark, tables, "web_events")
    return rc.purchases(events).select(
        "event_id", "shard", "event_timestamp", "user_pseudo_id",
        params.event_param("event_params", params.PURCHASE_COUNTRY).alias("Country"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
    )


def purchase_revenue_by_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase revenue per hour key, minute, country and transaction, all shards."""
    configure(spark)
    return rc.purchase_minutes(read_table(spark, tables, "web_events"))


def _revenue_totals(df: DataFrame, keys: list, *extra) -> DataFrame:
    """Purchases, distinct transactions, positive revenue and refunds per ``keys``."""
    rev = F.col("revenue_usd")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.coalesce(F.sum(F.when(rev > 0, rev)), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(rev < 0, rev)), F.lit(0.0)).alias("refunds"),
        *extra,
    )


def daily_revenue_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, refunds, purchases and transactions per purchase country and UTC day."""
    configure(spark)
    bought = purchase_events(spark, tables).withColumn(
        "day", timekeys.utc_date_of_micros("event_timestamp")
    )
    missing = F.count_if(F.col("revenue_usd").isNull()).alias("missing_revenue")
    return _revenue_totals(bought, ["day", "Country"], missing)


def visitor_purchase_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases, transactions, revenue and refunds per visitor."""
    configure(spark)
    return _revenue_totals(purchase_events(spark, tables), ["user_pseudo_id"])


def approx_revenue_quantiles_by_country(
    spark: SparkSession, tables: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase revenue per country.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most 1/``accuracy`` of the group size) and merges summaries map-side.
    """
    configure(spark)
    values = purchase_events(spark, tables).where(F.col("revenue_usd").isNotNull())
    q = F.percentile_approx("revenue_usd", [0.5, 0.9, 0.99], accuracy)
    out = values.groupBy("Country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "Country", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def latest_daily_shard_from_log(spark: SparkSession, tables: str) -> DataFrame:
    """Per dataset, the day of the newest final daily event table in the audit log."""
    configure(spark)
    return rc.latest_daily_shard(read_table(spark, tables, "export_audit_log"))


def shard_if_landed(
    spark: SparkSession, tables: str, days: tuple[str, ...] = ("20240301", "20240328", "20240405")
) -> DataFrame:
    """Whether each named day of the event export has landed, and its row counts."""
    configure(spark)
    return shard_counts(read_table(spark, tables, "web_events"), list(days))


def missing_transactions(
    spark: SparkSession, tables: str, dataset: str = rc.AUDIT_DATASET
) -> DataFrame | None:
    """Purchase minute rows of the newest final daily shard that the ledger lacks.

    Returns None when the audit log names no day or that day has not landed.
    """
    log = read_table(spark, tables, "export_audit_log").where(F.col("dataset_id") == F.lit(dataset))
    newest = rc.latest_daily_shard(log).first()
    if newest is None:
        return None
    events = read_table(spark, tables, "web_events")
    if not shard_landed(events, newest["day"]):
        return None
    day_events = events.where(F.col("shard") == F.lit(newest["day"]))
    ledger = read_table(spark, tables, "revenue_ledger")
    # A match needs an equal hour key, whose day is an event_date of the shard's
    # purchases (a handful of days), so only that key range of the ledger is read.
    days = rc.purchases(day_events).agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    if days["lo"] is not None:
        key = F.col("hour_of_the_day")
        ledger = ledger.where((key >= F.lit(days["lo"])) & (key <= F.lit(days["hi"] + "\uffff")))
    return rc.find_missing(rc.purchase_minutes(day_events), ledger)


def missing_transactions_check(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Reconcile the newest final daily export with the ledger.

    New findings are appended to the missing-transactions table at ``out``,
    skipping rows reported before; nothing happens when the day has not
    landed. Returns this run's findings by hour, minute and country.
    """
    configure(spark)
    found = missing_transactions(spark, tables)
    if found is None:
        return spark.createDataFrame([], FINDINGS_SCHEMA)
    shared_root(spark)
    found = found.checkpoint()
    columns = list(rc.MINUTE_KEYS) + ["revenue"]
    reported = VersionedTable(spark, out or workspace(spark, "missing_transactions"), FINDINGS_SCHEMA)
    reported.append(lg.new_rows_only(found, reported.read(), columns))
    return found.orderBy("hour_of_the_day", "minute", "Country")


def ledger_vs_events_daily_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: purchase minute rows and revenue on each side, and the rows reported missing."""
    configure(spark)
    events = read_table(spark, tables, "web_events")
    ledger = read_table(spark, tables, "revenue_ledger")
    day = F.substring("hour_of_the_day", 1, 8)
    event_side = rc.purchase_minutes(events).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("event_rows"), F.sum("revenue").alias("event_revenue")
    )
    ledger_side = lg.first_seen(ledger).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum(lg.revenue_or_zero()).alias("ledger_revenue")
    )
    by_shard = rc.purchase_minutes(events, extra_keys=["shard"])
    missing = rc.find_missing(by_shard, ledger).groupBy(F.col("shard").alias("day")).agg(
        F.count(F.lit(1)).alias("missing")
    )
    joined = event_side.join(ledger_side, "day", "full").join(missing, "day", "full")
    zero = F.lit(0).cast("decimal(28,6)")
    return joined.select(
        "day",
        F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
        F.coalesce(F.col("event_revenue").cast("decimal(28,6)"), zero).alias("event_revenue"),
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce(F.col("ledger_revenue").cast("decimal(28,6)"), zero).alias("ledger_revenue"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
    )


# --- Reference SQL (DuckDB dialect) over tables registered by export name ---

_V1_SQL = "list_filter(event_params, lambda p: p.key = 'v1')[1].value.string_value"
_MINUTE_TIME_SQL = "strptime(hour_of_the_day || lpad(CAST(minute AS VARCHAR), 2, '0'), '%Y%m%d%H%M')"

PURCHASE_EVENTS_SQL = f"""
SELECT event_id, shard, event_timestamp, user_pseudo_id, {_V1_SQL} AS Country,
  ecommerce.transaction_id AS transaction_id, ecommerce.purchase_revenue_in_usd AS revenue_usd
FROM web_events WHERE event_name = 'purchase'
"""

_PURCHASE_MINUTES_SQL = f"""
SELECT {{extra}} event_date || lpad(CAST(hour(make_timestamp(event_timestamp)) AS VARCHAR), 2, '0') AS hour_of_the_day,
  CAST(minute(make_timestamp(event_timestamp)) AS INTEGER) AS minute,
  {_V1_SQL} AS Country, ecommerce.transaction_id AS transaction_id,
  CAST(sum(CAST(coalesce(ecommerce.purchase_revenue_in_usd, 0) AS DECIMAL(18,6))) AS DECIMAL(18,6)) AS revenue
FROM web_events WHERE event_name = 'purchase' {{where}}
GROUP BY ALL
"""

PURCHASE_REVENUE_BY_MINUTE_SQL = _PURCHASE_MINUTES_SQL.format(extra="", where="")

DAILY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS day, Country, count(*) AS purchases,
  count(DISTINCT transaction_id) AS transactions,
  coalesce(sum(revenue_usd) FILTER (WHERE revenue_usd > 0), 0) AS revenue,
  coalesce(sum(revenue_usd) FILTER (WHERE revenue_usd < 0), 0) AS refunds,
  count(*) FILTER (WHERE revenue_usd IS NULL) AS missing_revenue
FROM ({PURCHASE_EVENTS_SQL}) GROUP BY ALL
"""

VISITOR_PURCHASE_TOTALS_SQL = f"""
SELECT user_pseudo_id, count(*) AS purchases, count(DISTINCT transaction_id) AS transactions,
  coalesce(sum(revenue_usd) FILTER (WHERE revenue_usd > 0), 0) AS revenue,
  coalesce(sum(revenue_usd) FILTER (WHERE revenue_usd < 0), 0) AS refunds
FROM ({PURCHASE_EVENTS_SQL}) GROUP BY ALL
"""

# Exact quantile ranks per country; the approximate job is checked against these values.
REVENUE_VALUES_BY_COUNTRY_SQL = f"""
SELECT Country, revenue_usd FROM ({PURCHASE_EVENTS_SQL}) WHERE revenue_usd IS NOT NULL
"""

SNAPSHOT_LATEST_MINUTE_SQL = f"""
SELECT export_id, days_back, max({_MINUTE_TIME_SQL}) AS latest_minute, count(*) AS rows
FROM revenue_snapshots GROUP BY export_id, days_back
"""

_HOLD_BACK_SQL = f"""
SELECT s.days_back, s.export_id, s.hour_of_the_day, s.minute, s.Country, s.transaction_id, s.revenue
FROM {{source}} s JOIN (
  SELECT export_id, days_back, max({_MINUTE_TIME_SQL}) AS latest FROM {{source}} GROUP BY ALL) m
  USING (export_id, days_back)
WHERE strptime(s.hour_of_the_day || lpad(CAST(s.minute AS VARCHAR), 2, '0'), '%Y%m%d%H%M')
      < m.latest - INTERVAL {{delay}} MINUTE
"""

SNAPSHOT_HOLD_BACK_SQL = _HOLD_BACK_SQL.format(source="revenue_snapshots", delay=0)

_STAGED_SQL = """
SELECT * FROM revenue_snapshots WHERE days_back = {b} AND export_id = (
  SELECT max(export_id) FROM revenue_snapshots WHERE days_back = {b} AND export_id <= {limit})
"""

STAGE_REVENUE_SNAPSHOT_SQL = f"""
SELECT TIMESTAMP '2024-03-28 00:00:00' AS now, days_back, export_id, hour_of_the_day, minute,
  Country, transaction_id, revenue
FROM ({_STAGED_SQL.format(b=2, limit=1711584000)})
UNION ALL
SELECT TIMESTAMP '2024-03-28 13:47:00' AS now, days_back, export_id, hour_of_the_day, minute,
  Country, transaction_id, revenue
FROM ({_STAGED_SQL.format(b=1, limit=1711633620)})
"""

_FIRST_SEEN_SQL = """
SELECT export_id, hour_of_the_day, minute, Country, transaction_id, revenue FROM (
  SELECT *, row_number() OVER (
    PARTITION BY hour_of_the_day, minute, Country, transaction_id, coalesce(revenue, 0)
    ORDER BY export_id, revenue IS NULL) AS rn
  FROM {source}) WHERE rn = 1
"""

LEDGER_FIRST_SEEN_SQL = _FIRST_SEEN_SQL.format(source="revenue_ledger")

NEGATIVE_REVENUE_TRANSACTIONS_SQL = f"SELECT * FROM ({LEDGER_FIRST_SEEN_SQL}) WHERE revenue < 0"

# Cutoff: 2024-03-22 00:00:00 UTC, seven days before 2024-03-29.
LEDGER_EXPIRE_SQL = """
SELECT * FROM revenue_ledger WHERE NOT coalesce(export_id < 1711065600, false)
"""

# Current copy: exports up to 2024-03-20 00:00:00 UTC (epoch 1710892800).
LEDGER_PUBLISH_IF_GROWN_SQL = f"""
WITH cur AS ({_FIRST_SEEN_SQL.format(source="(SELECT * FROM revenue_ledger WHERE export_id <= 1710892800)")}),
cand AS ({LEDGER_FIRST_SEEN_SQL}),
grown AS (SELECT (SELECT count(*) FROM cand) > (SELECT count(*) FROM cur) AS g)
SELECT true AS published, export_id, hour_of_the_day, minute, Country, transaction_id, abs(revenue) AS revenue
FROM cand WHERE (SELECT g FROM grown)
UNION ALL
SELECT false AS published, export_id, hour_of_the_day, minute, Country, transaction_id, abs(revenue) AS revenue
FROM cur WHERE NOT (SELECT g FROM grown)
"""

LATEST_DAILY_SHARD_FROM_LOG_SQL = """
WITH d AS (
  SELECT dataset_id, timestamp, string_split(resource_name, '/')[-1] AS seg FROM export_audit_log
  WHERE resource_name IS NOT NULL),
daily AS (
  SELECT dataset_id, timestamp, string_split(seg, '_')[-1] AS day FROM d
  WHERE starts_with(seg, 'events_') AND NOT starts_with(seg, 'events_intraday_'))
SELECT dataset_id, arg_max(day, (timestamp, day)) AS day, max(timestamp) AS logged_at,
  count(*) AS daily_entries
FROM daily GROUP BY dataset_id
"""

SHARD_IF_LANDED_SQL = """
SELECT d.day, count(w.shard) > 0 AS landed, count(w.shard) AS rows,
  count(*) FILTER (WHERE w.event_name = 'purchase') AS purchases
FROM (VALUES ('20240301'), ('20240328'), ('20240405')) d(day)
LEFT JOIN web_events w ON w.shard = d.day GROUP BY d.day
"""

_NEWEST_DAY_SQL = f"""
(SELECT day FROM ({LATEST_DAILY_SHARD_FROM_LOG_SQL}) WHERE dataset_id = 'analytics_300000000')
"""

MISSING_TRANSACTIONS_CHECK_SQL = f"""
SELECT t.* FROM ({_PURCHASE_MINUTES_SQL.format(extra="", where="AND shard = " + _NEWEST_DAY_SQL)}) t
WHERE NOT EXISTS (
  SELECT 1 FROM revenue_ledger l
  WHERE l.revenue IS NOT NULL AND l.hour_of_the_day = t.hour_of_the_day AND l.minute = t.minute
    AND l.Country = t.Country AND l.transaction_id = t.transaction_id)
"""

LEDGER_VS_EVENTS_DAILY_RECONCILIATION_SQL = f"""
WITH ev AS (
  SELECT left(hour_of_the_day, 8) AS day, count(*) AS event_rows, sum(revenue) AS event_revenue
  FROM ({PURCHASE_REVENUE_BY_MINUTE_SQL}) GROUP BY ALL),
led AS (
  SELECT left(hour_of_the_day, 8) AS day, count(*) AS ledger_rows,
    sum(coalesce(revenue, 0)) AS ledger_revenue
  FROM ({LEDGER_FIRST_SEEN_SQL}) GROUP BY ALL),
mis AS (
  SELECT t.shard AS day, count(*) AS missing
  FROM ({_PURCHASE_MINUTES_SQL.format(extra="shard,", where="")}) t
  WHERE NOT EXISTS (
    SELECT 1 FROM revenue_ledger l
    WHERE l.revenue IS NOT NULL AND l.hour_of_the_day = t.hour_of_the_day AND l.minute = t.minute
      AND l.Country = t.Country AND l.transaction_id = t.transaction_id)
  GROUP BY ALL),
days AS (SELECT day FROM ev UNION SELECT day FROM led UNION SELECT day FROM mis)
SELECT days.day, coalesce(event_rows, 0) AS event_rows,
  CAST(coalesce(event_revenue, 0) AS DECIMAL(28,6)) AS event_revenue,
  coalesce(ledger_rows, 0) AS ledger_rows,
  CAST(coalesce(ledger_revenue, 0) AS DECIMAL(28,6)) AS ledger_revenue,
  coalesce(missing, 0) AS missing
FROM days LEFT JOIN ev USING (day) LEFT JOIN led USING (day) LEFT JOIN mis USING (day)
"""

# One check at 2024-03-29 00:00:00 UTC (epoch 1711670400), a rollover: the day-before
# view is staged and ledger rows exported before 2024-03-22 00:00:00 UTC (1711065600) expire.
_REFRESH_LEDGER_SQL = f"""
SELECT export_id, hour_of_the_day, minute, Country, transaction_id, revenue FROM revenue_ledger
WHERE NOT coalesce(export_id < 1711065600, false)
UNION ALL
SELECT export_id, hour_of_the_day, minute, Country, transaction_id, revenue
FROM ({_HOLD_BACK_SQL.format(source="(" + _STAGED_SQL.format(b=2, limit=1711670400) + ")", delay=0)})
"""

REVENUE_LEDGER_REFRESH_SQL = f"""
WITH led AS ({_REFRESH_LEDGER_SQL}), fs AS ({_FIRST_SEEN_SQL.format(source="led")})
SELECT 'ledger' AS output, * FROM led
UNION ALL
SELECT 'clean' AS output, export_id, hour_of_the_day, minute, Country, transaction_id, abs(revenue) FROM fs
UNION ALL
SELECT DISTINCT 'alert' AS output, * FROM fs WHERE revenue < 0
"""

# Trial check at 2024-03-28 00:17:00 UTC (epoch 1711585020): hour 0, so the day-before
# view; delay 17 minutes; no expiry.
AUDITED_REVENUE_LEDGER_SQL = f"""
WITH staged AS ({_STAGED_SQL.format(b=2, limit=1711585020)})
SELECT 'ledger' AS output, export_id, hour_of_the_day, minute, Country, transaction_id, revenue
FROM revenue_ledger
UNION ALL
SELECT 'ledger' AS output, export_id, hour_of_the_day, minute, Country, transaction_id, revenue
FROM ({_HOLD_BACK_SQL.format(source="staged", delay=17)})
UNION ALL
SELECT 'audit' AS output, export_id, hour_of_the_day, minute, Country, transaction_id, revenue FROM staged
"""
