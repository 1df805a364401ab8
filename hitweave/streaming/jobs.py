"""Structured Streaming versions of the incremental jobs.

Every job reads files as they land in a folder (one file per export or per
daily shard, say), keeps its progress in a checkpoint folder, and gives the
same final result however the files are grouped into micro-batches.
Writes that Spark's own sinks cannot make exactly-once go through
``foreachBatch`` into versioned tables whose commits carry the micro-batch
id, so a replayed batch is recognised and skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hitweave.functions import params
from hitweave.operators import cart as ct
from hitweave.operators import ledger as lg
from hitweave.operators import reconcile as rc
from hitweave.operators import sessions as sess
from hitweave.plans.cart_sync import CartSync
from hitweave.session import configure
from hitweave.sources.state import VersionedTable
from hitweave.sources.tables import SCHEMAS

SECONDS_PER_DAY = 86_400
# First-seen state of one transaction hour is held in so many groups.
PARTS_OF_AN_HOUR = 16
# Append-only stream tables are rewritten into one folder past this many folders.
MAX_SEGMENTS = 64
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``folder``, oldest first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _keep_state_on_disk(spark: SparkSession) -> None:
    """Use RocksDB for state, unless the session names a state store already."""
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)


def _run(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run_with_state(
    spark: SparkSession, stream_writer, checkpoint: str, available_now: bool, state_partitions: int | None
) -> StreamingQuery:
    """Start a query that keeps state, in ``state_partitions`` parts (two per core if not given).

    Every micro-batch opens and commits every part, however few rows it has. The
    number is fixed when a checkpoint is first used; a restart keeps it.
    """
    _keep_state_on_disk(spark)
    before = spark.conf.get(PARTITIONS_SETTING)
    spark.conf.set(PARTITIONS_SETTING, state_partitions or 2 * spark.sparkContext.defaultParallelism)
    try:
        return _run(stream_writer, checkpoint, available_now)  # the query copies the settings when it starts
    finally:
        spark.conf.set(PARTITIONS_SETTING, before)


# --- cart exports applied to the current-day cart table ---------------------


def cart_sync_stream(
    spark: SparkSession,
    exports_folder: str,
    state_root: str,
    initial_table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply cart export files to the cart table as they arrive.

    Each micro-batch is a sync of every export in it, in export order, from
    the table and marks the previous batch committed. A replayed batch id is
    already committed and is skipped; an export at or below its property's
    mark is ignored, as in the batch sync.
    """
    configure(spark)
    sync = CartSync(spark, state_root)
    sync.start_from(initial_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        # Not the session of the batch, which plans without adaptive execution.
        sync.catch_up(rows, run=batch_id)
        rows.unpersist()

    stream = file_stream(spark, exports_folder, ct.EXPORT_SCHEMA, files_per_batch)
    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


# --- first-seen ledger rows from a stream of snapshot exports ---------------


def first_seen_rows(snapshots: DataFrame, horizon_days: int = lg.RETENTION_DAYS) -> DataFrame:
    """Ledger rows of a stream, each the first time that its transaction minute and amount appear.

    The entries of one transaction hour are dealt over ``PARTS_OF_AN_HOUR`` groups. The state
    of a group names the entries seen and lasts until event time is ``horizon_days`` past
    its newest export. Within a micro-batch the first-seen rule decides: the earliest export,
    then a known amount, which ``dropDuplicatesWithinWatermark`` cannot tell apart.
    """
    amount = lg.revenue_or_zero().alias("amount")
    timed = snapshots.withColumns({
        "exported": F.timestamp_seconds("export_id"),
        "unknown": F.col("revenue").isNull(),
        "entry": F.to_json(F.struct(*lg.ENTRY_KEYS, amount)),  # has no line breaks, and leaves out NULLs
    }).withColumn("part_of_hour", F.pmod(F.xxhash64("entry"), F.lit(PARTS_OF_AN_HOUR)))
    timed = timed.withWatermark("exported", f"{horizon_days} days")

    def first(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        newest, seen = state.get if state.exists else (0, "")
        known = set(seen.split("\n")) if seen else set()
        new = None
        for part in rows:
            newest = max(newest, int(part["export_id"].max()))
            part = part[~part["entry"].isin(known)] if known else part
            new = part if new is None else pd.concat([new, part])
            new = new.sort_values(["export_id", "unknown"]).drop_duplicates("entry")
        if new is not None and len(new):
            yield new[lg.LEDGER_COLUMNS]
            seen = "\n".join([*known, *new["entry"]])
        state.update((newest, seen))
        state.setTimeoutTimestamp(max(newest * 1000, state.getCurrentWatermarkMs()) + 1)

    return timed.groupBy("hour_of_the_day", "part_of_hour").applyInPandasWithState(
        first, lg.LEDGER_SCHEMA, "newest long, seen string", "append", GroupStateTimeout.EventTimeTimeout
    )


def first_seen_stream(
    spark: SparkSession,
    snapshots_folder: str,
    out: str,
    checkpoint: str,
    horizon_days: int = lg.RETENTION_DAYS,
    files_per_batch: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write first-seen ledger rows to Parquet at ``out`` as snapshot exports arrive, each exactly once."""
    configure(spark)
    stream = file_stream(spark, snapshots_folder, f"days_back int, {lg.LEDGER_SCHEMA}", files_per_batch)
    writer = first_seen_rows(stream, horizon_days).writeStream.outputMode("append").format("parquet")
    return _run_with_state(spark, writer.option("path", out), checkpoint, available_now, state_partitions)


# --- one-minute purchase revenue, emitted when each minute closes -----------


def revenue_by_minute(events: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Purchase revenue per one-minute UTC window, country and transaction.

    Every event, not only purchases, moves event time forward, so minutes
    close even when purchases are sparse. The optimizer pushes filters that
    do not read the event-time column below the watermark, which would leave
    only purchases to move it; the purchase test therefore goes through the
    event time. A window is emitted once its end passes the watermark and is
    never revised.
    """
    timed = events.withColumn("event_time", F.timestamp_micros("event_timestamp")).withWatermark(
        "event_time", lateness
    )
    name_after_watermark = F.when(F.col("event_time").isNotNull(), F.col("event_name"))
    bought = timed.where(name_after_watermark == F.lit("purchase")).select(
        "event_time",
        params.event_param("event_params", params.PURCHASE_COUNTRY).alias("Country"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        rc.usd_revenue_decimal(F.col("ecommerce.purchase_revenue_in_usd")).alias("revenue"),
    )
    windows = bought.groupBy(F.window("event_time", "1 minute"), "Country", "transaction_id").agg(
        F.sum("revenue").cast("decimal(18,6)").alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return windows.select(
        F.col("window.start").alias("window_start"), "Country", "transaction_id", "revenue", "purchases"
    )


def revenue_by_minute_stream(
    spark: SparkSession,
    events_folder: str,
    out: str,
    checkpoint: str,
    lateness: str = "3 days",
    files_per_batch: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write closed revenue minutes to Parquet at ``out``; the file sink log makes it exactly-once.

    Open windows of up to ``lateness`` of traffic are state; unless the session
    names a state store already, they are kept in RocksDB on local disk (with
    checkpointed changes) rather than on the JVM heap.
    """
    configure(spark)
    events = file_stream(spark, events_folder, SCHEMAS["web_events"], files_per_batch)
    writer = revenue_by_minute(events, lateness).writeStream.outputMode("append").format("parquet")
    return _run_with_state(spark, writer.option("path", out), checkpoint, available_now, state_partitions)


# --- the country view kept current as daily shards arrive -------------------


class DayTable:
    """Event rows in one folder per session start day.

    A null row stands in every folder, so that a day whose rows are all gone
    is still replaced.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        try:
            rows = self.spark.read.schema(f"{self.schema}, session_day bigint").parquet(self.path)
        except Exception as err:  # a missing folder means that no day is written yet
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], self.schema)
            raise
        return rows.where(F.col("event_id").isNotNull()).drop("session_day")

    def replace_days(self, rows: DataFrame, days: list[int]) -> None:
        """Make ``rows`` (with ``session_day``) all there is of ``days``; other days keep their files."""
        marks = self.spark.createDataFrame([(day,) for day in days], "session_day bigint")
        written = rows.unionByName(marks, allowMissingColumns=True)
        writer = written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("session_day").parquet(self.path)


class IncrementalCountryView:
    """The country view of one region and country, updated batch by batch.

    Events and view are laid out by the day on which their session started. All
    events of a session are in one day, so a batch reads the history of
    the days it has events for and replaces these days of the view. Each
    batch writes its own history folder; a replayed batch writes the same again.
    """

    def __init__(
        self, spark: SparkSession, root: str, zones: DataFrame, region: str, country: str, start: str
    ):
        self.spark = spark
        self.history = f"{root}/history"
        schema = SCHEMAS["web_events"]
        self.view = DayTable(
            spark, f"{root}/view", f"{schema}, visitStartTime bigint, Country string, Local_Date date, UTC_Date date"
        )
        self.zones = zones.where(F.col("region") == F.lit(region))
        self.region = region
        self.country = country
        self.start = start

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        started = params.session_id("event_params")
        wanted = (
            (F.col("region") == F.lit(self.region)) & (F.col("shard") >= F.lit(self.start))
            & F.col("user_pseudo_id").isNotNull() & started.isNotNull()
        )
        day = F.floor(started / SECONDS_PER_DAY)
        rows = batch.where(wanted).withColumn("session_day", day)
        folder = f"{self.history}/batch={batch_id}"
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("session_day").parquet(folder)
        schema = f"{SCHEMAS['web_events']}, session_day bigint, batch bigint"
        history = self.spark.read.schema(schema).parquet(self.history)
        new = history.where(F.col("batch") == F.lit(batch_id)).select("session_day").distinct()
        days = [r["session_day"] for r in new.collect()]  # a batch touches a few days
        if not days:
            return
        affected = history.where(F.col("session_day").isin(days)).drop("session_day", "batch")
        rebuilt = sess.country_view(affected, self.zones, country=self.country)
        self.view.replace_days(
            rebuilt.withColumn("session_day", F.floor(F.col("visitStartTime") / SECONDS_PER_DAY)), days
        )


def country_view_stream(
    spark: SparkSession,
    events_folder: str,
    zones: DataFrame,
    root: str,
    checkpoint: str,
    region: str = "LAM",
    country: str = "us",
    start: str = "20230603",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the country view at ``root`` current while event files from shard ``start`` on arrive."""
    configure(spark)
    view = IncrementalCountryView(spark, root, zones, region, country, start)
    stream = file_stream(spark, events_folder, SCHEMAS["web_events"], files_per_batch)
    return _run(stream.writeStream.foreachBatch(view.apply), checkpoint, available_now)
