"""Jobs that run again, find nothing new, or lose rows between runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from table_checks import spark_rows, tables_dir

from hitweave.operators import cart as ct
from hitweave.operators import flatten as fl
from hitweave.plans import cart_sync, country_view, flat_tables, revenue, visit_reports
from hitweave.sources.tables import SCHEMAS
from hitweave.streaming import jobs


def test_sync_without_news_leaves_staging_alone(spark, tmp_path):
    tables = tables_dir("sf0.001")
    exports = spark.read.parquet(f"{tables}/cart_exports.parquet")
    sync = cart_sync.CartSync(spark, str(tmp_path))
    sync.start_from(f"{tables}/cart_state.parquet")
    staged = sync.sync_once(exports)
    assert staged > 0 and sync.table.props()["staged_rows"] == staged
    assert sync.sync_once(exports) == 0
    assert sync.staging.read().count() == staged


def _snapshots(spark):
    """Three minutes of purchases in an export of the day before, seen again at midnight."""
    exports = [(1, 1711621800), (2, 1711670400)]  # 2024-03-28 10:30 and 2024-03-29 00:00
    rows = [
        (back, export_id, "2024032809", minute, "us", f"t{minute}", Decimal(minute - 2))
        for back, export_id in exports for minute in (1, 2, 3, 4)
    ]
    return spark.createDataFrame(rows, revenue.SNAPSHOT_SCHEMA)


def test_retried_revenue_check_appends_once(spark, tmp_path):
    snapshots = _snapshots(spark)
    for now in ("2024-03-28 10:30:00", "2024-03-29 00:00:00"):
        book = revenue.RevenueLedger(spark, str(tmp_path / now[11:]))
        book.refresh(snapshots, now)
        once = spark_rows(book.tagged())
        assert once
        book.refresh(snapshots, now)
        revenue.RevenueLedger(spark, str(tmp_path / now[11:])).refresh(snapshots, now)
        assert spark_rows(book.tagged()) == once
    trial = revenue.RevenueLedger(spark, str(tmp_path / "trial"))
    trial.audited_refresh(snapshots, "2024-03-28 11:17:00")
    rows = trial.ledger.read().count(), trial.audit.read().count()
    trial.audited_refresh(snapshots, "2024-03-28 11:17:00")
    assert (trial.ledger.read().count(), trial.audit.read().count()) == rows


def test_clean_copy_stays_when_nothing_grew(spark, tmp_path):
    snapshots = _snapshots(spark)
    book = revenue.RevenueLedger(spark, str(tmp_path))
    now = "2024-03-28 10:30:00"
    assert book.refresh(snapshots, now)["published"]
    version = book.clean.head()["version"]
    assert not book.refresh(snapshots, now)["published"]
    assert book.clean.head()["version"] == version


def test_reload_drops_rows_that_the_shard_no_longer_has(spark, tmp_path):
    tables = tables_dir("sf0.001")
    rows = flat_tables.flat_rows(spark, tables, "hit", "20240328").persist()
    dates = sorted(r["date"] for r in rows.select("date").distinct().collect())
    flat_tables.write_flat_table(rows, str(tmp_path / "t"), shard="20240328")
    kept = rows.where(rows["date"] == dates[-1])
    flat_tables.write_flat_table(kept, str(tmp_path / "t"), shard="20240328")
    back = flat_tables.read_flat_table(spark, str(tmp_path / "t"), "hit", rows.schema)
    assert spark_rows(back) == spark_rows(kept, back.columns)


def _event(number, user, started, time, name="page_view", country="us", shard="20240301"):
    settings = [("ga_session_id", (None, started)), ("v01", (country, None))]
    return (number, shard, "LAM", shard, time, name, user, settings, None)


def test_redelivered_page_view_does_not_engage_a_session(spark, tmp_path):
    view = _event(1, "a", 1_709_300_000, 1)
    spark.createDataFrame([view, view], SCHEMAS["web_events"]).write.parquet(str(tmp_path / "web_events.parquet"))
    zones = spark.createDataFrame([("us", "LAM", "America/Los_Angeles")], SCHEMAS["country_zones"])
    zones.write.parquet(str(tmp_path / "country_zones.parquet"))
    row = country_view.session_engagement_by_country(spark, str(tmp_path)).first()
    assert (row["sessions"], row["engaged_sessions"]) == (1, 0)


def test_view_of_all_countries_without_rows(spark, tmp_path):
    for name in ("web_events", "country_zones"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    view = country_view.all_country_session_view(spark, str(tmp_path))
    assert view.collect() == [] and "Local_Date" in view.columns


def test_days_without_new_events_keep_their_files(spark, tmp_path):
    zones = spark.createDataFrame([("us", "LAM", "America/Los_Angeles")], SCHEMAS["country_zones"])
    view = jobs.IncrementalCountryView(spark, str(tmp_path), zones, "LAM", "us", "20230603")
    day = 86_400
    view.apply(spark.createDataFrame([_event(1, "a", 10, 1), _event(2, "b", day, 2)], SCHEMAS["web_events"]), 0)
    files = lambda n: sorted(os.listdir(tmp_path / "view" / f"session_day={n}"))
    before = files(0), files(1)
    # The only session of the second day moves to a country that is not served.
    view.apply(spark.createDataFrame([_event(3, "b", day, 9, country="zz")], SCHEMAS["web_events"]), 1)
    assert files(0) == before[0] and files(1) != before[1]
    assert [r["event_id"] for r in view.view.read().collect()] == [1]


def test_entrances_and_exits_of_hand_made_visits(spark, tmp_path):
    hit = lambda n, kind, path: {"hitNumber": n, "type": kind, "page": {"pagePath": path}}
    visits = [
        {"session_id": 1, "date": "20240301", "hits": [hit(2, "PAGE", "/shop/x?q=/a"), hit(1, "PAGE", "/?a"), hit(3, "TRANSACTION", "/pay")]},
        {"session_id": 1, "date": "20240301", "hits": [hit(2, "PAGE", "/shop/x?q=/a"), hit(1, "PAGE", "/?a"), hit(3, "TRANSACTION", "/pay")]},
        {"session_id": 2, "date": "20240301", "hits": [hit(None, "PAGE", None), hit(1, "EVENT", "/e")]},
        {"session_id": 3, "date": "20240301", "hits": None},
    ]
    spark.createDataFrame(visits, SCHEMAS["visit_sessions"]).write.parquet(str(tmp_path / "visit_sessions.parquet"))
    got = {tuple(r) for r in visit_reports.entrance_exit_pages(spark, str(tmp_path)).collect()}
    assert got == {("20240301", "", 1, 0, 1, 1.0), ("20240301", "shop", 0, 1, 0, None), ("20240301", None, 1, 1, 0, 0.0)}


def test_page_path_levels(spark):
    row = spark.createDataFrame([("/a/b?c=/d",)], "path string").select(
        *[fl.page_path_level(fl.F.col("path"), level) for level in (1, 2, 3)]
    ).first()
    assert tuple(row) == ("a", "b", None)


def test_cart_stream_takes_one_export_per_batch(spark, tmp_path):
    tables = tables_dir("sf0.001")
    exports = spark.read.parquet(f"{tables}/cart_exports.parquet")
    newest = [r[0] for r in exports.select("export_id").distinct().orderBy("export_id").tail(3)]
    feed = str(tmp_path / "feed")
    for export_id in newest:
        exports.where(exports.export_id == export_id).coalesce(1).write.mode("append").parquet(feed)
    seen = []
    stream = jobs.file_stream(spark, feed, ct.EXPORT_SCHEMA)
    note = lambda batch, _: seen.append([r[0] for r in batch.select("export_id").distinct().collect()])
    stream.writeStream.foreachBatch(note).trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "c")).start().awaitTermination()
    assert seen == [[export_id] for export_id in newest]
