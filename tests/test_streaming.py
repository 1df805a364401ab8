"""Streaming jobs: stop and restart from saved progress, replayed batches, batch equivalence."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from table_checks import assert_same_rows, duck, spark_rows, tables_dir

from hitweave.operators import cart as ct
from hitweave.plans import cart_sync, revenue
from hitweave.plans import country_view as cv
from hitweave.streaming import jobs


def _split(source: str, column: str) -> list:
    table = pq.read_table(source)
    values = sorted(v for v in pc.unique(table[column]).to_pylist() if v is not None)
    return [table.filter(pc.equal(table[column], v)) for v in values]


def _drop_files(parts: list, folder: str, start: int) -> None:
    """Write ``parts`` as files numbered from ``start`` with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        path = os.path.join(folder, f"part-{i:06d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _run_in_two_halves(tmp_path, source: str, column: str, start_stream) -> None:
    parts = _split(source, column)
    half = len(parts) // 2
    feed = str(tmp_path / "feed")
    _drop_files(parts[:half], feed, 0)
    query = start_stream(feed)
    query.awaitTermination()
    assert query.exception() is None
    _drop_files(parts[half:], feed, half)
    query = start_stream(feed)
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cart_stream_restarts_to_the_backfill(spark, tmp_path, scale):
    tables = tables_dir(scale)
    state = str(tmp_path / "state")
    checkpoint = str(tmp_path / "checkpoint")
    initial = f"{tables}/cart_state.parquet"
    _run_in_two_halves(
        tmp_path, f"{tables}/cart_exports.parquet", "export_id",
        lambda feed: jobs.cart_sync_stream(spark, feed, state, initial, checkpoint, files_per_batch=3),
    )
    got = cart_sync.CartSync(spark, state).table.read()
    assert spark_rows(got, ct.CART_COLUMNS) == spark_rows(cart_sync.cart_sync_backfill(spark, tables), ct.CART_COLUMNS)


def test_replayed_cart_batch_changes_nothing(spark, tmp_path):
    tables = tables_dir("sf0.001")
    exports = spark.read.parquet(f"{tables}/cart_exports.parquet")
    sync = cart_sync.CartSync(spark, str(tmp_path / "s"))
    sync.start_from(f"{tables}/cart_state.parquet")
    first_half = exports.where(exports.Date <= 20240327)
    sync.catch_up(first_half, run=0)
    sync.catch_up(exports, run=1)
    after = spark_rows(sync.table.read())
    again = cart_sync.CartSync(spark, str(tmp_path / "s"))
    again.catch_up(first_half, run=0)
    again.catch_up(exports, run=1)
    assert spark_rows(again.table.read()) == after


@pytest.mark.parametrize("scale", ["odd"])
def test_revenue_stream_restarts_and_matches_batch_grouping(spark, tmp_path, scale):
    import pyarrow as pa

    tables = tables_dir(scale)
    source = f"{tables}/web_events.parquet"
    out = str(tmp_path / "out")
    checkpoint = str(tmp_path / "checkpoint")
    parts = _split(source, "shard")
    newest = pc.max(pq.read_table(source, columns=["event_timestamp"])["event_timestamp"]).as_py()
    schema = pq.read_schema(source)
    # Made-up page views after the data, one per file, so that the last minutes close.
    closing = []
    for i in range(4):
        row = {name: [None] for name in schema.names}
        row.update(event_id=[-1 - i], shard=["99999999"], region=["none"], event_date=["99999999"],
                   event_timestamp=[newest + (5 + i) * 86_400_000_000], event_name=["page_view"])
        closing.append(pa.Table.from_pydict(row, schema=schema))
    feed = str(tmp_path / "feed")
    half = len(parts) // 2
    _drop_files(parts[:half], feed, 0)
    query = jobs.revenue_by_minute_stream(spark, feed, out, checkpoint, files_per_batch=3)
    query.awaitTermination()
    _drop_files(parts[half:] + closing, feed, half)
    query = jobs.revenue_by_minute_stream(spark, feed, out, checkpoint, files_per_batch=3)
    query.awaitTermination()
    got = spark.read.parquet(out)
    batch = revenue.purchase_events(spark, tables)
    assert got.count() == got.dropDuplicates(["window_start", "Country", "transaction_id"]).count()
    sql = """
    SELECT time_bucket(INTERVAL 1 minute, make_timestamp(event_timestamp)) AS window_start,
      list_filter(event_params, lambda p: p.key = 'v1')[1].value.string_value AS Country,
      ecommerce.transaction_id AS transaction_id,
      CAST(sum(CAST(coalesce(ecommerce.purchase_revenue_in_usd, 0) AS DECIMAL(18,6))) AS DECIMAL(18,6)) AS revenue,
      count(*) AS purchases
    FROM web_events WHERE event_name = 'purchase' GROUP BY ALL
    """
    assert batch.count() == got.agg({"purchases": "sum"}).first()[0]
    assert_same_rows(got, duck(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_country_view_stream_restarts_to_the_batch_view(spark, tmp_path, scale):
    tables = tables_dir(scale)
    zones = spark.read.parquet(f"{tables}/country_zones.parquet")
    root = str(tmp_path / "view")
    checkpoint = str(tmp_path / "checkpoint")
    _run_in_two_halves(
        tmp_path, f"{tables}/web_events.parquet", "shard",
        lambda feed: jobs.country_view_stream(spark, feed, zones, root, checkpoint, files_per_batch=6),
    )
    got = jobs.IncrementalCountryView(spark, root, zones, "LAM", "us", "20230603").view.read()
    assert spark_rows(got) == spark_rows(cv.country_session_view(spark, tables))


def test_country_view_follows_a_session_that_changes_country(spark, tmp_path):
    """A later row moves a session out of the view, and another into it."""
    from hitweave.sources.tables import SCHEMAS

    def event(eid, shard, user, sid, ts, country):
        return (eid, shard, "LAM", shard, ts, "page_view", user, [("ga_session_id", (None, sid)), ("v01", (country, None))], None)

    zones = spark.createDataFrame([("us", "LAM", "America/Los_Angeles"), ("ca", "LAM", "Canada/Eastern")],
                                  SCHEMAS["country_zones"])
    view = jobs.IncrementalCountryView(spark, str(tmp_path / "v"), zones, "LAM", "us", "20230603")
    first = spark.createDataFrame([event(1, "20240301", "a", 10, 1, "us"), event(2, "20240301", "b", 20, 1, "ca")],
                                  SCHEMAS["web_events"])
    view.apply(first, 0)
    assert sorted(r["event_id"] for r in view.view.read().collect()) == [1]
    late = spark.createDataFrame([event(3, "20240302", "a", 10, 5, "ca"), event(4, "20240302", "b", 20, 5, "us")],
                                 SCHEMAS["web_events"])
    view.apply(late, 1)
    view.apply(late, 1)
    assert sorted(r["event_id"] for r in view.view.read().collect()) == [2, 4]
