"""Cart sync jobs against their reference SQL, and replays against a run-by-run sync."""

from __future__ import annotations

from collections import Counter

import pytest
from table_checks import _norm, assert_same_rows, duck, spark_rows, tables_dir

from hitweave.operators import cart as ct
from hitweave.plans import cart_sync as cs

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (cs.cart_export_distinct, cs.CART_EXPORT_DISTINCT_SQL),
    (cs.cart_quantity_fill, cs.CART_QUANTITY_FILL_SQL),
    (cs.cart_high_water_mark, cs.CART_HIGH_WATER_MARK_SQL),
    (cs.latest_cart_export, cs.LATEST_CART_EXPORT_SQL),
    (cs.next_cart_batch, cs.NEXT_CART_BATCH_SQL),
    (cs.newest_exports_union, cs.NEWEST_EXPORTS_UNION_SQL),
    (cs.cart_staging_load, cs.CART_STAGING_LOAD_SQL),
    (cs.cart_keys_replaced, cs.CART_KEYS_REPLACED_SQL),
    (cs.cart_upsert, cs.CART_UPSERT_SQL),
    (cs.cart_keep_latest_date, cs.CART_KEEP_LATEST_DATE_SQL),
    (cs.latest_cart_date_per_country, cs.LATEST_CART_DATE_PER_COUNTRY_SQL),
    (cs.cart_state_change_report, cs.CART_STATE_CHANGE_REPORT_SQL),
    (cs.cart_current_day_sync, cs.CART_CURRENT_DAY_SYNC_SQL),
    (cs.cart_funnel_by_category, cs.CART_FUNNEL_BY_CATEGORY_SQL),
    (cs.cart_csv_round_trip, cs.CART_CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    tables = tables_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


# --- run-by-run sync, written directly from the definition of one sync ---

def _key(r):
    return tuple(r[k] for k in ct.UPSERT_KEYS)


def sync_by_hand(state, exports):
    table = [dict(r) for r in state]
    marks = {}
    for t in sorted({r["export_id"] for r in exports}):
        batch = []
        for prop in sorted({r["property"] for r in exports}):
            ids = [r["export_id"] for r in exports if r["property"] == prop and r["export_id"] <= t]
            if ids and max(ids) > marks.get(prop, -1):
                rows = {tuple(r[c] for c in ct.EXPORT_COLUMNS) for r in exports
                        if r["property"] == prop and r["export_id"] == max(ids)}
                batch += [dict(zip(ct.EXPORT_COLUMNS, row)) for row in rows]
                marks[prop] = max(ids)
        if not batch:
            continue
        keys = {_key(r) for r in batch if None not in _key(r)}
        table = [r for r in table if _key(r) not in keys]
        table += [{c: r[c] for c in ct.CART_COLUMNS} for r in batch]
        newest = {}
        for r in table:
            if r["Country"] in ct.RETENTION_COUNTRIES and r["Date"] is not None:
                newest[r["Country"]] = max(newest.get(r["Country"], r["Date"]), r["Date"])
        table = [r for r in table if not (r["Country"] in newest and r["Date"] is not None
                                          and r["Date"] < newest[r["Country"]])]
    return table


def _rows(spark, tables, name):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_equals_run_by_run_sync(spark, scale):
    tables = tables_dir(scale)
    want = Counter(tuple(_norm(r[c]) for c in ct.CART_COLUMNS)
                   for r in sync_by_hand(_rows(spark, tables, "cart_state"), _rows(spark, tables, "cart_exports")))
    assert spark_rows(cs.cart_sync_backfill(spark, tables), ct.CART_COLUMNS) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restart_equals_backfill(spark, scale):
    tables = tables_dir(scale)
    assert spark_rows(cs.cart_sync_restart(spark, tables)) == spark_rows(cs.cart_sync_backfill(spark, tables))


def test_sync_once_per_export_time_equals_backfill(spark, tmp_path):
    """Syncing at each export time with state on disk matches the one-pass replay."""
    tables = tables_dir("sf0.001")
    exports = spark.read.parquet(f"{tables}/cart_exports.parquet")
    times = sorted(r["export_id"] for r in exports.select("export_id").distinct().collect())
    sync = cs.CartSync(spark, str(tmp_path / "sync"))
    sync.start_from(f"{tables}/cart_state.parquet")
    for t in times[:10]:
        sync.sync_once(exports.where(exports.export_id <= t))
    replay = cs.CartSync(spark, str(tmp_path / "replay"))
    replay.start_from(f"{tables}/cart_state.parquet")
    replay.catch_up(exports, until=times[9])
    assert spark_rows(sync.table.read()) == spark_rows(replay.table.read())
    assert sync.marks() == replay.marks()


def test_rerun_of_a_committed_run_changes_nothing(spark, tmp_path):
    tables = tables_dir("sf0.001")
    exports = spark.read.parquet(f"{tables}/cart_exports.parquet")
    sync = cs.CartSync(spark, str(tmp_path / "s"))
    sync.start_from(f"{tables}/cart_state.parquet")
    sync.catch_up(exports, run=7)
    before = spark_rows(sync.table.read())
    sync.catch_up(exports, run=7)
    sync.catch_up(exports)
    assert spark_rows(sync.table.read()) == before


def test_upsert_keeps_duplicate_batch_keys_and_null_keys(spark):
    import datetime as dt

    base = ("cat", 20240101, "mobile", 1, "in", "007", "name", 1, 1, 0, None, dt.date(2024, 1, 1))
    state = spark.createDataFrame([base, base[:6] + (None,) + base[7:]], ct.CART_SCHEMA)
    batch = spark.createDataFrame(
        [("LAM", 9) + base[:3] + (5,) + base[4:], ("LAM", 9) + base[:3] + (6,) + base[4:],
         ("LAM", 9) + base[:6] + (None,) + base[7:]],
        ct.EXPORT_SCHEMA,
    )
    merged = ct.upsert(state, batch).collect()
    assert sorted(r["Product_Detail_Views"] for r in merged if r["Product_Name"] is not None) == [5, 6]
    assert len([r for r in merged if r["Product_Name"] is None]) == 2


def test_trim_skips_absent_and_unlisted_countries(spark):
    rows = [("c", d, "m", 1, country, "1", "n", 1, 1, 0, None, None)
            for country in ("in", "us") for d in (20240101, 20240102)]
    df = spark.createDataFrame(rows, ct.CART_SCHEMA)
    kept = ct.keep_latest_date(df).collect()
    assert sorted((r["Country"], r["Date"]) for r in kept) == [("in", 20240102), ("us", 20240101), ("us", 20240102)]
    assert spark_rows(ct.keep_latest_date(ct.keep_latest_date(df))) == spark_rows(ct.keep_latest_date(df))


def test_latest_export_skips_exports_between_mark_and_newest(spark):
    rows = [(p, e, "c", 1, "m", 1, "in", "1", "n", 1, 1, 0, None, None)
            for p, e in (("APJ", 9), ("LAM", 5), ("LAM", 6), ("LAM", 7))]
    exports = spark.createDataFrame(rows, ct.EXPORT_SCHEMA)
    batch, taken = ct.newest_batches(exports, {"APJ": 9, "LAM": 5})
    assert taken == {"LAM": 7} and [r["export_id"] for r in batch.collect()] == [7]


def test_csv_keeps_awkward_text(spark, tmp_path):
    from hitweave.sources.files import read_csv, write_csv

    # Made-up product names covering quoting, padding and empty text.
    rows = [("APJ", 1, "c", 1, "m", 1, "in", "007", 'say "hi", then\nbye', 1, None, 0, None, None),
            ("APJ", 1, "NA", 1, "m", 1, "in", "00", "  padded  ", 1, 2, 0, None, None),
            ("APJ", 1, "", 1, None, 1, "in", "0", "ünïcødé", 1, 2, 0, None, None)]
    df = spark.createDataFrame(rows, ct.EXPORT_SCHEMA)
    write_csv(df, str(tmp_path / "csv"))
    assert spark_rows(read_csv(spark, str(tmp_path / "csv"), ct.EXPORT_SCHEMA)) == spark_rows(df)
