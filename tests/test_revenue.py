"""Revenue jobs against their reference SQL, and the one-pass backfill against a run-by-run replay."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from table_checks import assert_same_rows, duck, spark_rows, tables_dir
from hitweave.plans import revenue as rv

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (rv.purchase_events, rv.PURCHASE_EVENTS_SQL),
    (rv.purchase_revenue_by_minute, rv.PURCHASE_REVENUE_BY_MINUTE_SQL),
    (rv.daily_revenue_by_country, rv.DAILY_REVENUE_BY_COUNTRY_SQL),
    (rv.visitor_purchase_totals, rv.VISITOR_PURCHASE_TOTALS_SQL),
    (rv.snapshot_latest_minute, rv.SNAPSHOT_LATEST_MINUTE_SQL),
    (rv.snapshot_hold_back, rv.SNAPSHOT_HOLD_BACK_SQL),
    (rv.stage_revenue_snapshot, rv.STAGE_REVENUE_SNAPSHOT_SQL),
    (rv.ledger_first_seen, rv.LEDGER_FIRST_SEEN_SQL),
    (rv.negative_revenue_transactions, rv.NEGATIVE_REVENUE_TRANSACTIONS_SQL),
    (rv.ledger_expire, rv.LEDGER_EXPIRE_SQL),
    (rv.ledger_publish_if_grown, rv.LEDGER_PUBLISH_IF_GROWN_SQL),
    (rv.latest_daily_shard_from_log, rv.LATEST_DAILY_SHARD_FROM_LOG_SQL),
    (rv.shard_if_landed, rv.SHARD_IF_LANDED_SQL),
    (rv.missing_transactions_check, rv.MISSING_TRANSACTIONS_CHECK_SQL),
    (rv.ledger_vs_events_daily_reconciliation, rv.LEDGER_VS_EVENTS_DAILY_RECONCILIATION_SQL),
    (rv.revenue_ledger_refresh, rv.REVENUE_LEDGER_REFRESH_SQL),
    (rv.audited_revenue_ledger, rv.AUDITED_REVENUE_LEDGER_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    tables = tables_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_revenue_quantiles_are_within_one_percent_of_rank(spark, scale):
    tables = tables_dir(scale)
    values: dict = {}
    for country, revenue in duck(tables).sql(rv.REVENUE_VALUES_BY_COUNTRY_SQL).fetchall():
        values.setdefault(country, []).append(revenue)
    got = {r["Country"]: r for r in rv.approx_revenue_quantiles_by_country(spark, tables).collect()}
    assert set(got) == set(values)
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[country]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = got[country][name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


# --- run-by-run replay, written directly from the definition of one revenue check ---

def _minute_time(row):
    return dt.datetime.strptime(f"{row['hour_of_the_day']}{row['minute']:02d}", "%Y%m%d%H%M")


def _first_seen(rows):
    best = {}
    for r in rows:
        key = (r["hour_of_the_day"], r["minute"], r["Country"], r["transaction_id"],
               r["revenue"] if r["revenue"] is not None else Decimal(0))
        rank = (r["export_id"], r["revenue"] is None)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return [r for _, r in best.values()]


def test_incremental_checks_equal_the_backfill(spark, tmp_path):
    """Running the check export by export with state on disk gives the one-pass result."""
    tables = tables_dir("sf0.001")
    snapshots = spark.read.parquet(f"{tables}/revenue_snapshots.parquet")
    times = sorted(r["export_id"] for r in snapshots.select("export_id").distinct().collect())
    book = rv.RevenueLedger(spark, str(tmp_path / "book"))
    for t in times[:12]:
        book.refresh(snapshots, dt.datetime.fromtimestamp(t, dt.timezone.utc))
    partial = snapshots.where(snapshots.export_id <= times[11])
    ledger, clean, alerts = rv.backfill_ledger(partial)
    assert spark_rows(book.ledger.read()) == spark_rows(ledger)
    assert spark_rows(book.clean.read()) == spark_rows(clean)
    assert spark_rows(book.alerts.read()) == spark_rows(alerts)


def test_missing_check_reports_once(spark, tmp_path):
    tables = tables_dir("sf0.01")
    out = str(tmp_path / "missing")
    found = rv.missing_transactions_check(spark, tables, out=out).collect()
    order = [(r["hour_of_the_day"], r["minute"], r["Country"] or "") for r in found]
    assert order == sorted(order)
    rv.missing_transactions_check(spark, tables, out=out)
    assert spark.read.parquet(f"{out}/segment-*").count() == len(found)
