"""Reports on orders, carts, pages and events: against reference SQL, and on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from table_checks import assert_same_rows, duck, tables_dir

from hitweave.plans import event_checks as ec
from hitweave.plans import order_reports as orders
from hitweave.plans import visit_reports as vr
from hitweave.sources.tables import SCHEMAS

CASES = [
    (orders.products_bought_together, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (orders.abandoned_carts, orders.ABANDONED_CARTS_SQL),
    (orders.refunds_against_purchases, orders.REFUNDS_AGAINST_PURCHASES_SQL),
    (ec.purchase_outage_alerts, ec.PURCHASE_OUTAGE_ALERTS_SQL),
    (ec.event_quality_gate, ec.EVENT_QUALITY_GATE_SQL),
    (vr.page_report_daily, vr.PAGE_REPORT_DAILY_SQL),
    (vr.visitor_retention_by_week, vr.VISITOR_RETENTION_BY_WEEK_SQL),
    (vr.export_comparison_by_day, vr.EXPORT_COMPARISON_BY_DAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    tables = tables_dir(scale)
    assert assert_same_rows(job(spark, tables), duck(tables), sql) > 0


HOUR = 3_600_000_000


@pytest.fixture
def write(spark, tmp_path):
    """Write rows as a table and return the folder of all tables."""

    def to_table(name, rows, schema=None):
        spark.createDataFrame(rows, schema or SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return to_table


def test_outage_alerts_cover_hours_without_events(spark, write):
    event = lambda n, hour, name="purchase", region="LAM": {
        "event_id": n, "region": region, "event_timestamp": hour * HOUR + 5, "event_name": name
    }
    # Two purchases at the same hour of seven days; on the eighth none, on the ninth one, more than half of 12/7.
    rows = [event(2 * day + n, 24 * day) for day in range(7) for n in range(2)]
    rows += [rows[0], event(50, 24 * 8), event(51, 24 * 9 + 1, "page_view"), event(52, 3, region="APJ")]
    found = ec.purchase_outage_alerts(spark, write("web_events", rows)).collect()
    start = dt.datetime(1970, 1, 8)
    assert [tuple(r) for r in found if r["hour_start"] < start + dt.timedelta(days=2)] == [("LAM", start, 0, 2.0)]


def test_half_of_the_usual_purchases_gives_no_alert(spark, write):
    rows = [(day * 10 + n, day) for day in range(8) for n in range(1 if day == 7 else 2)]
    rows = [{"event_id": n, "region": "LAM", "event_timestamp": day * 24 * HOUR, "event_name": "purchase"} for n, day in rows]
    assert ec.purchase_outage_alerts(spark, write("web_events", rows)).collect() == []


def test_every_event_is_admitted_or_quarantined_once(spark, write, tmp_path):
    session = [{"key": "ga_session_id", "value": {"int_value": 7}}]
    row = lambda n, **other: {"event_id": n, "region": "LAM", "shard": "1", "user_pseudo_id": "v", "event_params": session} | other
    sale = {"transaction_id": "t", "purchase_revenue_in_usd": 1.0}
    rows = [
        row(1), row(1), row(1), row(2, user_pseudo_id=None, event_params=None), row(3, event_params=[]),
        row(4, event_params=[{"key": "ga_session_id", "value": None}, *session]),
        row(5, event_name="purchase", ecommerce=None), row(6, event_name="purchase", ecommerce=sale | {"purchase_revenue_in_usd": None}),
        row(7, event_name="purchase", ecommerce=sale), row(8, event_name=None),
    ]
    out = str(tmp_path / "out")
    counts = {r["outcome"]: r["events"] for r in ec.event_quality_gate(spark, write("web_events", rows), out).collect()}
    assert counts == {"admitted": 3, "repeated": 2, "no visitor": 1, "no session": 2, "no transaction": 1, "no revenue": 1}
    admitted, rest = (spark.read.parquet(f"{out}/table={t}") for t in ("admitted", "quarantined"))
    assert sorted(r["event_id"] for r in admitted.collect()) == [1, 7, 8]
    both = admitted.union(rest).drop("outcome")
    assert both.exceptAll(spark.read.parquet(str(tmp_path / "web_events.parquet"))).isEmpty() and both.count() == len(rows)


def test_a_large_order_is_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(orders, "PAIRED", 4)
    items = [("big", f"{n:03}") for n in range(30)] + [("small", "000"), ("small", "001"), ("one", "000")]
    found = {(r["sku_a"], r["sku_b"]): tuple(r)[2:] for r in orders.bought_together(spark.createDataFrame(items, "order_id string, sku string")).collect()}
    assert len(found) == 30 * 29 // 2
    assert found["000", "001"] == (2, 3, 2, 2 * 3 / 6) and found["000", "029"] == (1, 3, 1, 1.0)


def test_cart_balance_ignores_the_order_of_hits_and_copies(spark, write):
    item = lambda sku, n: {"productSKU": sku, "productQuantity": n}
    hit = lambda action, *products: {"eCommerceAction": {"action_type": action}, "product": list(products)}
    hits = [hit("4", item("007", 1)), hit("3", item("007", 3), item("7", None), item(None, 9)), hit("6", item("007", 1)),
            hit("2", item("8", 5)), {"eCommerceAction": None, "product": [item("8", 1)]}, hit("3", item("8", 1)), hit("6", item("8", 2))]
    visit = {"session_id": 1, "date": "20240301", "fullVisitorId": "v", "clientId": None, "hits": hits}
    tables = write("visit_sessions", [visit, visit, {"session_id": 2, "hits": None}])
    assert [tuple(r) for r in orders.abandoned_carts(spark, tables).collect()] == [(1, "007", "20240301", "v", None, 3, 1)]


def test_refund_statuses(spark, write):
    refund = lambda order, amount: {"eCommerceAction": {"action_type": "7"}, "transaction": {"transactionId": order}, "refund": {"refundAmount": amount}}
    refunds = [
        {"session_id": 1, "date": "2", "hits": [refund("part", 1), refund("full", 3), refund("over", 2), refund("none", None)]},
        {"session_id": 2, "date": "1", "hits": [refund("over", 2), refund(None, 5)]},
    ]
    sale = lambda order, amount: {"type": "TRANSACTION", "transaction": {"transactionId": order, "transactionRevenue": amount}}
    write("visit_sessions", [{"session_id": 9, "hits": [sale("part", 2), sale("full", 1), sale("full", 2), sale("over", 3)]}])
    hits = ("array<struct<eCommerceAction:struct<action_type:string>,transaction:struct<transactionId:string>,"
            "refund:struct<refundAmount:bigint>>>")
    tables = write("visit_refunds", [*refunds, refunds[0]], f"session_id long, date string, hits {hits}")
    micro = lambda n: Decimal(n).scaleb(-6)
    assert {tuple(r) for r in orders.refunds_against_purchases(spark, tables).collect()} == {
        ("part", 1, "2", micro(1), micro(2), "partial"), ("full", 1, "2", micro(3), micro(3), "full"),
        ("over", 2, "1", micro(4), micro(3), "excess"), ("none", 1, "2", micro(0), None, "no purchase"),
    }


def test_reading_time_without_times_and_numbers(spark, write):
    page = lambda number, time, path: {"hitNumber": number, "time": time, "type": "PAGE", "page": {"hostname": "h", "pagePath": path}}
    hits = [page(3, 100, "/b"), page(None, 10, "/a?x"), page(4, None, "/b"), page(5, 400, None), {"hitNumber": 2, "time": 50, "type": "EVENT"}]
    tables = write("visit_sessions", [{"session_id": 1, "date": "d", "hits": hits}] * 2 + [{"session_id": 2, "date": "d", "hits": []}])
    found = {r["page_path"]: (r["page_views"], r["visits"], r["time_on_page_ms"], r["page_path_level1"]) for r in vr.page_report_daily(spark, tables).collect()}
    assert found == {"/a": (1, 1, 90, "a"), "/b": (2, 1, 0, "b"), None: (1, 1, 0, None)}
