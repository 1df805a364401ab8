"""Country views and session summaries against their reference SQL."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

from hitweave.plans import country_view as cv

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (cv.country_session_view, cv.COUNTRY_SESSION_VIEW_SQL),
    (cv.all_country_session_view, cv.ALL_COUNTRY_SESSION_VIEW_SQL),
    (cv.session_last_country, cv.SESSION_LAST_COUNTRY_SQL),
    (cv.event_param_values, cv.EVENT_PARAM_VALUES_SQL),
    (cv.session_local_dates, cv.SESSION_LOCAL_DATES_SQL),
    (cv.shard_range_scan, cv.SHARD_RANGE_SCAN_SQL),
    (cv.sessions_by_country_day, cv.SESSIONS_BY_COUNTRY_DAY_SQL),
    (cv.visitor_session_history, cv.VISITOR_SESSION_HISTORY_SQL),
    (cv.session_engagement_by_country, cv.SESSION_ENGAGEMENT_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    tables = tables_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("scale", [*SCALES, "sf0.1"])
def test_approx_distinct_visitors_within_five_percent(spark, scale):
    tables = tables_dir(scale)
    got = {
        (r["country"], r["day"]): r["visitors"]
        for r in cv.approx_distinct_visitors_by_country_day(spark, tables).collect()
    }
    exact = duck(tables).sql(cv.DISTINCT_VISITORS_BY_COUNTRY_DAY_SQL).fetchall()
    assert len(got) == len(exact)
    for country, day, visitors in exact:
        assert abs(got[(country, day)] - visitors) <= 0.05 * visitors


def test_country_view_keeps_only_sessions_ending_in_country(spark, tmp_path):
    """Sessions (ca, us), (us, ca) and (us, NULL): only the first ends in us."""
    rows = []
    sessions = [("u1", 100, ["ca", "us"]), ("u2", 200, ["us", "ca"]), ("u3", 300, ["us", None])]
    event_id = 0
    for user, sid, countries in sessions:
        for i, country in enumerate(countries):
            event_id += 1
            params = [("ga_session_id", (None, sid))]
            if country is not None:
                params.append(("v01", (country, None)))
            rows.append((event_id, "20240301", "LAM", "20240301", sid * 1_000_000 + i, "page_view",
                         user, params, None))
    _write_events(spark, tmp_path, rows)
    view = cv.country_session_view(spark, str(tmp_path))
    assert sorted(r["event_id"] for r in view.collect()) == [1, 2]


def test_latest_event_ties_go_to_greater_country(spark, tmp_path):
    rows = [
        (1, "20240301", "LAM", "20240301", 5, "page_view", "u", [("ga_session_id", (None, 7)), ("v01", ("ar", None))], None),
        (2, "20240301", "LAM", "20240301", 5, "page_view", "u", [("ga_session_id", (None, 7)), ("v01", ("us", None))], None),
        (3, "20240301", "LAM", "20240301", 5, "page_view", "u", [("ga_session_id", (None, 7))], None),
        (4, "20240301", "LAM", "20240301", 1, "page_view", "u", [("ga_session_id", (None, 7)), ("v01", ("zz", None))], None),
    ]
    _write_events(spark, tmp_path, rows)
    last = cv.session_last_country(spark, str(tmp_path)).collect()
    assert [(r["Country"], r["events"]) for r in last] == [("us", 4)]


def test_repeated_key_takes_first_entry(spark, tmp_path):
    rows = [
        (1, "20240301", "LAM", "20240301", 5, "x", "u",
         [("ga_session_id", (None, 7)), ("ga_session_id", (None, 8)), ("v01", (None, None))], None),
        (2, "20240301", "LAM", "20240301", 5, "x", "u", [], None),
        (3, "20240301", "LAM", "20240301", 5, "x", "u", None, None),
    ]
    _write_events(spark, tmp_path, rows)
    got = {r["event_id"]: r for r in cv.event_param_values(spark, str(tmp_path)).collect()}
    assert (got[1]["ga_session_id"], got[1]["v01"], got[1]["param_count"], got[1]["session_id_repeated"]) == (7, None, 3, True)
    assert (got[2]["ga_session_id"], got[2]["param_count"], got[2]["session_id_repeated"]) == (None, 0, False)
    assert (got[3]["ga_session_id"], got[3]["param_count"], got[3]["session_id_repeated"]) == (None, 0, False)


def test_local_date_of_new_year_instant(spark, tmp_path):
    """Epoch 1704067200 (2024-01-01 00:00 UTC) is still 2023-12-31 in Los Angeles."""
    rows = [
        (1, "20240101", "LAM", "20240101", 1704067200_000000, "x", "a", [("ga_session_id", (None, 1704067200)), ("v01", ("us", None))], None),
        (2, "20240101", "APJ", "20240101", 1704067200_000000, "x", "b", [("ga_session_id", (None, 1704067200)), ("v01", ("in", None))], None),
        (3, "20240101", "APJ", "20240101", 1704067200_000000, "x", "c", [("ga_session_id", (None, 1704067200)), ("v01", ("zz", None))], None),
    ]
    _write_events(spark, tmp_path, rows)
    got = {r["user_pseudo_id"]: r for r in cv.session_local_dates(spark, str(tmp_path)).collect()}
    assert str(got["a"]["Local_Date"]) == "2023-12-31"
    assert str(got["b"]["Local_Date"]) == "2024-01-01"
    assert got["c"]["Local_Date"] is None
    assert str(got["c"]["UTC_Date"]) == "2024-01-01"


def test_shard_range_reaches_the_scan(spark):
    tables = tables_dir("sf0.001")
    plan = cv.shard_range_scan(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "shard" in plan.split("PushedFilters")[1]


def _write_events(spark, folder, rows):
    from hitweave.sources.tables import SCHEMAS

    spark.createDataFrame(rows, SCHEMAS["web_events"]).write.mode("overwrite").parquet(
        str(folder / "web_events.parquet")
    )
    zones = [("ar", "LAM", "America/Argentina/Buenos_Aires"), ("us", "LAM", "America/Los_Angeles"),
             ("ca", "LAM", "Canada/Eastern"), ("in", "APJ", "Asia/Kolkata")]
    spark.createDataFrame(zones, SCHEMAS["country_zones"]).write.mode("overwrite").parquet(
        str(folder / "country_zones.parquet")
    )


def test_expected_row_counts_hold_on_spark_and_sql(spark):
    tables = tables_dir("sf0.001")
    got = spark_rows(cv.country_session_view(spark, tables))
    want = duck_rows(duck(tables), cv.COUNTRY_SESSION_VIEW_SQL, cv.country_session_view(spark, tables).columns)
    assert sum(got.values()) == sum(want.values()) > 0
