"""Flat tables and unnesting jobs against their reference SQL, plus write behaviour."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, duck, tables_dir

from hitweave.operators import flatten as fl
from hitweave.plans import flat_tables as ft

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (ft.hit_flat_table, ft.HIT_FLAT_TABLE_SQL),
    (ft.product_flat_table, ft.PRODUCT_FLAT_TABLE_SQL),
    (ft.promotion_flat_table, ft.PROMOTION_FLAT_TABLE_SQL),
    (ft.partitioned_day_write, ft.PARTITIONED_DAY_WRITE_SQL),
    (ft.session_hits, ft.SESSION_HITS_SQL),
    (ft.hit_custom_dimensions, ft.HIT_CUSTOM_DIMENSIONS_SQL),
    (ft.hit_experiments, ft.HIT_EXPERIMENTS_SQL),
    (ft.hit_products, ft.HIT_PRODUCTS_SQL),
    (ft.hit_promotions, ft.HIT_PROMOTIONS_SQL),
    (ft.product_category_levels, ft.PRODUCT_CATEGORY_LEVELS_SQL),
    (ft.product_performance_daily, ft.PRODUCT_PERFORMANCE_DAILY_SQL),
    (ft.promotion_reach_by_day, ft.PROMOTION_REACH_BY_DAY_SQL),
    (ft.experiment_variant_conversion, ft.EXPERIMENT_VARIANT_CONVERSION_SQL),
    (ft.visit_page_depth, ft.VISIT_PAGE_DEPTH_SQL),
    (ft.checkout_funnel_by_day, ft.CHECKOUT_FUNNEL_BY_DAY_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    tables = tables_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("scale", SCALES)
def test_region_freshness(spark, scale):
    tables = tables_dir(scale)
    con = duck(tables)
    if any(not ok for _, _, ok in con.sql(ft.REGION_FRESHNESS_CHECK_SQL).fetchall()):
        with pytest.raises(ft.FreshnessError):
            ft.region_freshness_check(spark, tables)
    else:
        assert_same_rows(ft.region_freshness_check(spark, tables), con, ft.REGION_FRESHNESS_CHECK_SQL)


def test_freshness_fails_on_an_empty_region(spark):
    tables = tables_dir("sf0.001")
    with pytest.raises(ft.FreshnessError):
        ft.region_freshness_check(spark, tables, as_of="2030-01-01")


def test_daily_load_counts_and_rerun_replaces_the_day(spark, tmp_path):
    tables = tables_dir("sf0.01")
    out = str(tmp_path / "flat")
    first = {(r["flat_table"], r["region"]): r["rows"] for r in ft.flat_tables_daily_load(spark, tables, out=out).collect()}
    again = {(r["flat_table"], r["region"]): r["rows"] for r in ft.flat_tables_daily_load(spark, tables, out=out).collect()}
    assert first == again
    con = duck(tables)
    for table, sql in (("hit", ft.HIT_FLAT_TABLE_SQL), ("product", ft.PRODUCT_FLAT_TABLE_SQL),
                       ("promotion", ft.PROMOTION_FLAT_TABLE_SQL)):
        day_sql = sql.replace("FROM visit_sessions v,", "FROM (SELECT * FROM visit_sessions WHERE shard = '20240328') v,")
        written = spark.read.parquet(f"{out}/{table}")
        assert written.count() == con.sql(f"SELECT count(*) FROM ({day_sql})").fetchall()[0][0]
        assert sum(v for (t, _), v in first.items() if t == table) == written.count()


def test_top_skus_are_within_bounds(spark):
    tables = tables_dir("sf0.01")
    exact = dict(duck(tables).sql(ft.SKU_IMPRESSIONS_SQL).fetchall())
    got = {r["productSKU"]: r["views_estimate"] for r in ft.approx_top_viewed_skus(spark, tables).collect()}
    assert len(got) == min(20, len(exact))
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for sku, views in exact.items():
        if views > twentieth + 0.01 * total:
            assert sku in got
    for sku, est in got.items():
        assert abs(est - exact[sku]) <= 0.01 * total


def test_flatten_multiplies_sibling_arrays_and_drops_empty(spark):
    from hitweave.sources.tables import SCHEMAS

    hit_a = (1, 0, 0, 0, "PAGE", None, None, None, [(1, "us")],
             [("s1", "n", "a/b", 1, 1, True, True), ("s2", "n", "c", 1, 1, False, True)],
             [("p1", "x", "y", "z"), ("p2", "x", "y", "z"), ("p3", "x", "y", "z")], [])
    hit_b = (2, 0, 0, 0, "PAGE", None, None, None, [], [], [("p4", "x", "y", "z")], None)
    visits = spark.createDataFrame(
        [(1, "LAM", "20240301", "20240301", "c", "f", 1, 100, None, [hit_a, hit_b])],
        SCHEMAS["visit_sessions"],
    )
    rows = fl.flatten(visits, ["session_id", "product_sku", "promo_id"]).collect()
    assert len(rows) == 6
    with pytest.raises(KeyError):
        fl.flatten(visits, ["no_such_column"])
    only_products = fl.flatten(visits, ["product_sku"]).collect()
    assert sorted(r["product_sku"] for r in only_products) == ["s1", "s2"]


def test_flat_scan_reads_only_needed_hit_fields(spark):
    tables = tables_dir("sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = ft.flat_rows(spark, tables, "promotion")._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "promotion" in read_schema and "productSKU" not in read_schema and "experiment" not in read_schema
