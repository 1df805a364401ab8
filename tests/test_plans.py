"""Physical plans: no Python evaluation, shard partitions pruned, narrow reads."""

from __future__ import annotations

import pytest
from table_checks import spark_rows, tables_dir

from hitweave.plans import cart_sync, country_view, flat_tables, revenue

BATCH_JOBS = [
    country_view.session_last_country,
    country_view.event_param_values,
    country_view.session_local_dates,
    country_view.sessions_by_country_day,
    country_view.session_engagement_by_country,
    country_view.visitor_session_history,
    country_view.approx_distinct_visitors_by_country_day,
    flat_tables.session_hits,
    flat_tables.hit_products,
    flat_tables.product_category_levels,
    flat_tables.product_performance_daily,
    flat_tables.promotion_reach_by_day,
    flat_tables.experiment_variant_conversion,
    flat_tables.visit_page_depth,
    flat_tables.checkout_funnel_by_day,
    flat_tables.spec_driven_flatten,
    revenue.purchase_revenue_by_minute,
    revenue.daily_revenue_by_country,
    revenue.ledger_first_seen,
    revenue.snapshot_hold_back,
    revenue.ledger_vs_events_daily_reconciliation,
    cart_sync.cart_state_change_report,
    cart_sync.cart_keys_replaced,
    cart_sync.cart_export_distinct,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_shard_folders_are_pruned(spark, tmp_path):
    """With one folder per shard, a shard range reads only those folders."""
    tables = tables_dir("sf0.001")
    events = spark.read.parquet(f"{tables}/web_events.parquet")
    events.write.partitionBy("shard").parquet(str(tmp_path / "web_events.parquet"))
    spark.read.parquet(f"{tables}/country_zones.parquet").write.parquet(str(tmp_path / "country_zones.parquet"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    scanned = country_view.shard_range_scan(spark, str(tmp_path))
    plan = _plan(scanned)
    assert "PartitionFilters: [isnotnull(shard" in plan and "20240310" in plan.split("PartitionFilters")[1]
    assert spark_rows(scanned) == spark_rows(country_view.shard_range_scan(spark, tables))
    assert spark_rows(country_view.country_session_view(spark, str(tmp_path))) == spark_rows(
        country_view.country_session_view(spark, tables)
    )


def test_session_aggregate_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(country_view.session_last_country(spark, tables_dir("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "ecommerce" not in schema and "event_name" not in schema


def test_country_view_scans_filter_region_and_shards(spark):
    from pyspark.sql import functions as F

    from hitweave.operators import sessions
    from hitweave.sources.shards import scan_shard_range
    from hitweave.sources.tables import read_table

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    tables = tables_dir("sf0.001")
    events = scan_shard_range(read_table(spark, tables, "web_events"), "20230603", "2024-03-31")
    events = events.where(F.col("region") == "LAM")
    plan = _plan(sessions.country_view(events, read_table(spark, tables, "country_zones"), "us"))
    scans = [part for part in plan.split("FileScan parquet")[1:] if "event_params" in part.split("\n")[0]]
    assert scans
    for scan in scans:
        pushed = scan.split("PushedFilters: ")[1].split("]")[0]
        assert "EqualTo(region,LAM)" in pushed and "GreaterThanOrEqual(shard,20230603)" in pushed
