"""Physical plan checks: no Python in the hot path, filters at the scan,
no window over all rows, and results that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.jobs import approximate, features, prediction, reports, stores
from shoplens.plans import products
from shoplens.sources.tables import read_events

PLAN_JOBS = [
    features.user_activity_metrics,
    features.user_rfm_scores,
    features.user_category_preferences,
    features.user_time_patterns,
    features.build_user_features,
    features.build_product_features,
    features.product_variants,
    features.category_price_box,
    features.build_interaction_features,
    features.users_per_product_density,
    reports.purchase_funnel,
    reports.daily_purchase_funnel,
    reports.price_histogram,
    reports.top_categories,
    reports.duplicate_event_audit,
    stores.segment_status_matrix,
    stores.spend_histogram,
    prediction.purchase_labels,
    prediction.seed_positive_labels,
    approximate.approx_users_per_product,
]

FEATURE_JOBS = [j for j in PLAN_JOBS if j.__module__.endswith("features")]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_nodes(spark, sf0001, job):
    plan = physical_plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


@pytest.mark.parametrize("job", FEATURE_JOBS, ids=lambda j: j.__name__)
def test_cutoff_reaches_the_scan(spark, sf0001, job):
    plan = physical_plan(job(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "shop_events" in line]
    assert scans and all("GreaterThanOrEqual(event_time" in s for s in scans)


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(reports.top_brands(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "user_session" not in scan and "product_id" not in scan
    assert "EqualTo(event_type,purchase)" in scan


def test_no_single_partition_window_over_events(spark, sf0001):
    """A window without a partition spec would gather all rows in one task,
    which shows as an ``Exchange SinglePartition`` below it."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    for job in (features.user_category_preferences, features.build_user_features, reports.daily_purchase_funnel):
        assert "SinglePartition" not in physical_plan(job(spark, sf0001)), job.__name__
    events = features.feature_events(spark, sf0001)
    global_window = events.withColumn("n", F.row_number().over(Window.orderBy("event_time")))
    assert "SinglePartition" in physical_plan(global_window)


@pytest.mark.parametrize("job", [features.user_activity_metrics, features.user_category_preferences,
                                 features.build_product_features, reports.daily_purchase_funnel,
                                 stores.feature_count_reconciliation], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, sf0001, job):
    def run(parts: str):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        rows = job(spark, sf0001).drop("last_updated").collect()
        return sorted(tuple(str(v) for v in r) for r in rows)

    try:
        assert run("3") == run("17")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_product_build_hashes_the_log_before_sorting(spark, sf0001):
    plan = products.product_activity(read_events(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line]
    assert scans
    for i in scans:
        above = next(line for line in reversed(lines[:i]) if "Aggregate" in line or " Sort " in line)
        assert "HashAggregate" in above
