"""Regression tests for the physical plan properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from shelfcast import limits
from shelfcast.jobs.loading import store_by_series
from shelfcast.models import regression
from shelfcast.operators import features, reports
from shelfcast.operators.panel import Panel
from shelfcast.plans import forecasts, loading, scores
from shelfcast.plans.tables import load_history_panel, load_table, get_table_path
from shelfcast.sources.catalog import get_bucket_count, write_bucketed_table
from shelfcast.sources.workspace import get_shared_dir
from tests.helpers import get_executed_plan, make_sales_df, override_spark_conf


@pytest.fixture(scope="module")
def panel(spark, sample_dir) -> Panel:
    return load_history_panel(spark, sample_dir)


def get_plan_after_zero_fill(df: DataFrame) -> str:
    """Return the part of the executed plan downstream of the panel's zero-fill step."""
    plan, separator, _ = get_executed_plan(df).partition("array_except")
    assert separator
    return plan


def test_features_need_no_shuffle_or_python_udf_after_zero_fill(panel):
    plan = get_plan_after_zero_fill(features.build_feature_table(panel.series_rows()))
    assert "Window" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


def test_model_fitting_needs_no_shuffle_or_sort_after_zero_fill(panel):
    forecasts_df = regression.forecast(panel)
    assert not re.search("Exchange|Sort", get_plan_after_zero_fill(forecasts_df))
    assert get_executed_plan(forecasts_df).count("FileScan") == 1


def test_sales_bucketed_by_series_are_not_shuffled(spark, sample_dir, tmp_path):
    sales_path = get_table_path(sample_dir, "daily_sales")
    location = f"{tmp_path}/table"
    bucketed_df = store_by_series(
        spark, sales_path, "by_series", location, buckets=5
    ).table
    assert get_bucket_count(spark, "by_series", ["shop", "item"]) == 5
    assert get_bucket_count(spark, "by_series", ["shop"]) is None
    plan = get_executed_plan(regression.forecast(Panel.of(bucketed_df, buckets=5)))
    scan_subplan = plan.rpartition("partial_collect_list(struct")[2]
    assert "Bucketed: true" in scan_subplan and "Exchange" not in scan_subplan


def test_date_range_filter_is_pushed_down_to_scan(panel):
    recent_totals_df = panel.on_dates(panel.dates[-28:]).totals()
    assert f"GreaterThanOrEqual(sale_date,{panel.dates[-28]})" in get_executed_plan(
        recent_totals_df
    )


def test_shop_and_item_filters_are_pushed_down_to_scan(spark, sample_dir):
    filtered_df = reports.filter_forecasts(
        load_table(spark, sample_dir, "stored_forecasts"), shop=0, item=2
    )
    assert "EqualTo(shop,0), EqualTo(item,2)" in get_executed_plan(
        reports.build_weekly_report(filtered_df)
    )


def test_worst_series_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(scores.worst_series(spark, sample_dir)),
    )


def test_first_values_limits_oversized_series_before_shuffle(panel, tight_limits):
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(panel.packed().first_values(56))
    )


def test_order_lines_are_scanned_once_when_broadcast_is_disabled(
    spark, sample_dir, tight_limits, stored_plans
):
    stored_plans.append(
        get_executed_plan(loading.daily_fact_from_lines(spark, sample_dir))
    )
    assert "".join(stored_plans).count("lineitem.parquet") == 1


def test_refresh_filters_history_before_upsert(spark, sample_dir, stored_plans):
    with override_spark_conf(spark, {limits.BROADCAST_BYTES: 0}):
        forecasts.refresh_changed_forecasts(spark, sample_dir)
    [plan] = [plan for plan in stored_plans if "daily_sales.parquet" in plan]
    assert re.findall("LeftAnti|LeftSemi", plan) == ["LeftAnti", "LeftSemi"]


def test_fitting_stored_vectors_needs_no_join_or_shuffle(
    spark, sample_dir, stored_plans
):
    forecasts.forecast_stored_vectors(spark, sample_dir)
    [plan] = [plan for plan in stored_plans if "/vectors" in plan]
    assert not re.search("Join|Exchange", plan)


def test_mean_imputation_evaluates_windows_once(panel, stored_plans):
    imputed_df = features.fill_mean(
        features.build_feature_table(panel.series_rows()), ["lag_1", "cum_std"]
    )
    assert [
        "Window" in plan for plan in (*stored_plans, get_executed_plan(imputed_df))
    ] == [True]


def test_bucket_count_is_capped_at_spark_maximum(spark, tmp_path):
    with pytest.warns(UserWarning, match="maxBuckets"):
        n_buckets = limits.get_num_buckets(spark, 10**13)
    write_bucketed_table(
        make_sales_df(spark, [(0, 0, 0, 1)]), "huge", str(tmp_path), ["item"], n_buckets
    )
    assert get_bucket_count(spark, "huge", ["item"]) == 100_000
    assert limits.estimate_num_partitions(
        spark, 10**13
    ) >= 10**13 / limits.get_rows_per_task(spark)
    with override_spark_conf(spark, {limits.BUCKETS: 100_001}), pytest.raises(
        ValueError, match="100000"
    ):
        limits.get_num_buckets(spark, 1)


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
