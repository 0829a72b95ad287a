"""Compare models that cannot be expressed in SQL with brute-force reference implementations."""

import pytest
from pyspark.sql.functions import array_append, expr

from shelfcast import limits
from shelfcast.models import regression
from shelfcast.operators.features import FeatureSet, build_vector_table
from shelfcast.operators.panel import Panel
from shelfcast.plans import forecasts
from tests.expected_models import EXPECTED_RESULTS, detrended_steps, main_forecasts
from tests.helpers import (
    assert_no_slow_operators,
    assert_same_rows,
    day,
    get_executed_plan,
    to_rows,
    make_sales_df,
    override_spark_conf,
)
from tests.sample_tables import write


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_matches_brute_force_on_edge_cases(
    spark, sample_dir, stored_plans, query
):
    reference_fn, tolerance = EXPECTED_RESULTS[query]
    result_df = query(spark, sample_dir)
    assert_same_rows(result_df, reference_fn(sample_dir), tolerance)
    assert_no_slow_operators(get_executed_plan(result_df), *stored_plans)


@pytest.mark.parametrize("group_rows", [50_000, 5], ids=["ordinary", "crowded"])
def test_detrending_handles_series_with_only_recent_sales(spark, tmp_path, group_rows):
    calendar_rows = [(day(offset), 0, 1, 0) for offset in range(200)]
    recent_sales = [
        (day(offset), 0, 0, 1 + offset % 4) for offset in range(185, 200, 2)
    ]
    input_dir = write(tmp_path, daily_sales=calendar_rows + recent_sales)
    with override_spark_conf(spark, {limits.GROUP_ROWS: group_rows}):
        steps = sorted(to_rows(forecasts.forecast_detrended(spark, input_dir)))
    expected = [row[3] for row in sorted(detrended_steps(input_dir))]
    assert [row[3] for row in steps] == pytest.approx(expected, rel=1e-6, abs=1e-3)


def test_forecast_uses_feature_appended_to_vectors(spark):
    sales_df = make_sales_df(
        spark, [(offset, 0, 0, 2 + 7 * (offset % 5 == 0)) for offset in range(90)]
    )
    vectors_df = build_vector_table(
        Panel.of(sales_df).series_rows(), FeatureSet(only=("cum_max",))
    )
    promo_in_four_weeks = expr("double((row_no - 1 + 28) % 5 = 0)")
    extended_df = vectors_df.withColumn(
        "features", array_append("features", promo_in_four_weeks)
    )
    expected = [2 + 7 * (offset % 5 == 0) for offset in range(90, 118)]
    assert_same_rows(regression.forecast_from_vectors(extended_df), [(0, 0, expected)])


def test_main_forecast_matches_brute_force_on_shared_tables(spark, data_dir):
    assert_same_rows(
        forecasts.forecast_sales(spark, data_dir), main_forecasts(data_dir), 1e-4
    )
