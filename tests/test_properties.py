"""Property-based and edge-case tests for invariants that must hold for any input."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.models import regression
from shelfcast.models.design import DesignMatrixBuilder
from shelfcast.models.linear import Examples, Moments, condense, fit_least_squares
from shelfcast.operators.features import (
    STANDARD,
    FeatureSet,
    build_feature_table,
    fill_constant,
)
from shelfcast.operators.panel import Panel
from tests import brute_force
from tests.helpers import day, to_rows, make_sales_df

SALES = st.integers(-5, 20) | st.just(90_000)
KEYS = st.integers(0, 2)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 90), SALES), min_size=1, max_size=60),
    st.lists(st.integers(1, 70), max_size=3, unique=True),
)
def test_design_matrix_matches_brute_force_features(rows, intervals):
    days, values = np.array(sorted(rows)).T
    series = brute_force.Series(days, values.astype(float))
    matrix = DesignMatrixBuilder(intervals, FeatureSet(tuple(intervals)).names).matrix(
        *series
    )
    np.testing.assert_allclose(
        matrix, brute_force.compute_features(series, intervals), 1e-9, 1e-9
    )


@settings(deadline=None, derandomize=True)
@given(st.integers(0, 1000), st.integers(1, 199))
def test_condensing_and_merging_examples_preserves_fit(seed, split_size):
    rng = np.random.default_rng(seed)
    x = rng.normal(5, 2, (200, 3)) @ rng.normal(size=(3, 6))
    original = Examples(x, rng.normal(size=200), np.ones(200))
    chunks = [condense(chunk) for chunk in original.split_off(split_size)]
    pooled = Examples(*map(np.concatenate, zip(*chunks)))
    predictions = [
        fit_least_squares(examples, 1e-8).predict(x) for examples in (pooled, original)
    ]
    np.testing.assert_allclose(*predictions, atol=1e-9)
    merged = Moments.of(chunks[0]).merge(Moments.of(chunks[1]))
    np.testing.assert_allclose(
        merged.covariance, Moments.of(original).covariance, atol=1e-9
    )


@pytest.mark.parametrize("place", [20, 300, 540])
def test_fit_with_outlier_is_invariant_to_feature_order(place):
    values = np.random.default_rng(place).poisson(3, 585).astype(float)
    values[place] = 80_000
    x = DesignMatrixBuilder(STANDARD.intervals, STANDARD.names).matrix(
        np.arange(585), values
    )
    original_predictions, reordered_predictions = (
        fit_least_squares(
            Examples(matrix[:-28], values[28:], np.ones(557)), 1e-8
        ).predict(matrix[-28:])
        for matrix in (x, x[:, ::-1])
    )
    np.testing.assert_allclose(
        original_predictions, reordered_predictions, rtol=1e-10, atol=1e-8
    )


@settings(deadline=None, derandomize=True, max_examples=5)
@given(st.lists(st.tuples(st.integers(0, 9), KEYS, KEYS, SALES), max_size=30))
def test_densify_fills_all_cells_preserves_totals_and_is_idempotent(spark, rows):
    dense_df = Panel.of(make_sales_df(spark, rows)).dense()
    n_cells = np.prod([len({row[axis] for row in rows}) for axis in range(3)])
    result = to_rows(dense_df)
    assert len(result) == len(rows) + n_cells - len({row[:3] for row in rows})
    assert sum(row[3] for row in result) == sum(row[3] for row in rows)
    assert Panel.of(dense_df).missing_cells().isEmpty()


def test_window_features_are_accurate_at_int32_limits_and_across_date_gaps(spark):
    days = [*range(30), 33, 34, 500, 501, 3000]
    max_int_rows = [(offset, 0, 0, 2**31 - 1 - offset % 3) for offset in days]
    rows_with_outlier = [
        (offset, 0, 1, -(2**31) if offset == 0 else offset % 4) for offset in days
    ]
    sales_df = make_sales_df(spark, max_int_rows + rows_with_outlier)
    features = FeatureSet((3, 16, 512))
    features_df = fill_constant(
        build_feature_table(Panel.of(sales_df).series_rows(), features), features.names
    )
    actual = sorted(to_rows(features_df.select("item", "row_no", *features.names)))
    series = brute_force.build_panel(to_rows(sales_df))
    expected = [
        brute_force.compute_features(series[0, item], features.intervals)
        for item in (0, 1)
    ]
    np.testing.assert_allclose(np.array(actual)[:, 2:], np.vstack(expected), 1e-9, 1e-6)


def test_overflow_in_one_series_does_not_affect_others(spark):
    sales_df = make_sales_df(
        spark, [(offset, 0, item, 2) for offset in range(40) for item in (0, 1)]
    )
    sale_expr = "if(item = 0, 1e300 * day(sale_date), sale) AS sale"
    fact_df = sales_df.selectExpr("sale_date", "shop", "item", sale_expr)
    (_, _, overflow_forecast), (_, _, valid_forecast) = sorted(
        to_rows(regression.forecast(Panel.of(fact_df)))
    )
    assert len(overflow_forecast) == 28 and np.isnan(overflow_forecast).all()
    assert valid_forecast == [2.0] * 28


@pytest.mark.parametrize(
    "wrong", [{"intervals": (0,)}, {"intervals": (2, 2)}, {"only": ("x",)}]
)
def test_feature_set_rejects_invalid_arguments(wrong):
    with pytest.raises(ValueError):
        FeatureSet(**wrong)
