"""Test models with no exact reference result for plausible forecasts and cluster recovery."""

import re

import numpy as np
import pytest
from shelfcast.models import clustering
from shelfcast.plans import forecasts, series
from tests import brute_force
from tests.helpers import to_rows, make_sales_df, read_table_rows

WEEKLY_SEASONALITY = [0.6, 0.7, 0.8, 0.9, 1.3, 1.9, 0.8]


@pytest.fixture(scope="module")
def demand() -> np.ndarray:
    """Generate 24 weeks of noisy sales for 120 items, with weekly seasonality and one outlier."""
    rng = np.random.default_rng(0)
    sales = rng.poisson(np.outer(rng.uniform(0.5, 8, 120), WEEKLY_SEASONALITY * 24))
    sales[5, 60] = 70_000
    return sales


@pytest.mark.parametrize(
    "query", [forecasts.forecast_boosted_trees, forecasts.forecast_recurrent]
)
def test_edge_case_series_get_plausible_28_day_forecasts(spark, sample_dir, query):
    history = brute_force.build_panel(read_table_rows(sample_dir, "daily_sales"))
    steps = sorted(to_rows(query(spark, sample_dir)))
    assert [row[:3] for row in steps] == [
        (*k, n) for k in sorted(history) for n in range(1, 29)
    ]
    assert all(-10 < row[3] < 100 for row in steps)


def test_clustering_recovers_synthetic_weekday_profiles(spark):
    rows = [
        (weekday, 0, item, 1 + item * weekday % 3 + 40 * (weekday == item % 4))
        for item in range(40)
        for weekday in range(7)
    ]
    edge_case_rows = [(0, 0, 0, -90), (1, 0, 99, 0), (None, 0, 0, 500)]
    shares_df = clustering.compute_weekday_shares(
        make_sales_df(spark, rows + edge_case_rows)
    )
    assignments = to_rows(clustering.cluster_by_weekday_profile(shares_df))
    _, items, _, points, labels, distances = map(np.array, zip(*assignments))
    assert sorted(items) == list(range(40))
    assert len(set(zip(items % 4, labels))) == 4 and set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1)
    )


def test_series_with_sales_are_assigned_to_nearest_centroid(spark, data_dir):
    assignments = to_rows(series.cluster_series(spark, data_dir))
    *_, points, labels, distances = map(np.array, zip(*assignments))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in sorted(set(labels))]
    )
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(centroids) > 1 and distances == pytest.approx(
        distance_matrix.min(axis=1), abs=1e-3
    )


def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark):
    sales_df = make_sales_df(spark, [(0, 0, 0, 1), (7, 0, 1, 5), (3, 0, 2, 2)])
    clustered_df = clustering.cluster_by_weekday_profile(
        clustering.compute_weekday_shares(sales_df)
    )
    cluster_by_item = dict(to_rows(clustered_df.select("item", "cluster_id")))
    assert cluster_by_item[0] == cluster_by_item[1] == 1 - cluster_by_item[2]
