"""Test that model comparison reuses intermediate results without changing the output."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfcast.models import design, regression
from shelfcast.operators.features import LONG_INTERVALS, STANDARD, FeatureSet
from shelfcast.operators.panel import Panel
from shelfcast.plans.tables import load_history_panel
from tests.helpers import assert_same_rows, to_rows, make_sales_df


def test_panel_derived_from_shared_panel_does_not_reuse_stale_rows(spark):
    panel = Panel.of(make_sales_df(spark, [(0, 0, 0, 2), (1, 0, 0, 3)])).shared()
    assert (
        to_rows(panel.totals())
        == to_rows(panel.packed().first_values(2))
        == [(0, 0, [2, 3])]
    )
    assert to_rows(panel.on_dates(panel.dates[1:]).totals()) == [(0, 0, [3])]
    doubled_panel = replace(
        panel, reported=panel.reported.withColumn("sale", 2 * col("sale"))
    )
    assert to_rows(doubled_panel.packed().first_values(2)) == [(0, 0, [4, 6])]


def test_shared_panel_preserves_oversized_series(spark, sample_dir, tight_limits):
    panel = load_history_panel(spark, sample_dir)
    features = FeatureSet(only=("lag_1",))
    assert panel.domain.is_crowded
    assert_same_rows(
        *(regression.forecast(p, features) for p in (panel.shared(), panel))
    )


@pytest.mark.parametrize("features", [STANDARD, FeatureSet(LONG_INTERVALS)])
def test_batched_design_matrices_match_per_series_matrices(monkeypatch, features):
    rng = np.random.default_rng(0)
    series = [
        (np.sort(rng.integers(-50, 3 * n_rows, n_rows)), rng.poisson(2, n_rows) * scale)
        for n_rows in (1, 2, 90, 30)
        for scale in (1.0, 0.0, 0.37, -800.0, 90_000.0)
    ]
    builder = design.DesignMatrixBuilder(features.intervals, features.names)
    expected_matrices = [builder.matrix(*arrays) for arrays in series]
    monkeypatch.setattr(
        design, "_statistics", statistics_spy := Mock(wraps=design._statistics)
    )
    for matrix, expected in zip(
        builder.matrices(series), expected_matrices, strict=True
    ):
        np.testing.assert_array_equal(matrix, expected)
    assert statistics_spy.call_count < len(series) / 2
