"""Test the least-squares solver on wide, rank-deficient feature matrices."""

from unittest.mock import Mock

import numpy as np
import pytest

from shelfcast.models.design import DesignMatrixBuilder
from shelfcast.models.linear import Examples, fit_least_squares
from shelfcast.operators.features import LONG_INTERVALS, FeatureSet
from tests import brute_force


def assert_fits_without(monkeypatch, n_rows: int, *failing_routines: str) -> None:
    values = np.random.default_rng(n_rows).poisson(3, n_rows).astype(float)
    x = DesignMatrixBuilder(LONG_INTERVALS, FeatureSet(LONG_INTERVALS).names).matrix(
        np.arange(n_rows), values
    )
    intercept, coefficients = brute_force.least_squares(x[:-28], values[28:], 1e-7)
    for routine in failing_routines:
        monkeypatch.setattr(np.linalg, routine, Mock(side_effect=np.linalg.LinAlgError))
    model = fit_least_squares(
        Examples(x[:-28], values[28:], np.ones(n_rows - 28)), 1e-7
    )
    np.testing.assert_allclose(
        model.predict(x), intercept + x @ coefficients, 1e-6, 1e-6
    )


@pytest.mark.parametrize("rows", [31, 70, 585])
def test_solver_fits_wide_features_without_svd(monkeypatch, rows):
    assert_fits_without(monkeypatch, rows, "qr", "lstsq", "svd")


@pytest.mark.parametrize("rows", [31, 70, 585])
def test_solver_falls_back_when_decomposition_does_not_converge(monkeypatch, rows):
    assert_fits_without(monkeypatch, rows, "eigh", "lstsq")
