"""Naive row-by-row reference implementations of the panel, features and models."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np


class Series(NamedTuple):
    days: np.ndarray
    values: np.ndarray

    def without_last(self, num_rows: int) -> "Series":
        return Series(self.days[:-num_rows], self.values[:-num_rows])

    def daily_totals(self) -> "Series":
        days, day_indices = np.unique(self.days, return_inverse=True)
        return Series(days, np.bincount(day_indices, self.values))


def build_panel(
    rows: Iterable[tuple], cells: Iterable[tuple] | None = None
) -> dict[tuple, Series]:
    """Group (date, key, key, value) rows by series, zero-filling any `cells` without a row.

    `cells` defaults to the Cartesian product of the dates and keys in `rows`.
    """
    rows = [row for row in rows if None not in row]
    if cells is None:
        cells = product(*({row[i] for row in rows} for i in range(3)))
    zero_rows = [(*cell, 0) for cell in set(cells) - {row[:3] for row in rows}]
    series = defaultdict(list)
    for date, *key, value in sorted(rows + zero_rows):
        series[tuple(key)].append((date.toordinal(), value))
    return {
        key: Series(*np.array(pairs, dtype=float).T) for key, pairs in series.items()
    }


def statistics(values: np.ndarray, fill_value: float = 1) -> list[float]:
    n = len(values)
    min_value = values.min()
    max_value = values.max()
    deviations = values - min_value - (values - min_value).mean()
    m2, m3, m4 = ((deviations**power).mean() for power in (2, 3, 4))
    dispersion_stats = (
        [np.sqrt(m2 * n / (n - 1)), m2 * n / (n - 1)]
        if n > 1
        else [fill_value, fill_value]
    )
    shape_stats = (
        [m3 / m2**1.5, m4 / m2**2 - 3]
        if min_value < max_value
        else [fill_value, fill_value]
    )
    return [
        values.sum(),
        values.mean(),
        min_value,
        max_value,
        *dispersion_stats,
        *shape_stats,
    ]


def compute_features(
    series: Series, intervals: Sequence[int] = (1, 2, 10), fill_value: float = 1
) -> np.ndarray:
    days, values = series
    feature_rows = []
    for i, current_day in enumerate(days):
        row = statistics(values[days <= current_day], fill_value)
        row += [values[i - d] if i >= d else fill_value for d in intervals]
        for d in intervals:
            row += statistics(
                values[(current_day - d <= days) & (days <= current_day)], fill_value
            )
        feature_rows.append(row)
    return np.array(feature_rows)


def least_squares(
    x: np.ndarray, y: np.ndarray, cutoff: float = 1e-8
) -> tuple[float, np.ndarray]:
    x_centered = x - x.mean(axis=0)
    y_centered = y - y.mean()
    pseudoinverse = np.linalg.pinv(x_centered, cutoff)
    coefficients = pseudoinverse @ y_centered
    # An explicit inverse loses precision on near-collinear features; iterative refinement recovers it.
    coefficients += pseudoinverse @ (y_centered - x_centered @ coefficients)
    return y.mean() - x.mean(axis=0) @ coefficients, coefficients


def fit_predict_ridge(
    x: np.ndarray, y: np.ndarray, penalty: float, x_new: np.ndarray
) -> np.ndarray:
    non_constant = np.ptp(x, axis=0) > 0
    mean = x[:, non_constant].mean(axis=0)
    std = x[:, non_constant].std(axis=0)
    x = (x[:, non_constant] - mean) / std
    x_new = (x_new[:, non_constant] - mean) / std
    regularized_gram = x.T @ x / len(x) + penalty * np.eye(x.shape[1])
    return y.mean() + x_new @ np.linalg.solve(
        regularized_gram, x.T @ (y - y.mean()) / len(x)
    )


def forecast(
    series: Series, intervals: Sequence[int] = (1, 2, 10), cutoff: float = 1e-8
) -> list:
    if len(series.values) <= 28:
        return []
    x = compute_features(series, intervals)
    intercept, coefficients = least_squares(x[:-28], series.values[28:], cutoff)
    return (intercept + x[-28:] @ coefficients).tolist()


def to_step_rows(forecasts: dict[tuple, Iterable[float]]) -> list[tuple]:
    return [
        (*key, step, float(value))
        for key, values in forecasts.items()
        for step, value in enumerate(values, start=1)
    ]
