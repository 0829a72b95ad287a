"""Linear trend estimation that is robust to outliers such as bulk orders and data entry errors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.models.arrow import Batches, to_matrix, with_keys
from shelfcast.operators.panel import Panel


def robust_trend(panel: Panel, n_iterations: int = 10) -> DataFrame:
    """Return each series' `intercept` on the first date, `slope` per day and `mean_abs_residual`.

    Uses iteratively reweighted least squares (IRLS) to approximate a least absolute deviations fit.
    Each iteration after the first downweights dates with large residuals in the previous fit. All
    iterations for a series run in the task that holds its daily totals.
    """
    keys = panel.keys
    days = np.array(
        [(day - panel.dates[0]).days for day in panel.dates], dtype=np.float64
    )
    output_ddl = "intercept double, slope double, mean_abs_residual double"
    schema = with_keys(panel.series, keys, output_ddl)

    def fit_partition(batches: Batches) -> Batches:
        for batch in batches:
            trend_columns = _fit_irls(days, to_matrix(batch["totals"]), n_iterations)
            yield pa.record_batch(
                [*batch.select(keys).columns, *trend_columns], names=schema.names
            )

    return panel.totals().mapInArrow(fit_partition, schema)


def _fit_irls(
    days: np.ndarray, totals: np.ndarray, n_iterations: int
) -> list[np.ndarray]:
    abs_residuals = np.zeros_like(totals)
    for _ in range(n_iterations):
        weights = 1 / np.maximum(1, abs_residuals)
        weight_sum = weights.sum(axis=1)
        mean_day = weights @ days / weight_sum
        mean_total = (weights * totals).sum(axis=1) / weight_sum
        centred_days = days - mean_day[:, None]
        sum_xx = (weights * centred_days**2).sum(axis=1)
        sum_xy = (weights * centred_days * (totals - mean_total[:, None])).sum(axis=1)
        slope = np.divide(sum_xy, sum_xx, out=np.zeros_like(sum_xy), where=sum_xx > 0)
        intercept = mean_total - slope * mean_day
        abs_residuals = np.abs(totals - intercept[:, None] - slope[:, None] * days)
    return [intercept, slope, abs_residuals.mean(axis=1)]
