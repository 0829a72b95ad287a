"""Expected results of the model queries, computed by brute force from a directory of tables."""

import math
import statistics
from collections import Counter
from itertools import product

import numpy as np

from shelfcast.plans import forecasts, scores, series, streams
from tests.brute_force import (
    Series,
    to_step_rows,
    compute_features,
    forecast,
    least_squares,
    build_panel,
    fit_predict_ridge,
)
from tests.helpers import read_table_rows


def _load_history(folder: str, *extra_tables: str) -> dict[tuple, Series]:
    return build_panel(
        row
        for table in ("daily_sales", *extra_tables)
        for row in read_table_rows(folder, table)
    )


def _compute_error_metrics(predicted, actual) -> tuple:
    errors = np.array([a - b for a, b in zip(predicted, actual)])
    if not len(errors):
        return None, None
    return float(np.abs(errors).mean()), float((errors**2).mean())


def main_forecasts(folder: str) -> list[tuple]:
    return [(*key, forecast(rows)) for key, rows in _load_history(folder).items()]


def long_interval_steps(folder: str) -> list[tuple]:
    history = _load_history(folder)
    intervals = [2**power for power in range(10)]
    return to_step_rows(
        {key: forecast(rows, intervals, 1e-7) for key, rows in history.items()}
    )


def detrended_steps(folder: str) -> list[tuple]:
    results = {}
    for key, (days, values) in _load_history(folder).items():
        t = days - days.mean()
        slope = t @ (values - values.mean()) / (t @ t) if t.any() else 0
        residuals = forecast(
            Series(days, values - values.mean() - slope * t), cutoff=1e-7
        )
        results[key] = [
            r + values.mean() + slope * (t[-1] + step)
            for step, r in enumerate(residuals, 1)
        ]
    return to_step_rows(results)


def _cap_outliers(rows: Series) -> Series:
    positive_sales = rows.values[rows.values > 0]
    cap = (
        round(10 * statistics.geometric_mean(positive_sales))
        if len(positive_sales)
        else 0
    )
    return Series(rows.days, np.minimum(rows.values, cap))


def capped_forecasts(folder: str) -> list[tuple]:
    return [
        (*key, forecast(_cap_outliers(rows)))
        for key, rows in _load_history(folder).items()
    ]


def top_down_forecasts(folder: str) -> list[tuple]:
    history, results = _load_history(folder), []
    recent_units = {
        key: rows.daily_totals().values[-28:].clip(0).sum()
        for key, rows in history.items()
    }
    for series_key, rows in history.items():
        group_keys = [key for key in history if key[1] == series_key[1]]
        group_units = sum(recent_units[key] for key in group_keys)
        share = (
            float(recent_units[series_key] / group_units)
            if group_units
            else 1 / len(group_keys)
        )
        group_totals = sum(history[key].daily_totals().values for key in group_keys)
        group_forecast = forecast(Series(np.unique(rows.days), group_totals))
        results.append(
            (*series_key, share, [share * value for value in group_forecast])
        )
    return results


def _load_listed_panel(folder: str, table: str) -> dict[tuple, Series]:
    sales = [row for row in read_table_rows(folder, table) if None not in row]
    listed_cells = [
        (date, shop, item)
        for date, (shop, item, start, end) in product(
            {row[0] for row in sales}, read_table_rows(folder, "assortment")
        )
        if (start or date) <= date <= (end or date)
    ]
    return build_panel(sales, listed_cells)


def _filter_active_series(history: dict[tuple, Series]) -> dict[tuple, Series]:
    last_day = max((rows.days[-1] for rows in history.values()), default=None)
    return {key: rows for key, rows in history.items() if rows.days[-1] == last_day}


def listed_steps(folder: str) -> list[tuple]:
    active_series = _filter_active_series(_load_listed_panel(folder, "daily_sales"))
    return to_step_rows({key: forecast(rows) for key, rows in active_series.items()})


def listed_workflow_scores(folder: str) -> list[tuple]:
    history, actuals = (
        _load_listed_panel(folder, table) for table in ("daily_sales", "holdout_sales")
    )
    intervals = [2**power for power in range(10)]
    lag_columns = slice(8, 18)
    features = {
        key: compute_features(rows, intervals, math.nan)
        for key, rows in history.items()
    }
    means = np.ma.masked_invalid(np.vstack([*features.values()])).mean(axis=0).filled(0)
    means[lag_columns] = np.trunc(means[lag_columns])
    results = []
    for key, rows in _filter_active_series(history).items():
        targets = actuals[key].values[28:56] if key in actuals else []
        if len(rows.values) > 28 and len(targets):
            x = np.where(np.isnan(features[key]), means, features[key])
            intercept, coefficients = least_squares(x[:-28], rows.values[28:], 1e-7)
            metrics = _compute_error_metrics(
                intercept + x[-28:] @ coefficients, targets
            )
            results.append((*key, len(targets), *metrics))
    return results


def order_line_steps(folder: str) -> list[tuple]:
    region_by_nation = dict(
        read_table_rows(folder, "nation", "n_nationkey", "n_regionkey")
    )
    nation_by_supplier = dict(
        read_table_rows(folder, "supplier", "s_suppkey", "s_nationkey")
    )
    type_by_part = dict(read_table_rows(folder, "part", "p_partkey", "p_type"))
    line_items = read_table_rows(
        folder, "lineitem", "l_partkey", "l_suppkey", "l_quantity", "l_shipdate"
    )
    totals = Counter()
    for part, supplier, quantity, shipped_at in line_items:
        if quantity is not None and math.isfinite(quantity) and shipped_at is not None:
            totals[
                shipped_at.date(),
                region_by_nation.get(nation_by_supplier.get(supplier)),
                type_by_part.get(part),
            ] += quantity
    panel = build_panel((*cell, total) for cell, total in totals.items())
    return to_step_rows({key: forecast(rows) for key, rows in panel.items()})


def ridge_forecasts(folder: str) -> list[tuple]:
    results = []
    for key, rows in _load_history(folder).items():
        if len(rows.values) > 56:
            x, y = compute_features(rows), rows.values[28:]
            mse = {
                penalty: _compute_error_metrics(
                    fit_predict_ridge(x[:-56], y[:-28], penalty, x[-56:-28]), y[-28:]
                )[1]
                for penalty in (0.01, 0.1, 1.0, 10.0)
            }
            best_penalty = max(
                penalty for penalty in mse if mse[penalty] <= min(mse.values()) + 1e-9
            )
            results.append(
                (
                    *key,
                    best_penalty,
                    fit_predict_ridge(x[:-28], y, best_penalty, x[-28:]).tolist(),
                )
            )
    return results


def pooled_steps(folder: str) -> list[tuple]:
    history = {
        key: rows
        for key, rows in _load_history(folder).items()
        if len(rows.values) > 28
    }
    if not history:
        return []
    features = [compute_features(rows) for rows in history.values()]
    x = np.vstack([matrix[:-28] for matrix in features])
    x_new = np.vstack([matrix[-28:] for matrix in features])
    y = np.concatenate([rows.values[28:] for rows in history.values()])
    return to_step_rows(
        dict(zip(history, fit_predict_ridge(x, y, 0.01, x_new).reshape(-1, 28)))
    )


def trained_models(folder: str) -> list[tuple]:
    results = []
    for key, rows in _load_history(folder).items():
        x = compute_features(rows)[:-28]
        y = rows.values[28:]
        if len(y):
            intercept, coefficients = least_squares(x, y)
            mse = _compute_error_metrics(intercept + x @ coefficients, y)[1]
            results.append((*key, len(y), mse, float(intercept), coefficients.tolist()))
    return results


def saved_model_steps(folder: str) -> list[tuple]:
    extended_history = _load_history(folder, "holdout_sales")
    return to_step_rows(
        {
            (shop, item): intercept
            + compute_features(extended_history[shop, item])[-28:] @ coefficients
            for shop, item, _, _, intercept, coefficients in trained_models(folder)
        }
    )


def refreshed_steps(folder: str) -> list[tuple]:
    columns = "received_at", "message_id", "sale_date", "shop", "item", "sale"
    messages = [
        row
        for row in read_table_rows(folder, "sales_updates", *columns)
        if None not in row
    ]
    latest_updates = {row[2:5]: row[2:] for row in sorted(messages)}
    unchanged_rows = [
        row
        for row in read_table_rows(folder, "daily_sales")
        if row[:3] not in latest_updates
    ]
    corrected_panel = build_panel([*unchanged_rows, *latest_updates.values()])
    return to_step_rows(
        {
            key: forecast(corrected_panel[key])
            for key in {cell[1:] for cell in latest_updates}
        }
    )


def rolled_forward_steps(folder: str) -> list[tuple]:
    history = _load_history(folder, "holdout_sales")
    return to_step_rows({key: forecast(rows) for key, rows in history.items()})


def backtest_errors(folder: str) -> list[tuple]:
    return [
        (
            *key,
            fold,
            *_compute_error_metrics(
                forecast(rows.without_last(28 * fold)), rows.values[-28 * fold :]
            ),
        )
        for key, rows in _load_history(folder).items()
        for fold in (1, 2, 3)
        if len(rows.values) > 28 * (fold + 1)
    ]


def best_models(folder: str) -> list[tuple]:
    results = []
    for key, rows in _load_history(folder).items():
        if len(rows.values) > 56:
            previous_window = rows.values[-56:-28]
            linear_forecast = forecast(rows.without_last(28))
            predictions = {
                "mean": [previous_window.mean()] * 28,
                "repeat": previous_window,
                "linear": linear_forecast,
            }
            mae = {
                name: _compute_error_metrics(predicted, rows.values[-28:])[0]
                for name, predicted in predictions.items()
            }
            best_model = next(
                name for name in mae if mae[name] <= min(mae.values()) + 1e-4
            )
            results.append((*key, best_model, mae[best_model]))
    return results


def workflow_scores(folder: str) -> list[tuple]:
    actuals = build_panel(read_table_rows(folder, "holdout_sales"))
    results = []
    for shop, item, prediction in main_forecasts(folder):
        targets = actuals[shop, item].values[28:] if (shop, item) in actuals else []
        num_pairs = min(len(prediction), len(targets))
        results.append(
            (shop, item, num_pairs, *_compute_error_metrics(prediction, targets))
        )
    return results


def robust_trends(folder: str) -> list[tuple]:
    results = []
    for key, rows in _load_history(folder).items():
        days, totals = rows.daily_totals()
        t = days - days[0]
        abs_residuals = np.zeros(len(days))
        for _ in range(10):
            weights = np.maximum(1, abs_residuals) ** -0.5
            slope, intercept = (
                np.polyfit(t, totals, 1, w=weights) if len(t) > 1 else (0, totals[0])
            )
            abs_residuals = np.abs(totals - intercept - slope * t)
        results.append(
            (*key, float(intercept), float(slope), float(abs_residuals.mean()))
        )
    return results


# Maps each query to its reference implementation and absolute tolerance.
EXPECTED_RESULTS = {
    forecasts.forecast_sales: (main_forecasts, 1e-4),
    forecasts.forecast_bucketed_sales: (main_forecasts, 1e-4),
    forecasts.forecast_stored_vectors: (main_forecasts, 1e-4),
    forecasts.forecast_long_intervals: (long_interval_steps, 1e-3),
    forecasts.forecast_detrended: (detrended_steps, 1e-3),
    forecasts.forecast_outliers_capped: (capped_forecasts, 1e-4),
    forecasts.forecast_top_down: (top_down_forecasts, 1e-4),
    forecasts.forecast_listed_series: (listed_steps, 1e-4),
    forecasts.forecast_order_lines: (order_line_steps, 1e-4),
    forecasts.forecast_ridge_tuned: (ridge_forecasts, 1e-6),
    forecasts.forecast_pooled: (pooled_steps, 1e-6),
    forecasts.train_series_models: (trained_models, 1e-3),
    forecasts.apply_saved_models: (saved_model_steps, 1e-4),
    forecasts.refresh_changed_forecasts: (refreshed_steps, 1e-4),
    forecasts.backtest_rolling_origin: (backtest_errors, 1e-4),
    forecasts.select_best_model: (best_models, 1e-4),
    scores.forecast_and_score: (workflow_scores, 1e-4),
    scores.assortment_workflow: (listed_workflow_scores, 1e-3),
    series.detrend_robust: (robust_trends, 1e-8),
    streams.stream_forecast_refresh: (rolled_forward_steps, 1e-4),
}
