"""Backtesting of the per-series regression, using only the data available at each cutoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_repeat, lit, struct

from shelfcast.functions.arrays import (
    array_mean,
    array_subtract,
    array_mean_abs,
    array_mean_square,
)
from shelfcast.layout import HORIZON
from shelfcast.models.grouped import Series, fit_each_series
from shelfcast.models.linear import fit_least_squares
from shelfcast.models.regression import CUTOFF
from shelfcast.operators.features import STANDARD, FeatureSet
from shelfcast.operators.panel import Panel

_MAE_TIE_TOLERANCE = 1e-4


def backtest_forecasts(
    panel: Panel, num_folds: int, features: FeatureSet = STANDARD
) -> DataFrame:
    """Forecast each series once per `fold`, holding out the last `fold` * 28 rows.

    Each row has the `prediction`, the `actual` sales for that period and the preceding 28 `known`
    sales. Folds with no training data are omitted.
    """

    def fit(series: Series) -> dict | None:
        if not series.can_train:
            return None
        return {
            "fold": series.held_back // HORIZON,
            "prediction": fit_least_squares(series.training, CUTOFF).predict(
                series.latest.x
            ),
            "actual": series.latest.y,
            "known": series.known,
        }

    output_ddl = (
        "fold int, prediction array<double>, actual array<double>, known array<double>"
    )
    holdout_sizes = [fold * HORIZON for fold in range(1, num_folds + 1)]
    return fit_each_series(panel.packed(), features, fit, output_ddl, holdout_sizes)


def evaluate_rolling_origin(
    panel: Panel, num_folds: int = 3, features: FeatureSet = STANDARD
) -> DataFrame:
    """Compute the regression's `mae` and `mse` for each series at `num_folds` historical cutoffs."""
    errors = array_subtract("prediction", "actual")
    return backtest_forecasts(panel, num_folds, features).select(
        *panel.keys,
        "fold",
        array_mean_abs(errors).alias("mae"),
        array_mean_square(errors).alias("mse")
    )


def best_model(panel: Panel, features: FeatureSet = STANDARD) -> DataFrame:
    """Select the `model` with the lowest `mae` on the last 28 rows of each series.

    The candidates are the mean of the preceding 28 rows, a repeat of those rows (seasonal naive)
    and the regression. Near-ties go to the simplest model.
    """

    def score(model: str, prediction: Column | str) -> Column:
        mae = array_mean_abs(array_subtract(prediction, "actual"))
        return struct(lit(model).alias("model"), mae.alias("mae"))

    scores = array(
        score("mean", array_repeat(array_mean("known"), HORIZON)),
        score("repeat", "known"),
        score("linear", "prediction"),
    )
    best_scores = F.filter(
        "_scores", lambda x: x["mae"] <= array_min("_scores.mae") + _MAE_TIE_TOLERANCE
    )
    scored = backtest_forecasts(panel, 1, features).withColumn("_scores", scores)
    return scored.withColumn("_best", best_scores[0]).select(*panel.keys, "_best.*")
