"""Per-series linear models that predict the sale 28 rows ahead from a row's features.

The last 28 rows of a series have no target yet. The predictions for these rows are the forecasts
for the 28 days after the history ends.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, transform

from shelfcast.layout import HORIZON, SHOP_ITEM, Layout
from shelfcast.models.grouped import Fit, Series, fit_each_series, fit_vectors
from shelfcast.models.linear import Moments, fit_least_squares, fit_ridge
from shelfcast.operators.features import STANDARD, FeatureSet
from shelfcast.operators.outliers import LARGEST_MULTIPLE, cap_outliers
from shelfcast.operators.panel import Panel
from shelfcast.operators.trend import trend_at, with_linear_trend

PREDICTION_SCHEMA = "prediction array<double>"

# Singular values below this fraction of the largest are treated as rounding noise.
CUTOFF = 1e-8
# Fractional values and many near-identical windows add noise, so they need a higher cutoff.
COARSE_CUTOFF = 1e-7

PENALTIES = (0.01, 0.1, 1.0, 10.0)
_MSE_TIE_TOLERANCE = 1e-9


def forecast(
    panel: Panel, features: FeatureSet = STANDARD, cutoff: float = CUTOFF
) -> DataFrame:
    """Return one row per series with its `prediction`, empty if it has no training rows."""
    return fit_each_series(
        panel.packed(), features, _make_fit_predict(cutoff), PREDICTION_SCHEMA
    )


def forecast_from_vectors(
    vectors_df: DataFrame,
    layout: Layout = SHOP_ITEM,
    cutoff: float = CUTOFF,
    by_series: bool = False,
) -> DataFrame:
    """Forecast from `build_vector_table` output, whose `features` may be extended (e.g. prices).

    Set `by_series` to skip the sort if rows are already clustered by series. The forecasts are the
    same either way.
    """
    vectors_df = (
        vectors_df if by_series else vectors_df.sortWithinPartitions(*layout.keys)
    )
    return fit_vectors(
        vectors_df, layout, lambda examples: fit_least_squares(examples, cutoff)
    )


def forecast_active_series(
    panel: Panel, features: FeatureSet = STANDARD, cutoff: float = CUTOFF
) -> DataFrame:
    """Forecast only the series that still have a panel row on the last date."""
    active_series = panel.packed().covering(panel.last_date)
    return fit_each_series(
        active_series, features, _make_fit_predict(cutoff), PREDICTION_SCHEMA
    )


def forecast_capped(
    panel: Panel, features: FeatureSet = STANDARD, multiple: float = LARGEST_MULTIPLE
) -> DataFrame:
    """Forecast after capping each sale at `multiple` times the typical sale of its series."""
    capped_df = cap_outliers(panel.reported, multiple, panel.layout)
    return forecast(replace(panel, reported=capped_df), features)


def forecast_detrended(panel: Panel, features: FeatureSet = STANDARD) -> DataFrame:
    """Remove each series' linear trend, forecast the residuals, and add the trend back.

    Slope and level are constant per series, so they are carried through the fit as key columns.
    """
    residuals = with_linear_trend(panel).map_values(
        lambda day, value: value - trend_at(datediff(day, panel.last_date))
    )
    keyed_residuals = replace(
        residuals, layout=panel.layout.with_keys("slope", "level")
    )
    forecasts_df = fit_each_series(
        keyed_residuals, features, _make_fit_predict(COARSE_CUTOFF), PREDICTION_SCHEMA
    )
    prediction = transform(
        "prediction", lambda residual, index: residual + trend_at(index + 1)
    )
    return forecasts_df.select(*panel.keys, prediction.alias("prediction"))


def forecast_ridge(
    panel: Panel,
    features: FeatureSet = STANDARD,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Return a ridge regression `prediction` and the selected `penalty` for each series.

    The penalty is selected by validating on the last 28 training rows after fitting on the earlier
    ones. Ties go to the largest penalty. Series too short for this split are omitted.
    """

    def fit(series: Series) -> dict | None:
        train, validation = series.training.split_off(HORIZON)
        if not len(train.y):
            return None
        moments = Moments.of(train)
        errors = [model.mse(validation) for model in fit_ridge(moments, penalties)]
        penalty = max(
            p
            for p, mse in zip(penalties, errors)
            if mse <= min(errors) + _MSE_TIE_TOLERANCE
        )
        [model] = fit_ridge(moments.merge(Moments.of(validation)), [penalty])
        return {"penalty": penalty, "prediction": model.predict(series.latest.x)}

    return fit_each_series(
        panel.packed(), features, fit, f"penalty double, {PREDICTION_SCHEMA}"
    )


def train_models(
    panel: Panel, features: FeatureSet = STANDARD, cutoff: float = CUTOFF
) -> DataFrame:
    """Return the fitted model and training error for each series that has training rows."""

    def fit(series: Series) -> dict | None:
        if not series.can_train:
            return None
        model = fit_least_squares(series.training, cutoff)
        n_train = round(series.training.weight.sum())
        return {
            "n_train": n_train,
            "train_mse": model.mse(series.training),
            **model._asdict(),
        }

    output_ddl = (
        "n_train bigint, train_mse double, intercept double, coefficients array<double>"
    )
    return fit_each_series(panel.packed(), features, fit, output_ddl)


def apply_models(
    models_df: DataFrame, panel: Panel, features: FeatureSet = STANDARD
) -> DataFrame:
    """Apply each trained model to the latest rows of its series to produce a `prediction`.

    Series without a model are omitted. Series with fewer than 28 rows get an empty prediction.
    """

    def predict(series: Series) -> dict:
        model, x = series.columns, series.latest.x
        is_complete = len(x) == HORIZON
        return {
            "prediction": (
                model["intercept"] + x @ model["coefficients"] if is_complete else []
            )
        }

    models_df = models_df.select(*panel.keys, "intercept", "coefficients")
    return fit_each_series(
        panel.packed(), features, predict, PREDICTION_SCHEMA, given=models_df
    )


def _make_fit_predict(cutoff: float) -> Fit:
    def fit(series: Series) -> dict:
        if not series.can_train:
            return {"prediction": []}
        return {
            "prediction": fit_least_squares(series.training, cutoff).predict(
                series.latest.x
            )
        }

    return fit
