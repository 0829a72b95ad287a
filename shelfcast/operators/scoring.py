"""Evaluate forecasts against actual sales.

Forecasts and actuals are joined as one row per series with a short array on each side, so skew in
the sales data does not affect the join. The arrays are then exploded into (`forecast`, `actual`)
pairs, from which all metrics are aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    get,
    least,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import date_array
from shelfcast.functions.predictions import (
    is_valid_prediction,
    week_of_step,
    round_to_units,
)
from shelfcast.layout import HORIZON, SHOP_ITEM
from shelfcast.operators.panel import Panel
from shelfcast.operators.reports import explode_group_levels

ALIGNMENTS = ("shifted", "aligned")

_KEYS = list(SHOP_ITEM.keys)


def join_actuals(
    forecasts: DataFrame,
    actuals: Panel,
    alignment: str = "aligned",
    keep_unpaired: bool = False,
) -> DataFrame:
    """Join forecasts to actuals, returning one row per forecast `step` that has an actual.

    'aligned' matches step i to the series' total on the i-th date of the actuals, which is the date
    being forecast. 'shifted' matches it to the training target of the i-th row, which is the sale
    `HORIZON` rows ahead. Invalid forecasts and those outside the panel are dropped, unless
    `keep_unpaired` is set, in which case each produces one row of nulls.
    """
    if alignment not in ALIGNMENTS:
        raise ValueError(f"alignment must be one of {ALIGNMENTS}, got {alignment!r}")
    actuals_df = (
        _get_horizon_totals(actuals)
        if alignment == "aligned"
        else _get_horizon_targets(actuals)
    )
    pairs = F.slice(
        arrays_zip("prediction", "totals"), 1, least(size("prediction"), size("totals"))
    )
    explode_fn = posexplode_outer if keep_unpaired else posexplode
    passthrough_cols = [
        column for column in forecasts.columns if column != "prediction"
    ]
    return (
        forecasts.join(actuals_df.hint("merge"), actuals.keys, "left")
        .select(
            *passthrough_cols,
            explode_fn(when(is_valid_prediction(), pairs)).alias("_place", "_pair"),
        )
        .select(
            *passthrough_cols,
            (col("_place") + 1).alias("step"),
            col("_pair.prediction").alias("forecast"),
            col("_pair.totals").alias("actual"),
        )
    )


def forecast_error() -> Column:
    """Return the signed error, which is positive when the forecast exceeds the actual."""
    return col("forecast") - col("actual")


def error_metrics() -> list[Column]:
    """Return aggregate expressions for the pair count `n`, MAE, MSE and bias (mean error)."""
    return [
        count(forecast_error()).alias("n"),
        avg(F.abs(forecast_error())).alias("mae"),
        avg(forecast_error() * forecast_error()).alias("mse"),
        avg(forecast_error()).alias("bias"),
    ]


def score_series(
    forecasts: DataFrame, actuals: Panel, alignment: str = "aligned"
) -> DataFrame:
    """Compute `n`, `mae` and `mse` per forecast. The errors are null for unpaired forecasts."""
    pairs = join_actuals(forecasts, actuals, alignment, keep_unpaired=True)
    return pairs.groupBy(actuals.keys).agg(*error_metrics()).drop("bias")


def overall_metrics() -> dict[str, Column]:
    """Return aggregates over `score_series` output, weighting each scored forecast equally."""
    return {
        "n_scored": count_if(col("n") > 0),
        "n_unscored": count_if(col("n") == 0),
        "mean_mae": avg("mae"),
        "mean_mse": avg("mse"),
    }


def compute_overall_score(scores: DataFrame) -> DataFrame:
    """Aggregate per-series scores into a single row of `overall_metrics`."""
    return scores.agg(
        *(metric.alias(name) for name, metric in overall_metrics().items())
    )


def score_by_step(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per forecast step across all series."""
    return pairs.groupBy("step").agg(*error_metrics())


def score_by_shop_date(forecasts: DataFrame, actuals: Panel) -> DataFrame:
    """Compute error metrics per shop and forecast date across all items."""
    sale_date = element_at(date_array(actuals.dates[:HORIZON]), col("step")).alias(
        "sale_date"
    )
    return (
        join_actuals(forecasts, actuals)
        .groupBy("shop", sale_date)
        .agg(*error_metrics())
    )


def score_by_group(pairs: DataFrame) -> DataFrame:
    """Compute error metrics at shop, item and chain level.

    `mean_mae` and `mean_mse` weight each series equally, while `bias` weights each pair equally.
    `wape` is the total absolute error as a fraction of actual units.
    """
    series_metrics = pairs.groupBy(_KEYS).agg(
        *error_metrics(), F.sum(F.abs("actual")).alias("volume")
    )
    return (
        explode_group_levels(series_metrics)
        .groupBy("group_level", "group_id")
        .agg(
            count("*").alias("n_series"),
            avg("mae").alias("mean_mae"),
            avg("mse").alias("mean_mse"),
            expr("sum(bias * n) / sum(n) AS bias"),
            expr("try_divide(sum(mae * n), sum(volume)) AS wape"),
        )
    )


def score_by_week(pairs: DataFrame) -> DataFrame:
    """Compare each series' weekly sum of rounded forecasts with the actual units sold."""
    weekly_df = pairs.groupBy(*_KEYS, week_of_step().alias("week")).agg(
        count("*").cast("int").alias("n_days"),
        F.sum(round_to_units("forecast")).alias("week_sum"),
        F.sum("actual").alias("actual_sum"),
    )
    return weekly_df.withColumn("error", col("week_sum") - col("actual_sum"))


def compute_skill_scores(
    forecasts: DataFrame, actuals: Panel, history: Panel
) -> DataFrame:
    """Compute the relative MAE reduction over a naive baseline repeating the last `HORIZON` dates."""
    recent_history = history.reporting_series().on_dates(history.dates[-HORIZON:])
    baseline_df = recent_history.totals().withColumnRenamed("totals", "_naive")
    pairs = join_actuals(
        forecasts.join(baseline_df.hint("merge"), history.keys, "left"), actuals
    )
    naive_error = zeroifnull(get("_naive", col("step") - 1)) - col("actual")
    scores = pairs.groupBy(actuals.keys).agg(
        *error_metrics(), avg(F.abs(naive_error)).alias("naive_mae")
    )
    return scores.withColumn("skill", 1 - try_divide("mae", "naive_mae")).drop(
        "mse", "bias"
    )


def get_worst_items(pairs: DataFrame, per_shop: int = 10) -> DataFrame:
    """Return each shop's items with the highest MAE, breaking ties at six decimals by item ID.

    Spark applies the limit within each task before the shuffle, so large shops add no extra cost.
    """
    series_metrics = pairs.groupBy(_KEYS).agg(
        *error_metrics(), F.sum("actual").alias("actual_units")
    )
    rank_window = Window.partitionBy("shop").orderBy(F.round("mae", 6).desc(), "item")
    ranked_df = series_metrics.select(
        "shop",
        row_number().over(rank_window).alias("place"),
        "item",
        "mae",
        "actual_units",
    )
    return ranked_df.filter(col("place") <= per_shop)


def _get_horizon_totals(actuals: Panel) -> DataFrame:
    return actuals.on_dates(actuals.dates[:HORIZON]).totals()


def _get_horizon_targets(actuals: Panel) -> DataFrame:
    if actuals.is_gapless:
        actuals = actuals.on_dates(actuals.dates[: 2 * HORIZON])
    first_values_df = actuals.packed().first_values(2 * HORIZON)
    targets = F.slice(actuals.layout.value, HORIZON + 1, HORIZON)
    return first_values_df.select(*actuals.keys, targets.alias("totals"))
