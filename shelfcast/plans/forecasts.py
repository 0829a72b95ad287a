"""Queries that forecast the 28 days after the sales history with each supported model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast import limits
from shelfcast.jobs import forecasting, loading
from shelfcast.jobs.features import write_training_sets
from shelfcast.models import (
    backtest,
    baselines,
    boosted,
    pooled,
    recurrent,
    regression,
    top_down,
)
from shelfcast.operators.features import LONG_INTERVALS, FeatureSet
from shelfcast.operators.order_lines import (
    REGION_PART_TYPE,
    aggregate_shipped_quantities,
)
from shelfcast.operators.panel import Panel
from shelfcast.operators.reports import explode_forecasts
from shelfcast.plans.tables import (
    load_history_panel,
    load_table,
    load_order_tables,
    get_table_path,
)
from shelfcast.sources.workspace import (
    make_unique_path,
    make_unique_table_name,
    materialize,
)


def forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: fit one linear model per shop and item, and write the forecast table."""
    output_path = forecasting.prediction_path(make_unique_path(spark, "daily_sales"))
    return forecasting.forecast_sales(
        spark, get_table_path(data_dir, "daily_sales"), output_path
    ).table


def forecast_bucketed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on a catalog table bucketed by series to avoid shuffling the sales."""
    sales_path = get_table_path(data_dir, "daily_sales")
    table_name = make_unique_table_name("sales_by_series")
    num_buckets = limits.get_num_buckets(
        spark, load_table(spark, data_dir, "daily_sales").count()
    )
    loading.store_by_series(
        spark, sales_path, table_name, make_unique_path(spark, "sales"), num_buckets
    )
    return forecasting.forecast_catalog_table(
        spark, table_name, make_unique_path(spark, "forecasts")
    ).table


def forecast_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job in two stages: write the feature vectors, then fit each series on them."""
    vectors_path = make_unique_path(spark, "vectors")
    output_path = make_unique_path(spark, "forecasts")
    write_training_sets(spark, get_table_path(data_dir, "daily_sales"), vectors_path)
    return forecasting.forecast_training_sets(spark, vectors_path, output_path).table


def forecast_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the persistence baseline, which repeats the last 28 days."""
    sales_path = get_table_path(data_dir, "daily_sales")
    output_path = make_unique_path(spark, "persistence")
    return forecasting.forecast_with_model(
        spark, "persistence", sales_path, output_path
    ).table


def forecast_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with exponential smoothing, tuning the smoothing factor per series."""
    return baselines.exponential_smoothing(load_history_panel(spark, data_dir))


def forecast_intermittent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a daily rate for intermittent demand from smoothed demand sizes and intervals."""
    return baselines.intermittent(load_history_panel(spark, data_dir))


def forecast_single_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a small, stable variant of the main model that uses only the 11-day rolling mean."""
    panel = load_history_panel(spark, data_dir)
    return explode_forecasts(
        regression.forecast(panel, FeatureSet(only=("rolling_10_mean",)))
    )


def forecast_detrended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main model on each detrended series, then add the trend back."""
    return explode_forecasts(
        regression.forecast_detrended(load_history_panel(spark, data_dir))
    )


def forecast_outliers_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main model after capping outliers such as bulk orders and data entry errors."""
    return regression.forecast_capped(load_history_panel(spark, data_dir))


def forecast_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main model on chain-wide item sales and allocate to shops by recent sales share."""
    return top_down.forecast_top_down(load_history_panel(spark, data_dir))


def forecast_long_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main model with intervals of 1 to 512 days (98 features)."""
    panel = load_history_panel(spark, data_dir)
    features = FeatureSet(LONG_INTERVALS)
    return explode_forecasts(
        regression.forecast(panel, features, regression.COARSE_CUTOFF)
    )


def forecast_listed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main model on active series, without treating unlisted days as zero sales."""
    panel = load_history_panel(spark, data_dir).while_listed(
        load_table(spark, data_dir, "assortment")
    )
    return explode_forecasts(regression.forecast_active_series(panel))


def forecast_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main model on a fact table of shipped quantity by supplier region and part type."""
    fact_df = materialize(
        aggregate_shipped_quantities(*load_order_tables(spark, data_dir))
    )
    return explode_forecasts(regression.forecast(Panel.of(fact_df, REGION_PART_TYPE)))


def forecast_ridge_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with one ridge regression per series, tuning the penalty on its latest rows."""
    return regression.forecast_ridge(load_history_panel(spark, data_dir))


def forecast_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with one regularised linear model trained on all series."""
    return explode_forecasts(
        pooled.forecast_pooled(load_history_panel(spark, data_dir))
    )


def forecast_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with one gradient-boosted tree model trained on all series."""
    return explode_forecasts(
        boosted.forecast_boosted(load_history_panel(spark, data_dir))
    )


def forecast_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with one recurrent neural network trained on all series."""
    return explode_forecasts(
        recurrent.forecast_recurrent(load_history_panel(spark, data_dir))
    )


def train_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the main model, returning the intercept and coefficients for each series."""
    sales_path = get_table_path(data_dir, "daily_sales")
    models_df = forecasting.train_models(
        spark, sales_path, make_unique_path(spark, "models")
    ).table
    return models_df.drop("feature_names")


def apply_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days after the holdout using saved models trained only on the history."""
    sales_paths = [
        get_table_path(data_dir, "daily_sales"),
        get_table_path(data_dir, "holdout_sales"),
    ]
    models_path = make_unique_path(spark, "models")
    forecasting.train_models(spark, sales_paths[0], models_path)
    result = forecasting.apply_models(
        spark, models_path, sales_paths, make_unique_path(spark, "forecasts")
    )
    return explode_forecasts(result.table)


def refresh_changed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute forecasts only for corrected series and upsert them into the stored forecasts."""
    input_paths = [
        get_table_path(data_dir, t)
        for t in ("daily_sales", "sales_updates", "stored_forecasts")
    ]
    result = forecasting.refresh_forecasts(
        spark, *input_paths, make_unique_path(spark, "forecasts")
    )
    return explode_forecasts(result.table)


def backtest_rolling_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's backtest errors at three historical cut-offs."""
    return backtest.evaluate_rolling_origin(load_history_panel(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main model or a baseline for each series, based on accuracy on its latest rows."""
    return backtest.best_model(load_history_panel(spark, data_dir))
