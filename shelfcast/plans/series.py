"""Time series analysis queries: level, trend, seasonality and autocorrelation."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import clustering
from shelfcast.models.robust import robust_trend
from shelfcast.operators import profiles, trend
from shelfcast.plans.tables import load_history_panel, load_table


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series to find all-zero, constant, new, discontinued and intermittent ones."""
    return profiles.profile_series(load_history_panel(spark, data_dir))


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at lags 1 to 28, to help choose lag intervals."""
    return profiles.compute_autocorrelation(load_history_panel(spark, data_dir))


def detrend_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each panel row into its series' linear trend and a residual."""
    return trend.detrend_linear(load_history_panel(spark, data_dir))


def detrend_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily total into a moving-average trend, a weekday effect and a remainder."""
    return trend.decompose(load_history_panel(spark, data_dir))


def detrend_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear trend to each series."""
    return robust_trend(load_history_panel(spark, data_dir))


def cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series that have sales into four clusters by weekday profile."""
    weekday_shares = clustering.compute_weekday_shares(
        load_table(spark, data_dir, "daily_sales")
    )
    return clustering.cluster_by_weekday_profile(weekday_shares)
