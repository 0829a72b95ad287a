"""Operations on archived forecast runs: rows of `run_date`, series keys and `prediction`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    element_at,
    expr,
    isnotnull,
    lag,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from shelfcast import limits
from shelfcast.functions.arrays import array_mean, array_subtract, array_mean_abs
from shelfcast.functions.dates import date_literal
from shelfcast.functions.predictions import (
    is_valid_prediction,
    week_of_step,
    truncate_to_horizon,
)
from shelfcast.layout import HORIZON, SHOP_ITEM
from shelfcast.operators.facts import daily_totals
from shelfcast.operators.reports import explode_forecasts
from shelfcast.operators.scoring import error_metrics

_KEYS = list(SHOP_ITEM.keys)


def get_usable_runs(archive_df: DataFrame) -> DataFrame:
    """Return the valid forecasts, truncated to the horizon and deduplicated."""
    return (
        archive_df.filter(is_valid_prediction())
        .withColumn("prediction", truncate_to_horizon())
        .distinct()
    )


def is_publishable() -> Column:
    """Check whether a forecast is valid and covers the full horizon."""
    return is_valid_prediction() & (size("prediction") >= HORIZON)


def get_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return the forecast from the latest run of each series."""
    return runs_df.groupBy(_KEYS).agg(
        F.max("run_date").alias("run_date"),
        max_by(truncate_to_horizon(), "run_date").alias("prediction"),
    )


def join_archived_actuals(archive_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Join each archived `forecast` to its `actual` for the dates in the null-free `sales_df`.

    A series with no sales on a covered date has an actual of 0. Only sales within the date range of
    the runs and their horizons are read. They are joined as one map per series, bounded in size by
    the number of dates, so the exploded forecast/actual pairs are never shuffled.
    """
    first_run, last_run, n_runs = archive_df.agg(
        F.min("run_date"), F.max("run_date"), count("*")
    ).first()
    date_range = date_literal(first_run), date_add(date_literal(last_run), HORIZON)
    sales_df = sales_df.filter(col("sale_date").between(*date_range))
    sale_dates_df = sales_df.select("sale_date").distinct()
    sales_by_date = map_from_entries(collect_list(struct("sale_date", "sale")))
    n_partitions = limits.estimate_num_partitions(
        sales_df.sparkSession, n_runs * HORIZON
    )
    totals_df = daily_totals(sales_df).repartition(n_partitions, *_KEYS)
    actuals_df = totals_df.groupBy(_KEYS).agg(sales_by_date.alias("_sold"))
    runs_df = get_usable_runs(archive_df).repartition(n_partitions, *_KEYS)
    actual = zeroifnull(try_element_at("_sold", "sale_date"))
    return (
        explode_forecasts(runs_df.join(actuals_df.hint("merge"), _KEYS, "left"))
        .withColumn("sale_date", date_add("run_date", "step"))
        .join(broadcast(sale_dates_df), "sale_date", "left_semi")
        .select("run_date", *_KEYS, "step", "forecast", actual.alias("actual"))
    )


def compute_run_accuracy(pairs_df: DataFrame) -> DataFrame:
    """Compute error metrics for each run and week of the forecast horizon."""
    week = week_of_step().alias("week")
    series_metrics_df = pairs_df.groupBy("run_date", week, *_KEYS).agg(*error_metrics())
    weighted_metrics = (
        expr(f"sum({name} * n) / sum(n) AS {name}") for name in ("mae", "mse", "bias")
    )
    return series_metrics_df.groupBy("run_date", "week").agg(
        count("*").alias("n_series"), F.sum("n").alias("n"), *weighted_metrics
    )


def with_prediction_intervals(
    forecasts_df: DataFrame, pairs_df: DataFrame, coverage: int = 80
) -> DataFrame:
    """Return each forecast step with an interval covering `coverage`% of its series' past errors.

    A series has at most one error per run date and step, so the number of dates bounds the size of
    the collected error array.
    """
    if not 0 < coverage < 100:
        raise ValueError(f"coverage must lie between 0 and 100 percent, got {coverage}")
    sorted_errors = sort_array(collect_list(col("actual") - col("forecast")))
    errors_df = pairs_df.groupBy(_KEYS).agg(sorted_errors.alias("_errors"))
    n = size("_errors").cast("long")
    bounds_df = errors_df.select(
        *_KEYS,
        n.alias("n_errors"),
        element_at("_errors", ceil(n * (100 - coverage) / 200).cast("int")).alias(
            "_low"
        ),
        element_at("_errors", ceil(n * (100 + coverage) / 200).cast("int")).alias(
            "_high"
        ),
    )
    valid_df = forecasts_df.filter(is_valid_prediction()).withColumn(
        "prediction", truncate_to_horizon()
    )
    return explode_forecasts(
        valid_df.join(bounds_df.hint("merge"), _KEYS, "left")
    ).select(
        *_KEYS,
        "step",
        "forecast",
        (col("forecast") + col("_low")).alias("low"),
        (col("forecast") + col("_high")).alias("high"),
        zeroifnull("n_errors").alias("n_errors"),
    )


def compute_revisions(archive_df: DataFrame) -> DataFrame:
    """Compare each run with its series' previous valid forecast over their overlapping days."""
    run_window = Window.partitionBy(_KEYS).orderBy("run_date")
    previous_overlap = F.slice(
        "_previous", datediff("run_date", "previous_run") + 1, HORIZON
    )
    return (
        get_usable_runs(archive_df)
        .withColumn("previous_run", lag("run_date").over(run_window))
        .withColumn("_previous", lag("prediction").over(run_window))
        .filter(isnotnull("previous_run"))
        .withColumn("_changes", array_subtract("prediction", previous_overlap))
        .select(
            *_KEYS,
            "run_date",
            "previous_run",
            size("_changes").alias("n_days"),
            array_mean("_changes").alias("mean_change"),
            array_mean_abs("_changes").alias("mean_abs_change"),
        )
    )
