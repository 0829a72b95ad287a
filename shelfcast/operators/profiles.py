"""Data profiling for panels and their series, to guide feature and model selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_prepend,
    col,
    count,
    expr,
    get,
    lit,
    posexplode_outer,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from shelfcast.functions.arrays import array_mean, array_sum
from shelfcast.functions.dates import date_array
from shelfcast.layout import HORIZON
from shelfcast.operators.panel import Panel


def compute_panel_size(panel: Panel) -> DataFrame:
    """Return a single row summarizing the panel's dimensions and data coverage."""
    axis_lengths = {"dates": len(panel.dates)}
    axis_lengths.update(
        {f"{key}s": length for key, length in panel.domain.axis_lengths.items()}
    )
    reported_cells = panel.reported.select(panel.layout.cell).distinct()
    return reported_cells.agg(count("*").alias("filled_cells")).select(
        *(
            _long_literal(length).alias(f"n_{axis}")
            for axis, length in axis_lengths.items()
        ),
        panel.first_date.alias("first_date"),
        panel.last_date.alias("last_date"),
        _long_literal(len(panel.dates) * panel.n_series).alias("grid_cells"),
        "filled_cells",
        _long_literal(len(panel.every_day().dates) - len(panel.dates)).alias(
            "empty_dates"
        ),
    )


def profile_series(panel: Panel) -> DataFrame:
    """Compute each series' daily sales statistics, selling dates and longest run without sales."""
    n_dates = len(panel.dates)
    dates = date_array(panel.dates)
    sale_indices = array_compact(
        transform("totals", lambda total, i: when(total > 0, i))
    )
    gap_lengths = zip_with(
        array_append("_selling", n_dates),
        array_prepend("_selling", -1),
        lambda a, b: a - b - 1,
    )
    sum_of_squares = aggregate(
        "totals", lit(0.0), lambda acc, total: acc + (total - col("mean_sale")) ** 2
    )
    series = panel.totals().withColumns(
        {"_selling": sale_indices, "mean_sale": array_mean("totals")}
    )
    return series.select(
        *panel.keys,
        array_sum("totals", series.schema["totals"].dataType.elementType).alias(
            "units"
        ),
        "mean_sale",
        sqrt(try_divide(sum_of_squares, lit(n_dates - 1))).alias("std_sale"),
        size("_selling").cast("long").alias("selling_dates"),
        get(dates, array_min("_selling")).alias("first_sale"),
        get(dates, array_max("_selling")).alias("last_sale"),
        array_max(gap_lengths).cast("long").alias("longest_idle"),
    )


def compute_autocorrelation(panel: Panel, max_lag: int = HORIZON) -> DataFrame:
    """Compute the autocorrelation of each series' daily totals at lags of 1 to `max_lag` panel dates.

    The result is null for constant series and for lags with no overlapping observations.
    """
    lagged_sums_sql = ", ".join(
        f"sum((_total - _mean) * (get(totals, _place + {lag}) - _mean))"
        for lag in range(max_lag + 1)
    )
    autocorrelation = try_divide("_sum", col("_sums")[0])
    return (
        panel.totals()
        .withColumn("_mean", array_mean("totals"))
        .select("*", posexplode_outer("totals").alias("_place", "_total"))
        .groupBy(panel.keys)
        .agg(expr(f"array({lagged_sums_sql})").alias("_sums"))
        .select("*", posexplode_outer("_sums").alias("lag_no", "_sum"))
        .filter(col("lag_no") > 0)
        .select(*panel.keys, "lag_no", autocorrelation.alias("autocorrelation"))
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
