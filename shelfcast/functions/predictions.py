"""Expressions over `prediction`, the array column holding a series' daily forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, forall, lit, rint

from shelfcast.layout import HORIZON, WEEK

# Larger forecasts are implausible, and sums of their rounded values could overflow.
MAX_ABS_FORECAST = 1e15


def is_valid_prediction() -> Column:
    """Check that every element is a number within `MAX_ABS_FORECAST`. An empty array is valid."""
    all_in_range = forall("prediction", lambda value: F.abs(value) <= MAX_ABS_FORECAST)
    return coalesce(all_in_range, lit(False))


def truncate_to_horizon() -> Column:
    """Truncate the prediction to the forecast horizon."""
    return F.slice("prediction", 1, HORIZON)


def round_to_units(forecast: Column | str) -> Column:
    """Round a forecast to whole units, half to even."""
    return rint(forecast).cast("long")


def week_of_step() -> Column:
    """Return the zero-based week index of the one-based `step` column."""
    return floor((col("step") - 1) / WEEK).cast("int")
