"""Listing periods: the date ranges in which an item is in a shop's assortment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    greatest,
    least,
    lit,
    struct,
)

from shelfcast.functions.dates import date_literal

PERIODS = "_periods"


def get_listing_periods(
    assortment_df: DataFrame, keys: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Return one row per series listed within the range of `dates`, with an array of its periods.

    Periods are clipped to the range, including open-ended ones. Only the longest period per start
    date is kept, so the number of dates bounds the array size even if listings are duplicated.
    """
    first_date = min(dates, default=None)
    last_date = max(dates, default=None)
    clipped_df = assortment_df.select(
        *keys,
        greatest("listed_from", date_literal(first_date)).alias("_from"),
        least("listed_to", date_literal(last_date)).alias("_to"),
    ).filter(col("_from") <= col("_to"))
    deduplicated_df = clipped_df.groupBy(*keys, "_from").agg(F.max("_to").alias("_to"))
    return deduplicated_df.groupBy(*keys).agg(
        collect_list(struct("_from", "_to")).alias(PERIODS)
    )


def is_listed(day: Column) -> Column:
    """Check whether `day` falls in any of the row's listing periods; false if it has none."""
    in_period = exists(
        PERIODS, lambda period: day.between(period["_from"], period["_to"])
    )
    return coalesce(in_period, lit(False))
