"""Generate sales from each series' stored seasonal curve and compare sales against that curve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from shelfcast import limits
from shelfcast.functions.seasonal import seasonal_level
from shelfcast.layout import SHOP_ITEM
from shelfcast.operators.facts import sparsify
from shelfcast.operators.joins import lookup_join

_KEYS = list(SHOP_ITEM.keys)


def generate_seasonal_sales(
    settings: DataFrame, start_date: Column, n_days: int, n_series: int
) -> DataFrame:
    """Generate sparse sales from the seasonal curves for `n_days` days from `start_date`.

    `n_series` is the approximate row count of `settings`, used to choose the number of partitions.
    """
    if n_days < 0:
        raise ValueError(f"the number of days cannot be negative, got {n_days}")
    offsets = F.slice(sequence(lit(0), lit(n_days)), 1, n_days)
    sales = (
        settings.repartition(
            limits.estimate_num_partitions(settings.sparkSession, n_series * n_days),
            *_KEYS,
        )
        .withColumn("_offset", explode(offsets))
        .withColumn("sale_date", date_add(start_date, "_offset"))
        .withColumn("sale", seasonal_level("sale_date"))
    )
    return sparsify(sales.select(SHOP_ITEM.columns))


def with_seasonal_level(sales: DataFrame, settings: DataFrame) -> DataFrame:
    """Add `seasonal_level` and `residual` columns, both null for series without settings."""
    level = seasonal_level("sale_date")
    return lookup_join(sales, settings, _KEYS).select(
        *SHOP_ITEM.columns,
        level.alias("seasonal_level"),
        (col("sale").cast("long") - level).alias("residual"),
    )


def find_series_without_settings(series: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the series that have no seasonal settings. `series` must already be deduplicated."""
    return series.join(settings, _KEYS, "left_anti")
