"""Approximate aggregations using mergeable sketches, which stay small regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
    zeroifnull,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

_DISTINCT_COUNT_KEYS = {
    "n_items": ["item"],
    "n_series": ["shop", "item"],
    "n_cells": ["sale_date", "shop", "item"],
}


def estimate_monthly_cardinality(sales_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct items, series and cells per month and for the period 'all'.

    The overall estimates come from merging the monthly sketches, so the table is scanned once.
    """
    monthly_df = sales_df.groupBy(trunc("sale_date", "month").alias("month")).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS).alias(name)
            for name, columns in _DISTINCT_COUNT_KEYS.items()
        ),
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    placeholder_df = sales_df.sparkSession.range(1).select(lit("all").alias("period"))
    return (
        monthly_df.withColumn("period", periods)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in _DISTINCT_COUNT_KEYS
            ),
        )
    )


def estimate_quantiles(df: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Return the exact row count `n` and the approximate `QUANTILES` of `value` for each group."""
    estimates = percentile_approx(value, list(QUANTILES.values()), _RANK_ACCURACY)
    aggregated_df = df.groupBy(group_col).agg(
        count("*").alias("n"), estimates.alias("_estimates")
    )
    quantile_cols = (
        col("_estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return aggregated_df.select(group_col, "n", *quantile_cols)
