"""Joins that keep partitions balanced when join keys are skewed."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from shelfcast import limits

_BYTES_PER_ROW = 64
_BYTES_PER_FIELD = 16


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `fact_df` to a lookup table with at most one row per key, scanning `fact_df` once.

    The lookup table is broadcast if its measured size is within the threshold. Otherwise both sides
    are shuffled and adaptive query execution (AQE) splits skewed partitions. AQE only does this if
    no downstream step relies on the join's partitioning, so a hash of the keys is added as an extra
    join key and dropped afterwards.
    """
    keys = list(keys)
    if _estimate_size_bytes(lookup_df) <= limits.get_broadcast_threshold(
        lookup_df.sparkSession
    ):
        return fact_df.join(broadcast(lookup_df), keys, how)
    hash_col = f"_key_{uuid.uuid4().hex[:8]}"
    key_hash = xxhash64(
        *(col(key).try_cast(fact_df.schema[key].dataType) for key in keys)
    )
    lookup_df = lookup_df.withColumn(hash_col, key_hash).hint("merge")
    return (
        fact_df.withColumn(hash_col, key_hash)
        .join(lookup_df, [hash_col, *keys], how)
        .drop(hash_col)
    )


def build_key_grid(axes: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    """Build the Cartesian product of `axes`.

    Each axis is a single-column DataFrame of distinct values, paired with its row count. The
    largest axis stays distributed and its rows are expanded by the others, so no task produces
    more than its share of the grid, regardless of axis sizes.
    """
    (grid_df, grid_size), *other_axes = sorted(axes, key=lambda axis: -axis[1])
    spark = grid_df.sparkSession
    for axis_df, axis_size in other_axes:
        if axis_size > limits.group_rows(spark):
            grid_df = _tiled_cross_join(grid_df, grid_size, axis_df, axis_size)
        else:
            if grid_size * axis_size > limits.get_rows_per_task(spark):
                grid_df = grid_df.repartition(
                    limits.estimate_num_partitions(spark, grid_size * axis_size),
                    *grid_df.columns,
                )
            axis_col = axis_df.columns[0]
            grid_df = grid_df.withColumn(
                axis_col, explode(axis_df.agg(collect_list(axis_col)).scalar())
            )
        grid_size *= axis_size
    return grid_df.select([axis_df.columns[0] for axis_df, _ in axes])


def _tiled_cross_join(
    grid_df: DataFrame, grid_size: int, axis_df: DataFrame, axis_size: int
) -> DataFrame:
    """Cross join in square, task-sized tiles, replicating each side's rows to their tiles."""
    spark = grid_df.sparkSession
    tile_width = math.isqrt(limits.get_rows_per_task(spark))
    tile_counts = {
        "_row": math.ceil(grid_size / tile_width),
        "_column": math.ceil(axis_size / tile_width),
    }
    n_partitions = limits.estimate_num_partitions(spark, grid_size * axis_size)

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        return df.select(
            "*",
            pmod(F.hash(*df.columns), lit(tile_counts[bucket_col])).alias(bucket_col),
            explode(sequence(lit(0), lit(tile_counts[replica_col] - 1))).alias(
                replica_col
            ),
        ).repartition(n_partitions, *tile_counts)

    tiled_axis_df = assign_tiles(axis_df, "_column", "_row").hint("merge")
    return (
        assign_tiles(grid_df, "_row", "_column")
        .join(tiled_axis_df, list(tile_counts))
        .drop(*tile_counts)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` as a hash table, using JSON length for variable-width columns."""
    fixed_width_types = NumericType | DateType | BooleanType
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    if variable_width_cols:
        row_bytes += octet_length(to_json(struct(variable_width_cols)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
