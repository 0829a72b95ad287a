"""Split an ordered table into contiguous shards of roughly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    when,
    xxhash64,
)

from shelfcast.llm.columns import let, or_empty, temp_column_name
from shelfcast.llm.prefix_sums import get_rows_per_range, with_prefix_sums
from shelfcast.sources.parquet import read_back

ID_BYTES = 8

_MAX_RANGE_BOUNDARIES = 50_000
_SAMPLES_PER_RANGE = 16
_TIE_BITS = 12


def stored_size(text_col: str = "text") -> Column:
    """Return a document's size in a shard, in bytes: its id plus its UTF-8 text."""
    return octet_length(or_empty(text_col)).cast("long") + ID_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order_by: str = "doc_id",
    ties: Sequence[str] = ("text",),
) -> DataFrame:
    """Add each row's zero-based `shard` and its zero-based, consecutive `slot` within that shard.

    Rows are ordered by the integer column `order_by`, and their cumulative size is split into
    `num_shards` equal intervals. Each row is assigned by its midpoint, so a shard deviates from the
    target size by at most the largest row. The result does not depend on the input partitioning.

    Rows with a null `order_by` sort first. Ties are broken by a hash of the `ties` columns, and
    duplicate rows each get their own slot. A null or negative size counts as 0. Shards may be empty
    if there are few rows or one is very large. Existing `shard` and `slot` columns are overwritten,
    and all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    offset_col, index_col, shard_col, first_index_col = map(
        temp_column_name, ("offset", "index", "shard", "first")
    )
    size = greatest(size.cast("long"), lit(0))
    key = col(order_by).cast("long")
    tiebreaker = xxhash64(order_by, size, *ties)
    row_count, total_size = df.agg(count("*"), F.sum(size)).first()

    range_id = _find_range_id(
        key, tiebreaker, _sample_range_boundaries(df, key, tiebreaker, row_count)
    )
    indexed = with_prefix_sums(
        df, {offset_col: size, index_col: lit(1)}, [key, tiebreaker], range_id
    )
    shard_id = floor((col(offset_col) + size / 2) * num_shards / (total_size or 1))
    indexed = indexed.withColumn(
        shard_col, least(shard_id, lit(num_shards - 1)).cast("int")
    )

    shard_starts = broadcast(
        indexed.groupBy(shard_col).agg(F.min(index_col).alias(first_index_col))
    )
    return (
        indexed.join(shard_starts, shard_col)
        .withColumns(
            {"shard": col(shard_col), "slot": col(index_col) - col(first_index_col)}
        )
        .drop(offset_col, index_col, shard_col, first_index_col)
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> DataFrame:
    """Write documents to a new Parquet table partitioned by shard, and read it back.

    The texts are shuffled once. Multiple tasks write each shard, and each file is sorted by `slot`.
    """
    assigned = assign_shards(docs, num_shards, stored_size())
    assigned.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return read_back(assigned, path)


def _sample_range_boundaries(
    df: DataFrame, key: Column, tiebreaker: Column, row_count: int
) -> list[int]:
    """Return boundary keys that split the table into ranges with roughly equal row counts.

    The boundaries only affect load balancing. Spark picks them from a sample of a few keys per
    range, whose size is bounded through `_MAX_RANGE_BOUNDARIES`.
    """
    rows_per_range = max(
        get_rows_per_range(df.sparkSession, row_count),
        row_count // _MAX_RANGE_BOUNDARIES,
    )
    sample_interval = max(1, rows_per_range // _SAMPLES_PER_RANGE)
    sampled_rows = df.filter(
        key.isNotNull() & (pmod(tiebreaker, lit(sample_interval)) == 0)
    )
    sampled_keys = sampled_rows.select(
        key.alias("key"), tiebreaker.alias("tie")
    ).distinct()
    step = rows_per_range // sample_interval
    boundaries = F.filter(sort_array(collect_list("key")), lambda _, i: i % step == 0)
    return sorted({0, *sampled_keys.agg(boundaries).first()[0]})


def _find_range_id(key: Column, tiebreaker: Column, boundaries: list[int]) -> Column:
    """Find a row's range by binary search. Hot keys are boundaries, subdivided by `tiebreaker`."""
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").cast("array<long>")
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        return when(
            get(boundary_array, position + step - 1) < key, position + step
        ).otherwise(position)

    def to_range_id(position: Column) -> Column:
        bucket = 1 + shiftrightunsigned(tiebreaker, 64 - _TIE_BITS)
        base_id = shiftleft(position.cast("long") + 1, _TIE_BITS + 1)
        is_boundary = key == get(boundary_array, position)
        return (
            when(key.isNull(), bucket)
            .when(is_boundary, base_id + bucket)
            .otherwise(base_id)
        )

    return let(aggregate(steps, lit(0), advance), to_range_id)
