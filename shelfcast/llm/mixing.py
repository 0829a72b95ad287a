"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated until its token target is met, and
split into fixed-size blocks. The mix is a sequence of slots, one per block. The unit interval is
divided among the sources, and slot i goes to the source whose share contains the fractional part of
i times the golden ratio. A source's r-th slot holds its r-th block. These points are so evenly
spread that every contiguous range of the mix is within a few blocks of the target weights.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.columns import temp_column_name
from shelfcast.llm.prefix_sums import get_rows_per_range, with_prefix_sums
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.staging import stage

MAX_SOURCES = 100_000

_TOKENS_PER_TASK = 2**25

# The fractional part of the golden ratio in 64-bit fixed point, which stays exact for any slot.
_GOLDEN_RATIO_STEP = np.uint64(0x9E3779B97F4A7C15)

_SOURCE_COLUMNS = {
    "source": "string",
    "stream": "long",
    "ranges": "long",
    "source_size": "long",
    "target": "double",
    "quota": "long",
}

Source = str | None


@dataclass(frozen=True)
class SourceStats:
    """Document and token counts for one source."""

    documents: int
    tokens: int


@dataclass(frozen=True)
class MixPlan:
    """Per-source statistics and token targets, with the block size and shuffle seed."""

    stocks: Mapping[Source, SourceStats]
    targets: Mapping[Source, float]
    block_tokens: int = 2048
    seed: int = 0

    @property
    def blocks(self) -> list[int]:
        """The number of blocks per source, in the order of `stocks`."""
        return [
            math.ceil(round(self.targets[source]) / self.block_tokens)
            for source in self.stocks
        ]


def collect_source_stats(docs: DataFrame, size: Column) -> dict[Source, SourceStats]:
    """Collect document and token counts per `source`, sorted by code point with null last.

    Weights are configured per source, so at most `MAX_SOURCES` sources are supported.
    """
    totals = docs.groupBy(col("source").cast("string")).agg(
        F.count("*"), F.sum(_tokens(size))
    )
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    rows.sort(key=lambda row: (row[0] is None, row[0] or ""))
    return {
        source: SourceStats(documents, tokens) for source, documents, tokens in rows
    }


def allocate_token_budget(
    source_stats: Mapping[Source, SourceStats],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float = 3,
) -> dict[Source, float]:
    """Allocate a token `budget` by weight, capping each source at `max_epochs` epochs.

    Tokens beyond a source's cap are redistributed to the others by weight. Sources without a weight
    get no tokens. The total falls short of the budget only if every weighted source is capped.
    """
    targets = dict.fromkeys(source_stats, 0.0)
    weighted_sources = [source for source in source_stats if weights.get(source, 0) > 0]
    weighted_sources.sort(
        key=lambda source: source_stats[source].tokens / weights[source]
    )
    remaining_weights = [
        *accumulate(weights[source] for source in reversed(weighted_sources))
    ][::-1]
    for source, remaining_weight in zip(weighted_sources, remaining_weights):
        max_tokens = float(max_epochs * source_stats[source].tokens)
        targets[source] = min(budget * weights[source] / remaining_weight, max_tokens)
        budget -= targets[source]
    return targets


def mix_segments(docs: DataFrame, size: Column, plan: MixPlan) -> DataFrame:
    """Build a token-exact mix with one row per document segment, split at block boundaries.

    A segment covers `tokens` tokens of its document from offset `start` in a given `epoch`, and is
    placed at `position` within `slot`. Each row also has the document's doc_id, source and size,
    the source's `source_size` and `target`, and `row`, the document's index in its shuffled source.
    Each source contributes its target, rounded to the nearest token, and the repeat counts of its
    documents differ by at most one.

    An unused document, such as one with null or zero size, gets one row with 0 tokens and a null
    slot. Null is a valid source. Duplicate rows and rows with null ids are separate documents.
    Other columns are ignored. The result is deterministic regardless of input partitioning. Empty
    input returns an empty DataFrame.
    """
    doc_sizes = docs.select("doc_id", "source", _tokens(size).alias("size"))
    positioned = _with_shuffle_position(
        doc_sizes, col("size"), plan, ["doc_id", "size"], "place"
    ).select("*", "place.*")
    occurrences = positioned.select(
        "*", inline_outer(_epochs_within_quota(col("place"), col("size"), lit(1)))
    )

    block_size = plan.block_tokens
    begin = col("begin")
    block = col("block")
    end = least(begin + col("size"), col("quota"))
    blocks = sequence(floor(begin / block_size), floor((end - 1) / block_size))
    segment_start = greatest(begin, block * block_size)
    segment_end = least(end, (block + 1) * block_size)
    # Give unused documents distinct negative block ids, which match no slot, to avoid join skew.
    segments = occurrences.withColumn("block", explode_outer(blocks)).select(
        *(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "row",
            "epoch",
            "stream",
        ),
        (segment_start - begin).alias("start"),
        coalesce(segment_end - segment_start, lit(0)).alias("tokens"),
        (segment_start - block * block_size).alias("position"),
        coalesce(block, -1 - col("row")).alias("block"),
    )
    schedule = build_schedule(docs.sparkSession, plan)
    return segments.join(schedule, ["stream", "block"], "left").drop("stream", "block")


def mix_documents(
    docs: DataFrame,
    size: Column,
    plan: MixPlan,
    shuffle_by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Build a mix of whole documents, with one row per occurrence, in schedule order.

    Each document is assigned to the block it starts in. A source's last document is included if at
    least half of it fits, so each source is within half a document of its target. Edge cases follow
    `mix_segments`, but all columns are preserved.
    """
    tokens_col, position_col, occurrence_col, key_col, slot_col = map(
        temp_column_name, ("tokens", "place", "use", "key", "slot")
    )
    positioned = _with_shuffle_position(
        docs.withColumn(tokens_col, _tokens(size)),
        col(tokens_col),
        plan,
        shuffle_by,
        position_col,
    )
    epochs = _epochs_within_quota(
        col(position_col), col(tokens_col), ceil(col(tokens_col) / 2)
    )
    begin = col(occurrence_col)["begin"]
    block_key = array(col(position_col)["stream"], floor(begin / plan.block_tokens))
    occurrences = positioned.withColumn(occurrence_col, explode(epochs)).withColumn(
        key_col, block_key
    )
    schedule = build_schedule(docs.sparkSession, plan).select(
        array("stream", "block").alias(key_col), col("slot").alias(slot_col)
    )
    partitioned = _partition_by_slot_range(
        lookup_join(occurrences, schedule, [key_col]), col(slot_col), plan
    )
    return partitioned.sortWithinPartitions(slot_col, begin).drop(
        tokens_col, position_col, occurrence_col, key_col, slot_col
    )


def build_schedule(spark: SparkSession, plan: MixPlan) -> DataFrame:
    """Assign a `slot` to each (`stream`, `block`), where `stream` indexes `plan.stocks`.

    The golden-ratio sequence can give a source a few more or fewer slots than it has blocks.
    Leftover slots are paired with unassigned blocks, so every slot holds exactly one block.
    """
    block_counts = plan.blocks
    cumulative_blocks = np.cumsum(block_counts)
    total_blocks = sum(block_counts)

    @arrow_udf("long")
    def assign_stream(slots: pa.Array) -> pa.Array:
        points = (
            slots.to_numpy().astype(np.uint64) * _GOLDEN_RATIO_STEP >> np.uint64(11)
        ) / 2**53
        return pa.array(
            np.searchsorted(
                cumulative_blocks,
                np.minimum(points * total_blocks, total_blocks - 1),
                side="right",
            )
        )

    slot = col("slot")
    initial_slots = stage(
        spark.range(total_blocks)
        .toDF("slot")
        .withColumn("stream", assign_stream(slot)),
        "slots",
    )
    slot_counts = dict(map(tuple, initial_slots.groupBy("stream").count().collect()))
    slot_surplus = [
        slot_counts.get(stream, 0) - count for stream, count in enumerate(block_counts)
    ]
    spare_offsets = accumulate((max(surplus, 0) for surplus in slot_surplus), initial=0)
    unassigned_blocks = [
        [stream, block]
        for stream, count in enumerate(block_counts)
        for block in range(count + slot_surplus[stream], count)
    ]
    stream_rows = [*zip(range(len(block_counts)), block_counts, spare_offsets)]
    streams = _create_lookup_table(
        spark, stream_rows, "stream long, blocks long, spares long"
    )
    reassignments = _create_lookup_table(
        spark, [*enumerate(unassigned_blocks)], "spare long, taker array<long>"
    )

    range_id = floor(slot / get_rows_per_range(spark, total_blocks * len(block_counts)))
    ranked = with_prefix_sums(
        initial_slots, {"rank": lit(1)}, [slot], range_id, ["stream"]
    )
    overflow_index = col("rank") - col("blocks")
    schedule = (
        ranked.join(streams, "stream")
        .withColumn("spare", when(overflow_index >= 0, col("spares") + overflow_index))
        .join(reassignments, "spare", "left")
        .select(slot, coalesce("taker", array("stream", "rank")).alias("taker"))
    )
    block_key = col("taker")
    return stage(
        schedule.select(
            slot, block_key[0].alias("stream"), block_key[1].alias("block")
        ),
        "schedule",
    )


def _partition_by_slot_range(df: DataFrame, slot: Column, plan: MixPlan) -> DataFrame:
    """Repartition rows into contiguous slot ranges.

    Slots are equal in size, so this avoids the sampling pass over the texts that a sort requires.
    """
    num_slots = max(1, sum(plan.blocks))
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        num_slots,
        max(
            shuffle_partitions,
            math.ceil(num_slots * plan.block_tokens / _TOKENS_PER_TASK),
        ),
    )
    return df.repartitionById(
        num_partitions, floor(slot * num_partitions / num_slots).cast("int")
    )


def _tokens(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))


def _create_lookup_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a broadcast lookup table with a few rows per source, bounded by `MAX_SOURCES`.

    Rows are passed as an Arrow table, since plain rows would start another pool of Python workers.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return broadcast(spark.createDataFrame(table))


def _with_shuffle_position(
    docs: DataFrame,
    size: Column,
    plan: MixPlan,
    shuffle_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col` with source metadata and the document's shuffled position."""
    spark = docs.sparkSession
    temp_cols = {
        name: temp_column_name(name) for name in (*_SOURCE_COLUMNS, "row", "offset")
    }
    rows_per_range = get_rows_per_range(
        spark, sum(stats.documents for stats in plan.stocks.values())
    )
    rows = []
    for stream, (source, stats) in enumerate(plan.stocks.items()):
        target = float(plan.targets[source])
        ranges = math.ceil(stats.documents / rows_per_range)
        rows.append((source, stream, ranges, stats.tokens, target, round(target)))
    schema = ", ".join(
        f"{temp_cols[name]} {data_type}" for name, data_type in _SOURCE_COLUMNS.items()
    )
    sources = _create_lookup_table(spark, rows, schema)
    joined = docs.join(
        sources, col("source").cast("string").eqNullSafe(col(temp_cols["source"]))
    )

    shuffle_key = xxhash64(lit(plan.seed), *shuffle_by)
    ranges = floor((shuffle_key / 2.0**64 + 0.5) * col(temp_cols["ranges"]))
    sums = {temp_cols["row"]: lit(1), temp_cols["offset"]: size}
    positioned = with_prefix_sums(
        joined, sums, [shuffle_key], ranges, [temp_cols["stream"]], levels=2
    )
    position = struct(
        *(col(temp_cols[name]).alias(name) for name in temp_cols if name != "source")
    )
    return positioned.withColumn(output_col, position).drop(*temp_cols.values())


def _epochs_within_quota(position: Column, size: Column, min_tokens: Column) -> Column:
    """Return (epoch, begin) for each epoch in which `min_tokens` of a document fit in the quota."""
    remaining_quota = position["quota"] - position["offset"] - min_tokens

    def build_occurrence(epoch: Column) -> Column:
        begin = epoch * position["source_size"] + position["offset"]
        return struct(epoch.alias("epoch"), begin.alias("begin"))

    epochs = sequence(
        lit(0), floor(try_divide(remaining_quota, position["source_size"]))
    )
    return when(
        (size > 0) & (remaining_quota >= 0), transform(epochs, build_occurrence)
    )
