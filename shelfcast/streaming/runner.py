"""Utilities for reading file streams and processing them in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.parquet import read_table, write_table


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, including its partition subdirectories."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(schema.names)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int,
    staging_path: str,
) -> DataFrame:
    """Replay a stored table in roughly `num_batches` micro-batches to backfill a streaming job.

    Batches consist of whole files. A table with too few files is first split into more at
    `staging_path`, preserving its rows and their stored order.
    """
    df = read_table(spark, path, schema)
    if len(df.inputFiles()) < max(num_batches, 2):
        rows_per_file = str(max(1, math.ceil(df.count() / num_batches)))
        df = write_table(df, staging_path, maxRecordsPerFile=rows_per_file)
        path = staging_path
    return read_stream(spark, path, schema, max(1, len(df.inputFiles()) // num_batches))


def run_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> int:
    """Call `process_batch` on each new batch since the last run and return the batch count."""
    processed_batch_ids = []

    def process_and_track(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        processed_batch_ids.append(batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_and_track
    )
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return len(processed_batch_ids)
