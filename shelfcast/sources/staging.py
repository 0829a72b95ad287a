"""Intermediate tables, written to shared storage so that they survive executor loss."""

from pyspark.sql import Column, DataFrame

from shelfcast.sources.parquet import write_with_metrics, write_table
from shelfcast.sources.workspace import make_unique_path


def stage(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Materialize `df` and read it back to truncate lineage and get accurate size statistics."""
    return write_table(df, make_unique_path(df.sparkSession, name), *partition_by)


def stage_with_metrics(
    df: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `stage`, but also collect the aggregate `metrics` in the same pass."""
    return write_with_metrics(df, make_unique_path(df.sparkSession, name), **metrics)
