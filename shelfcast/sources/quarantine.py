"""Quarantine invalid rows so that they can be counted and inspected."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, isnull, when

from shelfcast.sources.parquet import write_with_metrics


def has_null(columns: Sequence[str]) -> Column:
    """Build a predicate that is true if any column is null and supports Parquet pushdown."""
    return reduce(or_, map(isnull, columns))


def null_reason(columns: Sequence[str]) -> Column:
    """Text such as 'null shop, null sale'."""
    return concat_ws(", ", *(when(isnull(name), f"null {name}") for name in columns))


def quarantine(rejected_df: DataFrame, reason: Column, path: str) -> int:
    """Overwrite `path` with the rejected rows and their `reason`, and return the row count."""
    _, metrics = write_with_metrics(
        rejected_df.withColumn("reason", reason), path, rows=count("*")
    )
    return metrics["rows"]


def quarantine_nulls(
    df: DataFrame, path: str, required_columns: Sequence[str] | None = None
) -> tuple[DataFrame, int]:
    """Quarantine rows with a null in any of `required_columns` (all columns by default).

    Returns the valid rows and the number of quarantined rows.
    """
    required_columns = required_columns or df.columns
    rejected_count = quarantine(
        df.filter(has_null(required_columns)), null_reason(required_columns), path
    )
    return df.filter(~has_null(required_columns)), rejected_count
