"""Readers and writers for plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from shelfcast.functions.moments import quoted
from shelfcast.sources.schemas import validate_schema

_SMALL_TABLE_BYTES = 16 * 2**20


def read_table(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read the declared columns of one or more tables; fail if any is missing or mistyped."""
    paths = path if isinstance(path, list) else [path]
    if not paths or not all(paths):
        raise ValueError(f"no path given for the table of {', '.join(schema.names)}")
    for table_path in paths:
        validate_schema(spark.read.parquet(table_path).schema, schema, table_path)
    return spark.read.schema(schema).parquet(*paths)


def write_table(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Overwrite the table at `path` and return it as read back from storage."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return read_back(df, path)


def write_compressed(
    df: DataFrame,
    path: str,
    *partition_by: str,
    delta_encoded_columns: Sequence[str] = (),
) -> DataFrame:
    """Like `write_table`, but use zstd, trading speed for smaller files on large tables.

    The integer or date columns in `delta_encoded_columns` use Parquet delta encoding.
    """
    options = {"compression": "zstd", "parquet.writer.version": "v2"}
    options |= {
        f"parquet.enable.dictionary#{column}": "false"
        for column in delta_encoded_columns
    }
    return write_table(df, path, *partition_by, **options)


def write_with_metrics(
    df: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `write_table`, but also collect the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return write_table(df.observe(observation, *metric_exprs), path), observation.get


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions present in `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=partition_column)


def read_back(source_df: DataFrame, path: str) -> DataFrame:
    """Read the table at `path` with the schema and column order of `source_df`."""
    stored_df = source_df.sparkSession.read.schema(source_df.schema).parquet(path)
    return stored_df.select(*map(quoted, source_df.columns))


def repartition_for_write(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition by `key_columns` to reduce the number of output files.

    Large tables are rebalanced, which splits skewed keys across tasks. Rebalancing a small table
    would leave one task writing every file sequentially, so it is repartitioned across all cores
    instead. The size is the optimizer's estimate from the input files and requires no scan.
    """
    spark = df.sparkSession
    if (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        > _SMALL_TABLE_BYTES
    ):
        return df.hint("rebalance", *key_columns)
    return df.repartition(spark.sparkContext.defaultParallelism, *key_columns)
