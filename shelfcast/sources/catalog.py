"""Partitioned and bucketed catalog tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shelfcast.sources.parquet import repartition_for_write


def write_bucketed_table(
    df: DataFrame,
    table_name: str,
    location: str,
    bucket_by: Sequence[str],
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a bucketed Parquet table with `df` and return the table from the catalog.

    The table is created at `location` if it does not exist. An existing table keeps its definition.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table_name):
        writer = (
            df.limit(0)
            .write.partitionBy(*partition_by)
            .bucketBy(num_buckets, *bucket_by)
        )
        writer = writer.options(path=location, partitionOverwriteMode="static")
        writer.saveAsTable(table_name, "parquet", "ignore")
    bucketed_df = df.withColumn("_bucket", pmod(F.hash(*bucket_by), lit(num_buckets)))
    repartitioned_df = repartition_for_write(bucketed_df, *partition_by, "_bucket")
    repartitioned_df.select(spark.table(table_name).columns).write.insertInto(
        table_name, overwrite=True
    )
    return spark.table(table_name)


def get_bucket_count(
    spark: SparkSession, table_name: str, columns: Sequence[str]
) -> int | None:
    """Return the bucket count if the table is bucketed by exactly `columns`, otherwise None."""
    metadata = _describe_table(spark, table_name)
    bucket_columns = [
        name.strip("[`]") for name in metadata.get("Bucket Columns", "").split(", ")
    ]
    return int(metadata["Num Buckets"]) if bucket_columns == list(columns) else None


def get_table_location(spark: SparkSession, table_name: str) -> str | None:
    """Return the table's storage location, or None for a view."""
    return _describe_table(spark, table_name).get("Location")


def _describe_table(spark: SparkSession, table_name: str) -> dict[str, str]:
    description = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name})
    return {row.col_name: row.data_type for row in description.collect()}
