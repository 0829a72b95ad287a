"""Size limits that control partitioning and broadcasting, overridable in the session config."""

import math
import warnings

from pyspark.sql import SparkSession

GROUP_ROWS = "spark.shelfcast.groupRows"
TASK_ROWS = "spark.shelfcast.taskRows"
BROADCAST_BYTES = "spark.shelfcast.broadcastBytes"
BUCKETS = "spark.shelfcast.buckets"

_MIN_TASK_ROWS = 10_000
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"


def group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows collected per key; larger groups are split across tasks."""
    return int(spark.conf.get(GROUP_ROWS, "50000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of output rows per task."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of partitions a stage needs to produce `num_rows` rows.

    Adaptive query execution sizes a stage by its input bytes. That under-partitions stages that
    expand a small, sparse shuffle into a dense panel, so those are sized by their output instead.
    """
    cores = spark.sparkContext.defaultParallelism
    if num_rows < cores * _MIN_TASK_ROWS:
        return max(
            1, math.ceil(num_rows / min(_MIN_TASK_ROWS, get_rows_per_task(spark)))
        )
    return cores * math.ceil(num_rows / (cores * get_rows_per_task(spark)))


def get_num_buckets(spark: SparkSession, num_rows: int) -> int:
    """Return the configured bucket count, or the estimated partition count for `num_rows` rows.

    Spark limits the number of buckets per table. A configured value above that limit raises
    `ValueError`. An estimate above it is capped, with a warning that tasks will exceed `TASK_ROWS`.
    """
    max_buckets = int(spark.conf.get(_MAX_BUCKETS_KEY))
    if configured := spark.conf.get(BUCKETS, None):
        if not 1 <= int(configured) <= max_buckets:
            raise ValueError(
                f"{BUCKETS} must be from 1 to {max_buckets}, the value of {_MAX_BUCKETS_KEY}"
            )
        return int(configured)
    estimated = estimate_num_partitions(spark, num_rows)
    if estimated > max_buckets:
        warnings.warn(
            f"{estimated} buckets would keep to {TASK_ROWS}, but {_MAX_BUCKETS_KEY} is {max_buckets}"
        )
    return min(estimated, max_buckets)
