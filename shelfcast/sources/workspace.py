"""Shared storage for checkpoints and for outputs without an explicit destination."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.paths import is_subpath

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not is_subpath(spark, current_dir, configured_dir):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a path ending in `name` under a unique subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}/{name}"


def make_unique_table_name(prefix: str) -> str:
    """Return a unique catalog table name starting with `prefix`."""
    return f"{prefix}_{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` within the context. Partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
