"""Table path utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def sibling_path(path: str, suffix: str) -> str:
    """Append a suffix to a table path, e.g. `sales` and `prediction` give `sales_prediction`."""
    return f"{path.rstrip('/')}_{suffix}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_subpath(spark: SparkSession, path: str, parent_dir: str) -> bool:
    """Return whether `path` equals or is under `parent_dir`, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        file_system, hadoop_path = _resolve_hadoop_path(spark, raw_path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(parent_dir))


def validate_output_path(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise `ValueError` if the output path equals or contains an input it would overwrite."""
    for input_path in input_paths:
        if is_subpath(spark, input_path, output_path):
            raise ValueError(
                f"writing to {output_path} would replace the input {input_path}"
            )


def _resolve_hadoop_path(
    spark: SparkSession, raw_path: str
) -> tuple[JavaObject, JavaObject]:
    if not raw_path:
        raise ValueError("a path is missing")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(raw_path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
