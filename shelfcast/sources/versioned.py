"""Versioned Parquet tables, where each write adds a directory instead of overwriting files.

A version is committed once Spark writes its `_SUCCESS` marker. Partial writes are therefore
invisible to readers, and a retry overwrites the uncommitted directory. Each table expects a single
writer at a time.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, trunc, when, xxhash64
from pyspark.sql.types import StructType

from shelfcast import limits
from shelfcast.sources.paths import glob_paths

_TASKS_PER_FILE = 2


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = glob_paths(self.spark, f"{self._folder('*')}/_SUCCESS")
        return sorted(_parse_version(marker) for marker in markers)

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/version={version}"

    def _partitions(self, pattern: str) -> list[str]:
        """Return the partition paths matching `pattern` in committed versions, oldest first."""
        committed_versions = set(self.versions())
        paths = glob_paths(self.spark, f"{self._folder('*')}/{pattern}")
        return sorted(
            (p for p in paths if _parse_version(p) in committed_versions),
            key=_parse_version,
        )

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        rebalance: bool = True,
        **partition_by: Column,
    ) -> None:
        df = df.select(self.schema.names)
        if partition_by:
            df = df.withColumns(partition_by)
            df = df.hint("rebalance", *partition_by) if rebalance else df
        versions = self.versions()
        if version is None:
            version = max(versions, default=-1) + 1
        if version not in versions:
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                self._folder(version), partitionBy=list(partition_by) or None
            )

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendOnlyTable(_VersionedTable):
    """A table read as the union of all its versions, optionally partitioned by `day`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._day = day

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append `df` as `version` (default: the next). No-op if it is already committed."""
        if self._day is None:
            self._write(df, version)
        else:
            self._write(df, version, day=self._day)

    def read(
        self, before: int | None = None, beside: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to versions below `before` and the days in `beside`."""
        versions = [v for v in self.versions() if before is None or v < before]
        if beside is None or not versions:
            return self._scan([self._folder(version) for version in versions])
        days = _collect_distinct(beside, self._day)
        paths = [
            p
            for p in self._partitions("day=*")
            if _parse_partition_value(p, "day") in days
        ]
        return self._scan([p for p in paths if _parse_version(p) <= versions[-1]])


class SnapshotTable(_VersionedTable):
    """A table where each version is a full snapshot and only the latest is read."""

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write `df` as `version` (default: the next). No-op if it is already committed."""
        self._write(df, version)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._scan([self._folder(version) for version in self.versions()[-1:]])

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need, for a retention job to delete."""
        return [self._folder(version) for version in self.versions()[:-1]]


class MergeOnReadTable(_VersionedTable):
    """A table that stores changes as deltas and resolves them at read time with `merge_fn`.

    A merge writes only the incoming rows, as one delta per calendar month. Readers merge the months
    that have multiple pieces (base or delta directories). A month is compacted into a single base
    once it exceeds `max_pieces`. `merge_fn` must give the same result regardless of how its input
    was previously merged.

    If `merge_fn` groups by a high-cardinality key, pass it as `key`. Rows are then repartitioned by
    that key to bound task size for both merging and writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_pieces: int = 32,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._month = trunc(date_column, "month").cast("string")
        self._combine = merge_fn
        self._most_pieces = max_pieces
        self._key = key

    def merge(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        count: int | None = None,
    ) -> None:
        """Merge `changes_df` as `version` (default: the next). No-op if it is already committed.

        Pass an approximate row `count` to avoid counting `changes_df`.
        """
        self._rewrite(
            self._pieces(more_than=self._most_pieces - 1), changes_df, version, count
        )

    def compact(self) -> int:
        """Compact months with multiple pieces in a new version; return how many were rewritten."""
        if months_to_compact := self._pieces(more_than=1):
            self._rewrite(months_to_compact, self._scan([]), None)
        return len(months_to_compact)

    def read(self) -> DataFrame:
        """Read the current state of the table, merging any uncompacted deltas."""
        monthly_paths = self._pieces().values()
        compacted_df = self._scan(
            [paths[0] for paths in monthly_paths if len(paths) == 1]
        )
        unmerged_df = self._scan(
            [path for paths in monthly_paths if len(paths) > 1 for path in paths]
        )
        if self._key:
            unmerged_df = unmerged_df.repartition(
                limits.estimate_num_partitions(self.spark, unmerged_df.count()),
                *self._key,
            )
        return compacted_df.unionByName(self._combine(unmerged_df))

    def unresolved(self) -> DataFrame:
        """Read all active base and delta rows without merging them."""
        return self._scan([path for paths in self._pieces().values() for path in paths])

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need, for a retention job to delete."""
        active_paths = {path for paths in self._pieces().values() for path in paths}
        return [
            path
            for path in self._partitions("month=*/piece=*")
            if path not in active_paths
        ]

    def _pieces(self, more_than: int = 0) -> dict[str, list[str]]:
        """Map each month with over `more_than` active pieces to its latest base and later deltas."""
        paths_by_month: dict[str, list[str]] = {}
        for path in self._partitions("month=*/piece=*"):
            month = _parse_partition_value(path, "month")
            previous_paths = (
                paths_by_month.get(month, [])
                if _parse_partition_value(path, "piece") == "delta"
                else []
            )
            paths_by_month[month] = [*previous_paths, path]
        return {
            month: paths
            for month, paths in paths_by_month.items()
            if len(paths) > more_than
        }

    def _rewrite(
        self,
        months_to_compact: dict[str, list[str]],
        changes_df: DataFrame,
        version: int | None,
        count: int | None = None,
    ) -> None:
        existing_df = self._scan(
            [path for paths in months_to_compact.values() for path in paths]
        )
        df = changes_df.select(self.schema.names).unionByName(existing_df)
        piece_type = when(self._month.isin(list(months_to_compact)), "whole").otherwise(
            "delta"
        )
        if not self._key:
            self._write(self._combine(df), version, month=self._month, piece=piece_type)
        elif version not in self.versions():
            count = (changes_df.count() if count is None else count) + (
                existing_df.count() if months_to_compact else 0
            )
            num_partitions = limits.estimate_num_partitions(self.spark, count)
            df = self._combine(df.repartition(num_partitions, *self._key))
            # Size the file count for the worst case, where all rows fall in a single month.
            files_per_month = 1 + count // (
                _TASKS_PER_FILE * limits.get_rows_per_task(self.spark)
            )
            salt = pmod(xxhash64(*self._key), lit(files_per_month))
            df = df.repartition(num_partitions, self._month, salt)
            self._write(
                df, version, rebalance=False, month=self._month, piece=piece_type
            )


def _collect_distinct(df: DataFrame, column: Column) -> set[str]:
    return set(df.agg(collect_set(column)).first()[0])


def _parse_partition_value(path: str, key: str) -> str:
    """Extract the value of the last `key=value` segment in a path."""
    return path.rpartition(f"/{key}=")[2].partition("/")[0]


def _parse_version(path: str) -> int:
    return int(_parse_partition_value(path, "version"))
