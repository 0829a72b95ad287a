"""Feature engineering: cumulative statistics, rolling statistics and lags for each series."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.functions.moments import STATISTICS, UNDEFINED, Summary, quoted
from shelfcast.layout import HORIZON
from shelfcast.models.arrow import Batches, to_vectors, with_keys
from shelfcast.models.design import DesignMatrixBuilder, iter_design_matrices
from shelfcast.operators.series import PackedSeries, SeriesRows
from shelfcast.operators.windows import HISTORY, span, with_window_summaries

SHORT_INTERVALS = (1, 2, 10)
LONG_INTERVALS = tuple(2**power for power in range(10))

_ROWS_PER_BATCH = 10_000
_NON_NULL_SUFFIXES = ("_sum", "_mean", "_min", "_max")


@dataclass(frozen=True)
class FeatureSet:
    """Configuration of the features to build.

    The eight `cum_*` statistics cover the full history up to and including a row's date. Each
    interval d adds `lag_d`, the value d rows earlier, and `rolling_d_*`, the same statistics over
    the d + 1 calendar days ending on the row's date. `only` selects a subset of these features.
    `fills` sets a per-feature fill value for missing model inputs, overriding `UNDEFINED`.
    """

    intervals: tuple[int, ...] = SHORT_INTERVALS
    only: tuple[str, ...] | None = None
    fills: tuple[float, ...] | None = None

    def __post_init__(self) -> None:
        if any(d < 1 for d in self.intervals) or len(set(self.intervals)) < len(
            self.intervals
        ):
            raise ValueError(
                f"intervals must be distinct and positive, got {self.intervals}"
            )
        unknown = set(self.only or ()) - {*self.cumulative, *self.lags, *self.rolling}
        if unknown:
            raise ValueError(f"unknown features: {', '.join(sorted(unknown))}")

    @property
    def cumulative(self) -> tuple[str, ...]:
        return tuple(f"cum_{statistic}" for statistic in STATISTICS)

    @property
    def lags(self) -> tuple[str, ...]:
        return tuple(f"lag_{d}" for d in self.intervals)

    @property
    def rolling(self) -> tuple[str, ...]:
        return tuple(
            f"rolling_{d}_{statistic}"
            for d in self.intervals
            for statistic in STATISTICS
        )

    @property
    def names(self) -> tuple[str, ...]:
        """The feature column names, in feature vector order."""
        return self.only or (*self.cumulative, *self.lags, *self.rolling)

    @property
    def widths(self) -> list[int]:
        """The rolling window widths, in days, required by the selected features."""
        prefixes = {name.rpartition("_")[0] for name in self.names}
        return [d + 1 for d in self.intervals if f"rolling_{d}" in prefixes]

    @property
    def lookback(self) -> int:
        """The maximum number of preceding dates that a row's lag and rolling features depend on."""
        return max(self.intervals, default=1)


STANDARD = FeatureSet()


def with_features(
    rows: SeriesRows | PackedSeries, features: FeatureSet = STANDARD
) -> SeriesRows:
    """Add row positions, the target and the features, leaving undefined values null.

    For packed, non-skewed integer series, these are computed directly from the arrays, which is
    several times faster than using window functions.
    """
    if isinstance(rows, SeriesRows):
        return with_statistics(with_lags_and_target(rows, features), features)
    if dict(rows.ordinary.dtypes)[rows.layout.value] != "array<int>":
        return with_features(rows.unpack(), features)
    regular_df = _unpack_with_features(rows, features)
    skewed_df = None
    if rows.crowded is not None:
        skewed_df = with_features(rows.unpack(), features).crowded
        skewed_df = skewed_df.select(*map(quoted, regular_df.columns))
    return SeriesRows(rows.layout, regular_df, skewed_df, rows.partitions)


def _unpack_with_features(packed: PackedSeries, features: FeatureSet) -> DataFrame:
    time_col = packed.layout.time
    value_col = packed.layout.value
    names = features.names
    key_cols = [
        column
        for column in packed.ordinary.columns
        if column not in (time_col, value_col)
    ]
    builder = DesignMatrixBuilder(features.intervals, names, [np.nan] * len(names))

    def get_sql_type(name: str) -> str:
        if name in features.lags or name.endswith(("_min", "_max")):
            return "int"
        return "bigint" if name.endswith("_sum") else "double"

    base_ddl = f"{quoted(time_col)} date, {quoted(value_col)} int, row_no bigint, rows_after bigint, target int"
    schema = with_keys(
        packed.ordinary,
        key_cols,
        ", ".join([base_ddl, *(f"{n} {get_sql_type(n)}" for n in names)]),
    )
    arrow_schema = to_arrow_schema(schema)

    def stack_columns(
        _: dict, days: np.ndarray, values: np.ndarray, x: np.ndarray
    ) -> np.ndarray:
        row_index = np.arange(len(days))
        target = np.append(values, np.full(HORIZON, np.nan))[HORIZON:]
        return np.vstack([days, values, row_index + 1, row_index[::-1], target, x.T])

    def to_arrow_array(column: np.ndarray, dtype: pa.DataType) -> pa.Array:
        null_mask = np.isnan(column)
        if dtype != pa.float64():
            column = np.where(null_mask, 0, column).astype(f"int{dtype.bit_width}")
        validity_bitmap = pa.py_buffer(np.packbits(~null_mask, bitorder="little"))
        return pa.Array.from_buffers(
            dtype, len(column), [validity_bitmap, pa.py_buffer(column)]
        )

    def unpack_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch[time_col].value_lengths().to_numpy()
            split_points = (
                np.flatnonzero(np.diff(lengths.cumsum() // _ROWS_PER_BATCH)) + 1
            )
            days = to_vectors(batch[time_col], pa.int32())
            values = to_vectors(batch[value_col], pa.float64())
            for indices in np.split(np.arange(len(batch)), split_points):
                if len(indices := indices[lengths[indices] > 0]):
                    series = iter_design_matrices(
                        builder, [{}] * len(indices), days[indices], values[indices]
                    )
                    matrix = np.hstack(
                        [stack_columns(*series_data) for series_data in series]
                    )
                    key_arrays = (
                        batch.select(key_cols)
                        .take(indices.repeat(lengths[indices]))
                        .columns
                    )
                    data_arrays = map(
                        to_arrow_array, matrix, arrow_schema.types[len(key_cols) :]
                    )
                    yield pa.record_batch(
                        [*key_arrays, *data_arrays], schema=arrow_schema
                    )

    return packed.ordinary.mapInArrow(unpack_batches, schema)


def with_lags_and_target(
    rows: SeriesRows, features: FeatureSet = STANDARD
) -> SeriesRows:
    """Add row positions, the lag features and `target`, the value `HORIZON` rows ahead."""
    lag_offsets = {name: -d for name, d in zip(features.lags, features.intervals)}
    return rows.numbered({**lag_offsets, "target": HORIZON})


def with_statistics(rows: SeriesRows, features: FeatureSet = STANDARD) -> SeriesRows:
    """Add the cumulative and rolling features."""
    return with_statistics_from_summaries(
        with_window_summaries(rows, features.widths), features
    )


def with_statistics_from_summaries(
    rows: SeriesRows, features: FeatureSet, history: str = HISTORY
) -> SeriesRows:
    """Add cumulative features from the `history` summary and rolling ones from window summaries."""
    prefixes = {
        history: "cum",
        **{span(w): f"rolling_{w - 1}" for w in features.widths},
    }
    exprs = [
        sql
        for name, prefix in prefixes.items()
        for sql in Summary.named(name).statistics(prefix)
    ]
    return rows.transform(lambda df: df.selectExpr("*", *exprs))


def build_numbered_table(rows: SeriesRows, *columns: Column | str) -> DataFrame:
    """Select the panel columns and the row number, followed by `columns`."""
    row_no = col("row_no").cast("int").alias("row_no")
    return rows.to_frame().select(*rows.layout.columns, row_no, *columns)


def build_feature_table(
    rows: SeriesRows | PackedSeries, features: FeatureSet = STANDARD
) -> DataFrame:
    """Return the panel rows with one column per feature, leaving undefined values null."""
    only_lags = isinstance(rows, SeriesRows) and set(features.names) <= set(
        features.lags
    )
    add_features = with_lags_and_target if only_lags else with_features
    return build_numbered_table(add_features(rows, features), *features.names)


def build_labelled_table(rows: SeriesRows) -> DataFrame:
    """Return the panel rows with their `target` and `split` columns."""
    return build_numbered_table(
        with_lags_and_target(rows), "target", split_name().alias("split")
    )


def build_vector_table(
    rows: SeriesRows | PackedSeries,
    features: FeatureSet = STANDARD,
    fill_strategy: str = "one",
) -> DataFrame:
    """Return the panel rows with an imputed `features` array, `target` and `rows_after`."""
    rows_after = col("rows_after").cast("long")
    features_df = build_numbered_table(
        with_features(rows, features), *features.names, "target", rows_after
    )
    vector = feature_vector(features).alias(
        "features", metadata={"names": list(features.names)}
    )
    imputed_df = FILL_STRATEGIES[fill_strategy](features_df, features.names)
    return imputed_df.select(
        *rows.layout.columns, "row_no", vector, "target", "rows_after"
    )


def feature_names(spark: SparkSession, features: FeatureSet) -> DataFrame:
    """Return one row per `feature` with `place`, its zero-based index in the feature vector."""
    names = posexplode(lit(list(features.names))).alias("place", "feature")
    return spark.range(0, 1, numPartitions=1).select(names)


def split_name() -> Column:
    """Return 'train' for rows with a target and 'score' for the trailing rows of a series."""
    return when(isnotnull("target"), "train").otherwise("score")


def feature_vector(features: FeatureSet) -> Column:
    """Return the features as an array of doubles, replacing nulls with their fill values."""
    fills = features.fills or [UNDEFINED] * len(features.names)
    exprs = (
        f"nvl(double({name}), double('{fill}'))"
        for name, fill in zip(features.names, fills)
    )
    return expr(f"array({', '.join(exprs)})")


def unfilled_vector(features: FeatureSet) -> Column:
    """Return the features as an array of doubles, preserving nulls."""
    return expr(f"array({', '.join(f'double({name})' for name in features.names)})")


def assemble_features(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Impute the named features and assemble them into the MLlib vector column `features`."""
    assembler = VectorAssembler(inputCols=list(names), outputCol="features")
    return assembler.transform(fill_constant(table, names))


def fill_constant(
    table: DataFrame, names: Sequence[str], value: float = UNDEFINED
) -> DataFrame:
    """Replace null and NaN features with a constant, preserving column types."""
    return table.fillna(value, list(names))


def fill_mean(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Impute missing features with the column mean across all series, or 0 for all-null columns.

    Column types are preserved, so means are truncated toward zero for integer columns. A separate
    pass computes only the nullable features to get their means. This is cheaper than materializing
    the feature table, which is many times larger than the source sales data.
    """
    nullable_cols = [name for name in names if not name.endswith(_NON_NULL_SUFFIXES)]
    if not nullable_cols:
        return table
    means = table.selectExpr(
        *(f"coalesce(avg({name}), 0d) AS {name}" for name in nullable_cols)
    ).first()
    return table.fillna(means.asDict())


FILL_STRATEGIES = {"one": fill_constant, "mean": fill_mean}
