"""Fit a model to every series while holding a bounded number of rows in memory.

An ordinary series is fitted in the partition where it was zero-filled. For an oversized series,
Spark window functions compute the features across many tasks. A tree reduction then condenses them
into a few weighted rows that produce the same linear models.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.layout import HORIZON, Layout
from shelfcast.models.arrow import Batches, iter_key_groups, to_vectors, with_keys
from shelfcast.models.condensing import (
    build_condensed_examples,
    solve_or_condense_examples,
    to_examples,
)
from shelfcast.models.design import DesignMatrixBuilder, iter_design_matrices
from shelfcast.models.linear import Examples, LinearModel
from shelfcast.operators.features import (
    FeatureSet,
    feature_vector,
    with_lags_and_target,
    with_statistics,
)
from shelfcast.operators.series import PackedSeries, SeriesRows

_RESULTS_PER_BATCH = 1000


class Series(NamedTuple):
    """The input to a fit function: one series with its last `held_back` rows held out.

    `latest` holds the last 28 rows and `known` their observed values. Their targets are NaN unless
    they fall in the holdout. `training` holds the preceding rows, oldest first. All but the last 28
    training rows may be condensed, so a fit must use them together and apply their weights.
    `columns` holds the series keys and any extra columns joined to the series.
    """

    columns: dict
    held_back: int
    training: Examples
    latest: Examples
    known: np.ndarray

    @classmethod
    def of(
        cls, columns: dict, held_back: int, examples: Examples, values: np.ndarray
    ) -> "Series":
        return cls(columns, held_back, *examples.split_off(HORIZON), values[-HORIZON:])

    @property
    def can_train(self) -> bool:
        return len(self.training.y) > 0


# Maps one series to its output columns, or to None to emit no row.
Fit = Callable[[Series], dict | None]
# Maps the stream of series in a partition to output rows.
Consume = Callable[[Iterable[Series]], Iterator[dict]]


def fit_each_series(
    panel: PackedSeries,
    features: FeatureSet,
    fit: Fit,
    output_ddl: str,
    holdout_sizes: Sequence[int] = (0,),
    given: DataFrame | None = None,
) -> DataFrame:
    """Apply `fit` to each series and return the series keys with the `output_ddl` columns."""
    schema = with_keys(panel.ordinary, panel.keys, output_ddl)
    return map_series(
        panel, features, _fit_to_consumer(fit), schema, holdout_sizes, given
    )


def fit_vectors(
    vectors_df: DataFrame, layout: Layout, solver: Callable[[Examples], LinearModel]
) -> DataFrame:
    """Compute a `prediction` per series from the `rows_after`, `features` and `target` columns.

    Rows may be in any order, but far less data is shuffled if each series is contiguous.
    """

    def fit(series: Series) -> dict:
        if not series.can_train:
            return {"prediction": []}
        x, y, weight = series.training
        model = solver(series.training) if weight.any() else LinearModel(y[0], x[0])
        return {"prediction": model.predict(series.latest.x)}

    keys = list(layout.keys)
    condensed_df = solve_or_condense_examples(
        vectors_df, layout, col("features"), solver
    )
    schema = with_keys(condensed_df, keys, "prediction array<double>")
    return _map_examples(
        condensed_df.withColumn("_held_back", lit(0)),
        keys,
        _fit_to_consumer(fit),
        schema,
    )


def map_series(
    panel: PackedSeries,
    features: FeatureSet,
    consumer: Consume,
    schema: StructType,
    holdout_sizes: Sequence[int] = (0,),
    given: DataFrame | None = None,
) -> DataFrame:
    """Apply `consumer` to the series in each partition and return the rows it yields.

    A series is passed once for each holdout size that leaves it non-empty. If `given` is provided
    (one row per series), only the series it contains are passed, with its columns attached.
    """
    time_col = panel.layout.time
    value_col = panel.layout.value
    builder = DesignMatrixBuilder(features.intervals, features.names, features.fills)

    def read_series(batches: Batches) -> Iterator[Series]:
        for batch in batches:
            days = to_vectors(batch[time_col], pa.int32())
            values = to_vectors(batch[value_col], pa.float64())
            columns = batch.drop_columns([time_col, value_col]).to_pylist()
            for series in iter_design_matrices(
                builder, columns, days, values, min(holdout_sizes)
            ):
                yield from _iter_truncated_series(builder, *series, holdout_sizes)

    if panel.crowded is not None:
        panel = replace(
            panel,
            crowded=_condense_oversized_series(panel.unpack(), features, holdout_sizes),
        )
    if given is not None:
        panel = panel.attach(given)
    results_df = _map_partitions(panel.ordinary, read_series, consumer, schema)
    if panel.crowded is None:
        return results_df
    return results_df.unionByName(
        _map_examples(panel.crowded, panel.keys, consumer, schema)
    )


def _fit_to_consumer(fit: Fit) -> Consume:
    return lambda partition: (
        series.columns | result for series in partition if (result := fit(series))
    )


def _map_examples(
    examples_df: DataFrame, keys: Sequence[str], consumer: Consume, schema: StructType
) -> DataFrame:
    """Apply `consumer` to condensed examples grouped by series and `_held_back`, oldest first."""
    group_keys = [*keys, "_held_back"]

    def read_series(batches: Batches) -> Iterator[Series]:
        for group_batches in iter_key_groups(batches, group_keys):
            table = pa.Table.from_batches(group_batches)
            [columns], values = (
                table.slice(0, 1).to_pylist(),
                table["_value"].to_numpy(),
            )
            yield Series.of(columns, columns["_held_back"], to_examples(table), values)

    sorted_df = examples_df.repartition(*group_keys).sortWithinPartitions(
        *group_keys, desc("rows_after")
    )
    return _map_partitions(sorted_df, read_series, consumer, schema)


def _map_partitions(
    df: DataFrame,
    read_series: Callable[[Batches], Iterator[Series]],
    consumer: Consume,
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        results = consumer(read_series(batches))
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _iter_truncated_series(
    builder: DesignMatrixBuilder,
    columns: dict,
    days: np.ndarray,
    values: np.ndarray,
    x: np.ndarray,
    holdout_sizes: Sequence[int],
) -> Iterator[Series]:
    """Yield an ordinary series truncated by each holdout size.

    `x` is the design matrix for the smallest holdout. Features never depend on later dates, so the
    matrix is rebuilt only when the holdout boundary splits rows that share a date.
    """
    targets = np.append(values, np.full(HORIZON, np.nan))[HORIZON:]
    for holdout_size in sorted(holdout_sizes):
        if (n := len(values) - holdout_size) > 0:
            if n < len(x) and days[n - 1] == days[n]:
                x = builder.matrix(days[:n], values[:n])
            yield Series.of(
                columns,
                holdout_size,
                Examples(x[:n], targets[:n], np.ones(n)),
                values[:n],
            )


def _condense_oversized_series(
    rows: SeriesRows, features: FeatureSet, holdout_sizes: Sequence[int]
) -> DataFrame:
    """Build condensed examples for each oversized series and holdout size (`_held_back`)."""

    def explode_holdouts(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("_held_back", explode(lit(list(holdout_sizes))))
        remaining_rows = col("rows_after") - col("_held_back")
        return exploded_df.where(remaining_rows >= 0).withColumn(
            "rows_after", remaining_rows
        )

    folds = with_lags_and_target(rows, features).transform(explode_holdouts)
    folds = replace(folds, layout=rows.layout.with_keys("_held_back"))
    features_df = with_statistics(folds, features).crowded
    return build_condensed_examples(features_df, folds.layout, feature_vector(features))
