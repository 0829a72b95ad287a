"""Condense the training rows of an arbitrarily large series until a single task can fit it.

An *examples* table has the series keys, `rows_after`, the row's `_value`, its features `_x`,
its target `_y` and a `_weight`. Older rows are replaced by a few weighted rows that produce the
same linear models, first within each partition and then by tree aggregation.
"""

import math
from collections.abc import Callable, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, size, xxhash64

from shelfcast import limits
from shelfcast.layout import HORIZON, Layout
from shelfcast.models.arrow import Batches, iter_key_groups, to_lists, to_matrix
from shelfcast.models.linear import Examples, LinearModel, condense
from shelfcast.sources.staging import stage
from shelfcast.sources.workspace import materialize

# The forecast input rows, plus the preceding training rows that a fit may use for validation.
_UNCONDENSED_TAIL_ROWS = 2 * HORIZON

_RUNS_PER_BATCH = 200


def build_condensed_examples(
    df: DataFrame, layout: Layout, features: Column
) -> DataFrame:
    """Build a bounded number of examples per series from rows with `rows_after` and `target`."""
    keys = list(layout.keys)
    examples = df.select(_example_columns(layout, features))
    return _bound_examples_per_series(
        materialize(_condense_within_partitions(examples, keys)), keys
    )


def solve_or_condense_examples(
    df: DataFrame,
    layout: Layout,
    features: Column,
    solve: Callable[[Examples], LinearModel],
) -> DataFrame:
    """Like `build_condensed_examples`, but solve a series locally if its training rows are contiguous.

    Those rows are replaced by one zero-weight example that stores the model's coefficients and
    intercept. A `row_no` column is needed to verify that no training rows are located elsewhere.
    """
    keys = list(layout.keys)
    max_rows = limits.group_rows(df.sparkSession)
    length = col("row_no") + col("rows_after") if "row_no" in df.columns else lit(0)
    examples = df.select(*_example_columns(layout, features), length.alias("_length"))

    def solve_group(group: Batches) -> Batches:
        buffer, num_training_rows = [], 0
        for batch in group:
            series_length = batch["_length"][0].as_py()
            batch = batch.drop_columns("_length")
            if not (is_training := batch["rows_after"].to_numpy() >= HORIZON).all():
                yield batch.filter(~is_training)
                batch = batch.filter(is_training)
            buffer = [*buffer, batch]
            num_training_rows = num_training_rows + len(batch)
            if num_training_rows > max_rows:
                buffer = _condense_table(pa.Table.from_batches(buffer))
        if num_training_rows:
            table = pa.Table.from_batches(buffer)
            if num_training_rows + HORIZON == series_length:
                intercept, coefficients = solve(to_examples(table))
                yield from _replace_example_rows(
                    table, Examples(coefficients[None], [intercept], [0.0])
                )
            else:
                yield from _condense_table(table)

    def solve_partition(batches: Batches) -> Batches:
        results = (
            batch
            for group in iter_key_groups(batches, keys)
            for batch in solve_group(group)
        )
        while chunk := list(islice(results, _RUNS_PER_BATCH)):
            yield from pa.Table.from_batches(chunk).combine_chunks().to_batches()

    solved = examples.mapInArrow(solve_partition, examples.drop("_length").schema)
    return _bound_examples_per_series(stage(solved, "examples"), keys)


def to_examples(table: pa.Table) -> Examples:
    """Convert an Arrow table of examples to NumPy arrays."""
    return Examples(
        to_matrix(table["_x"]), table["_y"].to_numpy(), table["_weight"].to_numpy()
    )


def _example_columns(layout: Layout, features: Column) -> list[Column | str]:
    return [
        *layout.keys,
        "rows_after",
        col(layout.value).cast("double").alias("_value"),
        features.cast("array<double>").alias("_x"),
        col("target").cast("double").alias("_y"),
        lit(1.0).alias("_weight"),
    ]


def _bound_examples_per_series(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    while (num_tasks := _estimate_num_tasks(examples, keys)) > 1:
        salt = pmod(xxhash64("rows_after"), lit(num_tasks))
        examples = materialize(
            _condense_within_partitions(examples.repartition(*keys, salt), keys)
        )
    return examples


def _estimate_num_tasks(examples: DataFrame, keys: Sequence[str]) -> int:
    """Estimate how many tasks the largest series needs. A full task's rows shrink at least tenfold."""
    min_row_limit = max(limits.group_rows(examples.sparkSession), 10 * HORIZON)
    row_limit = greatest(lit(min_row_limit), 20 * (F.max(size("_x")) + 1))
    tasks_per_series = examples.groupBy(*keys).agg(
        (count("*") / row_limit).alias("_shares")
    )
    return math.ceil(tasks_per_series.agg(F.max("_shares")).first()[0] or 0)


def _condense_within_partitions(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    def condense_partition(batches: Batches) -> Batches:
        for group in iter_key_groups(batches, keys):
            condensed = []
            for batch in group:
                can_condense = pc.greater_equal(
                    batch["rows_after"], _UNCONDENSED_TAIL_ROWS
                )
                yield batch.filter(pc.invert(can_condense))
                condensed = _condense_table(
                    pa.Table.from_batches([*condensed, batch.filter(can_condense)])
                )
            yield from condensed

    return examples.sortWithinPartitions(*keys).mapInArrow(
        condense_partition, examples.schema
    )


def _condense_table(table: pa.Table) -> list[pa.RecordBatch]:
    """Condense a table of examples, taking the remaining columns from its first rows."""
    if not len(table):
        return []
    return _replace_example_rows(table, condense(to_examples(table)))


def _replace_example_rows(table: pa.Table, examples: Examples) -> list[pa.RecordBatch]:
    x, y, weight = examples
    columns = dict(zip(table.column_names, table.slice(0, len(y)).columns))
    columns.update(_x=to_lists(x), _y=y, _weight=weight)
    return pa.table(columns, table.schema).to_batches()
