"""Arrow UDF helper for applying a Python function to full texts, one batch of rows at a time."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_row_udf(
    func_factory: Callable[[], Callable], return_type: str, *inputs: Column
) -> Column:
    """Call `func_factory` once per task and apply the function it returns to each row of `inputs`.

    Rows are converted to Python objects one at a time. The UDF is marked non-deterministic so that
    the optimizer does not evaluate it a second time for a filter on its result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            rows = zip(*batch.flatten())
            results = (func(*(value.as_py() for value in row)) for row in rows)
            yield pa.array(results, arrow_type)

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return arrow_udf(apply, spark_type).asNondeterministic()(input_struct)
