"""Arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    lit,
    size,
    transform,
    try_divide,
    zip_with,
)
from pyspark.sql.types import DataType


def array_sum(values: Column | str, data_type: DataType | str = "double") -> Column:
    """Return the sum of the elements as `data_type`, or 0 for an empty array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(array_sum(values), size(values))


def array_subtract(left: Column | str, right: Column | str) -> Column:
    """Subtract `right` from `left` element-wise, at the positions present in both arrays."""
    return array_compact(zip_with(left, right, lambda a, b: a - b))


def array_mean_abs(values: Column | str) -> Column:
    """Return the mean absolute value of the elements."""
    return array_mean(transform(values, F.abs))


def array_mean_square(values: Column | str) -> Column:
    """Return the mean of the squared elements."""
    return array_mean(transform(values, lambda value: value * value))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))
