"""Column expressions shared by the text operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    sha2,
    split,
    substring,
    transform,
    unhex,
)

WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text_col: str) -> Column:
    """Cast `text_col` to string and replace nulls with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace. Equivalent to matching `WORD`, but twice as fast."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def text_hash(text: Column) -> Column:
    """Return a 128-bit hash of `text` for use as a join or grouping key."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once per row.

    The optimizer may inline an expression into a lambda that references it, where it would be
    re-evaluated for every array element. Binding it to a lambda variable prevents that.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name(purpose: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"
