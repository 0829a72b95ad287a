"""Declared schemas of the tables, and the check that stored data follows them."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """A table lacks a declared column or stores it with another type."""


def make_schema(**columns: DataType) -> StructType:
    """A schema of nullable columns, which is how Parquet reads them back."""
    return StructType([StructField(name, kind) for name, kind in columns.items()])


def rename_fields(schema: StructType, names: Sequence[str]) -> StructType:
    """The same types, in order, under other names."""
    return make_schema(
        **{name: field.dataType for name, field in zip(names, schema, strict=True)}
    )


SERIES_KEY = {"shop": LongType(), "item": LongType()}

SALES = make_schema(sale_date=DateType(), **SERIES_KEY, sale=IntegerType())
FORECASTS = make_schema(**SERIES_KEY, prediction=ArrayType(DoubleType()))
FORECAST_RUNS = make_schema(
    run_date=DateType(), **SERIES_KEY, prediction=ArrayType(DoubleType())
)
CURRENT_FORECASTS = make_schema(
    **SERIES_KEY, run_date=DateType(), prediction=ArrayType(DoubleType())
)
VECTORS = make_schema(
    **SERIES_KEY,
    sale=IntegerType(),
    rows_after=LongType(),
    features=ArrayType(DoubleType()),
    target=IntegerType(),
)
MODELS = make_schema(
    **SERIES_KEY,
    intercept=DoubleType(),
    coefficients=ArrayType(DoubleType()),
    feature_names=ArrayType(StringType()),
)
SEASONAL_SETTINGS = make_schema(**SERIES_KEY, amp=DoubleType(), phase=DoubleType())
SALES_UPDATES = make_schema(
    message_id=LongType(),
    received_at=TimestampType(),
    sale_date=DateType(),
    **SERIES_KEY,
    sale=IntegerType(),
    remark=StringType(),
)
ASSORTMENT = make_schema(**SERIES_KEY, listed_from=DateType(), listed_to=DateType())
SHOPS = make_schema(shop=LongType(), opened_on=DateType(), closed_on=DateType())

DAILY_TOTALS = make_schema(sale_date=DateType(), **SERIES_KEY, sale=LongType())
ROLLING_TOTALS = make_schema(
    **SERIES_KEY, window_end=DateType(), n_rows=LongType(), rolling_sum=LongType()
)
SERIES_STATISTICS = make_schema(
    **SERIES_KEY,
    n=LongType(),
    cum_sum=LongType(),
    cum_mean=DoubleType(),
    cum_min=IntegerType(),
    cum_max=IntegerType(),
    cum_std=DoubleType(),
    cum_var=DoubleType(),
    cum_skew=DoubleType(),
    cum_kurt=DoubleType(),
)
DAILY_SHOP_SCORES = make_schema(
    shop=LongType(),
    sale_date=DateType(),
    n=LongType(),
    mae=DoubleType(),
    mse=DoubleType(),
    bias=DoubleType(),
)

ORDER_LINES = make_schema(
    l_partkey=LongType(),
    l_suppkey=LongType(),
    l_quantity=DoubleType(),
    l_shipdate=TimestampNTZType(),
)
SUPPLIERS = make_schema(s_suppkey=LongType(), s_nationkey=IntegerType())
NATIONS = make_schema(n_nationkey=IntegerType(), n_regionkey=IntegerType())
PARTS = make_schema(p_partkey=LongType(), p_type=StringType())


def validate_schema(actual: StructType, declared: StructType, table: str) -> None:
    """Raise a `SchemaError` that names every missing or mistyped column. Extra columns are fine."""
    stored = {field.name: _type_name(field.dataType) for field in actual}
    problems = []
    for field in declared:
        expected = _type_name(field.dataType)
        if field.name not in stored:
            problems.append(f"column {field.name} is missing")
        elif stored[field.name] != expected:
            problems.append(
                f"column {field.name} is {stored[field.name]}, expected {expected}"
            )
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))


def _type_name(kind: DataType) -> str:
    """Both kinds of timestamp are stored alike; the declared one decides how they are read."""
    return "timestamp" if isinstance(kind, TimestampNTZType) else kind.simpleString()
