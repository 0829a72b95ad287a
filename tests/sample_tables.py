"""Synthetic test tables for a small retail chain, including edge-case rows."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.plans.tables import SCHEMAS
from tests.helpers import day

LONG_ID = 2_000_000_000_001

_random = random.Random(7)
_HISTORY_DAYS = [
    day_offset
    for day_offset in range(150)
    if day_offset != 20 and not 40 <= day_offset < 55
]
_SALE_PROBABILITIES = [
    (0, 0, 0.9),
    (0, 2, 0.5),
    (1, 0, 0.05),
    (1, 2, 0.7),
    (7, LONG_ID, 0.3),
]


def _generate_sales(day_offsets: list[int] | range) -> list[tuple]:
    return [
        (
            day(day_offset),
            shop,
            item,
            _random.randint(1, 9) + 5 * (day_offset % 7 == shop),
        )
        for day_offset in day_offsets
        for shop, item, probability in _SALE_PROBABILITIES
        if _random.random() < probability
    ]


def _generate_forecast_values(length: int) -> list[float]:
    return [round(_random.uniform(-2, 12), 2) for _ in range(length)]


def _make_timestamp(hours: float) -> datetime:
    return datetime(2022, 3, 3, tzinfo=UTC) + timedelta(hours=hours)


def _generate_daily_sales() -> list[tuple]:
    constant_series = [(day(day_offset), 7, 0, 4) for day_offset in _HISTORY_DAYS]
    hot_key_rows = [(day(70), 0, 0, 3)] * 90 + [
        (day(71), 0, 0, sale) for sale in range(-5, 45)
    ]
    duplicate_key_rows = [
        (day(day_offset), 7, 2, _random.randint(0, 20))
        for day_offset in _HISTORY_DAYS[-40:]
        for _ in range(3)
    ]
    edge_cases = [
        (day(5), 1, 2, 90_000),
        (day(0), 0, 2, 6),
        (day(0), 0, 2, 1),
        (day(9), 1, 0, -7),
        (day(9), 1, 0, 7),
        (day(149), 0, LONG_ID, -3),
        (day(30), 1, 5, 0),
        (day(20), 0, 0, None),
        (day(3), 0, 99, None),
        (day(3), None, 0, 2),
        (day(3), None, 0, 2),
        (day(3), 8, None, -2),
        (None, 0, 0, 2),
        (None, None, None, None),
    ]
    rows = (
        _generate_sales(_HISTORY_DAYS)
        + constant_series
        + hot_key_rows
        + duplicate_key_rows
        + edge_cases
    )
    return _random.sample(rows, len(rows))


def _generate_holdout_sales() -> list[tuple]:
    late_arriving_rows = [
        (day(45), 0, 0, 8),
        (day(10), 1, 0, 5),
        (day(145), 7, 0, 2),
        (day(70), 0, 0, 1),
    ]
    new_series_rows = [(day(160), 9, 0, 3), (day(200), 0, 11, 2)]
    duplicate_key_rows = [(day(152), 0, 0, sale % 7) for sale in range(45)]
    edge_cases = [
        (day(151), 1, 2, -40),
        (day(153), 0, None, 1),
        (day(155), 0, 12, None),
    ]
    return (
        _generate_sales([n for n in range(150, 206) if n != 155])
        + late_arriving_rows
        + new_series_rows
        + duplicate_key_rows
        + edge_cases
    )


def _generate_stored_forecasts() -> list[tuple]:
    return [
        (
            0,
            0,
            [0.5, 1.5, 2.5, -0.5, -1.5, -0.2, 12345.5, *_generate_forecast_values(21)],
        ),
        (0, 2, _generate_forecast_values(40)),
        (0, 11, _generate_forecast_values(10)),
        (0, LONG_ID, []),
        (1, 0, [*_generate_forecast_values(30), nan]),
        (1, 2, _generate_forecast_values(28)),
        (1, 11, [0.0] * 28),
        (1, LONG_ID, [0.0] * 28),
        (7, 0, [1.0, None, *_generate_forecast_values(26)]),
        (7, 2, [-inf, *_generate_forecast_values(27)]),
        (7, LONG_ID, [2e15, *_generate_forecast_values(27)]),
        (9, 2, _generate_forecast_values(28)),
        (55, 0, [1e15, *_generate_forecast_values(27)]),
    ]


def _generate_forecast_archive() -> list[tuple]:
    forecast_runs = [
        (
            day(run_day),
            shop,
            item,
            _generate_forecast_values(_random.choice([28, 28, 28, 9, 35])),
        )
        for run_day in (13, 34, 104, 111, 132, 139)
        for shop, item in ((0, 0), (0, 2), (1, 2), (7, 2), (55, 0))
    ]
    edge_cases = [
        (day(146), 0, 0, [*_generate_forecast_values(28), nan]),
        (day(118), 0, 2, []),
        (day(118), 1, 2, [None] * 28),
        (day(300), 1, 11, _generate_forecast_values(28)),
    ]
    return forecast_runs + edge_cases + forecast_runs[::4]


def _generate_sales_updates() -> list[tuple]:
    messages = [
        (1, _make_timestamp(1), day(70), 0, 0, 11, None),
        (3, _make_timestamp(2), day(100), 0, 2, 5, ""),
        (2, _make_timestamp(2), day(100), 0, 2, 6, " recount\n"),
        (4, _make_timestamp(23.9), day(101), 7, 0, 0, "取り消し"),
        (9, _make_timestamp(3), day(101), 7, 0, 8, "x" * 20_000),
        (5, _make_timestamp(24), day(20), 1, 2, 4, None),
        (6, _make_timestamp(-0.1), day(170), 3, 77, 2, None),
        (7, _make_timestamp(5), day(2), 7, 0, -1, None),
        (10, _make_timestamp(6), None, 0, 0, 1, None),
        (11, _make_timestamp(7), day(70), 0, 0, None, "no total"),
        (12, _make_timestamp(8), day(4), None, None, 3, None),
    ]
    return messages + messages[::2] + messages[:2]


def _generate_order_lines() -> list[tuple]:
    def make_ship_timestamp(day_offset: int) -> datetime:
        return datetime(1995, 1, 1, _random.choice([0, 23]), 30) + timedelta(day_offset)

    quantities = [_random.randint(-8, 200) / 4 for _ in range(400)] + [
        None,
        nan,
        inf,
        -0.75,
    ]
    order_lines = [
        (
            _random.randint(1, 5),
            _random.randint(1, 5),
            quantity,
            make_ship_timestamp(_random.randrange(90)),
        )
        for quantity in quantities
    ]
    return (
        order_lines
        + order_lines[:9]
        + [(1, 1, 2.0, None), (None, 1, 2.0, make_ship_timestamp(3))]
    )


TABLES = {
    "daily_sales": _generate_daily_sales(),
    "holdout_sales": _generate_holdout_sales(),
    "stored_forecasts": _generate_stored_forecasts(),
    "forecast_archive": _generate_forecast_archive(),
    "sales_updates": _generate_sales_updates(),
    "series_params": [
        (0, 0, 17.5, 3.0),
        (0, 2, 0.1, 39.0),
        (1, 2, nan, 1.0),
        (7, 0, 3e9, 2.0),
        (7, 2, -4.0, 2.0),
        (1, LONG_ID, 2.0, 0.0),
        (55, 0, 5.0, 5.0),
    ],
    "assortment": [
        (0, 0, None, None),
        (0, 2, day(-900), day(30)),
        (0, 2, day(25), day(35)),
        (0, 2, day(25), day(35)),
        (0, 2, day(80), None),
        (1, 0, day(60), day(10)),
        (1, 2, None, day(90)),
        (1, 2, day(95), day(900)),
        (3, 77, day(100), None),
        (3, 78, day(140), None),
        (3, 79, day(400), None),
        (7, LONG_ID, day(1), day(120)),
    ],
    "shops": [(0, None, None), (1, day(10), day(100))],
    "lineitem": _generate_order_lines(),
    "supplier": [(1, 0), (2, 1), (3, 2), (4, None)],
    "nation": [(0, 0), (1, 3), (2, 3)],
    "part": [(1, "STEEL"), (2, "steel "), (3, "STEEL"), (4, None)],
}


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write all standard tables to `folder` as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows as one Parquet file with the schema of a standard table."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)
