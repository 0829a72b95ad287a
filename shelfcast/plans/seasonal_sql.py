"""DuckDB SQL equivalents of the seasonal queries."""

from shelfcast.plans.tables_sql import HISTORY, SALES, round_half_even


def _with_level(from_clause: str) -> str:
    return f"""(
    SELECT *, (sale_date - DATE '2000-01-01')::HUGEINT AS t,
        amp * abs(sin(t - phase) + cos(t * t * t)) AS height,
        TRY_CAST({round_half_even("height")} AS INT) AS level
    FROM {from_clause}
)"""


_EXAMPLE_DATES = "(SELECT DATE '2015-03-21' + range::INT AS sale_date FROM range(1000))"
_NEXT_DATES = (
    "(SELECT max(sale_date) + unnest(range(1, 57))::INT AS sale_date FROM sales)"
)

SEASONAL_SALES = f"""
SELECT sale_date, shop, item, level AS sale
FROM {_with_level(f"series_params, {_EXAMPLE_DATES}")} WHERE level > 0
"""

NEXT_PERIOD = f"""
WITH {HISTORY}
SELECT sale_date, shop, item, level AS sale
FROM {_with_level(f"series_params JOIN grid USING (shop, item), {_NEXT_DATES}")} WHERE level > 0
"""

SEASONAL_RESIDUALS = f"""
WITH {SALES}
SELECT sale_date, shop, item, sale, level AS seasonal_level, sale::BIGINT - level AS residual
FROM {_with_level("sales LEFT JOIN series_params USING (shop, item)")}
"""
