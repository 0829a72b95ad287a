"""DuckDB reference SQL for the panel queries."""

from shelfcast.plans.tables_sql import HISTORY


def _filled(cells_sql: str) -> str:
    return f"""
WITH {HISTORY}
SELECT sale_date, shop, item, coalesce(sale, 0) AS sale
FROM ({cells_sql}) LEFT JOIN sales USING (sale_date, shop, item)
"""


PANEL_SIZE = f"""
WITH {HISTORY}
SELECT count(DISTINCT sale_date) AS n_dates, count(DISTINCT shop) AS n_shops,
    count(DISTINCT item) AS n_items, min(sale_date) AS first_date, max(sale_date) AS last_date,
    n_dates * n_shops * n_items AS grid_cells,
    count(DISTINCT (sale_date, shop, item)) AS filled_cells,
    coalesce(last_date - first_date + 1 - n_dates, 0) AS empty_dates
FROM sales
"""

DENSE_PANEL = _filled("SELECT * FROM cells")

MISSING_CELLS = f"""
WITH {HISTORY}
SELECT sale_date, shop, item FROM cells ANTI JOIN sales USING (sale_date, shop, item)
"""

FULL_CALENDAR_PANEL = _filled("""
    SELECT * FROM grid, (
        SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
            AS sale_date
        FROM sales
    )""")

OBSERVED_PAIRS_PANEL = _filled(
    "SELECT * FROM dates, (SELECT DISTINCT shop, item FROM sales)"
)

LISTED_PANEL = f"""
WITH {HISTORY},
covered AS (
    SELECT DISTINCT sale_date, shop, item, true AS listed
    FROM dates JOIN assortment
        ON sale_date BETWEEN coalesce(listed_from, sale_date) AND coalesce(listed_to, sale_date)
)
SELECT sale_date, shop, item, coalesce(sale, 0) AS sale, coalesce(listed, false) AS listed
FROM sales FULL JOIN covered USING (sale_date, shop, item)
"""
