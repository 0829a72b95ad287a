"""CTEs and expressions shared by the DuckDB SQL queries."""

USABLE_PREDICATE = (
    "len(list_filter(prediction, lambda x: x IS NULL OR isnan(x) OR abs(x) > 1e15)) = 0"
)


def non_null_sales_cte(*tables: str) -> str:
    """Build the `sales` CTE, which unions the tables and drops rows containing nulls."""
    union_sql = " UNION ALL ".join(
        f"SELECT sale_date, shop, item, sale FROM {name}" for name in tables
    )
    return f"sales AS (SELECT * FROM ({union_sql}) WHERE COLUMNS(*) IS NOT NULL)"


def dense(*tables: str) -> str:
    """Build the dense panel CTEs: `sales`, `dates`, `grid`, `cells`, `filled`, `totals`, `panel`."""
    return f"""{non_null_sales_cte(*tables)},
dates AS (
    SELECT sale_date, row_number() OVER (ORDER BY sale_date) AS place
    FROM (SELECT DISTINCT sale_date FROM sales)
),
grid AS (SELECT * FROM (SELECT DISTINCT shop FROM sales), (SELECT DISTINCT item FROM sales)),
cells AS (SELECT * FROM dates, grid),
filled AS (
    SELECT sale_date, shop, item, coalesce(sale, 0) AS sale, place
    FROM cells LEFT JOIN sales USING (sale_date, shop, item)
),
totals AS (
    SELECT sale_date, shop, item, place, sum(sale)::BIGINT AS total FROM filled GROUP BY ALL
),
panel AS (
    SELECT sale_date, shop, item, sale,
        row_number() OVER (PARTITION BY shop, item ORDER BY sale_date, sale)::INT AS row_no
    FROM filled
)"""


def forecast_steps_sql(relation: str) -> str:
    """Build a subquery that unnests the usable forecasts into `step` and `forecast` rows."""
    return f"""(
    SELECT * EXCLUDE (prediction),
        generate_subscripts(prediction, 1)::INT AS step, unnest(prediction) AS forecast
    FROM {relation} WHERE {USABLE_PREDICATE}
)"""


def round_half_even(expr: str) -> str:
    """Build an expression that rounds a double to the nearest integer, with ties to even."""
    return (
        f"if(abs({expr} - trunc({expr})) = 0.5, 2 * round({expr} / 2), round({expr}))"
    )


SALES = non_null_sales_cte("daily_sales")
HISTORY = dense("daily_sales")
HOLDOUT = dense("holdout_sales")
