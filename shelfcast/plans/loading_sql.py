"""DuckDB reference SQL for the loading queries."""

from shelfcast.plans.tables_sql import HISTORY, SALES


def _quality_checks_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source_table, count(*) AS n_rows,
    count(*) - count(sale_date) AS null_date, count(*) - count(shop) AS null_shop,
    count(*) - count(item) AS null_item, count(*) - count(sale) AS null_sale,
    count(*) FILTER (NOT whole) AS rejected, count(*) FILTER (whole AND sale <= 0) AS not_positive,
    count(*) FILTER (whole AND occurrence = 2) AS repeated_keys
FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_date, shop, item, sale IS NULL) AS occurrence,
        sale_date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL
            AS whole
    FROM {table}
)"""


SALES_CHECKS = f"{_quality_checks_sql('daily_sales')} UNION ALL {_quality_checks_sql('holdout_sales')}"

DUPLICATE_KEYS = f"""
WITH {SALES}
SELECT sale_date, shop, item, count(*) AS n_rows, count(DISTINCT sale) AS n_values,
    min(sale) AS min_sale, max(sale) AS max_sale
FROM sales GROUP BY ALL HAVING count(*) > 1
"""

REPORTING_GAPS = f"""
WITH {HISTORY},
silent AS (
    SELECT *, place - row_number() OVER (PARTITION BY shop ORDER BY place) AS run
    FROM (SELECT DISTINCT shop, sale_date, place FROM cells) ANTI JOIN sales USING (shop, sale_date)
)
SELECT silent.shop, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*) AS n_dates,
    CASE WHEN count(shops.shop) > 0 THEN count(*) FILTER (
        (opened_on IS NULL OR opened_on <= sale_date)
        AND (closed_on IS NULL OR sale_date <= closed_on)
    ) END AS n_open
FROM silent LEFT JOIN shops ON shops.shop = silent.shop
GROUP BY silent.shop, run
"""

OUTLIERS = f"""
WITH {SALES}
SELECT *, exp(avg(ln(sale)) OVER (PARTITION BY shop, item)) AS typical,
    round(10 * typical)::BIGINT AS upper_limit
FROM sales WHERE sale > 0 QUALIFY sale > upper_limit
"""

SPARSE_FACT = f"""
WITH {SALES}
SELECT sale_date, shop, item, sum(sale)::BIGINT AS sale
FROM sales GROUP BY ALL HAVING sum(sales.sale) > 0
"""

SHOP_DAY_TOTALS = f"""
WITH {SALES}
SELECT shop, sale_date, count(*) AS n_rows, count(DISTINCT item) AS n_items,
    sum(sale)::BIGINT AS units
FROM sales GROUP BY ALL
"""

DAY_TOTALS_AFTER_LOAD = f"""
WITH {SALES},
loaded AS (SELECT * FROM holdout_sales WHERE COLUMNS(*) IS NOT NULL)
SELECT sale_date, count(*) AS n_rows, count(DISTINCT (shop, item)) AS n_series,
    sum(sale)::BIGINT AS units
FROM (SELECT * FROM sales ANTI JOIN loaded USING (sale_date) UNION ALL BY NAME SELECT * FROM loaded)
GROUP BY ALL
"""

CORRECTED_FACT = f"""
WITH {SALES},
totals AS (SELECT sale_date, shop, item, sum(sale) AS total FROM sales GROUP BY ALL),
winners AS (
    SELECT * FROM sales_updates WHERE COLUMNS(['sale_date', 'shop', 'item', 'sale']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_date, shop, item ORDER BY received_at DESC, message_id DESC
    ) = 1
)
SELECT sale_date, shop, item, coalesce(winners.sale, total)::BIGINT AS sale, message_id
FROM totals FULL JOIN winners USING (sale_date, shop, item)
WHERE coalesce(winners.sale, total) > 0
"""

SHIPPED_UNITS = """
SELECT l_shipdate::DATE AS sale_date, n_regionkey AS region, p_type AS part_type,
    sum(trunc(l_quantity)::BIGINT)::BIGINT AS sale
FROM lineitem
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey
JOIN part ON p_partkey = l_partkey
WHERE l_shipdate IS NOT NULL AND p_type IS NOT NULL AND abs(l_quantity) <= 1e9
GROUP BY ALL HAVING sale > 0
"""
