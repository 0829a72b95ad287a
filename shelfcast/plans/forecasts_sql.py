"""DuckDB reference SQL for the forecasts that have a closed-form solution."""

from shelfcast.plans.tables_sql import HISTORY

PERSISTENCE = f"""
WITH {HISTORY}
SELECT shop, item, if(count(*) >= 28, list(total::DOUBLE ORDER BY place)[-28:], []) AS prediction
FROM totals GROUP BY shop, item
"""

SMOOTHED_LEVEL = f"""
WITH {HISTORY},
series AS (
    SELECT shop, item, list({{'level': total::DOUBLE, 'sse': 0::DOUBLE}} ORDER BY place) AS days
    FROM totals GROUP BY ALL
),
trials AS (
    SELECT shop, item, alpha, unnest(list_reduce(days, lambda old, new: {{
        'level': old.level + alpha * (new.level - old.level),
        'sse': old.sse + (new.level - old.level) * (new.level - old.level)
    }}))
    FROM series, (SELECT unnest([0.01, 0.02, 0.05, 0.1, 0.2, 0.5])::DOUBLE AS alpha)
),
good AS (
    SELECT *, min(sse) OVER (PARTITION BY shop, item) AS lowest FROM trials
    QUALIFY sse - lowest <= 1e-9 * (1 + lowest)
)
SELECT DISTINCT ON (shop, item) shop, item, alpha, sse, level AS forecast FROM good ORDER BY alpha
"""

SMOOTHED_DEMANDS = f"""
WITH {HISTORY},
demands AS (
    SELECT shop, item, total, place - lag(place, 1, 0) OVER in_order AS gap,
        row_number() OVER in_order AS number,
        if(number = 1, 1, 0.1) * pow(0.9, count(*) OVER (PARTITION BY shop, item) - number)
            AS weight
    FROM totals WHERE total > 0
    WINDOW in_order AS (PARTITION BY shop, item ORDER BY place)
)
SELECT shop, item, count(total) AS n_demands, sum(weight * total) AS demand_size,
    sum(weight * gap) AS demand_gap, coalesce(demand_size / demand_gap, 0) AS forecast
FROM grid LEFT JOIN demands USING (shop, item) GROUP BY shop, item
"""

SINGLE_FEATURE_FORECAST = f"""
WITH {HISTORY},
examples AS (
    SELECT shop, item,
        avg(sale) OVER (series ORDER BY sale_date RANGE INTERVAL 10 DAYS PRECEDING) AS x,
        lead(sale, 28) OVER (series ORDER BY row_no) AS y,
        (row_no - count(*) OVER series + 28)::INT AS step
    FROM panel WINDOW series AS (PARTITION BY shop, item)
),
lines AS (
    SELECT shop, item, avg(x) AS mean_x, avg(y) AS mean_y,
        if(min(x) < max(x), regr_slope(y, x), 0) AS slope
    FROM examples WHERE y IS NOT NULL GROUP BY shop, item
)
SELECT shop, item, step, mean_y + slope * (x - mean_x) AS forecast
FROM examples JOIN lines USING (shop, item) WHERE y IS NULL
"""
