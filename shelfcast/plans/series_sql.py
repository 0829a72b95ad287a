"""DuckDB SQL equivalents of the time series analysis queries."""

from shelfcast.plans.tables_sql import HISTORY

SERIES_PROFILE = f"""
WITH {HISTORY},
waits AS (
    SELECT *,
        place - max(if(total > 0, place, 0)) OVER (PARTITION BY shop, item ORDER BY place) AS idle
    FROM totals
)
SELECT shop, item, sum(total)::BIGINT AS units, avg(total) AS mean_sale,
    stddev_samp(total) AS std_sale, count(*) FILTER (total > 0) AS selling_dates,
    min(sale_date) FILTER (total > 0) AS first_sale, max(sale_date) FILTER (total > 0) AS last_sale,
    max(idle) AS longest_idle
FROM waits GROUP BY ALL
"""

AUTOCORRELATION = f"""
WITH {HISTORY},
deviations AS (
    SELECT *, total - avg(total) OVER (PARTITION BY shop, item) AS deviation FROM totals
),
lagged AS (SELECT *, unnest(range(1, 29))::INT AS lag_no FROM deviations)
SELECT a.shop, a.item, lag_no,
    sum(a.deviation * b.deviation) / nullif(sum(a.deviation * a.deviation), 0) AS autocorrelation
FROM lagged a LEFT JOIN deviations b
    ON b.shop = a.shop AND b.item = a.item AND b.place = a.place + lag_no
GROUP BY ALL
"""

LINEAR_TREND = f"""
WITH {HISTORY},
days AS (SELECT *, sale_date - min(sale_date) OVER () AS t FROM panel)
SELECT sale_date, shop, item, sale, row_no,
    if(max(t) OVER series > 0, regr_slope(sale, t) OVER series, 0) AS slope,
    avg(sale) OVER series + slope * (t - avg(t) OVER series) AS trend, sale - trend AS residual
FROM days WINDOW series AS (PARTITION BY shop, item)
"""

WEEKLY_DECOMPOSITION = f"""
WITH {HISTORY},
smoothed AS (
    SELECT sale_date, shop, item, total, avg(total) OVER (
        PARTITION BY shop, item ORDER BY sale_date
        RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING
    ) AS trend
    FROM totals
)
SELECT *, avg(total - trend) OVER (PARTITION BY shop, item, isodow(sale_date)) AS weekday_effect,
    total - trend - weekday_effect AS remainder
FROM smoothed
"""
