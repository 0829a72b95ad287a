"""DuckDB reference SQL for the report queries."""

from shelfcast.plans.tables_sql import (
    HISTORY,
    SALES,
    USABLE_PREDICATE,
    round_half_even,
    forecast_steps_sql,
)

FORECAST_STATUS = f"""
WITH {HISTORY}
SELECT shop, item, len(prediction)::INT AS n_values,
    CASE WHEN prediction IS NULL THEN 'missing' WHEN grid.shop IS NULL THEN 'unknown_series'
        WHEN NOT {USABLE_PREDICATE} THEN 'bad_value' WHEN n_values <> 28 THEN 'wrong_length' ELSE 'ok'
    END AS status
FROM grid FULL JOIN stored_forecasts USING (shop, item)
"""

LATEST_FORECASTS = f"""
SELECT DISTINCT ON (shop, item) shop, item, run_date, prediction[1:28] AS prediction
FROM forecast_archive WHERE len(prediction) >= 28 AND {USABLE_PREDICATE} ORDER BY run_date DESC
"""

WEEKLY_REPORT = f"""
SELECT shop, item, week,
    list_transform(prediction[7 * week + 1:7 * week + 7], lambda x: {round_half_even("x")}::BIGINT)
        AS days,
    coalesce(list_sum(days), 0)::BIGINT AS week_sum
FROM stored_forecasts, (SELECT range::INT AS week FROM range(4)) WHERE {USABLE_PREDICATE}
"""

SELECTED_WEEKS = f"""
WITH report AS ({WEEKLY_REPORT})
SELECT 'shop_item' AS selection, * FROM report WHERE shop = 1 AND item = 2
UNION ALL SELECT 'shop', * FROM report WHERE shop = 0
UNION ALL SELECT 'item', * FROM report WHERE item = 2
"""

REPORT_LINES = f"""
WITH report AS ({WEEKLY_REPORT})
SELECT shop, item, 0 AS line_no,
    concat('shop: ', shop, ' item: ', item, '   sales prediction for next 4 weeks:') AS line
FROM report WHERE week = 0
UNION ALL
SELECT shop, item, week + 1, concat(
    'week', week, ': ', array_to_string(list_transform(days, lambda x: printf('%3d ', x)), ''),
    '    week sum: ', week_sum
)
FROM report
"""

DATED_FORECASTS = f"""
WITH {SALES}
SELECT shop, item, step, (SELECT max(sale_date) FROM sales) + step AS forecast_date, forecast,
    {round_half_even("forecast")}::BIGINT AS units
FROM {forecast_steps_sql("stored_forecasts")}
"""

WEEK_TOTALS = f"""
SELECT CASE WHEN shop IS NOT NULL THEN 'shop' WHEN item IS NOT NULL THEN 'item' ELSE 'chain' END
        AS group_level,
    coalesce(shop, item, 0) AS group_id, week, count(DISTINCT series) AS n_series,
    sum({round_half_even("forecast")}::BIGINT)::BIGINT AS units
FROM (
    SELECT *, (shop, item) AS series, (step - 1) // 7 AS week
    FROM {forecast_steps_sql("stored_forecasts")} WHERE step <= 28
)
GROUP BY GROUPING SETS ((week, shop), (week, item), (week))
"""
