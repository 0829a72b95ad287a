"""DuckDB SQL equivalents of the scoring queries."""

from shelfcast.plans.tables_sql import (
    HISTORY,
    HOLDOUT,
    USABLE_PREDICATE,
    round_half_even,
    forecast_steps_sql,
)

ERROR_METRICS = "count(error) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse"

ALIGNED_PAIRS = f"""{HOLDOUT},
pairs AS (
    SELECT shop, item, step, sale_date, forecast, total AS actual, forecast - total AS error
    FROM {forecast_steps_sql("stored_forecasts")} JOIN totals USING (shop, item)
    WHERE step <= 28 AND place = step
)"""

_SHIFTED_PAIRS = f"""{HOLDOUT},
pairs AS (
    SELECT shop, item, forecast - sale AS error
    FROM {forecast_steps_sql("stored_forecasts")} JOIN panel USING (shop, item)
    WHERE step <= 28 AND row_no = step + 28
)"""

_ARCHIVED_STEPS = f"""archived AS (
    SELECT *, run_date + step AS sale_date
    FROM {forecast_steps_sql("(SELECT DISTINCT * FROM forecast_archive)")} WHERE step <= 28
)"""

_ARCHIVED_PAIRS = f"""{HISTORY}, {_ARCHIVED_STEPS},
pairs AS (
    SELECT run_date, shop, item, step, forecast - coalesce(total, 0) AS error
    FROM archived SEMI JOIN dates USING (sale_date) LEFT JOIN totals USING (sale_date, shop, item)
)"""

_PER_FORECAST_SCORES = f"""
SELECT shop, item, {ERROR_METRICS} FROM stored_forecasts LEFT JOIN pairs USING (shop, item) GROUP BY ALL
"""

SHIFTED_SCORES = f"WITH {_SHIFTED_PAIRS} {_PER_FORECAST_SCORES}"

ALIGNED_SCORES = f"WITH {ALIGNED_PAIRS} {_PER_FORECAST_SCORES}"

_OVERALL_METRICS = """count(mae) AS n_scored, count(*) - count(mae) AS n_unscored,
    avg(mae) AS mean_mae, avg(mse) AS mean_mse"""

OVERALL_SCORES = f"""
SELECT 'shifted' AS alignment, {_OVERALL_METRICS} FROM ({SHIFTED_SCORES})
UNION ALL SELECT 'aligned', {_OVERALL_METRICS} FROM ({ALIGNED_SCORES})
"""

STEP_SCORES = f"""
WITH {ALIGNED_PAIRS} SELECT step, {ERROR_METRICS}, avg(error) AS bias FROM pairs GROUP BY ALL
"""

GROUP_SCORES = f"""
WITH {ALIGNED_PAIRS},
series AS (
    SELECT shop, item, {ERROR_METRICS}, sum(error) AS excess, sum(abs(error)) AS missed,
        sum(abs(actual)) AS volume
    FROM pairs GROUP BY ALL
)
SELECT CASE WHEN shop IS NOT NULL THEN 'shop' WHEN item IS NOT NULL THEN 'item' ELSE 'chain' END
        AS group_level,
    coalesce(shop, item, 0) AS group_id, count(*) AS n_series, avg(mae) AS mean_mae,
    avg(mse) AS mean_mse, sum(excess) / sum(n) AS bias, sum(missed) / nullif(sum(volume), 0) AS wape
FROM series GROUP BY GROUPING SETS ((shop), (item), ()) HAVING count(*) > 0
"""

WEEKLY_SCORES = f"""
WITH {ALIGNED_PAIRS}
SELECT shop, item, (step - 1) // 7 AS week, count(*)::INT AS n_days,
    sum({round_half_even("forecast")}::BIGINT)::BIGINT AS week_sum, sum(actual)::BIGINT AS actual_sum,
    week_sum - actual_sum AS error
FROM pairs GROUP BY shop, item, week
"""

SKILL_SCORES = f"""
WITH {ALIGNED_PAIRS},
history AS (SELECT * FROM daily_sales WHERE COLUMNS(*) IS NOT NULL),
last_dates AS (
    SELECT sale_date, row_number() OVER (ORDER BY sale_date) AS step
    FROM (SELECT DISTINCT sale_date FROM history ORDER BY sale_date DESC LIMIT 28)
),
repeated AS (
    SELECT shop, item, step, sum(sale) AS naive
    FROM history JOIN last_dates USING (sale_date) GROUP BY ALL
)
SELECT shop, item, count(*) AS n, avg(abs(error)) AS mae,
    avg(abs(coalesce(naive, 0) - actual)) AS naive_mae, 1 - mae / nullif(naive_mae, 0) AS skill
FROM pairs LEFT JOIN repeated USING (shop, item, step) GROUP BY shop, item
"""

WORST_ITEMS = f"""
WITH {ALIGNED_PAIRS},
series AS (SELECT shop, item, {ERROR_METRICS}, sum(actual)::BIGINT AS actual_units FROM pairs GROUP BY ALL)
SELECT shop, row_number() OVER (PARTITION BY shop ORDER BY round(mae, 6) DESC, item)::INT AS place,
    item, mae, actual_units
FROM series QUALIFY place <= 10
"""

RUN_ACCURACY = f"""
WITH {_ARCHIVED_PAIRS}
SELECT run_date, (step - 1) // 7 AS week, count(DISTINCT (shop, item)) AS n_series, {ERROR_METRICS},
    avg(error) AS bias
FROM pairs GROUP BY ALL
"""

ARCHIVED_ABSOLUTE_ERRORS = (
    f"WITH {_ARCHIVED_PAIRS} SELECT step, abs(error) AS error FROM pairs"
)

REVISIONS = f"""
WITH {_ARCHIVED_STEPS},
runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY shop, item ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT shop, item, run_date FROM forecast_archive WHERE {USABLE_PREDICATE})
    QUALIFY previous_run IS NOT NULL
),
changes AS (
    SELECT shop, item, newer.run_date, older.run_date AS previous_run,
        newer.forecast - older.forecast AS change
    FROM archived newer JOIN archived older USING (shop, item, sale_date)
)
SELECT shop, item, run_date, previous_run, count(change)::INT AS n_days, avg(change) AS mean_change,
    avg(abs(change)) AS mean_abs_change
FROM runs LEFT JOIN changes USING (shop, item, run_date, previous_run) GROUP BY ALL
"""

PREDICTION_INTERVALS = f"""
WITH {_ARCHIVED_PAIRS},
ranges AS (
    SELECT shop, item, count(*) AS n, list(-error ORDER BY -error) AS misses FROM pairs GROUP BY ALL
)
SELECT shop, item, step, forecast, forecast + misses[(n + 9) // 10] AS low,
    forecast + misses[(9 * n + 9) // 10] AS high, coalesce(n, 0) AS n_errors
FROM {forecast_steps_sql("stored_forecasts")} LEFT JOIN ranges USING (shop, item) WHERE step <= 28
"""
