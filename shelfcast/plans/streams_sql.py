"""DuckDB SQL equivalents of the streaming jobs' final output."""

from shelfcast.plans.features_sql import CUMULATIVE_FEATURES
from shelfcast.plans.scores_sql import ALIGNED_PAIRS, ERROR_METRICS
from shelfcast.plans.tables_sql import non_null_sales_cte

INGESTED_MESSAGES = """
SELECT DISTINCT message_id, sale_date, shop, item, sale, remark,
    if(sale_date IS NULL OR shop IS NULL OR item IS NULL OR sale IS NULL, 'rejected', 'accepted')
        AS status,
    (make_timestamp(epoch_us(received_at))::DATE - sale_date)::INT AS days_late
FROM sales_updates
"""

CUMULATIVE_STATISTICS = f"""
SELECT DISTINCT ON (shop, item) shop, item, row_no::BIGINT AS n, COLUMNS('^cum_')
FROM ({CUMULATIVE_FEATURES}) ORDER BY row_no DESC
"""

ROLLING_TOTALS = f"""
WITH {non_null_sales_cte("holdout_sales")}
SELECT shop, item, sale_date + range::INT AS window_end, count(*) AS n_rows,
    sum(sale)::BIGINT AS rolling_sum
FROM sales, range(11) GROUP BY ALL
"""

DAILY_SHOP_SCORES = f"""
WITH {ALIGNED_PAIRS} SELECT shop, sale_date, {ERROR_METRICS}, avg(error) AS bias FROM pairs GROUP BY ALL
"""
