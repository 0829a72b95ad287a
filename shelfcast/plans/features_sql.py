"""DuckDB reference SQL for the feature queries.

Moments are computed from exact integer power sums, a different algorithm from the library's.
"""

from shelfcast.plans.tables_sql import HISTORY, dense

_SERIES_PARTITION = "PARTITION BY shop, item"
_BASE_COLUMNS = "sale_date, shop, item, sale, row_no"


def _statistics(prefix: str, frame_start: str) -> dict[str, str]:
    over = f"OVER ({_SERIES_PARTITION} ORDER BY sale_date RANGE BETWEEN {frame_start} PRECEDING AND CURRENT ROW)"
    n = f"(count(*) {over})::HUGEINT"
    powers = (" * ".join(["sale::HUGEINT"] * power) for power in (1, 2, 3, 4))
    s1, s2, s3, s4 = (f"(sum({power}) {over})" for power in powers)
    m2 = f"({n} * {s2} - {s1} * {s1})::DOUBLE"
    m3 = f"({n} * {n} * {s3} - 3 * {n} * {s1} * {s2} + 2 * {s1} * {s1} * {s1})::DOUBLE"
    m4 = (
        f"({n} * {n} * ({n} * {s4} - 4 * {s1} * {s3}) + {s1} * {s1} * (6 * {n} * {s2} - 3 * {s1} * {s1}))"
        "::DOUBLE"
    )
    return {
        f"{prefix}_sum": f"{s1}::BIGINT",
        f"{prefix}_mean": f"avg(sale) {over}",
        f"{prefix}_min": f"min(sale) {over}",
        f"{prefix}_max": f"max(sale) {over}",
        f"{prefix}_std": f"sqrt({m2} / nullif({n} * ({n} - 1), 0))",
        f"{prefix}_var": f"{m2} / nullif({n} * ({n} - 1), 0)",
        f"{prefix}_skew": f"{m3} / pow(nullif({m2}, 0), 1.5)",
        f"{prefix}_kurt": f"{m4} / pow(nullif({m2}, 0), 2) - 3",
    }


def _format_select_list(columns: dict[str, str], template: str = "{sql}") -> str:
    select_exprs = (
        f"{template.format(sql=sql, name=name)} AS {name}"
        for name, sql in columns.items()
    )
    return ",\n".join(select_exprs)


_CUMULATIVE = _statistics("cum", "UNBOUNDED")
_LAGS = {
    f"lag_{d}": f"lag(sale, {d}) OVER ({_SERIES_PARTITION} ORDER BY row_no)"
    for d in (1, 2, 10)
}
_ROLLING = {
    name: sql
    for d in (1, 2, 10)
    for name, sql in _statistics(f"rolling_{d}", f"INTERVAL {d} DAYS").items()
}
_ALL = _CUMULATIVE | _LAGS | _ROLLING
_FILLED = _format_select_list(_ALL, "coalesce({sql}, 1)")
_TARGET = f"lead(sale, 28) OVER ({_SERIES_PARTITION} ORDER BY row_no) AS target"

CUMULATIVE_FEATURES = f"WITH {HISTORY} SELECT {_BASE_COLUMNS}, {_format_select_list(_CUMULATIVE)} FROM panel"

LAG_FEATURES = (
    f"WITH {HISTORY} SELECT {_BASE_COLUMNS}, {_format_select_list(_LAGS)} FROM panel"
)

ROLLING_FEATURES = (
    f"WITH {HISTORY} SELECT {_BASE_COLUMNS}, {_format_select_list(_ROLLING)} FROM panel"
)

TARGETS = f"""
WITH {HISTORY} SELECT {_BASE_COLUMNS}, {_TARGET}, if(target IS NULL, 'score', 'train') AS split FROM panel
"""

FILLED_FEATURES = f"WITH {HISTORY} SELECT {_BASE_COLUMNS}, {_FILLED} FROM panel"

FEATURE_VECTORS = f"""
WITH {HISTORY}
SELECT {_BASE_COLUMNS}, [{", ".join(_ALL)}]::DOUBLE[] AS features, target
FROM (SELECT {_BASE_COLUMNS}, {_FILLED}, {_TARGET} FROM panel)
"""

_MEAN_FILLED = {
    name: (
        f"trunc(avg({name}) OVER ())::INT" if name in _LAGS else f"avg({name}) OVER ()"
    )
    for name in _ALL
    if not name.endswith(("_sum", "_min", "_max"))
}

MEAN_FILLED_FEATURES = f"""
WITH {HISTORY}
SELECT * REPLACE ({_format_select_list(_MEAN_FILLED, "coalesce({name}, {sql}, 0)")})
FROM (SELECT {_BASE_COLUMNS}, {_format_select_list(_ALL)} FROM panel)
"""

NEW_PERIOD_FEATURES = f"""
WITH {dense("daily_sales", "holdout_sales")}
SELECT * FROM (SELECT {_BASE_COLUMNS}, {_FILLED} FROM panel)
WHERE sale_date > (
    SELECT coalesce(max(sale_date), '-infinity') FROM daily_sales WHERE COLUMNS(*) IS NOT NULL
)
"""

_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, count(*) - count({name}) AS n_undefined, avg(value) AS mean_value,
    if(min(value) < max(value) AND min(target) < max(target), corr(value, target), NULL)
        AS correlation
FROM (SELECT {name}, coalesce({name}, 1) AS value, target FROM labelled)"""
    for name in _ALL
)

FEATURE_PROFILE = f"""
WITH {HISTORY},
labelled AS MATERIALIZED (SELECT {_format_select_list(_ALL)}, {_TARGET} FROM panel QUALIFY target IS NOT NULL)
{_PROFILES}
"""
