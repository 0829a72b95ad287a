"""Mergeable summaries of a set of values, and the eight statistics derived from them.

A summary holds the count, sum, mean, min and max of the values and the sums of the second to fourth
powers of their deviations from the mean. Summaries of disjoint sets merge without rescanning the
values (Chan, Golub and LeVeque, 1979; Pébay, 2008). They are never subtracted, so an outlier such
as a data entry error of 90,000 units cannot cause catastrophic cancellation for later small sales.

The formulas are SQL strings, for use with `selectExpr` and `expr`.
"""

from collections.abc import Sequence
from typing import NamedTuple

STATISTICS = ("sum", "mean", "min", "max", "std", "var", "skew", "kurt")

# Fill value for undefined features, such as a lag before the series' first row.
UNDEFINED = 1


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


class Summary(NamedTuple):
    """SQL expressions for a summary's fields. An empty set has null min and max, and 0 elsewhere."""

    n: str
    sum: str
    mean: str
    min: str
    max: str
    m2: str
    m3: str
    m4: str

    @classmethod
    def named(cls, prefix: str) -> "Summary":
        """Reference the summary columns produced by `as_columns`."""
        return cls(*(f"{prefix}_{field}" for field in cls._fields))

    @classmethod
    def in_struct(cls, column: str) -> "Summary":
        """Reference a struct produced by `as_struct`, treating null as an empty summary."""
        return cls(*(f"{column}.{field}" for field in cls._fields)).or_empty()

    @classmethod
    def of_value(cls, value: str) -> "Summary":
        """Return the summary of a single value, which is empty if the value is null."""
        return cls(
            f"nvl2({value}, 1d, 0d)",
            value,
            f"double({value})",
            value,
            value,
            *["0d"] * 3,
        )

    @classmethod
    def of_zeros(cls, count: str) -> "Summary":
        """Return the summary of `count` zeros."""
        zero_or_null = f"if({count} > 0, 0, null)"
        return cls(f"({count})", "0", "0d", zero_or_null, zero_or_null, *["0d"] * 3)

    @classmethod
    def of_group(cls, value: str) -> "Summary":
        """Return the aggregate expressions that summarize a group's values."""
        agg_functions = (
            "count",
            "sum",
            "avg",
            "min",
            "max",
            "var_pop",
            "skewness",
            "kurtosis",
        )
        n, total, mean, minimum, maximum, var, skew, kurt = (
            f"{name}({value})" for name in agg_functions
        )
        m2 = f"{n} * {var}"
        m3 = f"coalesce({m2} * sqrt({var}) * {skew}, 0d)"
        m4 = f"coalesce({m2} * {var} * ({kurt} + 3), 0d)"
        return cls(n, total, mean, minimum, maximum, m2, m3, m4)

    def or_empty(self) -> "Summary":
        """Coalesce nulls to an empty summary so that downstream formulas need no null checks."""
        filled = Summary(*(f"coalesce({sql}, 0)" for sql in self))
        return filled._replace(min=self.min, max=self.max)

    def as_columns(self, prefix: str) -> list[str]:
        """Return select expressions that alias the fields as `<prefix>_n` to `<prefix>_m4`."""
        return [
            f"{sql} AS {column}" for sql, column in zip(self, Summary.named(prefix))
        ]

    def as_struct(self) -> str:
        """Return this summary as a single struct expression."""
        fields = ", ".join(f"'{field}', {sql}" for field, sql in self._asdict().items())
        return f"named_struct({fields})"

    def powers_about(self, center: str) -> tuple[str, str, str]:
        """Return the sums of the second to fourth powers of the deviations from `center`."""
        delta = f"({self.mean} - {center})"
        square_term = f"{self.n} * {delta} * {delta}"
        return (
            f"{self.m2} + {square_term}",
            f"{self.m3} + {delta} * (3d * {self.m2} + {square_term})",
            f"{self.m4} + {delta} * (4d * {self.m3} + {delta} * (6d * {self.m2} + {square_term}))",
        )

    def statistics(self, prefix: str) -> list[str]:
        """Return select expressions for `<prefix>_sum` to `<prefix>_kurt`.

        Standard deviation and variance are sample statistics, and null for a single value. Skewness
        and excess kurtosis are population statistics, and null if all values are equal.
        """
        n, total, mean, minimum, maximum, m2, m3, m4 = self
        has_variance = f"{minimum} < {maximum} AND {m2} > 0d"
        var = f"CASE WHEN {has_variance} THEN {m2} / ({n} - 1) WHEN {n} > 1 THEN 0d END"
        skew = f"CASE WHEN {has_variance} THEN {m3} / {m2} * sqrt({n} / {m2}) END"
        kurt = f"CASE WHEN {has_variance} THEN {m4} / {m2} * {n} / {m2} - 3d END"
        values = (total, mean, minimum, maximum, f"sqrt({var})", var, skew, kurt)
        return [
            f"{value} AS {prefix}_{name}" for value, name in zip(values, STATISTICS)
        ]


def merge(summaries: Sequence[Summary], prefix: str) -> list[str]:
    """Return select expressions that merge summaries of two or more disjoint sets under `prefix`."""
    counts, sums, _, minimums, maximums, *_ = zip(*summaries)
    merged = Summary.named(prefix)
    power_sums = zip(*(summary.powers_about(merged.mean) for summary in summaries))
    return Summary(
        " + ".join(counts),
        " + ".join(sums),
        _safe_divide(merged.sum, merged.n),
        f"least({', '.join(minimums)})",
        f"greatest({', '.join(maximums)})",
        *map(" + ".join, power_sums),
    ).as_columns(prefix)


def merge_group_moments(summary: Summary, keys: Sequence[str]) -> tuple[str, Summary]:
    """Return a select expression and the aggregates that merge each row's `summary` by `keys`.

    Apply the select expression first: it adds the group mean, on which the power sums are centered.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(map(quoted, keys))})"
    n = f"sum({summary.n})"
    total = f"sum({summary.sum})"
    power_sums = (
        f"sum({power_sum})" for power_sum in summary.powers_about("_group_mean")
    )
    merged = Summary(
        n,
        total,
        _safe_divide(total, n),
        f"min({summary.min})",
        f"max({summary.max})",
        *power_sums,
    )
    return (
        f"{_safe_divide(f'{total} {over_clause}', f'{n} {over_clause}')} AS _group_mean",
        merged,
    )


def merge_window_moments(
    summary: Summary, center: str, over_clause: str, prefix: str
) -> tuple[list[str], list[str]]:
    """Return two successive projections that merge the summaries in a window under `prefix`.

    The first sums each row's `summary` with its powers taken about `center`, and the second recenters
    them on the mean. `center` must be constant within the window and equal the mean of one of its
    summaries. That keeps it close enough to the overall mean to recenter without losing precision.
    """
    sums = Summary.named(f"{prefix}_sums")
    merged = Summary.named(prefix)
    n, total, deviation_sum, *power_sums = (
        f"sum({term}) {over_clause}"
        for term in (
            summary.n,
            summary.sum,
            f"{summary.n} * ({summary.mean} - {center})",
            *summary.powers_about(center),
        )
    )
    window_sums = Summary(
        n,
        total,
        deviation_sum,
        f"min({summary.min}) {over_clause}",
        f"max({summary.max}) {over_clause}",
        *power_sums,
    )
    n, total, p1, minimum, maximum, p2, p3, p4 = sums.or_empty()
    delta = _safe_divide(p1, n)
    m2 = f"{p2} - {delta} * {p1}"
    m3 = f"{p3} - {delta} * (3d * {p2} - 2d * {delta} * {p1})"
    m4 = f"{p4} - {delta} * (4d * {p3} - {delta} * (6d * {p2} - 3d * {delta} * {p1}))"
    recentered = Summary(n, total, _safe_divide(total, n), minimum, maximum, m2, m3, m4)
    return window_sums.as_columns(f"{prefix}_sums"), recentered.as_columns(prefix)


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0d)"
