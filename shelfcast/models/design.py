"""Build the design matrix of each series in the task that fits it.

Fitting runs outside the JVM anyway, and transferring a date and a value per row is much cheaper
than transferring every feature. The features mirror `operators.features`, and tests verify that
both implementations produce the same values.

A summary is an array whose first axis holds the count, sum, minimum and maximum of some values and
the sums of the second to fourth powers of their deviations from the mean.

For a single series, NumPy call overhead outweighs the arithmetic, so series are processed in small
batches. The last two axes of an array are the series and its rows or days.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import tee

import numpy as np

from shelfcast.functions.moments import STATISTICS, UNDEFINED

# Small enough for the working arrays to fit in the CPU cache.
_ROWS_PER_BATCH = 5000

# The days and values of one series.
Rows = tuple[np.ndarray, np.ndarray]


class DesignMatrixBuilder:
    """Builds the features listed in `names` for series whose rows are sorted by day and value.

    Undefined values are replaced with the feature's entry in `fills` if given, else `UNDEFINED`.
    """

    def __init__(
        self,
        intervals: Sequence[int],
        names: Sequence[str],
        fills: Sequence[float] | None = None,
    ):
        prefixes = ["cum", *(f"rolling_{d}" for d in intervals)]
        all_names = [f"{prefix}_{name}" for name in STATISTICS for prefix in prefixes]
        all_names += [f"lag_{d}" for d in intervals]
        self._intervals, self._fills = intervals, fills
        self._places = [all_names.index(name) for name in names]
        self._silent_days = None
        self._silent_matrix = None

    def matrix(self, days: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return one feature row per input row. All-zero series are common and share a cached matrix."""
        if values.any():
            return self._build([(days, values)])[0]
        if not np.array_equal(days, self._silent_days):
            self._silent_days, [self._silent_matrix] = days, self._build(
                [(days, values)]
            )
        return self._silent_matrix

    def matrices(self, series: Iterable[Rows]) -> Iterator[np.ndarray]:
        """Yield exactly the same result as `matrix` for each series, batching them for speed."""
        for batch in _batch_series(series):
            sales_mask = [values.any() for _, values in batch]
            nonzero_series = [
                rows for rows, has_sales in zip(batch, sales_mask) if has_sales
            ]
            nonzero_matrices = iter(
                self._build(nonzero_series) if nonzero_series else []
            )
            for rows, has_sales in zip(batch, sales_mask):
                yield next(nonzero_matrices) if has_sales else self.matrix(*rows)

    def _build(self, series: Sequence[Rows]) -> list[np.ndarray]:
        """Build a batch of matrices, padding shorter series with later-dated rows that no feature reads."""
        lengths = np.array([len(values) for _, values in series])
        days = np.empty((len(series), lengths.max()), np.int64)
        values = np.empty(days.shape)
        level = np.empty((len(series), 1))
        for i, (series_days, series_values) in enumerate(series):
            # Centre on the median to preserve precision for near-constant series.
            level[i] = values[i] = np.sort(series_values)[len(series_values) // 2]
            days[i] = series_days[-1] + 1
            days[i, : len(series_values)], values[i, : len(series_values)] = (
                series_days,
                series_values,
            )
        deviations = values - level
        matrices = [None] * len(series)
        fits_int64 = np.ptp(deviations, axis=1) < (2**59 / lengths) ** 0.25
        is_exact = fits_int64 & (deviations == deviations.round()).all(axis=1)
        for summarise, mask in (
            (_summarise_exact, is_exact),
            (_summarise_by_merging, ~is_exact),
        ):
            if len(indices := mask.nonzero()[0]):
                summary = summarise(days[indices], deviations[indices], self._intervals)
                features = self._features(summary, values[indices], level[indices])
                for i, matrix in zip(indices, features.transpose(1, 2, 0)):
                    matrices[i] = matrix[: lengths[i]]
        return matrices

    def _features(
        self, summary: np.ndarray, values: np.ndarray, level: np.ndarray
    ) -> np.ndarray:
        missing_value = np.nan if self._fills else UNDEFINED
        all_features = [
            window
            for statistic in _statistics(summary, level, missing_value)
            for window in statistic
        ]
        all_features += [_lag_values(values, d, missing_value) for d in self._intervals]
        features = np.array([all_features[i] for i in self._places])
        if self._fills:
            np.copyto(
                features, np.reshape(self._fills, (-1, 1, 1)), where=np.isnan(features)
            )
        return features


def iter_design_matrices(
    builder: DesignMatrixBuilder,
    columns: Iterable[dict],
    days: Iterable,
    values: Iterable,
    holdout_size: int = 0,
) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each series' columns, sorted days and values, and design matrix.

    The matrix excludes the last `holdout_size` rows. Series with no remaining rows are skipped.
    """
    sorted_series, lookahead = tee(
        (
            series_columns,
            series_days[order],
            series_values[order],
            len(order) - holdout_size,
        )
        for series_columns, series_days, series_values in zip(columns, days, values)
        if len(order := np.lexsort((series_values, series_days))) > holdout_size
    )
    histories = (
        (series_days[:n], series_values[:n])
        for _, series_days, series_values, n in lookahead
    )
    for (*series, _), matrix in zip(sorted_series, builder.matrices(histories)):
        yield *series, matrix


def _batch_series(series: Iterable[Rows]) -> Iterator[list[Rows]]:
    """Batch consecutive series up to `_ROWS_PER_BATCH` padded rows. Longer series are yielded alone."""
    batch, max_length = [], 0
    for days, values in series:
        max_length = max(max_length, len(days))
        if batch and max_length * (len(batch) + 1) > _ROWS_PER_BATCH:
            yield batch
            batch, max_length = [], len(days)
        batch.append((days, values))
    if batch:
        yield batch


def _build_slot_index(
    days: np.ndarray, intervals: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's slot in a flattened series-by-day grid, and the row offset of each slot."""
    # Cap date gaps longer than the widest window, since this does not affect any window.
    slots = np.zeros(days.shape, np.intp)
    max_gap = max(intervals, default=0) + 1
    np.minimum(days[:, 1:] - days[:, :-1], max_gap).cumsum(axis=1, out=slots[:, 1:])
    width = slots[:, -1].max() + 1
    slots += np.arange(len(days))[:, None] * width
    return (
        slots,
        np.bincount(slots.ravel() + 1, minlength=len(days) * width + 1).cumsum(),
    )


def _summarise_exact(
    days: np.ndarray, values: np.ndarray, intervals: Sequence[int]
) -> list[np.ndarray]:
    """Compute cumulative and rolling summaries for integer values with a small range.

    Prefix sums of their powers fit in 64-bit integers, so subtracting them is exact. Windows
    with the same values therefore get identical statistics, which compress well.
    """
    slots, row_offsets = _build_slot_index(days, intervals)
    first_slot = slots[:, :1].repeat(slots.shape[1], axis=1)
    start = row_offsets.take(
        np.array([first_slot, *(np.maximum(slots - d, first_slot) for d in intervals)])
    )
    end = row_offsets.take(slots + 1)
    int_values = values.astype(np.int64).ravel()
    n = end - start
    square = int_values * int_values
    prefix_sums = np.zeros((4, values.size + 1), np.int64)
    # The prefix sums span all series. Their differences remain correct even if they overflow.
    for power, sums in zip(
        (int_values, square, square * int_values, square * square), prefix_sums
    ):
        power.cumsum(out=sums[1:])
    s1, s2, s3, s4 = (sums.take(end) - sums.take(start) for sums in prefix_sums)
    count, total = n.astype(float), s1.astype(float)
    int_mean = np.floor(total / count + 0.5).astype(np.int64)
    p1 = s1 - n * int_mean
    p2 = (s2 - int_mean * (s1 + p1)).astype(float)
    p3 = (s3 - int_mean * (3 * s2 - int_mean * (2 * s1 + p1))).astype(float)
    p4 = (
        s4 - int_mean * (4 * s3 - int_mean * (6 * s2 - int_mean * (3 * s1 + p1)))
    ).astype(float)
    delta = p1 / count
    correction = delta * p1
    m3 = p3 - delta * (3 * p2 - 2 * correction)
    m4 = p4 - delta * (4 * p3 - delta * (6 * p2 - 3 * correction))
    return [count, total, *_range_min_max(values, start, end), p2 - correction, m3, m4]


def _range_min_max(
    values: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    """Return the minimum and maximum of each row range. The ranges in `start[0]` are cumulative.

    The others use a sparse table, where each range is covered by two of power-of-two length.
    """
    power = np.frexp(end - start[1:])[1].astype(np.intp) - 1
    extremes = []
    left = power * values.size + start[1:]
    right = power * values.size + end - (1 << power)
    table = values.reshape(1, -1).repeat(power.max(initial=0) + 1, axis=0)
    for ufunc in (np.minimum, np.maximum):
        for step in range(len(table) - 1):
            ufunc(
                table[step, : -(2**step)],
                table[step, 2**step :],
                out=table[step + 1, : -(2**step)],
            )
        cumulative = ufunc.accumulate(values, axis=1).take(end[None] - 1)
        extremes.append(
            np.concatenate([cumulative, ufunc(table.take(left), table.take(right))])
        )
    return extremes


def _summarise_by_merging(
    days: np.ndarray, values: np.ndarray, intervals: Sequence[int]
) -> np.ndarray:
    """Compute cumulative and rolling summaries for arbitrary values."""
    slots, row_offsets = _build_slot_index(days, intervals)
    daily = _summarise_daily(slots.ravel(), values.ravel(), len(row_offsets) - 1)
    window_cache = {1: daily.reshape(len(daily), len(days), -1)}
    cumulative = (
        _summarise_cumulative(values)
        .reshape(len(daily), -1)
        .take(row_offsets.take(slots + 1) - 1, axis=1)
    )
    rolling = (
        _span(window_cache, d + 1).reshape(daily.shape).take(slots, axis=1)
        for d in intervals
    )
    return np.stack([cumulative, *rolling], axis=1)


def _summarise_daily(slots: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    n = np.bincount(slots, minlength=size)
    total = np.bincount(slots, values, size)
    low = np.full(len(n), np.inf)
    high = np.full(len(n), -np.inf)
    np.minimum.at(low, slots, values)
    np.maximum.at(high, slots, values)
    deviation = values - total[slots] / n[slots]
    square = deviation * deviation
    moments = (
        np.bincount(slots, power, size)
        for power in (square, square * deviation, square * square)
    )
    return np.array([n, total, low, high, *moments])


def _span(window_cache: dict[int, np.ndarray], width: int) -> np.ndarray:
    """Summarise the `width`-day window ending on each day by merging two shorter windows."""
    if width not in window_cache:
        shift = 2 ** ((width - 1).bit_length() - 1)
        newer = _span(window_cache, shift)
        older = _span(window_cache, width - shift)
        merged = _merge_summaries(newer[..., shift:], older[..., :-shift])
        window_cache[width] = np.concatenate([newer[..., :shift], merged], axis=-1)
    return window_cache[width]


def _merge_summaries(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    merged = a + b
    merged[2], merged[3] = np.minimum(a[2], b[2]), np.maximum(a[3], b[3])
    mean = merged[1] / np.maximum(merged[0], 1.0)
    for n, total, _, _, m2, m3, _ in (a, b):
        delta = total / np.maximum(n, 1.0) - mean
        correction = n * delta * delta
        merged[4] += correction
        merged[5] += delta * (3 * m2 + correction)
        merged[6] += delta * (4 * m3 + delta * (6 * m2 + correction))
    return merged


def _summarise_cumulative(values: np.ndarray) -> np.ndarray:
    """Compute the running summary, adding each row's deviation and correcting for the shift in mean."""
    n = np.arange(1.0, values.shape[1] + 1)
    total = values.cumsum(axis=1)
    mean = total / n
    deviation = values - mean
    delta = _lag_values(mean, 1, 0) - mean
    deviation_sq = deviation * deviation
    correction = (n - 1) * delta * delta
    m2 = (deviation_sq + correction).cumsum(axis=1)
    prev_m2 = _lag_values(m2, 1, 0)
    m3 = (deviation_sq * deviation + delta * (3 * prev_m2 + correction)).cumsum(axis=1)
    prev_m3 = _lag_values(m3, 1, 0)
    m4 = (
        deviation_sq**2 + delta * (4 * prev_m3 + delta * (6 * prev_m2 + correction))
    ).cumsum(axis=1)
    low = np.minimum.accumulate(values, axis=1)
    high = np.maximum.accumulate(values, axis=1)
    return np.array([n[None].repeat(len(values), axis=0), total, low, high, m2, m3, m4])


def _statistics(summary: np.ndarray, level: np.ndarray, gap: float) -> list[np.ndarray]:
    """Compute the eight statistics from a summary centred on `level`, using `gap` where undefined."""
    n, total, low, high, m2, m3, m4 = summary
    has_variance = (low < high) & (m2 > 0)
    var = np.where(n > 1, has_variance * m2 / np.maximum(n - 1, 1), gap)
    std = np.where(n > 1, np.sqrt(var), gap)
    m2 = np.where(has_variance, m2, 1)
    skew = np.where(has_variance, m3 / m2 * np.sqrt(n / m2), gap)
    kurt = np.where(has_variance, n * m4 / (m2 * m2) - 3, gap)
    total = total + n * level
    return [total, total / n, low + level, high + level, std, var, skew, kurt]


def _lag_values(values: np.ndarray, rows: int, fill: float) -> np.ndarray:
    shifted = np.empty(values.shape)
    shifted[:, :rows], shifted[:, rows:] = (
        fill,
        values[:, : max(0, values.shape[1] - rows)],
    )
    return shifted
