"""Date expressions that do not depend on the session's time zone."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    split,
    unix_micros,
)

_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Calendar(Sequence[date]):
    """A sequence of consecutive dates, stored compactly as a range of ordinals."""

    ordinals: range

    @classmethod
    def spanning(cls, dates: Sequence[date]) -> "Calendar":
        """Build a calendar from the first through the last of the sorted `dates`."""
        return cls(
            range(dates[0].toordinal(), dates[-1].toordinal() + 1)
            if dates
            else range(0)
        )

    def __len__(self) -> int:
        return len(self.ordinals)

    def __getitem__(self, index: int | slice) -> "date | Calendar":
        selected = self.ordinals[index]
        return (
            Calendar(selected)
            if isinstance(index, slice)
            else date.fromordinal(selected)
        )


def parse_date(text: str) -> date:
    """Parse a yyyy-MM-dd date, raising `ValueError` for any other input."""
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        parsed = None
    if parsed is None or parsed.isoformat() != text:
        raise ValueError(f"{text!r} is not a date of the form yyyy-MM-dd")
    return parsed


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null date if `day` is None."""
    return lit(day and day.isoformat()).cast("date")


def date_array(dates: Sequence[date]) -> Column:
    """Build a constant array from sorted, distinct dates, keeping the plan small for long calendars."""
    if not dates:
        return array().cast("array<date>")
    if len(Calendar.spanning(dates)) == len(dates):
        return sequence(date_literal(dates[0]), date_literal(dates[-1]))
    return split(lit(",".join(day.isoformat() for day in dates)), ",").cast(
        "array<date>"
    )


def in_date_range(column: str, dates: Sequence[date]) -> Column:
    """Check whether `column` is between the first and last of the sorted `dates`, inclusive."""
    if not dates:
        return lit(False)
    return col(column).between(date_literal(dates[0]), date_literal(dates[-1]))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight / _MICROS_PER_DAY).cast("int"))
