"""Column layout of a sales fact table, and the forecast horizon."""

from dataclasses import dataclass, replace

WEEK = 7
WEEKS = 4
HORIZON = WEEK * WEEKS


@dataclass(frozen=True)
class Layout:
    """Names of the series key, date and measure columns of a fact table.

    Keys may have any atomic type and the measure any numeric type. Column names that start with an
    underscore are reserved for the operators' temporary columns.
    """

    keys: tuple[str, ...] = ("shop", "item")
    time: str = "sale_date"
    value: str = "sale"

    @property
    def cell(self) -> list[str]:
        """The composite key that identifies one day of one series."""
        return [self.time, *self.keys]

    @property
    def columns(self) -> list[str]:
        """All columns, in table order."""
        return [*self.cell, self.value]

    def with_keys(self, *keys: str) -> "Layout":
        """Return a copy of this layout with additional series key columns."""
        return replace(self, keys=(*self.keys, *keys))


SHOP_ITEM = Layout()
