"""Names of the system columns that the loads add to every history table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The open end of a validity interval: an open version is valid up to this day.
OPEN_END = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class Scd2Columns:
    """Column names of a type-2 history table.

    ``hash`` holds the change hash, ``valid_from``/``valid_to`` the validity interval,
    ``current`` the 1/0 current-version flag and ``surrogate`` the gold surrogate key.
    """

    hash: str = "ELT_SCD_HASH"
    valid_from: str = "ELT_VALID_FROM"
    valid_to: str = "ELT_VALID_TO"
    current: str = "Current_Record_Flag"
    surrogate: str = "SurrogateKey"

    @property
    def system(self) -> tuple[str, ...]:
        """The four columns a silver load adds; they are never part of a change hash."""
        return (self.hash, self.valid_from, self.valid_to, self.current)


DEFAULT_SCD2 = Scd2Columns()
