"""Column expressions used by the operators: text forms, hashes, keys and dates."""

from strata.functions.dates import LOAD_DATE_FORMAT, load_date, week_of_year
from strata.functions.hashing import row_hash, with_row_hash
from strata.functions.text import value_text

__all__ = [
    "LOAD_DATE_FORMAT",
    "load_date",
    "week_of_year",
    "row_hash",
    "with_row_hash",
    "value_text",
]
