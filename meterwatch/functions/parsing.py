"""Typing of raw cell text: reading times and measures.

Raw sheets carry every cell as text.  These column functions turn that text into typed values
with built-in expressions only (no Python per row), giving NULL for text that is not a value of
the type rather than raising, so that cleaning can drop it afterwards.

A filter on typed cells evaluates their expressions once more, so each one looks at its text as few
times as it can: one pattern that allows white space at the ends, and one cast, which ignores it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading-time texts that are accepted, white space around them aside: an ISO date, optionally followed by a space or 'T' and
# HH:mm, HH:mm:ss or HH:mm:ss with 1 to 6 fraction digits.
TIMESTAMP_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\s*$"

# Measure texts that are accepted: optional sign, digits, optional point and fraction, optional
# exponent, white space around them aside.  Cells may also hold 'NaN'.
DECIMAL_PATTERN = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"
CELL_PATTERN = r"^\s*([+-]?\d+(\.\d+)?([eE][+-]?\d+)?|NaN)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Wall-clock ``timestamp_ntz`` from reading-time text; NULL when the text is no date-time.

    Surrounding white space is ignored.  A date alone gives midnight.  Day-first dates,
    spreadsheet error texts and impossible dates (for example 30 February) give NULL.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def cast_number(c: str | Column) -> Column:
    """Double from measure text; 'NaN' gives NaN, any other non-number gives NULL.

    Decimal commas, spreadsheet error texts and empty cells are not numbers.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(CELL_PATTERN), text.try_cast("double"))


def is_present(c: str | Column) -> Column:
    """True when a double value is neither NULL nor NaN."""
    # NaN is the greatest value, so one comparison settles both.
    return F.coalesce(_col(c) < F.lit(float("nan")), F.lit(False))
