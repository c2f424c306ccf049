"""Column expressions shared by the loaders, the operators and the reports.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month/day/year text with one or two digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Unicode white space in Java regular expressions: with the (?U) flag, \s
# matches every White_Space character, the no-break space U+00A0 included.
_UNICODE_SPACE = r"(?U)\s+"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text_is_blank(text: str | Column) -> Column:
    """True for null, empty or all-space date text, which types as a null date."""
    t = col_of(text)
    return t.isNull() | (F.trim(t) == "")


def parse_mdy(text: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text (trimmed) into a date; null when blank or invalid.

    Impossible days such as ``2/30/2024`` and other forms such as ISO dates
    give null, so ``date_text_is_invalid`` can tell junk from blanks.
    """
    t = F.trim(col_of(text))
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def date_text_is_invalid(text: str | Column) -> Column:
    """True when the text is non-blank and does not read as a real M/d/yyyy day."""
    return ~date_text_is_blank(text) & parse_mdy(text).isNull()


def div0(a: Column, b: Column) -> Column:
    """``a / b`` in doubles, 0 when ``b`` is 0 (never an error under ANSI mode)."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def round_half_away(x: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero, in decimal arithmetic."""
    return F.round(x.cast("decimal(38,18)"), scale).cast("double")


def category_key(c: str | Column) -> Column:
    """Grouping key for categories: Unicode space trimmed and collapsed, lower-cased."""
    collapsed = F.regexp_replace(col_of(c), _UNICODE_SPACE, " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def state_key(c: str | Column) -> Column:
    """Grouping key for states: white space trimmed at both ends, lower-cased."""
    return F.lower(F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", ""))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.floor(F.unix_micros(col_of(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR
    return F.timestamp_micros(micros)


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")
