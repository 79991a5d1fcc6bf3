"""Column expressions shared by every job: parsing, sentinels and rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. Each text parse is guarded by a pattern and uses ``try_cast``, so bad
input becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflow.schema import MISSING_TOKENS

# A reading instant as exported: date, a space or 'T', then HH:MM or HH:MM:SS.
READING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"

# A plain decimal: optional minus, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# A whole number: optional minus and digits.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"

# A whole number written with a zero fraction, such as '12.0'.
WHOLE_DECIMAL_PATTERN = r"^[0-9]+\.0+\z"

# Surrounding white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_feed_code(c: str | Column) -> Column:
    """Upper-case a feed code and strip surrounding white space; null stays null."""
    return F.upper(F.regexp_replace(col_(c), EDGE_SPACE_PATTERN, ""))


def parse_reading_time(c: str | Column) -> Column:
    """Parse an exported instant to ``timestamp_ntz``; null unless it is a real time.

    The pattern rejects anything but the three export spellings; the cast then
    rejects impossible calendar values such as 2021-02-30 or hour 24.
    """
    c = col_(c)
    return F.when(
        c.rlike(READING_TIME_PATTERN),
        F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"),
    )


def is_missing_text(c: str | Column) -> Column:
    """True for null, empty, 'nan' or 'NULL' (exact case)."""
    c = col_(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def parse_measure(c: str | Column) -> Column:
    """A measure as double: its value when it is a plain decimal, else null."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def parse_whole_number(c: str | Column) -> Column:
    """A strict whole-number measure as double; '12.0' and junk become null."""
    c = col_(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("decimal(38,0)").cast("double"))


def clean_remark(c: str | Column) -> Column:
    """A remark with the missing spellings nulled; other text is kept unchanged."""
    c = col_(c)
    return F.when(~is_missing_text(c), c)


def normalize_remark(c: str | Column) -> Column:
    """Lower-case, underscores as spaces, white-space runs collapsed, trimmed."""
    lowered = F.regexp_replace(F.lower(col_(c)), "_", " ")
    collapsed = F.regexp_replace(lowered, r"\s+", " ")
    return F.regexp_replace(collapsed, EDGE_SPACE_PATTERN, "")


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero, returned as double.

    The value passes through a decimal of 9 places first: sums of doubles depend on
    their order in the last digits, and one that lands a hair below a half
    (1.00499999999) still rounds as the half it stands for. The mean of up to a
    million readings is never so near to a half without being one.
    """
    return F.round(col_(c).cast("decimal(38,9)"), scale).cast("double")


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator; null when the denominator is null or 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0))) * F.lit(100.0)


def day_of(c: str | Column) -> Column:
    return F.to_date(col_(c))


def month_of(c: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col_(c)), "month")


def sum_or_null(c: str | Column) -> Column:
    """Sum of the non-null values; null when all are null."""
    return F.sum(col_(c))


def sum_zero_filled(c: str | Column) -> Column:
    """Sum counting null as 0."""
    return F.sum(F.coalesce(col_(c), F.lit(0.0)))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamp_ntz, no zone rules)."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def trunc_hour(c: str | Column) -> Column:
    """The clock hour holding a timestamp_ntz, computed without any time zone."""
    c = col_(c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.second(c).cast("decimal(8,6)"))


def trunc_minute(c: str | Column) -> Column:
    """The minute holding a timestamp_ntz, computed without any time zone."""
    c = col_(c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.second(c).cast("decimal(8,6)"))


def add_minutes(c: str | Column, minutes: str | Column) -> Column:
    return F.timestamp_add("MINUTE", col_(minutes), col_(c))


def add_hours(c: str | Column, hours: str | Column) -> Column:
    return F.timestamp_add("HOUR", col_(hours), col_(c))
