"""Guarded parsing of text values.

Raw extracts hold numbers and dates as text with the usual dirt: padding, ``64.0``,
empty strings, impossible days. Every parser here returns NULL for text that does not
follow its rule instead of raising, and stays a built-in expression so the work runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final line break.
# An optional sign followed by digits, after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits, and optionally a point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Exactly eight digits, read as yyyyMMdd.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(c: str | Column) -> Column:
    """32-bit integer from text: trimmed, optional sign and digits; else NULL.

    ``'64.0'``, ``''`` and ``'II'`` give NULL, and so does a value outside the 32-bit range.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def decimal_from_text(c: str | Column) -> Column:
    """Double from text with an optional sign, digits and an optional fraction; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def date_from_yyyymmdd(c: str | Column) -> Column:
    """Date from exactly eight digits forming a real ``yyyyMMdd`` day; else NULL.

    No trimming: ``' 20230101'`` and ISO ``'2023-01-01'`` are rejected, as is ``'20230230'``.
    """
    t = _col(c)
    return F.when(t.rlike(COMPACT_DATE_PATTERN), F.try_to_date(t, "yyyyMMdd"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(c), "month")


def month_index(c: str | Column) -> Column:
    """Months since year 0 (year * 12 + month), for month differences."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d)


def money_parts(c: str | Column) -> tuple[Column, Column]:
    """A money value as a fixed-point decimal, and what that leaves out as a double."""
    value = _col(c).cast("double")
    fixed = value.try_cast("decimal(28,10)")
    return fixed, value - F.coalesce(fixed.cast("double"), F.lit(0.0))


def money_total(fixed: Column, rest: Column) -> Column:
    """A double from the sums of both parts of :func:`money_parts`, NULL if there was no value."""
    return F.coalesce(fixed.cast("double"), F.lit(0.0)) + rest


def money_sum(c: str | Column) -> Column:
    """Sum of money values as a double, NULL if there is none.

    Values are added as fixed-point decimals, so the total does not depend on the order rows
    arrive in (floating-point addition does). What a value has beyond ten decimals, or all of one
    too large for a decimal, is added as floating point.
    """
    fixed, rest = money_parts(c)
    return money_total(F.sum(fixed), F.sum(rest))
