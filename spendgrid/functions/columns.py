"""Built-in column expressions shared by the operators.

All of them stay inside Spark's code-generated expressions; none calls Python per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendgrid.labels import MEMBER_ID_LENGTHS

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(date: str | Column) -> Column:
    """First day of the month of a date; null stays null."""
    return F.trunc(col(date), "month")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncating_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Integer quotient truncated toward zero; null when the divisor is zero or null.

    Uses Spark's integral ``div`` so large totals keep full 64-bit precision (a double
    division would round above 2**53), and a zero divisor gives null even in ANSI mode.
    """
    num, den = col(numerator).cast("long"), col(denominator).cast("long")
    return F.when(den != 0, F.call_function("div", num, den))


def observation(prefix: str):
    """A metrics observation with a name unique to this call.

    Spark matches observed metrics by name, so distinct names keep repeated or concurrent
    runs in one session from receiving each other's counts.
    """
    import uuid

    from pyspark.sql import Observation

    return Observation(f"{prefix}_{uuid.uuid4().hex[:12]}")


def positive_amount(amount: str | Column) -> Column:
    """True when the amount is above zero; a null amount fails."""
    return F.coalesce(col(amount) > 0, F.lit(False))


def member_id_valid(gid: str | Column, lengths: tuple[int, ...] = MEMBER_ID_LENGTHS) -> Column:
    """True when the member id has one of the valid lengths in characters; null fails."""
    return F.coalesce(F.length(col(gid)).isin(*lengths), F.lit(False))


def trimmed(text: str | Column) -> Column:
    """A text without Unicode white space at either end; null stays null."""
    return F.regexp_replace(col(text), r"(?U)^\s+|\s+$", "")


def member_key(gid: str | Column) -> Column:
    """What the spellings of one member id have in common: the id trimmed, with A-Z in lower case."""
    return F.translate(trimmed(gid), string.ascii_uppercase, string.ascii_lowercase)
