"""Column helpers shared by the operators.

The legacy database compared text with a case-insensitive collation that also
ignores trailing spaces, while rules that came from text tools or JSON are
case-sensitive. Every operator states which of the two it uses; these helpers
keep the choice explicit and JVM-side (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legacy contact numbers that the migration accepts, inclusive.
CONTACT_ID_LOW = 35
CONTACT_ID_HIGH = 100_000_000

# The legacy system writes this date where a date is unknown.
UNKNOWN_DATE = "1970-01-01"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: str | Column) -> Column:
    """Comparison key for collation-style equality: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def ci_eq(a: str | Column, b: str | Column) -> Column:
    return ci(a) == ci(b)


def ci_contains(c: str | Column, needle: str) -> Column:
    """Case-insensitive substring test; NULL input gives NULL."""
    return F.lower(col(c)).contains(needle.lower())


def all_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col(c).rlike(r"\A[0-9]+\z")


def digits_value(c: str | Column) -> Column:
    """Integer value of an all-digit text (leading zeros dropped), else NULL.

    Texts too long for a long also give NULL.
    """
    c = col(c)
    return F.when(all_digits(c), c.try_cast("bigint"))


def contact_number(c: str | Column) -> Column:
    """Contact id of a legacy contact number, surrounding spaces ignored."""
    return digits_value(F.trim(col(c)))


def in_contact_range(c: str | Column, lo: int = CONTACT_ID_LOW, hi: int = CONTACT_ID_HIGH) -> Column:
    return col(c).between(lo, hi)


def is_known_date(c: str | Column) -> Column:
    """Neither NULL nor the unknown-date sentinel."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(UNKNOWN_DATE).cast("date"))


def nonempty(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != "")


def field(c: str | Column, delimiter: str, n: int) -> Column:
    """The n-th field of a delimited text, '' past the last field, NULL for NULL."""
    return F.split_part(col(c), F.lit(delimiter), F.lit(n))


def is_true(c: Column) -> Column:
    """Three-valued predicate collapsed to two values: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def comma_free(c: str | Column) -> Column:
    """Replace commas by semicolons so the value is safe in a comma-separated export."""
    return F.translate(col(c), ",", ";")
