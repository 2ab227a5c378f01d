"""Numeric expressions that fail loudly instead of wrapping or nulling.

The checks do not depend on ``spark.sql.ansi.enabled``: a value that cannot be
represented raises through ``raise_error`` in either mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail_unless(c: Column, converted: Column, what: str) -> Column:
    message = F.concat(F.lit(f"not {what}: "), c.cast("string"))
    return F.when(c.isNull() | converted.isNotNull(), converted).otherwise(F.raise_error(message))


def to_int64(c: Column | str) -> Column:
    """Round to the nearest 64-bit integer, halves away from zero.

    Works on text such as '2006.0' or '2.28E+11', which goes through decimal(38,0),
    so integers above 2^53 stay exact. NaN, text that is not a number, and values
    outside the 64-bit range fail the job.
    """
    return _fail_unless(_col(c), int64_or_null(c), "a 64-bit integer")


def int64_or_null(c: Column | str) -> Column:
    """As ``to_int64``, with NULL for what it refuses."""
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def double_to_int64(c: Column | str) -> Column:
    """Round a double to the nearest 64-bit integer, halves away from zero.

    The double's exact value is converted, not its shortest text, so 2^60 stays 2^60.
    NaN and values outside the 64-bit range fail the job.
    """
    c = _col(c)
    fits = (c >= F.lit(-2.0**63)) & (c < F.lit(2.0**63))
    converted = F.when(fits, F.round(c, 0)).cast("bigint")
    return _fail_unless(c, converted, "a 64-bit integer")


def to_double(c: Column | str) -> Column:
    """Parse a number literal as a double; other text, such as '12d' or 'Infinity', and
    numbers beyond a double's range fail the job."""
    return _fail_unless(_col(c), double_or_null(c), "a number")


def double_or_null(c: Column | str) -> Column:
    """As ``to_double``, with NULL for what it refuses."""
    c = _col(c)
    value = F.when(F.trim(c).rlike(NUMBER_LITERAL), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b as a double; NULL when b is 0 or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero; stays a double."""
    return F.round(_col(c), places)


def checked_sum(c: Column | str) -> Column:
    """SUM of a bigint column that fails instead of overflowing.

    ``try_sum`` keeps the fast long accumulator (with map-side partial
    aggregation) and gives NULL on overflow; a NULL sum over non-NULL inputs is
    therefore an overflow and raises.
    """
    c = _col(c)
    total = F.try_sum(c)
    overflow = (F.count(c) > F.lit(0)) & total.isNull()
    return F.when(overflow, F.raise_error(F.lit("sum beyond 64 bits"))).otherwise(total)


# Literal forms recognised when detecting a column's type from its text.
INTEGER_LITERAL = r"\A[+-]?[0-9]+\z"
NUMBER_LITERAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_integer_literal(c: Column | str) -> Column:
    """True for text that is an integer literal within 64 bits (sign, digits)."""
    c = _col(c)
    return c.rlike(INTEGER_LITERAL) & c.try_cast("bigint").isNotNull()


def is_number_literal(c: Column | str) -> Column:
    """True for text that is a decimal or exponent number literal."""
    return _col(c).rlike(NUMBER_LITERAL)
