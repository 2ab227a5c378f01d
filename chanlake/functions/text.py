"""Text expressions: Unicode trimming, missing-value tokens, header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, LF, VT, FF, CR, space,
# NEL, NBSP, OGHAM SPACE MARK, U+2000..U+200A, LINE SEPARATOR, PARAGRAPH
# SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A blank raw cell may also hold the information separators U+001C..U+001F,
# which Python's str.isspace() counts as whitespace.
BLANK_CHARS = UNICODE_WHITESPACE + "\x1c\x1d\x1e\x1f"

# Missing-value tokens: a raw cell equal to one of these (exactly, case and
# spaces included) is missing, in every column.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; inner text is kept."""
    return F.trim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trim, then turn the empty string into NULL."""
    return F.nullif(trim_whitespace(c), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty or whitespace-only cell; any other cell keeps its padding."""
    c = _col(c)
    return F.when(F.trim(c, F.lit(BLANK_CHARS)) != F.lit(""), c)


def na_tokens_to_null(c: Column | str) -> Column:
    """NULL for a cell that is exactly a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def clean_cell(c: Column | str) -> Column:
    """A raw cell as cleaned for landing: tokens and blanks become NULL."""
    return blank_to_null(na_tokens_to_null(c))
