"""Column expressions: text cleaning, strict numeric casts, keys.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none runs Python per row.
"""

from chanlake.functions.keys import null_safe_key, surrogate_key
from chanlake.functions.numeric import (
    checked_sum,
    double_or_null,
    double_to_int64,
    int64_or_null,
    is_integer_literal,
    is_number_literal,
    round_half_away,
    safe_divide,
    to_double,
    to_int64,
)
from chanlake.functions.text import (
    BLANK_CHARS,
    NA_TOKENS,
    UNICODE_WHITESPACE,
    blank_to_null,
    clean_cell,
    clean_text,
    na_tokens_to_null,
    trim_whitespace,
)

__all__ = [
    "BLANK_CHARS", "NA_TOKENS", "UNICODE_WHITESPACE", "blank_to_null", "checked_sum",
    "clean_cell", "clean_text", "double_or_null", "double_to_int64", "int64_or_null", "is_integer_literal", "is_number_literal",
    "na_tokens_to_null", "null_safe_key",
    "round_half_away", "safe_divide", "surrogate_key", "to_double", "to_int64",
    "trim_whitespace",
]
