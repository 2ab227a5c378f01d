"""Surrogate keys for the star schema.

A key is computed from the text it stands for, so dimensions and facts get the
same key without a lookup join. It is the first 64 bits of the MD5 of the
lower-cased text, read as a signed integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a NULL part, and between parts, of a composite key.
NULL_MARK = "?"
PART_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: Column | str) -> Column:
    """Stable, case-insensitive bigint key of text; NULL gives NULL."""
    digest = F.md5(F.lower(_col(c)))
    return F.conv(F.substring(digest, 1, 16), 16, -10).cast("bigint")


def null_safe_key(*cols: Column | str) -> Column:
    """Never-NULL key over one or more text columns.

    Each NULL part is written '?', and parts are joined by '|', before hashing;
    so a NULL part and a literal '?' share a key, as can a bar inside a value.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(PART_SEPARATOR))
        parts.append(F.coalesce(_col(c), F.lit(NULL_MARK)))
    return surrogate_key(F.concat(*parts) if len(parts) > 1 else parts[0])
