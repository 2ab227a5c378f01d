"""Means of doubles that do not depend on the order of the rows.

A plain mean adds doubles as they come, and each addition rounds: another partitioning of
the same rows can give other last bits. Here a double is a whole number times a power of
two. Whole numbers of one power add up exactly, in any order, so only the few sums of a
group are rounded, always in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values whose exponents lie in one run of so many share a power of two.
EXPONENTS = 8
# Bits of a double's fraction, and the exponent of the smallest double.
FRACTION_BITS = 53
SMALLEST = -1074


def _power(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent)


def _unit(x: Column) -> Column:
    """Exponent of the power of two that divides ``x`` into a whole 64-bit number.

    Logarithms may be off next to a power of two, so the result is compared with both ends.
    """
    size = F.abs(x)
    low = F.floor(F.log2(size) / EXPONENTS) * EXPONENTS
    low = (F.when(size < _power(low), low - EXPONENTS)
           .when(size >= _power(low + EXPONENTS), low + EXPONENTS).otherwise(low))
    return F.when(x != 0, F.greatest(low - FRACTION_BITS, F.lit(SMALLEST)))


def group_with_means(df: DataFrame, keys: Sequence[str], means: Mapping[str, str],
                     others: Mapping[str, tuple[Column, Callable[[str], Column]]] = {},
                     ) -> DataFrame:
    """Group ``df`` by ``keys`` with the mean of a column for each name in ``means``.

    Means leave out NULLs; a group without values has NULL. Infinite and NaN values give
    what a plain mean gives. ``others`` has further aggregates by name: the aggregate of
    rows, and the function that merges such results, as count and sum.
    """
    units, parts, whole = {}, [], []
    for name, column in means.items():
        x, unit, total, odd, n = F.col(column).cast("double"), *(
            f"__{name}_{part}" for part in ("unit", "total", "odd", "n"))
        finite = F.when(F.abs(x) < F.lit(float("inf")), x)
        units[unit] = _unit(finite)
        parts += [F.sum((finite / _power(F.col(unit))).cast("bigint").cast("decimal(20,0)")).alias(total),
                  F.sum(F.when(finite.isNull(), x)).alias(odd), F.count(x).alias(n)]
        sums = F.array_sort(F.collect_list(F.when(F.col(unit).isNotNull(), F.struct(unit, total))))
        added = F.aggregate(sums, F.lit(0.0), lambda so_far, one: so_far + one[total].cast(
            "double") * _power(one[unit]))
        whole.append(F.try_divide(added + F.coalesce(F.sum(odd), F.lit(0.0)), F.sum(n)).alias(name))
    parts += [rows.alias(name) for name, (rows, _) in others.items()]
    whole += [merged(name).alias(name) for name, (_, merged) in others.items()]
    return df.withColumns(units).groupBy(*keys, *units).agg(*parts).groupBy(*keys).agg(*whole)
