"""Cell-wise map algebra as Column expressions (NULL is no-data throughout).

Spark's NaN ordering differs from IEEE comparisons (NaN >= 1 is true in Spark),
so inputs are cleaned to NULL before any comparison, and ``least``/``greatest``
are avoided because they skip NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LIGHT = 1.0


def _col(c: Column | str | float | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def crush(z: Column | str, threshold: Column | str | float) -> Column:
    """Bottom-coding: values below the threshold become 0; equal values are kept."""
    z, t = _col(z), _col(threshold)
    return (F.when(z.isNull() | t.isNull(), F.lit(None))
            .when(z < t, F.lit(0.0)).otherwise(z.cast("double")))


def top_code(z: Column | str, threshold: Column | str | float) -> Column:
    """Top-coding: values above the threshold become the threshold."""
    z, t = _col(z), _col(threshold)
    return (F.when(z.isNull() | t.isNull(), F.lit(None))
            .when(z > t, t.cast("double")).otherwise(z.cast("double")))


def safe_divide(n: Column | str, d: Column | str) -> Column:
    """Quotient, or 0.0 when it is NaN, infinite or undefined."""
    q = F.try_divide(_col(n).cast("double"), _col(d).cast("double"))
    return F.coalesce(F.when(is_finite(q), q), F.lit(0.0))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _threshold(t: Column | float) -> Column:
    return t.cast("double") if isinstance(t, Column) else F.lit(float(t))


def divisor(pop: Column | str, crush_at: Column | float, top_code_at: Column | float) -> Column:
    """Population as the wealth divisor: crushed first, then top-coded."""
    return top_code(crush(pop, _threshold(crush_at)), _threshold(top_code_at))


def wealth(light: Column | str, pop: Column | str, crush_at: Column | float,
           top_code_at: Column | float) -> Column:
    """Wealth per person (light + 1) / divisor, as FLOAT; NULL when an input is
    missing or the divisor is 0 (a crushed cell)."""
    light = _col(light)
    q = F.try_divide(light.cast("double") + F.lit(MIN_LIGHT), divisor(pop, crush_at, top_code_at))
    return q.cast("float")
