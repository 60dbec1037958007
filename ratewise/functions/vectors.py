"""Array<double> arithmetic expressed with Spark's higher-order functions.

These stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays (NULL if either is NULL)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def sq_norm(a: Column) -> Column:
    """Squared Euclidean norm of an array."""
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def scale(a: Column, s: Column) -> Column:
    """Multiply every element by ``s``."""
    return F.transform(a, lambda x: x * s)


def add(a: Column, b: Column) -> Column:
    """Element-wise sum of two equal-length arrays."""
    return F.zip_with(a, b, lambda x, y: x + y)


def zeros(n: int) -> Column:
    """An array of ``n`` zeros."""
    return F.array_repeat(F.lit(0.0), n)


def or_zeros(a: Column, n: int) -> Column:
    """``a``, or ``n`` zeros when ``a`` is NULL (an unknown id contributes nothing)."""
    return F.coalesce(a, zeros(n))


def sum_arrays(arrays: Column, n: int) -> Column:
    """Element-wise sum of an array of arrays (e.g. the result of ``collect_list``)."""
    return F.aggregate(arrays, zeros(n), lambda acc, x: add(acc, x))


def clip(x: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (``least/greatest`` would turn it into a bound)."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
