"""Column expressions for IEEE-754 double arithmetic.

Spark 4 runs with ANSI mode on by default, where ``a / 0`` raises
``DIVIDE_BY_ZERO`` even for doubles and ``try_divide`` gives NULL.  Linear
algebra wants the IEEE results instead (``±Infinity`` and ``NaN``), whatever
the caller's ANSI setting, so division goes through :func:`ieee_divide`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def as_column(value) -> Column:
    """A column for a column, a column name or a Python number."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def ieee_divide(numerator, denominator) -> Column:
    """``numerator / denominator`` with IEEE results for a zero divisor.

    ``x / 0`` is rewritten as ``x * 0 ** -1``; ``pow(±0.0, -1)`` is ``±Infinity``
    and ``0 * Infinity`` is ``NaN``, exactly as the JVM's double division.
    Only the zero branch uses ``pow``, so ordinary quotients stay bit-exact.
    """
    n = as_column(numerator).cast("double")
    d = as_column(denominator).cast("double")
    return F.when(d == 0.0, n * F.pow(d, F.lit(-1.0))).otherwise(n / d)


def is_finite(value) -> Column:
    """True for a non-null value that is neither NaN nor ±Infinity.

    Spark orders NaN above every number, so ``abs(v) < Infinity`` is false
    for NaN and both infinities, and null for null.
    """
    c = as_column(value)
    return c.isNotNull() & (F.abs(c) < F.lit(INF))


def greatest_of(a, b) -> Column:
    """The larger of two doubles; the binary function used to clip values."""
    return F.greatest(as_column(a), as_column(b))
