"""Exact rounding and percentages.

Ratios of integer counts are rounded half up with integer arithmetic on
``decimal(38,0)`` values, so the result is the exact rational rounded once and
never a double rounded twice.  Results are returned as ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_quotient(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative integral decimals, computed exactly:
    the remainder is taken first, so the division itself has no fraction."""
    return ((a - (a % b)) / b).cast("decimal(38,0)")


def ratio_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` must be integral.  NULL when ``den`` is 0 or NULL.
    """
    scale = 10**places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = (F.abs(n) * scale * 2 + d).cast("decimal(38,0)")
    b = (d * 2).cast("decimal(38,0)")
    magnitude = _exact_quotient(a, b)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def percentage_half_up(part: Column | str, whole: Column | str, places: int) -> Column:
    """``part * 100 / whole`` rounded half up to ``places``, as double; NULL on 0."""
    return ratio_half_up(_col(part).cast("decimal(38,0)") * 100, whole, places)


def decimal_half_up(value: Column | str, places: int) -> Column:
    """Round a decimal expression half up and return it as double."""
    return F.round(_col(value), places).cast("double")


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a correctly rounded double; NULL when ``den`` is 0."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def integer_percentage(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` with the fraction discarded, as bigint; NULL on 0."""
    a = (_col(part).cast("decimal(38,0)") * 100).cast("decimal(38,0)")
    b = _col(whole).cast("decimal(38,0)")
    return F.when(b > 0, _exact_quotient(a, b).cast("bigint"))


def approx_distinct(column: str) -> Column:
    """Approximate number of distinct non-NULL values: a HyperLogLog sketch of
    2^15 registers over value hashes, with a standard error near 0.5%."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(15)))
