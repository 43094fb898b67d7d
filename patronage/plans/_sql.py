"""Text helpers for the DuckDB SQL that states each query's result."""

from __future__ import annotations


def half_up_sql(num: str, den: str, places: int) -> str:
    """Exact half-up rounding of ``num / den`` (integers) to ``places``, as DOUBLE;
    NULL when the denominator is not positive."""
    scale = 10**places
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) * {scale} + {d}) // (2 * {d}))"
        f" AS DOUBLE) / {scale} END"
    )
