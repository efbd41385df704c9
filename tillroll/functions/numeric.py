"""Exact ratios and rounding.

Money and counts are kept as integers (or integer-scaled decimals) while they
are summed, and divided once, at the end.  ``ratio`` rounds a quotient half
away from zero with integer division on ``decimal(38, 0)`` operands, so the
result depends neither on floating-point error nor on the scale Spark picks
for decimal division.  The rounded integer is then divided by a power of ten
in double precision, which yields the double nearest to the exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _c(x) -> Column:
    """A Column as is, a string as a column name, anything else as a literal."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _wide(x) -> Column:
    return _c(x).cast(_WIDE)


def ratio(num, den, places: int = 2, num_scale: int = 0, den_scale: int = 0, percent: bool = False) -> Column:
    """``(num / 10**num_scale) / (den / 10**den_scale)``, rounded half away from zero.

    ``num`` and ``den`` must hold whole numbers (integer types, or decimals
    already multiplied up to whole units).  ``percent`` multiplies by 100
    first.  The result is a double; NULL when either side is NULL or ``den``
    is 0.
    """
    n, d = _wide(num), _wide(den)
    up = places + (2 if percent else 0) + den_scale
    twice_num = F.abs(n) * _wide(2 * 10 ** up)
    scaled_den = F.abs(d) * _wide(10 ** num_scale)
    # floor((2|n| * 10^up + D) / 2D) rounds |n| * 10^up / D half up.  The
    # floor is taken as (a - a mod b) / b, an exact decimal division.
    a = twice_num + scaled_den
    b = scaled_den * _wide(2)
    q = ((a - a % b) / b).cast("double")
    value = F.when(q == 0, F.lit(0.0)).otherwise(q * (F.signum(n) * F.signum(d)) / F.lit(float(10 ** places)))
    return F.when(d != 0, value)


def unscaled(x, scale: int) -> Column:
    """A decimal column times ``10**scale`` as a whole-number decimal."""
    return (_c(x) * F.lit(10 ** scale)).cast(_WIDE)


def scaled_to_double(x, scale: int) -> Column:
    """A whole number of ``10**-scale`` units as the nearest double."""
    return _c(x).cast("double") / F.lit(float(10 ** scale))


def round_half_away(x, places: int) -> Column:
    """Round a decimal column half away from zero; the result is a double.

    Spark's ``round`` on decimals is HALF_UP, that is half away from zero.
    """
    return F.round(_c(x), places).cast("double")


def round_double(x, places: int) -> Column:
    """Round a double half away from zero, going through its shortest decimal form.

    ``cast(double as decimal)`` reads the double's shortest decimal text, so
    2.675 rounds to 2.68 as it reads, not to its binary neighbour.
    """
    return F.round(_c(x).cast("decimal(38,12)"), places).cast("double")


def sql_ratio(num: str, den: str, places: int = 2, percent: bool = False, num_scale: int = 0) -> str:
    """SQL text of ``ratio`` for engines with 128-bit integers (DuckDB's HUGEINT).

    Used by the reference SQL that tests each query: the same rounding rule,
    written in plain integer arithmetic.
    """
    up = 10 ** (places + (2 if percent else 0))
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"(CAST(({den}) AS HUGEINT) * {10 ** num_scale})"
    q = f"((2 * abs({n}) * {up} + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN ({den}) IS NULL OR ({num}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {10 ** places} END)")
