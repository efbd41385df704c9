"""Approximate aggregates with a fixed-size sketch per group, in one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], values: Sequence[str], log_size: int = 13) -> DataFrame:
    """Per group of ``by``, the number of distinct non-NULL values of each column in ``values``.

    Returns ``by`` plus ``approx_<value>`` columns.  A theta sketch keeps up to
    ``2 ** log_size`` hashes: counts up to that are exact, larger ones have a
    relative standard error of about ``2 ** (-log_size / 2)``.
    """
    by = list(by)
    return df.groupBy(*by).agg(*[
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(v, log_size)), F.lit(0)).cast("long").alias(f"approx_{v}") for v in values])


def approx_quantiles(df: DataFrame, value: str, ps: Sequence[float], names: Sequence[str],
                     by: Sequence[str] = (), accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles per group (Greenwald-Khanna sketches).

    The returned values occur in the data; their rank error is at most
    ``1 / accuracy`` of the group's size.
    """
    arr = F.percentile_approx(F.col(value), list(ps), accuracy).alias("_ps")
    agg = df.groupBy(*by).agg(arr) if by else df.agg(arr)
    return agg.select(*by, *[F.col("_ps")[i].alias(n) for i, n in enumerate(names)])
