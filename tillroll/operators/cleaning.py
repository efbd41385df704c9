"""Cleaning operators for text captured by hand or fed by upstream systems.

Each operator applies one of the expressions in ``tillroll.functions.text``
to named columns of a DataFrame, so a cleaning step reads as a chain of
``df.transform(...)`` calls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import NULL_TOKENS, decode, id_list, leading_int, leading_number, null_if_token

#: One row per bucket is broadcast.  A prime, so that keys with a common factor spread too.
ROW_ID_BUCKETS = 4093


def normalize_nulls(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Blank text and null-like tokens (``null``, ``NaN``; trimmed, any case) become NULL."""
    return df.withColumns({c: null_if_token(c, tokens) for c in cols})


def parse_measures(df: DataFrame, kinds: Mapping[str, str], out: Mapping[str, str] | None = None) -> DataFrame:
    """Strip units from text quantities: ``number`` keeps the leading decimal number, ``int`` the leading integer.

    ``'13.4km'``, ``'13.4 km'`` and ``'13.4'`` all read 13.4; ``'25mins'`` reads 25.
    """
    out = out or {}
    parse = {"number": leading_number, "int": leading_int}
    return df.withColumns({out.get(c, c): parse[k](c) for c, k in kinds.items()})


def parse_id_lists(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Comma-separated id text becomes ``array<int>``; none (blank or null-like) becomes NULL."""
    return df.withColumns({c: id_list(c) for c in cols})


def decode_codes(df: DataFrame, col: Column, rules: Mapping[str, Mapping[str, str]], default: str,
                 missing: Column | None = None) -> DataFrame:
    """Split a packed code into labelled attributes.

    ``rules`` maps each output column to ``(part, lookup)``: ``part`` is an
    expression taking a piece of ``col`` (such as its first or last
    character) and ``lookup`` maps pieces to labels.  Pieces not in the
    lookup, and rows where ``missing`` holds, get ``default``.
    """
    cols = {}
    for name, (part, table) in rules.items():
        value = decode(part, table, default)
        cols[name] = value if missing is None else F.when(missing, F.lit(default)).otherwise(value)
    return df.withColumns(cols)


def repair_timestamps(df: DataFrame, col: str, where: Column, shift: str, flag: str | None = None) -> DataFrame:
    """Shift ``col`` by the interval ``shift`` (e.g. ``'1 YEAR'``) on the rows where ``where`` holds.

    ``flag`` names an optional boolean column recording which rows moved.
    """
    mark = flag or "_repair"
    marked = df.withColumn(mark, F.coalesce(where, F.lit(False)))
    out = marked.withColumn(col, F.when(F.col(mark), F.col(col) + F.expr(f"INTERVAL {shift}")).otherwise(F.col(col)))
    return out if flag else out.drop(mark)


def add_row_id(df: DataFrame, within: str, order: Sequence[Column | str], out: str = "row_id") -> DataFrame:
    """Number all rows from 1, the same way on every run and without a global ordering.

    Rows are dealt to buckets by the whole number ``within``, modulo ``ROW_ID_BUCKETS``, and numbered in each by ``within`` and
    ``order``; a bucket starts where the one before it ends.  Rows equal in all of these are interchangeable.  The
    input is read twice, the first time to count the buckets.
    """
    bucket = F.coalesce(F.pmod(F.col(within).cast("long"), F.lit(ROW_ID_BUCKETS)), F.lit(0)).cast("int")
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_rows")).select(
        "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = df.withColumn("_bucket", bucket).withColumn("_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(within, *order)))
    return numbered.join(F.broadcast(starts), "_bucket").withColumn(out, F.col("_start") + F.col("_n")).drop("_bucket", "_n", "_start")
