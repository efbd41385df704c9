"""Metric operators: line amounts, grouped totals, shares, ranking, percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numeric import ratio
from tillroll.sources.sinks import checkpoint_root


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def line_amounts(df: DataFrame, qty: str = "qty", price: str = "price", discount: str = "discount",
                 cost: str | None = None) -> DataFrame:
    """Add gross, discount and net amounts of each line, and its profit if the unit's ``cost`` is known.

    ``gross`` is ``qty * price``.  With ``discount`` a whole percentage, the
    discount and net amounts are whole numbers of hundredths, so they are kept
    as integers (``discount_h``, ``net_h``) and summed exactly; divide by 100
    only when reporting.  A NULL discount counts as 0.
    ``profit_h`` is the net amount less the cost of all units, NULL without a cost.
    """
    gross = F.col(qty).cast("long") * F.col(price).cast("long")
    pct = F.coalesce(F.col(discount).cast("long"), F.lit(0))
    amounts = {"gross": gross, "discount_h": gross * pct, "net_h": gross * (F.lit(100) - pct)}
    if cost:
        amounts["profit_h"] = amounts["net_h"] - F.col(qty).cast("long") * (F.col(cost).cast("decimal(18,2)") * 100).cast("long")
    return df.withColumns(amounts)


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a global top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 1,
                  ties: bool = True) -> DataFrame:
    """Rows ranking within the first ``n`` of their group.

    With ``ties`` every row tied with the n-th is kept (``rank``); otherwise
    exactly ``n`` rows per group (``row_number``).  Spark plans the filter as
    a per-partition group limit before the window's shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn("_pos", fn.over(w)).filter(F.col("_pos") <= n).drop("_pos")


#: Ranges of values that are ranked apart from each other.
_RANGES = 64


def _ranked_by_range(counted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add to ``_v, _c`` (a group's distinct values and their rows) the rows up to each value, ``_hi``, and all rows of the group, ``_n``.

    Approximate quantiles cut the values into ranges of similar size.  Any
    cuts give the same ranks; good ones only spread the work, also that of a group with most of the values.
    """
    cuts = sorted(set(counted.approxQuantile("_v", [k / _RANGES for k in range(1, _RANGES)], 0.005)))
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("_v"))) if cuts else F.lit(0)
    # As fields of a struct, NULLs equal each other in the join.
    placed = counted.withColumn("_range", place).withColumn("_group", F.struct(F.lit(0), *by))
    so_far = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)  # over one row per range
    ranges = placed.groupBy("_group", "_range").agg(F.sum("_c").alias("_size")).select(
        "_group", "_range", (F.sum("_size").over(so_far) - F.col("_size")).alias("_before"), F.sum("_size").over(Window.partitionBy("_group")).alias("_n"))
    within = Window.partitionBy("_group", "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(ranges, ["_group", "_range"]).withColumn("_hi", F.col("_before") + F.sum("_c").over(within))


def percentiles(df: DataFrame, value: str, ps: Sequence[float], names: Sequence[str],
                by: Sequence[str] = ()) -> DataFrame:
    """Exact continuous percentiles (linear interpolation between ranks), per group of ``by``.

    With ``n`` sorted values and ``h = p * (n - 1)``, the percentile is
    ``v[floor h] + (h - floor h) * (v[floor h + 1] - v[floor h])``.  Values
    are first counted per distinct value (partial aggregation), then a window
    over the sorted distinct values gives each value its rank range, and one
    aggregation picks the values at the needed ranks.  Unlike an in-memory
    percentile buffer, the sort spills to disk, so a group with very many
    distinct values does not have to fit in one task's memory.  Values are
    ranked range by range, so no task sorts all values of a large group.
    """
    by = list(by)
    v = F.col(value).cast("double")
    counted = df.filter(F.col(value).isNotNull()).groupBy(*by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    checkpoint_root(df.sparkSession)
    ranked = _ranked_by_range(counted.checkpoint(), by).withColumn("_lo", F.col("_hi") - F.col("_c"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_lo") <= rank) & (rank < F.col("_hi")), F.col("_v")))

    aggs = []
    for i, p in enumerate(ps):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        k = F.floor(h)
        k1 = F.least(k + 1, F.col("_n") - 1)
        aggs += [at(k).alias(f"_a{i}"), at(k1).alias(f"_b{i}"), F.max(h - k).alias(f"_f{i}")]
    picked = ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)
    return picked.select(*by, *[(F.col(f"_a{i}") + F.col(f"_f{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(n)
                                for i, n in enumerate(names)])


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    ``total`` is an aggregate without grouping keys, so it always holds
    exactly one row and is broadcast.
    """
    return df.crossJoin(F.broadcast(total))


def exact_ratio_sum(df: DataFrame, by: Sequence[str], num: str, den: str, out: str, places: int,
                    num_scale: int = 0, mean: bool = False, percent: bool = False) -> DataFrame:
    """Per group of ``by``, the exact sum (or mean) of the terms ``num / den``, rounded half away from zero.

    ``num`` holds whole numbers of ``10**-num_scale`` units and ``den``
    positive whole numbers.  Terms are first summed per distinct denominator
    with Spark's partial aggregation, leaving one row per group and
    denominator; each group's few rows are then added as exact fractions in
    one pandas call per group.  Summing quotients already rounded to a fixed
    scale can land just below a rounding boundary the exact sum sits on;
    this cannot.  Returns ``by`` and ``out`` (a double).
    """
    from fractions import Fraction

    import pandas as pd

    by = list(by)
    grouped = (df.filter(F.col(den).isNotNull() & F.col(num).isNotNull() & (F.col(den) != 0))
               .groupBy(*by, F.col(den).cast("long").alias("_den"))
               .agg(F.sum(F.col(num).cast("decimal(38,0)")).cast("string").alias("_sum"),
                    F.count(F.lit(1)).alias("_n")))
    scale = 10 ** num_scale
    factor = 100 if percent else 1
    unit = Fraction(1, 10 ** places)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum((Fraction(int(s), int(d) * scale) for s, d in zip(pdf["_sum"], pdf["_den"])), Fraction(0))
        if mean:
            total /= int(pdf["_n"].sum())
        total *= factor
        steps = abs(total) / unit
        rounded = int(steps) + (1 if steps - int(steps) >= Fraction(1, 2) else 0)
        value = float(Fraction(rounded if total >= 0 else -rounded) * unit)
        row = {k: pdf[k].iloc[0] for k in by}
        row[out] = value
        return pd.DataFrame([row])

    schema = T.StructType([*[f for f in grouped.schema.fields if f.name in by],
                           T.StructField(out, T.DoubleType())])
    if not by:
        # One row always, NULL when there is no term.
        keyed = grouped.withColumn("_all", F.lit(1))
        by = ["_all"]
        folded = keyed.groupBy("_all").applyInPandas(
            fold, T.StructType([T.StructField("_all", T.IntegerType()), T.StructField(out, T.DoubleType())]))
        one = df.sparkSession.range(1).select(F.lit(1).alias("_all"))
        return one.join(folded, "_all", "left").drop("_all")
    return grouped.groupBy(*by).applyInPandas(fold, schema)


def entity_stats(df: DataFrame, entity: Sequence[str], inner: Sequence[Column], outer: Sequence[Column],
                 by: Sequence[str] = ()) -> DataFrame:
    """Aggregate per entity with ``inner``, then across entities (per ``by``) with ``outer``.

    Both steps are partial aggregations; the second runs over one row per
    entity.
    """
    per_entity = df.groupBy(*by, *entity).agg(*inner)
    return per_entity.groupBy(*by).agg(*outer) if by else per_entity.agg(*outer)


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, within: Sequence[str] = (),
                   places: int = 2, out: str = "pct") -> DataFrame:
    """Sum ``value`` per ``keys`` and add its percentage of the ``within`` group's total (or the grand total).

    ``value`` must hold whole numbers (scale money up first); the share is an
    exact ratio rounded half away from zero.  A grand total is a one-row
    aggregate attached by broadcast; a group total is a window over the
    already aggregated rows.
    """
    summed = df.groupBy(*keys).agg(F.sum(value).alias(value))
    if within:
        total = F.sum(value).over(Window.partitionBy(*within))
        return summed.withColumn(out, ratio(F.col(value), total, places, percent=True))
    grand = summed.agg(F.sum(value).alias("_total"))
    return (summed.crossJoin(F.broadcast(grand))
            .withColumn(out, ratio(F.col(value), F.col("_total"), places, percent=True)).drop("_total"))


def weighted_mean(df: DataFrame, total: str, weight: str, by: Sequence[str], places: int = 2,
                  total_scale: int = 0, out: str = "weighted_mean") -> DataFrame:
    """Ratio of sums ``sum(total) / sum(weight)`` per group, exact and rounded half away from zero.

    ``total`` holds whole numbers of ``10**-total_scale`` units.
    """
    sums = df.groupBy(*by).agg(F.sum(total).alias("_t"), F.sum(weight).alias("_w"))
    return sums.select(*by, ratio("_t", "_w", places, num_scale=total_scale).alias(out))


def histogram(df: DataFrame, value: str, width: int, places: int = 1) -> DataFrame:
    """Fixed-width buckets ``[k * width, (k + 1) * width)`` with their row count and mean value."""
    k = F.floor(F.col(value) / width)
    counted = df.filter(F.col(value).isNotNull()).groupBy(k.alias("_k")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(value).alias("_sum"))
    return counted.select((F.col("_k") * width).cast("int").alias("bucket_start"),
                          (F.col("_k") * width + width).cast("int").alias("bucket_end"), "count",
                          ratio("_sum", "count", places).alias("mean"))


def missing_values(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Integers from ``lo`` to ``hi`` (inclusive) that ``col`` never takes."""
    seen = df.select(F.col(col).cast("long").alias(col)).distinct()
    return df.sparkSession.range(lo, hi + 1).select(F.col("id").alias(col)).join(seen, col, "left_anti")


def ordered_list(df: DataFrame, by: Sequence[str], value: Column, order: Sequence[str], sep: str,
                 out: str) -> DataFrame:
    """Per group, the non-NULL ``value`` texts joined with ``sep`` in ``order`` (ties keep all)."""
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], value.alias("_v"))
    items = F.array_sort(F.collect_list(F.when(value.isNotNull(), item)))
    return df.groupBy(*by).agg(F.array_join(F.transform(items, lambda s: s["_v"]), sep).alias(out))
