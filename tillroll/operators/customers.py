"""Customer operators: visit counters, item funnels, interval attachment, cohorts, scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.sinks import checkpoint_root


def attach_intervals(df: DataFrame, time: str, intervals: DataFrame, start: str, end: str,
                     keep: Sequence[str]) -> DataFrame:
    """Left-attach every interval ``[start, end]`` (inclusive) containing ``time``.

    Each interval is expanded into the calendar days it touches and joined on
    the day, then the exact bounds are checked.  The join is an equi-join, so
    Spark broadcasts the day table when its size allows and shuffles both
    sides otherwise; no nested-loop join is needed even for many intervals.
    A row in several intervals gets one row per interval; a row in none gets
    one row with NULL ``keep`` columns.
    """
    days = intervals.select(
        *[F.col(c).alias(f"_iv_{c}") for c in keep],
        F.col(start).alias("_iv_start"), F.col(end).alias("_iv_end"),
        F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_iv_day"))
    probe = df.withColumn("_day", F.to_date(time))
    cond = ((probe["_day"] == days["_iv_day"]) & (probe[time] >= days["_iv_start"])
            & (probe[time] <= days["_iv_end"]))
    joined = probe.join(days, cond, "left")
    return joined.select(*df.columns, *[F.col(f"_iv_{c}").alias(c) for c in keep])


def item_funnel(events: DataFrame, visit: str, item: str, kind: str, view, cart, buy) -> DataFrame:
    """Per item: visits that viewed it, carted it, carted and bought, carted and did not buy.

    A visit bought if any of its events (on any page, in any order) is a
    ``buy``.  Everything is decided per visit in one aggregation keyed by the
    visit, then counted per item; an item with other events only has zeros.  Returns ``item, views, cart_adds,
    abandoned, purchases``.
    """
    per_visit = events.groupBy(visit).agg(
        F.collect_set(item).alias("_items"),
        F.collect_set(F.when((F.col(kind) == view) & F.col(item).isNotNull(), F.col(item))).alias("_viewed"),
        F.collect_set(F.when((F.col(kind) == cart) & F.col(item).isNotNull(), F.col(item))).alias("_carted"),
        F.bool_or(F.col(kind) == buy).alias("_bought"))
    seen = per_visit.select(F.explode("_items").alias(item), "_viewed", "_carted", "_bought")
    viewed = F.array_contains("_viewed", F.col(item))
    carted = F.array_contains("_carted", F.col(item))
    bought = F.coalesce(F.col("_bought"), F.lit(False))
    return seen.groupBy(item).agg(
        F.count_if(viewed).alias("views"), F.count_if(carted).alias("cart_adds"),
        F.count_if(carted & ~bought).alias("abandoned"), F.count_if(carted & bought).alias("purchases"))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention(activity: DataFrame, key: str, date: str) -> DataFrame:
    """Share of each first-month cohort active in each later month.

    ``activity`` has one row per key and activity date.  Returns
    ``cohort_month, month_number, active_customers, cohort_total``; months in
    which nobody of the cohort was active have no row.
    """
    months = activity.select(key, F.trunc(F.col(date), "month").alias("_m")).distinct()
    first = months.groupBy(key).agg(F.min("_m").alias("cohort_month"))
    tagged = months.join(first, key).withColumn("month_number", months_between_starts(F.col("_m"), F.col("cohort_month")))
    active = tagged.groupBy("cohort_month", "month_number").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_total"))
    return active.join(sizes, "cohort_month")


def quantile_tiles(df: DataFrame, order: Sequence[Column], n: int, out: str) -> DataFrame:
    """Add ``out``: the 1-based tile of each row when rows are cut into ``n`` equal runs.

    Equivalent to ``ntile(n)`` over the whole table in the given order (the
    first ``N mod n`` tiles one row larger), computed without a single-task
    window: rows are range-partitioned by the order, positions are counted
    within partitions, and each partition's offset comes from a small table
    of partition sizes.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Positions and partition sizes both read this; checkpointing pins the sampled range bounds.
    with_part = ordered.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(*order)
    with_pos = with_part.withColumn("_local", F.row_number().over(local))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(upto), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias("_total"))
    pos = with_pos.join(F.broadcast(offsets), "_part")
    # 0-based position p among N rows; tiles of size q or q + 1, the first r of size q + 1.
    p = F.col("_offset") + F.col("_local") - 1
    q = F.floor(F.col("_total") / n)
    r = F.col("_total") - q * n
    big = r * (q + 1)
    tile = F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(F.floor((p - big) / F.greatest(q, F.lit(1))) + r + 1)
    return pos.withColumn(out, tile.cast("int")).drop("_part", "_local", "_offset", "_total")
