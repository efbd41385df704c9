"""States that hold for a while: which one is in force on a day, and how totals over them move from month to month.

Histories hold one row per state and key, from ``start`` to ``end`` (both included).  Totals over many keys are
never built as keys times months: only what changes is added up, and running sums over
the few months give the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of days hold 1, 16, 256 ... days; six sizes cover all dates.
_LEVELS, _BITS = 6, 4


def _numbers(first: Column, end: Column, level: int) -> Column:
    """Blocks ``first`` up to, not including, ``end``."""
    block = F.struct(F.lit(level).alias("level"), F.lit(0).cast("long").alias("block"))
    numbers = F.transform(F.sequence(first, F.greatest(first, end - 1)), lambda n: F.struct(F.lit(level).alias("level"), n.alias("block")))
    return F.when(first < end, numbers).otherwise(F.filter(F.array(block), lambda _: F.lit(False)))


def day_blocks(start: Column, end: Column) -> Column:
    """The fewest blocks that cover the days from ``start`` to ``end``: a few dozen, however long that is."""
    low, high = F.unix_date(start).cast("long"), F.unix_date(end).cast("long") + 1
    first = [F.negative(F.shiftright(F.negative(low), _BITS * k)) for k in range(_LEVELS)]
    last = [F.shiftright(high, _BITS * k) for k in range(_LEVELS)]
    parts = [_numbers(first[-1], last[-1], _LEVELS - 1)]
    for k in range(_LEVELS - 1):
        inner = first[k + 1] < last[k + 1]
        parts.append(_numbers(first[k], F.when(inner, F.shiftleft(first[k + 1], _BITS)).otherwise(last[k]), k))
        parts.append(_numbers(F.when(inner, F.shiftleft(last[k + 1], _BITS)).otherwise(last[k]), last[k], k))
    return F.concat(*parts)


def _covering(days: DataFrame, key: str, day: str, history: DataFrame, start: str, end: str, keep: Sequence[str]) -> DataFrame:
    """``key, day`` with every state of the key that covers the day.

    Each state stays one row.  Both sides are sorted by key and merged: Spark would judge by the compressed
    size of its files whether a history can be copied to every task, and it takes many times that in memory.
    """
    states = history.filter(F.col(start) <= F.col(end)).select(
        key, F.struct(F.col(start).alias("_start"), F.col(end).alias("_end"), *keep).alias("_state"))
    covers = F.col(day).between(F.to_date("_state._start"), F.to_date("_state._end"))
    return days.select(key, day).join(states.hint("merge"), key).filter(covers).select(key, day, "_state")


def attach_history(df: DataFrame, key: str, time: str, history: DataFrame, start: str, end: str, keep: Sequence[str]) -> DataFrame:
    """Left-attach the ``keep`` columns of every state of the row's key that covers its ``time``.

    Only the distinct days of a key are compared with its states, so neither a key with most rows nor a
    state without end costs more than others.
    """
    facts = df.withColumn("_day", F.to_date(time))
    found = _covering(facts.select(key, "_day").distinct(), key, "_day", history, start, end, keep)
    found = found.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), "_state")
    inside = (F.col(time) >= F.col("_state._start")) & (F.col(time) <= F.col("_state._end"))
    joined = facts.join(found, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on")) & inside, "left")
    return joined.select(*df.columns, *[F.col(f"_state.{c}") for c in keep])


def in_force(days: DataFrame, key: str, day: str, history: DataFrame, start: str, end: str, keep: Sequence[str]) -> DataFrame:
    """Attach the ``keep`` columns of the state in force, NULL without one: of several, the one that started last.

    ``days`` has one row per ``key`` and ``day``.
    """
    found = _covering(days.select(key, day), key, day, history, start, end, keep)
    latest = found.groupBy(key, day).agg(F.max("_state").alias("_state"))
    return days.join(latest, [key, day], "left").select(*days.columns, *[F.col(f"_state.{c}") for c in keep])


def calendar(df: DataFrame, date: str) -> DataFrame:
    """``month_start`` of every month from the first to the last ``date``, months without rows included."""
    ends = df.agg(F.trunc(F.min(date), "month").alias("a"), F.trunc(F.max(date), "month").alias("b"))
    return ends.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))


def running_months(changes: DataFrame, months: DataFrame, totals: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The sums of all changes up to the end of each of ``months``, per ``by``.

    ``changes`` has ``month_start``, the ``by`` columns, of which there are few values, and the ``totals``.
    """
    sums = [F.sum(c).alias(c) for c in totals]
    changed = changes.groupBy("month_start", *by).agg(*sums).withColumn("_asked", F.lit(False))
    asked = months.select("month_start").distinct().withColumn("_asked", F.lit(True))
    if by:
        asked = changed.select(*by).distinct().join(F.broadcast(asked), F.lit(True))
    rows = changed.unionByName(asked, allowMissingColumns=True).groupBy("month_start", *by).agg(*sums, F.bool_or("_asked").alias("_asked"))
    upto = Window.partitionBy(*by).orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in totals]
    return rows.select("month_start", *by, *running, "_asked").filter("_asked").drop("_asked")


def monthly_moves(log: DataFrame, key: str, order: Sequence[str], state: str) -> DataFrame:
    """``month_start, before, after, keys``: how many keys went from one state to another between two month ends.

    ``log`` has a row per change; ``order[0]`` is its date, and a key's latest row by ``order`` holds.
    ``before`` is NULL for keys without an earlier month.  The result has a few rows per month, however many keys there are.
    """
    month = F.trunc(order[0], "month").alias("month_start")
    last = log.groupBy(key, month).agg(F.max_by(state, F.struct(*order)).alias("after"))
    before = F.lag("after").over(Window.partitionBy(key).orderBy("month_start"))
    return last.withColumn("before", before).groupBy("month_start", "before", "after").agg(F.count("*").alias("keys"))
