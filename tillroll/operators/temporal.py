"""Time operators: calendars, before/after windows, trailing sums, period growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_calendar(df: DataFrame, text: str, fmt: str, out: str) -> DataFrame:
    """Parse ``text`` with ``fmt`` into date column ``out``; add week, month and year.

    ``week_number`` is ``ceil(day_of_year / 7)`` (weeks counted from 1 January,
    not ISO weeks).  Text that does not parse gives NULL.
    """
    parsed = F.try_to_date(F.col(text), fmt)
    return (df.withColumn(out, parsed)
              .withColumn("week_number", F.ceil(F.dayofyear(out) / 7).cast("int"))
              .withColumn("month_number", F.month(out))
              .withColumn("calendar_year", F.year(out)))


def before_after(df: DataFrame, date: str, value: str, anchor, days: int, by: Sequence = ()) -> DataFrame:
    """Totals of ``value`` over ``[anchor - days, anchor)`` and ``[anchor, anchor + days)``.

    ``anchor`` is a date or a date Column (e.g. one anchor per year).  A side
    without rows is NULL.  Rows outside both windows are filtered first, so a
    literal anchor becomes a range filter pushed into the scan.
    """
    a = anchor if isinstance(anchor, Column) else F.lit(anchor)
    lo, hi = F.date_sub(a, days), F.date_add(a, days)
    inside = df.filter((F.col(date) >= lo) & (F.col(date) < hi))
    before = F.sum(F.when(F.col(date) < a, F.col(value))).alias("before")
    after = F.sum(F.when(F.col(date) >= a, F.col(value))).alias("after")
    return inside.groupBy(*by).agg(before, after) if by else inside.agg(before, after)


def trailing_sum(df: DataFrame, by: Sequence[str], date: str, value: str, days: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows dated in ``[date - days + 1, date]``."""
    w = Window.partitionBy(*by).orderBy(F.unix_date(F.col(date))).rangeBetween(-(days - 1), 0)
    return df.withColumn(out, F.sum(value).over(w))


def previous_present(df: DataFrame, by: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row present (gaps are skipped, not filled)."""
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    return df.withColumn(out, F.lag(value).over(w))


def sessionize(events: DataFrame, key: str, time: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``session_start``: a new session starts when more than ``gap_seconds`` pass between events.

    A single key may hold a large share of all events (a crawler), so the
    gaps are found within ``(key, time bucket)`` groups rather than per key.
    Each bucket is then summarised to one row (first and last event time,
    start of the last session beginning inside it), and a window per key over
    these summaries decides whether a bucket's first session continues from
    the previous bucket and which start it carries.  Only the summaries, one
    row per key and active bucket, are windowed per key.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))
    ev = events.withColumn("_us", us).withColumn("_b", F.floor(F.col("_us") / (bucket_seconds * 1_000_000)))
    local = Window.partitionBy(key, "_b").orderBy("_us")
    ev = ev.withColumn("_prev", F.lag("_us").over(local))
    internal_start = F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") > gap)
    ev = (ev.withColumn("_istart", F.when(internal_start, F.col("_us")))
            .withColumn("_run_start", F.max("_istart").over(local.rowsBetween(Window.unboundedPreceding, 0))))
    buckets = ev.groupBy(key, "_b").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                                        F.max("_istart").alias("_last_istart"))
    per_key = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(per_key)
    buckets = buckets.withColumn("_opens", prev_last.isNull() | (F.col("_first") - prev_last > gap))
    open_at_end = F.coalesce(F.col("_last_istart"), F.when(F.col("_opens"), F.col("_first")))
    buckets = buckets.withColumn("_open_end", F.last(open_at_end, ignorenulls=True).over(
        per_key.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = buckets.withColumn("_head_start", F.when(F.col("_opens"), F.col("_first"))
                                 .otherwise(F.lag("_open_end").over(per_key)))
    joined = ev.join(buckets.select(key, "_b", "_head_start"), [key, "_b"])
    start_us = F.coalesce(F.col("_run_start"), F.col("_head_start"))
    start = F.timestamp_add("MICROSECOND", start_us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return joined.withColumn("session_start", start).drop("_us", "_b", "_prev", "_istart", "_run_start", "_head_start")


def transitions(log: DataFrame, key: str, order: Sequence[str], state: str) -> DataFrame:
    """Add ``step`` (1, 2, ... per key), ``prev_<state>`` and ``next_<order[0]>`` from one window per key."""
    w = Window.partitionBy(key).orderBy(*order)
    return (log.withColumn("step", F.row_number().over(w))
            .withColumn(f"prev_{state}", F.lag(state).over(w))
            .withColumn(f"next_{order[0]}", F.lead(order[0]).over(w)))


def time_to_event(log: DataFrame, key: str, time: str, target: Column, out: str = "days") -> DataFrame:
    """Rows matching ``target`` with ``out``: whole days since the key's first row."""
    first = F.min(time).over(Window.partitionBy(key))
    return log.withColumn("_first", first).filter(target).withColumn(out, F.datediff(time, "_first")).drop("_first")


def state_as_of(log: DataFrame, key: str, order: Sequence[str], value: str, at, time: str | None = None) -> DataFrame:
    """Per key, ``value`` of the latest row with ``time`` on or before ``at`` (latest by ``order``)."""
    time = time or order[0]
    rows = log.filter(F.col(time) <= F.lit(at))
    return rows.groupBy(key).agg(F.max_by(value, F.struct(*order)).alias(value))


def nearest_event(events: DataFrame, anchors: DataFrame, key: str, time: str, anchor: str,
                  direction: str) -> DataFrame:
    """Events on the nearest ``time`` after (on or after) or before (strictly) each key's anchor.

    All events sharing that nearest time are kept, so same-time events tie.
    Returns the events with the anchor column attached.
    """
    joined = events.join(anchors.select(key, anchor), key)
    if direction == "after":
        pick = F.min(F.when(F.col(time) >= F.col(anchor), F.col(time)))
    elif direction == "before":
        pick = F.max(F.when(F.col(time) < F.col(anchor), F.col(time)))
    else:
        raise ValueError("direction is 'after' or 'before'")
    nearest = joined.groupBy(key).agg(pick.alias(time)).filter(F.col(time).isNotNull())
    return joined.join(nearest, [key, time])


def period_growth(df: DataFrame, period: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<value>``, the value of the previous period present (per ``by``), gaps skipped, and ``<value>_change`` since then."""
    return previous_present(df, by, period, value, f"prev_{value}").withColumn(f"{value}_change", F.col(value) - F.col(f"prev_{value}"))


def month_label(date: str, short: bool = False) -> Column:
    """A date's month for reports: ``Mar 2020`` if ``short``, else ``March     2020``, with names padded to one width."""
    name = F.date_format(date, "MMM") if short else F.rpad(F.date_format(date, "MMMM"), 9, " ")
    return F.concat(name, F.lit(" "), F.date_format(date, "yyyy"))
