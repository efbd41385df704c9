"""Ledger operators: signed amounts, running and closing balances, interest.

Balances are windowed per customer, so each customer's rows meet in one
task after a single shuffle on the customer key; no window ever spans all
customers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CREDIT_TYPES = ("deposit",)
DEBIT_TYPES = ("withdrawal", "purchase")


def normalized_type(col: str = "txn_type") -> Column:
    return F.lower(F.trim(F.col(col)))


def signed_amount(type_col: str = "txn_type", amount: str = "txn_amount", other: Column | None = None) -> Column:
    """+amount for credits, -amount for debits, ``other`` (default 0) for anything else."""
    other = F.lit(0) if other is None else other
    t = normalized_type(type_col)
    amt = F.col(amount).cast("long")
    return F.when(t.isin(*CREDIT_TYPES), amt).when(t.isin(*DEBIT_TYPES), -amt).otherwise(other)


def running_balance(df: DataFrame, key: str, order: Sequence[str], amount: str = "signed") -> DataFrame:
    """Add ``running_balance``: the sum of ``amount`` over the key's rows up to and including this one.

    ``order[0]`` (a date) splits the work so that no key's whole history
    meets in one task: rows are summed within ``(key, order[0])`` by the
    remaining order columns, and each such group adds the total of all the
    key's earlier groups, taken from a window over one row per key and date.
    A customer holding a large share of all rows is spread over its days.
    """
    first, rest = order[0], list(order[1:])
    # As fields of a struct, NULLs equal each other in the join: rows without a key or date keep their balance.
    df = df.withColumn("_key", F.struct(key)).withColumn("_first", F.struct(first))
    within = Window.partitionBy("_key", "_first").orderBy(*rest) if rest else Window.partitionBy("_key", "_first")
    local = F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = df.groupBy("_key", "_first").agg(F.sum(amount).alias("_day"))
    before = Window.partitionBy("_key").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("_key", "_first", F.coalesce(F.sum("_day").over(before), F.lit(0)).alias("_before"))
    return (df.withColumn("_local", local).join(offsets, ["_key", "_first"])
            .withColumn("running_balance", F.col("_before") + F.col("_local"))
            .drop("_local", "_before", "_key", "_first"))


def month_start(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def closing_balances(df: DataFrame, key: str, date: str, amount: str = "signed") -> DataFrame:
    """Per key and active month, the balance at the month's end.

    Monthly net changes are summed first (partial aggregation), then a
    running sum per key runs over one row per active month.
    """
    monthly = (df.withColumn("month_start", month_start(date))
                 .groupBy(key, "month_start").agg(F.sum(amount).alias("_net")))
    w = Window.partitionBy(key).orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(key, "month_start", F.sum("_net").over(w).cast("long").alias("closing_balance"))


def daily_compound_interest(daily: DataFrame, key: str, date: str, amount: str, end_date,
                            rate: float) -> DataFrame:
    """Interest credited daily on positive end-of-day balances, compounding.

    ``daily`` holds one row per key and day with the day's net ``amount``.
    Per key, days run from the first dated row to ``end_date``:
    ``x = B(d-1) + amount(d)``, ``I(d) = max(x, 0) * rate``, ``B(d) = x + I(d)``.
    Only active days are visited: over ``n`` days without a change a positive
    balance grows by ``(1 + rate) ** n``, and others stay.  Rows without a date do not count.
    Returns ``key, interest, final_balance``.
    """
    per_key = (daily.groupBy(key)
               .agg(F.min(date).alias("_first"),
                    F.array_sort(F.collect_list(F.struct(F.col(date).alias("day"), F.col(amount).cast("double").alias("amount")))).alias("_days"))
               .withColumn("_last", F.greatest("_first", F.lit(end_date).cast("date"))))

    def gained(until: str) -> str:
        """Interest on the balance ``acc.x`` from the day ``acc.day`` up to, not including, ``until``."""
        return f"greatest(acc.x, 0d) * expm1(datediff({until}, acc.day) * {math.log1p(rate)!r}D)"

    fold = F.expr(f"""
        aggregate(
          filter(_days, e -> e.day <= _last),
          named_struct('x', 0d, 'i', 0d, 'day', _first),
          (acc, e) -> named_struct('x', acc.x + {gained('e.day')} + coalesce(e.amount, 0d), 'i', acc.i + {gained('e.day')}, 'day', e.day),
          acc -> named_struct('b', acc.x + {gained('date_add(_last, 1)')}, 'i', acc.i + {gained('date_add(_last, 1)')}))
    """)
    return per_key.select(key, fold.alias("_s")).select(key, F.col("_s.i").alias("interest"),
                                                         F.col("_s.b").alias("final_balance"))


def compounding_balances(daily: DataFrame, key: str, date: str, amount: str, rate: float) -> DataFrame:
    """``key, date, balance``: every active day's balance with the interest of the days before, but not its own.

    ``daily`` has one row per key and day.  A positive balance grows by ``rate`` every day, others stay as they are.
    """
    grown = f"acc.balance + greatest(acc.balance, 0d) * expm1(datediff(e.{date}, acc.{date}) * {math.log1p(rate)!r}D)"
    fold = F.expr(f"""
        aggregate(
          slice(_days, 2, size(_days)), slice(_days, 1, 1),
          (all, e) -> concat(all, transform(slice(all, -1, 1), acc -> named_struct('{date}', e.{date}, 'balance', {grown} + e.balance))))
    """)
    per_key = daily.filter(F.col(date).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(date), F.col(amount).cast("double").alias("balance")))).alias("_days"))
    return per_key.select(key, F.inline(fold))
