"""Type-2 slowly changing dimension history kept as Parquet.

A history store has two parts:

* ``closed/v=<id>``: closed rows, append-only.  A merge adds one new
  folder holding the rows it closed and never touches older ones.
* ``current``: the current rows in buckets by key; a merge rewrites only the
  buckets of the keys it changes.

A merge writes its closed rows first and commits the current ones last.
That commit is the single switch: readers take the newest committed current
version and the closed rows up to it, and see either the history before the
merge or the one after it.  Re-running a merge that committed does nothing;
re-running one that stopped half way writes its own folders again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.buckets import KeyBuckets
from tillroll.sources.sinks import committed_versions, write_table

INITIAL = "0000-initial"


def read_history(store: KeyBuckets, folder: str) -> DataFrame:
    """The history as of the newest committed merge."""
    spark, versions = store.spark, store.versions()
    if not versions:
        raise FileNotFoundError(f"no committed history under {folder}")
    closed = [f"{folder}/closed/v={b}" for b in committed_versions(spark, f"{folder}/closed") if b <= versions[-1]]
    return store.read(store.heads()).unionByName(spark.read.schema(store.schema).parquet(*closed))


def scd2_store_merge(spark: SparkSession, history: DataFrame, changes: DataFrame, folder: str, batch_id: str,
                     key: str, carry: Sequence[str], value: str, current_end,
                     start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Apply ``changes`` to the store in ``folder`` and return the merged history.

    ``changes`` has ``key``, ``start`` (the start of the current row it
    replaces), ``value`` (the new value) and ``effective_date``.  The matched
    current row is closed the day before ``effective_date``; a new current
    row opens on it, carrying the ``carry`` columns.  ``history`` seeds the
    store on first use.  ``batch_id`` orders merges and must sort after the
    previous one.
    """
    columns = history.columns
    store = KeyBuckets(spark, f"{folder}/current", key, history.schema)
    if not store.versions():
        is_current = F.coalesce(F.col(end) == F.lit(current_end), F.lit(False))
        write_table(history.filter(~is_current), folder, "closed", INITIAL)
        store.replace(history.filter(is_current), set(range(store.count)), {}, INITIAL)
    if batch_id not in store.versions():
        heads = store.heads([v for v in store.versions() if v < batch_id][-1])
        chg = changes.select(F.col(key).alias("_key"), F.col(start).alias("_start"), F.col(value).alias("_new"), "effective_date").distinct()
        touched = store.touched(chg, "_key")
        current = store.read(heads, touched)
        same = (F.col(key) == F.col("_key")) & (F.col(start) == F.col("_start"))
        matched = current.join(chg, same)
        closed = matched.withColumn(end, F.date_sub("effective_date", 1)).select(*columns)
        opened = matched.select(key, *carry, F.col("_new").alias(value), F.col("effective_date").alias(start), F.lit(current_end).alias(end)).select(*columns)
        write_table(closed, folder, "closed", batch_id)
        store.replace(current.join(chg, same, "left_anti").unionByName(opened), touched, heads, batch_id)
    return read_history(store, folder)
