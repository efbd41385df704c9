"""Streaming jobs over tables that grow by new Parquet files.

Every job reads its table as a file stream under the declared schema and
keeps its progress in a checkpoint folder, so a restart resumes after the
last committed micro-batch and never reads a file twice.

Results that late rows can change (distinct counts per hour, visit
summaries, sessions, balances) are kept in key buckets: micro-batch ``n``
writes version ``n`` of the buckets it touches and then commits it.  A
micro-batch replayed after a failure finds its version committed and does
nothing, so rows are neither lost nor counted twice.  Each batch recomputes
only the keys it touched (hours, visits, cookies, customers) from the stored
events of those keys; files of other buckets stay as they are.

The ``(spark, root)`` functions run a stream over everything present
(``availableNow``) and return the resulting table.  Their state lives under
the session's shared checkpoint folder, keyed by the input folder, so a
second call continues the same stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import finance
from tillroll.operators.temporal import sessionize
from tillroll.plans import web
from tillroll.sources import Tables, output_root
from tillroll.sources.buckets import KeyBuckets
from tillroll.sources.sinks import path_exists, scratch_root, source_key, write_and_read


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled and checkpointed) unless a provider was chosen.

    The default provider holds every state key in executor memory, which a
    de-duplication over all rows would outgrow.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def latest(spark: SparkSession, table_dir: str) -> DataFrame:
    store = KeyBuckets(spark, table_dir, "")
    return store.read(store.heads())


def _committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    return path_exists(spark, f"{table_dir}/heads/v={_version(batch_id)}/_SUCCESS")


def _upsert(table_dir: str, new: DataFrame, changed: DataFrame, keys: Sequence[str], batch_id: int) -> None:
    """Put the rows of ``changed`` in place of all with their keys; ``new`` has these keys, and is cheap to read twice."""
    spark = changed.sparkSession
    store = KeyBuckets(spark, table_dir, keys[0], changed.schema)
    older = [v for v in store.versions() if v < _version(batch_id)]
    heads, touched = store.heads(older[-1]) if older else {}, store.touched(new)
    store.replace(replace_keys(store.read(heads, touched) if heads else None, changed, keys), touched, heads, _version(batch_id))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _of_keys(rows: DataFrame, touched: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join of ``rows`` with the keys in ``touched``; a NULL key is a key like any other."""
    touched = touched.select(*[F.col(k).alias(f"_touched_{k}") for k in keys]).distinct()
    return rows.join(touched, [F.col(k).eqNullSafe(F.col(f"_touched_{k}")) for k in keys], how)


def replace_keys(previous: DataFrame | None, recomputed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``previous`` without the rows of the recomputed keys, plus the recomputed rows."""
    if previous is None:
        return recomputed
    return _of_keys(previous, recomputed, keys, "left_anti").unionByName(recomputed.select(*previous.columns))


def keyed_recompute(spark: SparkSession, state: str, table: str, slim: Callable[[DataFrame], DataFrame],
                    keys: Sequence[str], compute: Callable[[DataFrame], DataFrame], day: str | None = None):
    """A foreachBatch handler that stores slim events and recomputes the touched keys.

    ``slim`` reduces a batch to the event columns the computation needs
    (including ``keys``); they are appended under ``<state>/events``.
    ``compute`` maps the stored events of the touched keys to result rows.
    With ``day``, a date column of ``slim`` that the keys determine, the store
    is partitioned by it and only the days of the new events are read again.
    """
    events_dir = f"{state}/events"
    table_dir = f"{state}/{table}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _committed(spark, table_dir, batch_id):
            return
        new = slim(batch)
        batch_dir = f"{events_dir}/batch={_version(batch_id)}"
        if day:
            # Brings a day's rows together, so that tasks write few files; a crowded day is still split.
            new.hint("rebalance", F.col(day)).write.mode("overwrite").partitionBy(day).parquet(batch_dir)
        else:
            new.write.mode("overwrite").parquet(batch_dir)
        reader = spark.read.schema(new.schema)
        new, stored = reader.parquet(batch_dir), reader.parquet(events_dir).drop("batch")
        if day:
            stored = stored.filter(F.col(day).isin([r[0] for r in new.select(day).distinct().collect()]))
        recomputed = compute(_of_keys(stored, new, keys, "left_semi"))
        _upsert(table_dir, new, recomputed, keys, batch_id)

    return handle


def _state(spark: SparkSession, job: str, root: str) -> str:
    return f"{scratch_root(spark)}/{job}-{source_key(root)}"


# --- retail ------------------------------------------------------------------------------

def retail_lines_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Append each distinct basket line once to a clean lines table, across restarts.

    Streaming de-duplication over all seven columns keeps one key per
    distinct row in the state store; the file sink's commit log makes the
    appends exactly-once.
    """
    state = _state(spark, "basket_lines_load", root)
    prefer_disk_state(spark)
    stream = Tables(spark, root).stream("basket_lines").dropDuplicates()
    sink = f"{output_root(spark)}/basket_lines_loaded-{source_key(root)}"
    query = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", f"{state}/checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink)


# --- web ----------------------------------------------------------------------------------

def _hour(col: str = "event_time"):
    return F.date_trunc("hour", F.col(col)).cast("timestamp_ntz")


def hourly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("window_start", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("cookie_id").alias("cookies"))


def web_hourly_event_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Events, visits and cookies per clock hour and event type, late events included."""
    state = _state(spark, "hourly_counts", root)

    def slim(batch: DataFrame) -> DataFrame:
        return (batch.filter(F.col("event_time").isNotNull() & F.col("event_type").isNotNull())
                .select(_hour().alias("window_start"), "event_type", "visit_id", "cookie_id",
                        F.to_date("event_time").alias("event_day")))

    handler = keyed_recompute(spark, state, "hourly_counts", slim, ["window_start"], hourly_counts, day="event_day")
    run_available(Tables(spark, root).stream("clickstream"), handler, f"{state}/checkpoint")
    return latest(spark, f"{state}/hourly_counts")


def web_visit_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the per-visit summary current as events stream in, upserting touched visits."""
    t = Tables(spark, root)
    state = _state(spark, "visit_summary", root)
    users, pages, campaigns = t.web_users, t.page_hierarchy, t.campaigns

    def slim(batch: DataFrame) -> DataFrame:
        return batch.select(*web.EVENT_COLUMNS)

    def compute(events: DataFrame) -> DataFrame:
        return web.visit_summary_frame(events, users, pages, campaigns)

    handler = keyed_recompute(spark, state, "visit_summary", slim, ["visit_id"], compute)
    run_available(t.stream("clickstream"), handler, f"{state}/checkpoint")
    return latest(spark, f"{state}/visit_summary")


SESSION_GAP_SECONDS = 30 * 60


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per cookie session: start, end, events, distinct visits and purchases."""
    tagged = sessionize(events.filter(F.col("event_time").isNotNull() & F.col("cookie_id").isNotNull()),
                        "cookie_id", "event_time", gap_seconds)
    return tagged.groupBy("cookie_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("visit_id").alias("visits"), F.count_if(F.col("event_type") == web.PURCHASE).alias("purchases"))


def web_sessions_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """Sessionize each cookie with a 30-minute gap as events stream in; write the sessions."""
    state = _state(spark, "sessions", root)

    def slim(batch: DataFrame) -> DataFrame:
        return batch.select("cookie_id", "visit_id", "event_type", "event_time")

    handler = keyed_recompute(spark, state, "sessions", slim, ["cookie_id"], sessions)
    run_available(Tables(spark, root).stream("clickstream"), handler, f"{state}/checkpoint")
    return latest(spark, f"{state}/sessions").select("cookie_id", "session_start", "session_end", "events",
                                                     "visits", "purchases")


# --- ledger --------------------------------------------------------------------------------

def ledger_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Maintain each customer's balance, row count and latest date as transactions stream in.

    A streaming aggregation keeps one running total per customer in the state
    store; in update mode each micro-batch emits only the customers it
    changed, which replace their rows in the versioned balance table.
    """
    state = _state(spark, "balances", root)
    table_dir = f"{state}/balances"
    prefer_disk_state(spark)
    stream = (Tables(spark, root).stream("bank_txns")
              .withColumn("signed", finance.signed_amount())
              .groupBy("customer_id")
              .agg(F.sum("signed").cast("long").alias("balance"), F.count(F.lit(1)).alias("txn_count"),
                   F.max("txn_date").alias("last_txn_date")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        if _committed(spark, table_dir, batch_id):
            return
        written = write_and_read(changed, state, "changed_balances", _version(batch_id))
        _upsert(table_dir, written, written, ["customer_id"], batch_id)

    query = (stream.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest(spark, table_dir)


# --- reference SQL ----------------------------------------------------------------------------
# DuckDB statements stating each stream's final table over all rows; tests compare every job with its statement.

LINES_INCREMENTAL_LOAD_SQL = "SELECT DISTINCT * FROM basket_lines"

HOURLY_EVENT_COUNTS_SQL = """SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS window_start, event_type,
       count(*) AS events, count(DISTINCT visit_id) AS visits, count(DISTINCT cookie_id) AS cookies
FROM clickstream WHERE event_time IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2"""

VISIT_SUMMARY_STREAM_SQL = web.VISIT_SUMMARY_SQL

SESSIONS_SQL = """WITH e0 AS (SELECT * FROM clickstream WHERE event_time IS NOT NULL AND cookie_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN event_time END AS st
      FROM e0 WINDOW w AS (PARTITION BY cookie_id ORDER BY event_time)),
ses AS (SELECT *, max(st) OVER (PARTITION BY cookie_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_start FROM g)
SELECT cookie_id, session_start, max(event_time) AS session_end, count(*) AS events, count(DISTINCT visit_id) AS visits,
       count_if(event_type = 3) AS purchases
FROM ses GROUP BY cookie_id, session_start"""

BALANCE_STREAM_SQL = """SELECT customer_id,
       CAST(sum(CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount WHEN 'withdrawal' THEN -txn_amount
                     WHEN 'purchase' THEN -txn_amount ELSE 0 END) AS BIGINT) AS balance,
       count(*) AS txn_count, max(txn_date) AS last_txn_date
FROM bank_txns GROUP BY customer_id"""
