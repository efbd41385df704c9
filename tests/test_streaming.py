"""Streaming jobs fed in two arrivals (the second holding late rows), with a restart between them.

Each job's final table must equal the batch answer over all rows.
"""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.streaming import jobs
from tillroll.plans import web


def _table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _land(df, root, name, part):
    """Append one arrival's files to the table folder."""
    df.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split(df, late_filter):
    """First arrival: rows not matching ``late_filter``; second: the rest, plus one repeated row."""
    return df.filter(~late_filter), df.filter(late_filter).unionByName(df.filter(~late_filter).limit(1))


def _copy_static(spark, data_dir, root, names):
    for name in names:
        _table(spark, data_dir, name).write.parquet(os.path.join(root, f"{name}.parquet"))


def test_lines_load_keeps_one_copy_of_each_row(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    root = str(tmp_path)
    lines = _table(spark, src, "basket_lines")
    first, second = _split(lines, F.dayofmonth("start_txn_time") > 20)
    _land(first, root, "basket_lines", 1)
    jobs.retail_lines_incremental_load(spark, root)
    _land(second, root, "basket_lines", 2)
    got = jobs.retail_lines_incremental_load(spark, root)
    assert _same(got, lines.distinct())
    assert _same(jobs.retail_lines_incremental_load(spark, root), lines.distinct())


def test_clickstream_jobs_equal_batch_answers(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    root = str(tmp_path)
    _copy_static(spark, src, root, ["web_users", "page_hierarchy", "campaigns"])
    events = _table(spark, src, "clickstream")
    # late rows: the first events of many visits arrive after the rest of those visits
    first, second = _split(events, F.coalesce(F.col("sequence_number") <= 2, F.lit(False)))
    _land(first, root, "clickstream", 1)
    jobs.web_hourly_event_counts_stream(spark, root)
    jobs.web_visit_summary_stream(spark, root)
    jobs.web_sessions_by_gap(spark, root)
    _land(second, root, "clickstream", 2)
    everything = first.unionByName(second)

    hourly = jobs.web_hourly_event_counts_stream(spark, root)
    slim = (everything.filter(F.col("event_time").isNotNull() & F.col("event_type").isNotNull())
            .select(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"), "event_type",
                    "visit_id", "cookie_id"))
    assert _same(hourly.select("window_start", "event_type", "events", "visits", "cookies"), jobs.hourly_counts(slim))

    summary = jobs.web_visit_summary_stream(spark, root)
    want = web.visit_summary_frame(everything, _table(spark, src, "web_users"), _table(spark, src, "page_hierarchy"),
                                   _table(spark, src, "campaigns"))
    assert _same(summary.select(*web.SUMMARY_COLUMNS), want)

    sessions = jobs.web_sessions_by_gap(spark, root)
    assert _same(sessions, jobs.sessions(everything))


def test_balance_stream_equals_batch_totals(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    root = str(tmp_path)
    txns = _table(spark, src, "bank_txns")
    first, second = _split(txns, F.month("txn_date") <= 2)
    _land(first, root, "bank_txns", 1)
    jobs.ledger_balance_stream(spark, root)
    _land(second, root, "bank_txns", 2)
    got = jobs.ledger_balance_stream(spark, root)
    t = F.lower(F.trim("txn_type"))
    signed = F.when(t == "deposit", F.col("txn_amount")).when(t.isin("withdrawal", "purchase"), -F.col("txn_amount")) \
        .otherwise(0)
    want = first.unionByName(second).groupBy("customer_id").agg(
        F.sum(signed).cast("long").alias("balance"), F.count(F.lit(1)).alias("txn_count"),
        F.max("txn_date").alias("last_txn_date"))
    assert _same(got.select("customer_id", "balance", "txn_count", "last_txn_date"), want)


def test_replaced_rows_include_the_null_key(spark):
    old = spark.createDataFrame([(None, 1), (1, 1), (2, 1)], "k int, v int")
    new = spark.createDataFrame([(None, 2), (2, 2), (3, 2)], "k int, v int")
    got = {tuple(r) for r in jobs.replace_keys(old, new, ["k"]).collect()}
    assert got == {(None, 2), (1, 1), (2, 2), (3, 2)}


@pytest.mark.parametrize("name", ["lines", "hourly", "summary", "sessions", "balances"])
def test_streams_match_reference_sql(spark, data_dir, name):
    from tests.oracle_support import check

    cases = {
        "lines": (jobs.retail_lines_incremental_load, jobs.LINES_INCREMENTAL_LOAD_SQL),
        "hourly": (jobs.web_hourly_event_counts_stream, jobs.HOURLY_EVENT_COUNTS_SQL),
        "summary": (jobs.web_visit_summary_stream, jobs.VISIT_SUMMARY_STREAM_SQL),
        "sessions": (jobs.web_sessions_by_gap, jobs.SESSIONS_SQL),
        "balances": (jobs.ledger_balance_stream, jobs.BALANCE_STREAM_SQL),
    }
    query, sql = cases[name]
    assert check(spark, os.path.join(data_dir, "odd"), query, sql) == []
