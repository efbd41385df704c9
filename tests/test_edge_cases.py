"""Expected values worked out by hand for long numbers, repeated rows, NULL keys and changed input.

All rows are made up for these tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.operators import cleaning, customers, finance, sketches
from tillroll.plans import delivery, ledger, weekly
from tillroll.sources.sinks import read_written

RUNS = "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string"
ORDERS = "order_id long, customer_id long, pizza_id long, exclusions string, extras string, order_time timestamp_ntz"
NOON = dt.datetime(2021, 1, 1, 12)


def test_long_numbers_are_read_whole(spark):
    df = spark.createDataFrame([("1234567890 mins", "2147483647, 5, 99999999999")], "m string, l string")
    row = df.select(text.leading_int("m").alias("m"), text.id_list("l").alias("l")).first()
    assert row.m == 1234567890 and row.l == [2147483647, 5]


def test_row_ids_stay_distinct_beyond_a_million_rows_per_key(spark):
    df = spark.range((1 << 20) + 5).select(F.lit(7).cast("long").alias("k"), "id").union(spark.range(3).select(F.lit(8).cast("long"), "id"))
    ids = cleaning.add_row_id(df, "k", ["id"])
    assert ids.select("row_id").distinct().count() == df.count() and ids.filter("row_id <= 0").count() == 0


def test_distinct_counts_are_exact_around_a_thousand(spark):
    sizes = {"a": 999, "b": 1001, "c": 1999, "d": 2001}
    df = spark.createDataFrame([(k, i) for k, n in sizes.items() for i in range(n)], "k string, v long").union(spark.createDataFrame([("e", None)], "k string, v long"))
    assert {r.k: r.approx_v for r in sketches.approx_distinct(df, ["k"], ["v"]).collect()} == sizes | {"e": 0}


def test_a_delivery_entered_twice_counts_once(spark, tmp_tables):
    run = (1, 1, "2021-01-01 12:10:00", "10km", "20 mins", None)
    pizzas = [(1, 5, 1, None, None, NOON), (1, 5, 2, None, "1, 2", NOON)]
    other = (2, 1, "2021-01-01 12:30:00", "20km", "20 mins", None)
    root = tmp_tables(runner_orders=spark.createDataFrame([run, run, other], RUNS),
                      pizza_orders=spark.createDataFrame([*pizzas, (2, 5, 1, None, None, NOON)], ORDERS))
    assert {(r.pizza_count, r.avg_prep_minutes) for r in delivery.prep_by_order_size(spark, root).collect()} == {(2, 10.0), (1, 30.0)}
    assert delivery.customer_distance(spark, root).first().avg_distance_km == 15.0
    assert delivery.pickup_minutes(spark, root).first().avg_pickup_minutes == 20.0
    row = delivery.revenue(spark, root).first()
    assert (row.base_revenue, row.revenue_with_extras, row.runner_pay) == (34, 36, 9.0)


def test_second_run_sees_changed_input(spark, tmp_tables, tmp_path):
    run = spark.createDataFrame([(1, 1, "2021-01-01 12:10:00", "10km", "20 mins", None)], RUNS)
    order = (1, 5, 1, None, None, NOON)
    out = str(tmp_path / "out")
    for copies in (3, 1, 2):
        root = tmp_tables(runner_orders=run, pizza_orders=spark.createDataFrame([order] * copies, ORDERS))
        written = {r.table_name: r.rows_written for r in delivery.refresh_run(spark, root, out).collect()}
        assert written == {"clean_orders": copies, "clean_runs": 1}
        assert read_written(spark, out, "clean_orders").count() == copies


def test_ledger_audit_keeps_transactions_with_untidy_types(spark, tmp_tables, tmp_path):
    day = dt.date(2020, 1, 1)
    txns = [(1, day, "Deposit ", 5), (1, day, "deposit", 5), (2, day, "purchase", 0), (3, day, "gift", 1), (None, day, "deposit", 1)]
    node = (1, 1, 1, day, dt.date(9999, 12, 31))
    root = tmp_tables(bank_txns=spark.createDataFrame(txns, "customer_id long, txn_date date, txn_type string, txn_amount int"),
                      customer_nodes=spark.createDataFrame([node, node], "customer_id long, region_id short, node_id short, start_date date, end_date date"))
    out = str(tmp_path / "out")
    counts = {(r.table_name, r.rule): r.violations for r in ledger.load_audit(spark, root, out).collect()}
    assert counts["bank_txns", "txn_type_exact"] == 2 and counts["customer_nodes", "overlap"] == 2
    assert [tuple(r) for r in read_written(spark, out, "bank_txns_clean").collect()] == [(1, day, "deposit", 5)]
    assert {r.txn_type for r in read_written(spark, out, "bank_txns_quarantine").collect()} == {"purchase", "gift", "deposit"}


def test_running_balance_keeps_rows_with_null_keys(spark):
    day = dt.date(2020, 1, 1)
    rows = [(1, day, 5), (1, None, 2), (None, day, 3), (None, day + dt.timedelta(1), 4)]
    df = finance.running_balance(spark.createDataFrame(rows, "k long, d date, signed long"), "k", ["d", "signed"])
    assert {(r.k, r.signed): r.running_balance for r in df.collect()} == {(1, 2): 2, (1, 5): 7, (None, 3): 3, (None, 4): 7}


def test_funnel_lists_items_with_other_events_only(spark):
    df = spark.createDataFrame([("v", 1, 4), ("v", 2, 1), ("w", None, 3)], "visit string, item int, kind int")
    found = {r.item: (r.views, r.cart_adds) for r in customers.item_funnel(df, "visit", "item", "kind", 1, 2, 3).collect()}
    assert found == {1: (0, 0), 2: (1, 0)}


def test_trend_of_a_region_without_weeks_after_the_change(spark, tmp_tables):
    rows = [(f"{d}/6/20", "ASIA", "Retail", "C1", "New", 1, 10) for d in (1, 8)]
    sales = spark.createDataFrame(rows, "week_date string, region string, platform string, segment string, customer_type string, transactions int, sales int")
    root = tmp_tables(weekly_sales=sales.withColumn("sales", F.col("sales").cast("decimal(14,2)")))
    row = weekly.counterfactual_trend(spark, root).first()
    assert row.actual_after == 0 and row.gap_pct is None
