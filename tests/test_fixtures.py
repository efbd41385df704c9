"""Operators on small hand-built rows covering the awkward cases of each domain."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, round_double
from tillroll.operators import baskets, quality
from tillroll.operators.cleaning import add_row_id, normalize_nulls, parse_id_lists, parse_measures, repair_timestamps
from tillroll.operators.customers import attach_intervals, cohort_retention, item_funnel
from tillroll.operators.finance import closing_balances, running_balance, signed_amount
from tillroll.operators.metrics import (entity_stats, exact_ratio_sum, histogram, line_amounts, missing_values,
                                        ordered_list, share_of_total, top_per_group, weighted_mean)
from tillroll.operators.temporal import before_after, nearest_event, period_growth, state_as_of, trailing_sum


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(2675, 1000), (-2675, 1000), (1, 8), (5, 0), (1, 3)], "n long, d long")
    got = [r.r for r in df.select(ratio("n", "d", 2).alias("r")).collect()]
    assert got == [2.68, -2.68, 0.13, None, 0.33]
    doubles = spark.createDataFrame([(2.675,), (1.005,)], "x double")
    assert [r.r for r in doubles.select(round_double("x", 2).alias("r")).collect()] == [2.68, 1.01]


def test_null_tokens_measures_and_lists(spark):
    # made-up runner text with every spelling seen in hand-typed feeds
    rows = [("20km", "32 minutes", "1, 2", ""), ("13.4 km", "20 mins", "1,2", "null"), (" 10 ", "15 minute", "NaN", " "),
            ("null", "25mins", "4, x, 4", None), (".5km", "40", "", "Customer Cancellation")]
    df = spark.createDataFrame(rows, "distance string, duration string, ids string, note string")
    out = (df.transform(lambda d: normalize_nulls(d, ["note"]))
             .transform(lambda d: parse_measures(d, {"distance": "number", "duration": "int"}))
             .transform(lambda d: parse_id_lists(d, ["ids"])).collect())
    assert [r.distance for r in out] == [20.0, 13.4, 10.0, None, 0.5]
    assert [r.duration for r in out] == [32, 20, 15, 25, 40]
    assert [r.ids for r in out] == [[1, 2], [1, 2], None, [4, 4], None]
    assert [r.note for r in out] == [None, None, None, None, "Customer Cancellation"]


def test_timestamp_repair_moves_only_flagged_rows(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 18), True), (dt.datetime(2021, 1, 1, 18), False)],
                               "t timestamp_ntz, bad boolean")
    out = repair_timestamps(df, "t", F.col("bad"), "1 YEAR", flag="moved").collect()
    assert [(r.t, r.moved) for r in out] == [(dt.datetime(2021, 1, 1, 18), True), (dt.datetime(2021, 1, 1, 18), False)]


def test_row_ids_are_distinct_and_positive_for_repeated_rows(spark):
    df = spark.createDataFrame([(0, "a"), (0, "a"), (-3, "b"), (7, "c"), (7, "c")], "k long, v string")
    ids = [r.row_id for r in add_row_id(df, "k", ["v"]).collect()]
    assert len(set(ids)) == 5 and min(ids) > 0


def test_audit_counts_every_copy_and_keeps_one(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (-1, "y"), (None, "z")], "q int, s string")
    flagged = quality.flag_rules(quality.group_copies(df), {"positive": F.col("q") <= 0,
                                                            "not_null": quality.any_null(["q", "s"])})
    counts = {r.rule: r.violations for r in quality.violation_counts(flagged, ["positive", "not_null", "repeated_row"])
              .collect()}
    assert counts == {"positive": 1, "not_null": 1, "repeated_row": 2}
    assert sorted(tuple(r) for r in quality.clean_rows(flagged, ["q", "s"]).collect()) == [(1, "x")]


def test_line_amounts_and_triples_count_repeated_products_twice(spark):
    # one basket with product a on two lines: the triple (a, b, c) counts twice
    lines = spark.createDataFrame([("t1", "a", 2, 10, None), ("t1", "a", 1, 10, 100), ("t1", "b", 1, 5, 0),
                                   ("t1", "c", 3, 1, 50), ("t2", "a", 1, 10, 0), ("t2", "b", 1, 5, 0)],
                                  "txn string, item string, qty int, price int, discount int")
    amounts = line_amounts(lines).agg(F.sum("gross"), F.sum("discount_h"), F.sum("net_h")).first()
    assert tuple(amounts) == (53, 1150, 4150)
    triples = baskets.item_combinations(lines, "txn", "item", 3).collect()
    assert [(r["items"], r.combos) for r in triples] == [(["a", "b", "c"], 2)]
    pairs = {(r.item_a, r.item_b): r.together for r in baskets.ordered_pairs(lines, "txn", "item").collect()}
    assert pairs[("a", "b")] == 2 and pairs[("b", "a")] == 2 and pairs[("a", "c")] == 1


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("s", "p1", 5), ("s", "p2", 5), ("s", "p3", 4), ("t", "p4", 1)], "g string, p string, q int")
    got = sorted((r.g, r.p) for r in top_per_group(df, ["g"], [F.col("q").desc()]).collect())
    assert got == [("s", "p1"), ("s", "p2"), ("t", "p4")]


def test_campaign_bounds_are_inclusive_and_overlaps_duplicate(spark):
    camps = spark.createDataFrame([("A", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 14)),
                                   ("B", dt.datetime(2020, 1, 10), dt.datetime(2020, 1, 20))],
                                  "campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz")
    visits = spark.createDataFrame([(1, dt.datetime(2020, 1, 14)), (2, dt.datetime(2020, 1, 14, 0, 0, 1)),
                                    (3, dt.datetime(2020, 1, 12)), (4, dt.datetime(2020, 2, 1))],
                                   "visit int, t timestamp_ntz")
    got = sorted((r.visit, r.campaign_name or "") for r in
                 attach_intervals(visits, "t", camps, "start_date", "end_date", ["campaign_name"]).collect())
    assert got == [(1, "A"), (1, "B"), (2, "B"), (3, "A"), (3, "B"), (4, "")]


def test_funnel_counts_visits_and_any_order_purchase(spark):
    # visit v1 buys before it adds to cart; v2 adds the same product twice and abandons; v3 never carts
    ev = spark.createDataFrame([("v1", 3, None), ("v1", 1, 7), ("v1", 2, 7), ("v2", 1, 7), ("v2", 2, 7), ("v2", 2, 7),
                                ("v3", 1, 8)], "visit string, kind int, item int")
    got = {r.item: tuple(r)[1:] for r in item_funnel(ev, "visit", "item", "kind", 1, 2, 3).collect()}
    assert got == {7: (2, 2, 1, 1), 8: (1, 0, 0, 0)}


def test_balances_with_same_day_ties_and_negative_start(spark):
    txns = spark.createDataFrame([(1, dt.date(2020, 1, 2), "purchase", 50), (1, dt.date(2020, 1, 2), "Deposit ", 100),
                                  (1, dt.date(2020, 3, 5), "withdrawal", 20), (2, dt.date(2020, 1, 9), "deposit", 5)],
                                 "customer_id long, txn_date date, txn_type string, txn_amount int")
    signed = txns.withColumn("txn_type", F.lower(F.trim("txn_type"))).withColumn("signed", signed_amount())
    rb = [r.running_balance for r in running_balance(signed, "customer_id", ["txn_date", "txn_type", "txn_amount"])
          .orderBy("customer_id", "txn_date", "txn_type").collect()]
    assert rb == [100, 50, 30, 5]
    cb = sorted(tuple(r) for r in closing_balances(signed, "customer_id", "txn_date").collect())
    assert cb == [(1, dt.date(2020, 1, 1), 50), (1, dt.date(2020, 3, 1), 30), (2, dt.date(2020, 1, 1), 5)]


def test_before_after_anchor_belongs_to_after(spark):
    a = dt.date(2020, 6, 15)
    df = spark.createDataFrame([(a - dt.timedelta(days=28), 1), (a - dt.timedelta(days=1), 2), (a, 4),
                                (a + dt.timedelta(days=27), 8), (a + dt.timedelta(days=28), 16)], "d date, v int")
    row = before_after(df, "d", "v", a, 28).first()
    assert (row.before, row.after) == (3, 12)
    none_before = before_after(df.filter(F.col("d") >= a), "d", "v", a, 28).first()
    assert none_before.before is None


def test_small_metric_operators(spark):
    df = spark.createDataFrame([("x", "a", 10, 2), ("x", "b", 30, 1), ("y", "a", 60, 3)], "g string, k string, v long, w long")
    shares = {(r.g, r.k): r.pct for r in share_of_total(df, ["g", "k"], "v", ["g"]).collect()}
    assert shares == {("x", "a"): 25.0, ("x", "b"): 75.0, ("y", "a"): 100.0}
    assert weighted_mean(df, "v", "w", ["g"]).orderBy("g").select("weighted_mean").collect()[0][0] == 13.33
    stats = entity_stats(df, ["k"], [F.sum("v").alias("s")], [F.avg("s").alias("m")]).first()
    assert stats.m == 50.0
    hist = sorted(tuple(r) for r in histogram(df, "v", 30).collect())
    assert hist == [(0, 30, 1, 10.0), (30, 60, 1, 30.0), (60, 90, 1, 60.0)]
    assert sorted(r.v for r in missing_values(df, "v", 9, 12).collect()) == [9, 11, 12]
    joined = {r.g: r.t for r in ordered_list(df, ["g"], F.col("k"), ["v"], ">", "t").collect()}
    assert joined == {"x": "a>b", "y": "a"}
    exact = exact_ratio_sum(spark.createDataFrame([(1, 1, 3), (1, 1, 3), (1, 1, 3)], "g int, n long, d long"),
                            ["g"], "n", "d", "s", 2).first()
    assert exact.s == 1.0


def test_temporal_lookups(spark):
    log = spark.createDataFrame([(1, dt.date(2020, 1, 1), 0), (1, dt.date(2020, 12, 31), 2), (1, dt.date(2021, 1, 5), 3),
                                 (2, dt.date(2021, 2, 1), 0)], "k long, d date, s int")
    assert [tuple(r) for r in state_as_of(log, "k", ["d", "s"], "s", dt.date(2020, 12, 31)).collect()] == [(1, 2)]
    anchors = spark.createDataFrame([(1, dt.date(2020, 12, 31))], "k long, j date")
    after = nearest_event(log, anchors, "k", "d", "j", "after").collect()
    before = nearest_event(log, anchors, "k", "d", "j", "before").collect()
    assert [r.d for r in after] == [dt.date(2020, 12, 31)] and [r.d for r in before] == [dt.date(2020, 1, 1)]
    months = spark.createDataFrame([(dt.date(2020, 1, 1), 10), (dt.date(2020, 3, 1), 20)], "m date, r long")
    assert [r.prev_r for r in period_growth(months, "m", "r").orderBy("m").collect()] == [None, 10]
    daily = spark.createDataFrame([(1, dt.date(2020, 1, 1), 1), (1, dt.date(2020, 1, 30), 2), (1, dt.date(2020, 1, 31), 4)],
                                  "s int, d date, n long")
    assert [r.t for r in trailing_sum(daily, ["s"], "d", "n", 30, "t").orderBy("d").collect()] == [1, 3, 6]


def test_cohorts_skip_inactive_months(spark):
    act = spark.createDataFrame([(1, dt.date(2020, 1, 5)), (1, dt.date(2020, 3, 2)), (2, dt.date(2020, 1, 9))],
                                "c long, d date")
    got = sorted(tuple(r) for r in cohort_retention(act, "c", "d").collect())
    assert got == [(dt.date(2020, 1, 1), 0, 2, 2), (dt.date(2020, 1, 1), 2, 1, 2)]


@pytest.mark.parametrize("share", [0.5])
def test_frequent_itemsets_threshold_is_exact(spark, share):
    baskets_df = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "a"), ("t3", "b"), ("t4", "a"), ("t4", "b")],
                                       "txn string, item string")
    got = {tuple(r["items"]): r.support for r in baskets.frequent_itemsets(baskets_df, "txn", "item", share).collect()}
    assert got == {("a",): 3, ("b",): 3, ("a", "b"): 2}


def test_sequence_audit_flags_repeats_and_backward_steps(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), 1), (1, dt.date(2020, 1, 1), 2), (1, dt.date(2019, 12, 1), 3),
                                (2, dt.date(2020, 5, 1), 1)], "k long, d date, arrival int")
    got = sorted((r.arrival, r.k, r.repeated_time, r.out_of_order)
                 for r in quality.audit_sequence(df, "k", "d", "arrival").collect())
    assert got == [(1, 1, True, False), (1, 2, False, False), (2, 1, True, False), (3, 1, False, True)]


def test_running_balance_with_a_customer_holding_most_rows(spark):
    # made-up ledger: customer 7 holds two thirds of all rows, spread over many days with same-day ties
    rows = [(7, dt.date(2020, 1, 1) + dt.timedelta(days=i % 40), "deposit" if i % 3 else "purchase", 1 + i % 11)
            for i in range(600)]
    rows += [(c, dt.date(2020, 2, 1) + dt.timedelta(days=i % 5), "withdrawal", 5 + i) for c in range(1, 31)
             for i in range(10)]
    df = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount int") \
        .withColumn("signed", signed_amount()).repartition(7)
    order = ["txn_date", "txn_type", "txn_amount"]
    got = running_balance(df, "customer_id", order)
    w = Window.partitionBy("customer_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("running_balance", F.sum("signed").over(w))
    cols = ["customer_id", "txn_date", "txn_type", "txn_amount", "running_balance"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
