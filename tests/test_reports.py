"""Expected values worked out by hand for report columns and rates.  All rows are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.metrics import line_amounts, percentiles
from tillroll.operators.temporal import month_label, period_growth
from tillroll.plans import loyalty, web

LINES = "customer_id long, order_id long, order_date date, product_name string, category string, quantity double, price double"


def day(n):
    return dt.date(2021, 1, n)


def test_profit_is_net_less_cost(spark):
    lines = spark.createDataFrame([(2, 10, 25, 2.5), (1, 10, None, 12.0), (3, 1, 0, None)], "qty int, price int, discount int, cost double")
    assert [r.profit_h for r in line_amounts(lines, cost="cost").collect()] == [1000, -200, None]
    assert "profit_h" not in line_amounts(lines).columns


def test_change_is_against_the_previous_month_present(spark):
    months = spark.createDataFrame([(1, 10), (2, 4), (5, 9)], "month int, sold int")
    assert [(r.prev_sold, r.sold_change) for r in period_growth(months, "month", "sold").orderBy("month").collect()] == [(None, None), (10, -6), (4, 5)]


def test_month_labels(spark):
    rows = spark.createDataFrame([(dt.date(2020, 3, 31),), (dt.date(2021, 9, 1),), (None,)], "d date")
    labels = rows.select(month_label("d"), month_label("d", short=True)).collect()
    assert [tuple(r) for r in labels] == [("March     2020", "Mar 2020"), ("September 2021", "Sep 2021"), (None, None)]


def test_percentiles_of_uneven_groups(spark):
    groups = {"most": [(i * 7919) % 1999 / 4 for i in range(4000)], "few": [3.0, 1.0], "one": [7.5], None: [2.0, 4.0, 4.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [("none", None)], "g string, v double").repartition(5)
    got = {r.g: (r.a, r.b) for r in percentiles(df, "v", [0.5, 0.95], ["a", "b"], by=["g"]).collect()}
    assert got.keys() == groups.keys()
    for group, values in groups.items():
        assert got[group] == pytest.approx(tuple(np.percentile(values, [50, 95])))


def test_funnel_rates_are_means_over_products(spark, tmp_tables):
    pages = [(3, "Rooibos", "Tea", 1), (4, "Sencha", "Tea", 2), (13, "Confirmation", None, None)]
    events = [("v1", 3, 1), ("v2", 3, 1), ("v3", 3, 1), ("v3", 3, 2), ("v4", 4, 1), ("v4", 4, 2), ("v4", 13, 3)]
    rows = [(visit, "c", page, kind, n, dt.datetime(2020, 1, 1, 0, n)) for n, (visit, page, kind) in enumerate(events)]
    root = tmp_tables(
        clickstream=spark.createDataFrame(rows, "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"),
        page_hierarchy=spark.createDataFrame(pages, "page_id int, page_name string, product_category string, product_id int"))
    # Views to carts: 1 of 3 and 1 of 1.  Carts to purchases: 0 of 1 and 1 of 1.
    assert [tuple(r) for r in web.funnel_rates(spark, root).collect()] == [(66.67, 50.0)]


def test_orders_before_and_after_joining(spark):
    members = spark.createDataFrame([(1, day(5)), (2, day(5))], "customer_id long, join_date date")
    lines = spark.createDataFrame([
        (1, 1, day(1), "soup", "food", 2.0, 10.0), (1, 2, day(4), "tea", "drink", 1.0, 5.0), (1, 3, day(5), "soup", "food", 3.0, 10.0),
        (2, 4, day(6), "soup", "food", 1.0, 10.0), (2, 5, day(7), "mint", "food", 1.0, 1.0), (3, 6, day(7), "mint", "food", 1.0, 1.0)], LINES)
    found = {r.period: (r.num_customers, r.avg_orders_per_customer, r.avg_order_value) for r in loyalty.pre_post_membership(lines, members).collect()}
    assert found == {"pre_membership": (1, 2.0, 12.5), "post_membership": (2, 1.5, 17.75)}


def test_spend_report_names_customers(spark):
    lines = spark.createDataFrame([(1, 1, day(1), "soup", "food", 2.0, 10.0), (2, 2, day(1), "tea", "drink", 1.0, 5.0)], LINES)
    names = spark.createDataFrame([(1, "Ada"), (9, "Bo")], "customer_id long, first_name string")
    rows = loyalty.customer_spend(lines, lines.select("customer_id", "order_id", "order_date"), names).orderBy(F.col("customer_id")).collect()
    assert [(r.customer_id, r.total_spent, r.days_visited, r.first_name) for r in rows] == [(1, 20.0, 1, "Ada"), (2, 5.0, 1, None)]
