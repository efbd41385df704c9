import datetime as dt
import os

import pytest

from tests.oracle_support import check
from tillroll.plans import delivery
from tillroll.sources.sinks import read_written

CASES = {
    "clean_orders": (delivery.clean_orders, delivery.CLEAN_ORDERS_SQL),
    "clean_runs": (delivery.clean_runs, delivery.CLEAN_RUNS_SQL),
    "refresh_run": (delivery.refresh_run, delivery.REFRESH_RUN_SQL),
    "order_volume": (delivery.order_volume, delivery.ORDER_VOLUME_SQL),
    "runner_performance": (delivery.runner_performance, delivery.RUNNER_PERFORMANCE_SQL),
    "pizza_counts": (delivery.pizza_counts, delivery.PIZZA_COUNTS_SQL),
    "largest_order": (delivery.largest_order, delivery.LARGEST_ORDER_SQL),
    "customer_changes": (delivery.customer_changes, delivery.CUSTOMER_CHANGES_SQL),
    "order_timing": (delivery.order_timing, delivery.ORDER_TIMING_SQL),
    "pickup_minutes": (delivery.pickup_minutes, delivery.PICKUP_MINUTES_SQL),
    "prep_by_order_size": (delivery.prep_by_order_size, delivery.PREP_BY_ORDER_SIZE_SQL),
    "customer_distance": (delivery.customer_distance, delivery.CUSTOMER_DISTANCE_SQL),
    "speeds": (delivery.speeds, delivery.SPEEDS_SQL),
    "order_report": (delivery.order_report, delivery.ORDER_REPORT_SQL),
    "topping_changes": (delivery.topping_changes, delivery.TOPPING_CHANGES_SQL),
    "order_labels": (delivery.order_labels, delivery.ORDER_LABELS_SQL),
    "ingredient_lists": (delivery.ingredient_lists, delivery.INGREDIENT_LISTS_SQL),
    "ingredient_usage": (delivery.ingredient_usage, delivery.INGREDIENT_USAGE_SQL),
    "revenue": (delivery.revenue, delivery.REVENUE_SQL),
    "runner_signups": (delivery.runner_signups, delivery.RUNNER_SIGNUPS_SQL),
    "runner_payroll": (delivery.runner_payroll, delivery.RUNNER_PAYROLL_SQL),
}


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    query, sql = CASES[name]
    assert check(spark, os.path.join(data_dir, sample), query, sql) == []


def test_row_ids_near_the_largest_number(spark, tmp_tables):
    """Made-up orders with ids of any size; two runs agree."""
    noon = dt.datetime(2021, 1, 1, 12)
    ids = [2**63 - 1, 2**63 - 1, 2**42, -(2**63), 0, 7, 7, None]
    rows = [(i, k // 2, 1, None, None, noon) for k, i in enumerate(ids)]
    raw = spark.createDataFrame(rows, "order_id long, customer_id long, pizza_id long, exclusions string, extras string, order_time timestamp_ntz")
    runs = [sorted(tuple(r)[:3] for r in delivery.clean_orders_frame(raw.repartition(n)).collect()) for n in (1, 5)]
    assert runs[0] == runs[1] and [r[0] for r in runs[0]] == list(range(1, 8))


def test_ingredients_follow_the_menu_given(spark, tmp_tables):
    """A made-up menu on which pizza 9 has double ham (1); onion (6) is taken off, and ham and basil (10) come on top."""
    orders = [(1, 1, 9, "6, 7", "1, 10, 99", None), (2, 1, 9, "1", "1", None), (3, 1, 1, None, None, None)]
    root = tmp_tables(pizza_orders=spark.createDataFrame(orders, "order_id long, customer_id long, pizza_id long, exclusions string, extras string, order_time timestamp_ntz"))
    menu = spark.createDataFrame([(9, "House", 1), (9, "House", 1), (9, "House", 6)], "pizza_id long, pizza_name string, topping_id int")
    got = {r.order_id: r.ingredient_list for r in delivery.ingredient_lists(spark, root, menu).collect()}
    assert got == {1: "House: Basil, 3xHam", 2: "House: Ham, Onion"}


def test_faulty_ratings_are_rejected(spark, tmp_path):
    """Made-up ratings: a valid one, a later one, one out of range, one of an order never delivered, and one without a time."""
    noon = dt.datetime(2021, 1, 1, 12)
    ratings = [(1, 10, 9, noon), (2, 10, 4, noon), (3, 10, 5, noon), (4, 99, 5, noon), (5, 11, 5, None), (6, None, 5, noon), (7, 11, 1, noon)]
    delivered = spark.createDataFrame([(10, 1, 2.0, 5), (10, 1, 2.0, 5), (11, 2, 3.0, 6)], "order_id long, runner_id long, distance_km double, duration_minutes int")
    df = spark.createDataFrame(ratings, "rating_id long, order_id long, rating smallint, rated_at timestamp_ntz")
    got = delivery.load_ratings(df, delivered, str(tmp_path), "a")
    assert sorted((r.rating_id, r.order_id, r.rating, r.runner_id) for r in got.collect()) == [(2, 10, 4, 1), (7, 11, 1, 2)]
    reasons = {r.rating_id: r.reasons for r in read_written(spark, str(tmp_path), "runner_ratings_rejected").collect()}
    assert reasons == {1: ["rating_range"], 3: ["rated_before"], 4: ["not_delivered"], 5: ["not_null"], 6: ["not_null"]}
