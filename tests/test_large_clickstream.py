"""How the large clickstream is dealt out over tasks; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import web
from tillroll.sources import Tables


@pytest.fixture
def shop(spark, tmp_tables):
    """One cookie has all events, in 300 visits."""
    events = spark.range(900).selectExpr(
        "concat('v', id % 300) as visit_id", "'robot' as cookie_id", "cast(id % 2 + 1 as int) as page_id", "cast(id % 3 + 1 as int) as event_type",
        "cast(id + 1 as int) as sequence_number", "timestamp_ntz'2020-02-01 10:00:00' as event_time")
    users = spark.range(50).selectExpr("id as user_id", "if(id = 0, 'robot', concat('c', id)) as cookie_id", "timestamp_ntz'2020-01-01 00:00:00' as start_date")
    pages = spark.range(1, 3).selectExpr("cast(id as int) as page_id", "concat('p', id) as page_name", "'Tea' as product_category", "cast(id as int) as product_id")
    campaigns = spark.range(1).selectExpr("1 as campaign_id", "'1-2' as products", "'Spring' as campaign_name",
                                          "timestamp_ntz'2020-01-01 00:00:00' as start_date", "timestamp_ntz'2020-03-01 00:00:00' as end_date")
    return tmp_tables(clickstream=events, web_users=users, page_hierarchy=pages, campaigns=campaigns)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_visit_summary_deals_events_out_before_collecting_products(spark, shop):
    t = Tables(spark, shop)
    summary = web.visit_summary_frame(t.clickstream, t.web_users, t.page_hierarchy, t.campaigns)
    lowest = _plan(summary).split("ObjectHashAggregate")[-1]
    assert "REPARTITION_BY_NUM" in lowest
    assert summary.filter("user_id = 0 and campaign_name = 'Spring'").count() == 300


def test_visit_summary_does_not_sort_the_visits_of_a_cookie(spark, shop):
    t = Tables(spark, shop)
    summary = web.visit_summary_frame(t.clickstream, t.web_users, t.page_hierarchy, t.campaigns)
    assert "ShuffledHashJoin [cookie_id" in _plan(summary) and "SortMergeJoin" not in _plan(summary)
    assert summary.filter("user_id = 0").count() == 300


def test_event_detail_does_not_sort_the_events_of_a_cookie(spark, shop):
    detail = web.event_detail(spark, shop)
    assert "ShuffledHashJoin [cookie_id" in _plan(detail) and "SortMergeJoin" not in _plan(detail)
    assert detail.filter("user_id = 0").count() == 900


def test_audit_splits_the_events_of_a_cookie_and_shuffles_them_once(spark, shop):
    t = Tables(spark, shop)
    flagged = web.event_rules(t.clickstream, t.page_hierarchy, t.web_users).flagged()
    assert "ShuffledHashJoin [cookie_id" in _plan(flagged) and "SortMergeJoin" not in _plan(flagged)
    events = _plan(flagged).split("ShuffledHashJoin")[1].split("BroadcastExchange")[0]
    assert events.count("Exchange hashpartitioning") == 1
    sizes = flagged.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 2 and sum(r["count"] for r in sizes) == 900
    assert flagged.filter("size(broken) > 0").count() == 0
