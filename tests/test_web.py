import os

import pytest

from tests.oracle_support import check
from tillroll.plans import web

CASES = {
    "event_counts": (web.event_counts, web.EVENT_COUNTS_SQL),
    "monthly_visits": (web.monthly_visits, web.MONTHLY_VISITS_SQL),
    "visit_outcomes": (web.visit_outcomes, web.VISIT_OUTCOMES_SQL),
    "top_pages": (web.top_pages, web.TOP_PAGES_SQL),
    "category_engagement": (web.category_engagement, web.CATEGORY_ENGAGEMENT_SQL),
    "top_purchased_products": (web.top_purchased_products, web.TOP_PURCHASED_PRODUCTS_SQL),
    "top_paths": (web.top_paths, web.TOP_PATHS_SQL),
    "user_cookie_stats": (web.user_cookie_stats, web.USER_COOKIE_STATS_SQL),
    "product_funnel": (web.product_funnel, web.PRODUCT_FUNNEL_SQL),
    "category_funnel": (web.category_funnel, web.CATEGORY_FUNNEL_SQL),
    "funnel_leaders": (web.funnel_leaders, web.FUNNEL_LEADERS_SQL),
    "session_funnel": (web.session_funnel, web.SESSION_FUNNEL_SQL),
    "visit_summary": (web.visit_summary, web.VISIT_SUMMARY_SQL),
    "campaign_purchase_rate": (web.campaign_purchase_rate, web.CAMPAIGN_PURCHASE_RATE_SQL),
    "ad_exposure_groups": (web.ad_exposure_groups, web.AD_EXPOSURE_GROUPS_SQL),
    "campaign_scorecard": (web.campaign_scorecard, web.CAMPAIGN_SCORECARD_SQL),
    "cart_abandonment_by_period": (web.cart_abandonment_by_period, web.CART_ABANDONMENT_BY_PERIOD_SQL),
    "top_users": (web.top_users, web.TOP_USERS_SQL),
    "event_detail": (web.event_detail, web.EVENT_DETAIL_SQL),
    "load_audit": (web.load_audit, web.LOAD_AUDIT_SQL),
    "campaign_product_lift": (web.campaign_product_lift, web.CAMPAIGN_PRODUCT_LIFT_SQL),
    "ad_attribution": (web.ad_attribution, web.AD_ATTRIBUTION_SQL),
}


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    query, sql = CASES[name]
    assert check(spark, os.path.join(data_dir, sample), query, sql) == []


def test_session_funnel_keeps_funnel_law(spark, data_dir):
    from pyspark.sql import functions as F

    rows = web.session_funnel(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows
    for r in rows:
        assert r.cart_sessions == r.abandoned_sessions + r.purchase_sessions
        assert r.view_sessions >= 0
    visits = {r.product_id: r.cart_adds for r in web.product_funnel(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert set(visits) >= {r.product_id for r in rows}
