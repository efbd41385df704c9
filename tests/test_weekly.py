import os

import pytest

from tests.oracle_support import check
from tillroll.plans import weekly

CASES = {
    "clean": (weekly.clean, weekly.CLEAN_SQL),
    "missing_weeks": (weekly.missing_weeks, weekly.MISSING_WEEKS_SQL),
    "yearly_transactions": (weekly.yearly_transactions, weekly.YEARLY_TRANSACTIONS_SQL),
    "region_month_sales": (weekly.region_month_sales, weekly.REGION_MONTH_SALES_SQL),
    "platform_transactions": (weekly.platform_transactions, weekly.PLATFORM_TRANSACTIONS_SQL),
    "platform_mix": (weekly.platform_mix, weekly.PLATFORM_MIX_SQL),
    "demographic_share": (weekly.demographic_share, weekly.DEMOGRAPHIC_SHARE_SQL),
    "retail_age_demographic": (weekly.retail_age_demographic, weekly.RETAIL_AGE_DEMOGRAPHIC_SQL),
    "avg_transaction_methods": (weekly.avg_transaction_methods, weekly.AVG_TRANSACTION_METHODS_SQL),
    "impact_4w": (weekly.impact_4w, weekly.IMPACT_4W_SQL),
    "impact_12w": (weekly.impact_12w, weekly.IMPACT_12W_SQL),
    "impact_yearly": (weekly.impact_yearly, weekly.IMPACT_YEARLY_SQL),
    "impact_by_attribute": (weekly.impact_by_attribute, weekly.IMPACT_BY_ATTRIBUTE_SQL),
    "counterfactual_trend": (weekly.counterfactual_trend, weekly.COUNTERFACTUAL_TREND_SQL),
    "weekdays": (weekly.weekdays, weekly.WEEKDAYS_SQL),
}


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    query, sql = CASES[name]
    assert check(spark, os.path.join(data_dir, sample), query, sql) == []


def test_trend_matches_least_squares(spark, data_dir):
    import numpy as np

    folder = os.path.join(data_dir, "sf0.001")
    got = {r.region: r for r in weekly.counterfactual_trend(spark, folder).collect()}
    con_rows = weekly.clean_frame(spark.read.parquet(os.path.join(folder, "weekly_sales.parquet"))) \
        .groupBy("region", "week_date").sum("sales").collect()
    anchor = weekly.ANCHOR
    for region, row in got.items():
        pts = [((r.week_date - anchor).days / 7, float(r["sum(sales)"])) for r in con_rows if r.region == region]
        pre = [(x, y) for x, y in pts if -12 <= x < 0]
        post = [(x, y) for x, y in pts if 0 <= x < 12]
        slope, intercept = np.polyfit([x for x, _ in pre], [y for _, y in pre], 1)
        assert row.slope_per_week == pytest.approx(slope, rel=1e-6)
        assert row.predicted_after == pytest.approx(sum(intercept + slope * x for x, _ in post), rel=1e-6)
