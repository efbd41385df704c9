import os

import pytest

from tests.oracle_support import check
from tillroll.plans import retail

CASES = {
    "overview": (retail.overview, retail.OVERVIEW_SQL),
    "txn_stats": (retail.txn_stats, retail.TXN_STATS_SQL),
    "txn_revenue_quartiles": (retail.txn_revenue_quartiles, retail.TXN_REVENUE_QUARTILES_SQL),
    "member_split": (retail.member_split, retail.MEMBER_SPLIT_SQL),
    "top_products": (retail.top_products, retail.TOP_PRODUCTS_SQL),
    "segment_totals": (retail.segment_totals, retail.SEGMENT_TOTALS_SQL),
    "category_totals": (retail.category_totals, retail.CATEGORY_TOTALS_SQL),
    "best_sellers": (retail.best_sellers, retail.BEST_SELLERS_SQL),
    "revenue_shares": (retail.revenue_shares, retail.REVENUE_SHARES_SQL),
    "penetration": (retail.penetration, retail.PENETRATION_SQL),
    "top_triple": (retail.top_triple, retail.TOP_TRIPLE_SQL),
    "pair_affinity": (retail.pair_affinity, retail.PAIR_AFFINITY_SQL),
    "month_summary": (retail.month_summary, retail.MONTH_SUMMARY_SQL),
    "month_products": (retail.month_products, retail.MONTH_PRODUCTS_SQL),
    "month_members": (retail.month_members, retail.MONTH_MEMBERS_SQL),
    "daily_revenue_rolling": (retail.daily_revenue_rolling, retail.DAILY_REVENUE_ROLLING_SQL),
    "sales_detail": (retail.sales_detail, retail.SALES_DETAIL_SQL),
    "load_audit": (retail.load_audit, retail.LOAD_AUDIT_SQL),
    "basket_size_mix": (retail.basket_size_mix, retail.BASKET_SIZE_MIX_SQL),
    "tree_sales": (retail.tree_sales, retail.TREE_SALES_SQL),
}


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    query, sql = CASES[name]
    assert check(spark, os.path.join(data_dir, sample), query, sql) == []
