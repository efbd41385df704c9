import os

import pytest

from tests.oracle_support import check
from tillroll.plans import ledger

CASES = {
    "running_balance": (ledger.running_balance, ledger.RUNNING_BALANCE_SQL),
    "closing_balances": (ledger.closing_balances, ledger.CLOSING_BALANCES_SQL),
    "region_nodes": (ledger.region_nodes, ledger.REGION_NODES_SQL),
    "reallocation_days": (ledger.reallocation_days, ledger.REALLOCATION_DAYS_SQL),
    "customer_summary": (ledger.customer_summary, ledger.CUSTOMER_SUMMARY_SQL),
    "node_at_txn": (ledger.node_at_txn, ledger.NODE_AT_TXN_SQL),
    "txn_type_volume": (ledger.txn_type_volume, ledger.TXN_TYPE_VOLUME_SQL),
    "deposit_stats": (ledger.deposit_stats, ledger.DEPOSIT_STATS_SQL),
    "active_savers_monthly": (ledger.active_savers_monthly, ledger.ACTIVE_SAVERS_MONTHLY_SQL),
    "balance_growth": (ledger.balance_growth, ledger.BALANCE_GROWTH_SQL),
    "alloc_prev_month_end": (ledger.alloc_prev_month_end, ledger.ALLOC_PREV_MONTH_END_SQL),
    "alloc_month_mean": (ledger.alloc_month_mean, ledger.ALLOC_MONTH_MEAN_SQL),
    "alloc_realtime": (ledger.alloc_realtime, ledger.ALLOC_REALTIME_SQL),
    "alloc_compare": (ledger.alloc_compare, ledger.ALLOC_COMPARE_SQL),
    "interest_simple": (ledger.interest_simple, ledger.INTEREST_SIMPLE_SQL),
    "interest_compound": (ledger.interest_compound, ledger.INTEREST_COMPOUND_SQL),
    "load_audit": (ledger.load_audit, ledger.LOAD_AUDIT_SQL),
    "node_utilisation": (ledger.node_utilisation, ledger.NODE_UTILISATION_SQL),
}


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    query, sql = CASES[name]
    assert check(spark, os.path.join(data_dir, sample), query, sql) == []
