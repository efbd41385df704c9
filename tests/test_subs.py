import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.oracle_support import check
from tillroll.plans import subs

CASES = {
    "customer_journeys": (subs.customer_journeys, subs.CUSTOMER_JOURNEYS_SQL),
    "churn_overview": (subs.churn_overview, subs.CHURN_OVERVIEW_SQL),
    "monthly_trials": (subs.monthly_trials, subs.MONTHLY_TRIALS_SQL),
    "plan_starts_after": (subs.plan_starts_after, subs.PLAN_STARTS_AFTER_2020_SQL),
    "second_plan_mix": (subs.second_plan_mix, subs.SECOND_PLAN_MIX_SQL),
    "plan_mix_at": (subs.plan_mix_at, subs.PLAN_MIX_AT_YEAR_END_SQL),
    "annual_upgrades": (subs.annual_upgrades, subs.ANNUAL_UPGRADES_SQL),
    "days_to_annual_buckets": (subs.days_to_annual_buckets, subs.DAYS_TO_ANNUAL_BUCKETS_SQL),
    "downgrades": (subs.downgrades, subs.DOWNGRADES_2020_SQL),
    "load_audit": (subs.load_audit, subs.LOAD_AUDIT_SQL),
    "payments": (subs.payments, subs.PAYMENTS_SQL),
    "monthly_revenue": (subs.monthly_revenue, subs.MONTHLY_REVENUE_SQL),
    "revenue_cohorts": (subs.revenue_cohorts, subs.REVENUE_COHORTS_SQL),
    "billing_run": (subs.billing_run, subs.BILLING_RUN_SQL),
    "monthly_metrics": (subs.monthly_metrics, subs.MONTHLY_METRICS_SQL),
    "revenue_bridge": (subs.revenue_bridge, subs.REVENUE_BRIDGE_SQL),
}


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    query, sql = CASES[name]
    assert check(spark, os.path.join(data_dir, sample), query, sql) == []


def _log(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, plan_id smallint, start_date date")


def test_monthly_bills_drift_at_month_end(spark):
    # A plan bought on 31 August bills on the 30th once a shorter month has been passed.
    log = _log(spark, [(1, 0, dt.date(2020, 8, 24)), (1, 1, dt.date(2020, 8, 31))])
    dates = [r.payment_date for r in subs.payments_frame(log).orderBy("payment_order").collect()]
    assert dates == [dt.date(2020, 8, 31), dt.date(2020, 9, 30), dt.date(2020, 10, 30), dt.date(2020, 11, 30),
                     dt.date(2020, 12, 30)]


def test_annual_upgrade_credit_and_stop_before_next_change(spark):
    log = _log(spark, [
        (1, 0, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 1, 8)), (1, 3, dt.date(2020, 3, 8)),
        (2, 0, dt.date(2020, 1, 1)), (2, 2, dt.date(2020, 1, 8)), (2, 3, dt.date(2020, 2, 8)),
        (3, 0, dt.date(2020, 1, 1)), (3, 4, dt.date(2020, 1, 8)),
        (4, 0, dt.date(2020, 12, 1)), (4, 1, dt.date(2020, 12, 8)), (4, 2, dt.date(2021, 1, 3)),
        (4, 2, dt.date(2021, 1, 3)),
    ])
    rows = [(r.customer_id, r.plan_id, r.payment_date, r.amount, r.payment_order)
            for r in subs.payments_frame(log).orderBy("customer_id", "payment_order").collect()]
    assert rows == [
        (1, 1, dt.date(2020, 1, 8), Decimal("9.90"), 1), (1, 1, dt.date(2020, 2, 8), Decimal("9.90"), 2),
        (1, 3, dt.date(2020, 3, 8), Decimal("189.10"), 3),
        (2, 2, dt.date(2020, 1, 8), Decimal("19.90"), 1), (2, 3, dt.date(2020, 2, 8), Decimal("199.00"), 2),
        (4, 1, dt.date(2020, 12, 8), Decimal("9.90"), 1),
    ]


def test_revenue_cohorts_add_up_to_payments(spark, data_dir):
    from pyspark.sql import functions as F

    folder = os.path.join(data_dir, "sf0.001")
    cohorts = subs.revenue_cohorts(spark, folder)
    total = subs.payments_frame(spark.read.parquet(os.path.join(folder, "plan_changes.parquet"))).agg(F.sum("amount")).first()[0]
    assert cohorts.agg(F.sum("revenue")).first()[0] == total
    assert cohorts.filter(F.col("month_number") < 0).count() == 0
