"""States, month-end totals and bills against loops over single days; all rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import states
from tillroll.operators.billing import PLANS, billing_schedule
from tillroll.plans import ledger

DAY, OPEN = dt.timedelta(days=1), dt.date(9999, 12, 31)
TXNS = "customer_id long, txn_date date, txn_type string, txn_amount int"
NODES = "customer_id long, region_id smallint, node_id smallint, start_date date, end_date date"


def date(n):
    return dt.date(2020, 1, 1) + n * DAY


def test_blocks_cover_each_day_once(spark):
    spans = [(date(0), date(0)), (date(3), date(40)), (dt.date(1969, 11, 2), dt.date(1970, 3, 1)), (date(0), dt.date(2031, 5, 5)), (date(5), date(4))]
    df = spark.createDataFrame([(k, *s) for k, s in enumerate([*spans, (date(0), OPEN)])], "k int, a date, b date")
    blocks = df.select("k", F.inline_outer(states.day_blocks(F.col("a"), F.col("b")))).collect()
    epoch = dt.date(1970, 1, 1)
    for k, (a, b) in enumerate(spans):
        days = [16**r.level * r.block + i for r in blocks if r.k == k and r.level is not None for i in range(16**r.level)]
        assert sorted(days) == list(range((a - epoch).days, (b - epoch).days + 1))
    assert sum(r.k == len(spans) for r in blocks) < 100


def test_history_join_equals_comparison_with_every_state(spark):
    """Overlapping, open, empty and repeated states; one key holds most rows, and some rows have no key or time."""
    rng = random.Random(1)
    history = []
    for k in range(60):
        start = rng.randint(0, 900)
        history.append((rng.choice((1, 1, 1, 2, 3)), 1, k, date(start), OPEN if k % 7 == 0 else date(start + rng.randint(-3, 400))))
    facts = [(rng.choice((1, 1, 1, 1, 2, 4)), date(rng.randint(0, 1200)), k) for k in range(500)] + [(None, date(5), 500), (1, None, 501)]
    df = spark.createDataFrame(facts, "customer_id long, d date, n int")
    joined = states.attach_history(df, "customer_id", "d", spark.createDataFrame(history, NODES), "start_date", "end_date", ["node_id"])
    found = lambda c, d: [h for h in history if h[0] == c and d is not None and h[3] <= d <= h[4]]
    want = [(c, d, n, h[2]) for c, d, n in facts for h in found(c, d) or [(0, 0, None)]]
    assert sorted(map(str, map(tuple, joined.collect()))) == sorted(map(str, want))
    days = df.select("customer_id", "d").distinct()
    latest = states.in_force(days, "customer_id", "d", spark.createDataFrame(history, NODES), "start_date", "end_date", ["start_date"])
    for r in latest.collect():
        assert r.start_date == max((h[3] for h in found(r.customer_id, r.d)), default=None)


def _small_ledger(spark, tmp_tables):
    """A made-up history that looks small in its files, with states that never end."""
    nodes = spark.range(2000).selectExpr("id as customer_id", "1S as region_id", "2S as node_id", "date'2020-01-01' as start_date", "date'9999-12-31' as end_date")
    txns = spark.range(2000).selectExpr("id as customer_id", "date'2020-02-03' as txn_date", "'deposit' as txn_type", "5 as txn_amount")
    return tmp_tables(customer_nodes=nodes, bank_txns=txns)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_join_neither_multiplies_nor_collects_states(spark, tmp_tables):
    joined = ledger.node_at_txn(spark, _small_ledger(spark, tmp_tables))
    assert "Generate" not in _plan(joined) and "BroadcastExchange" not in _plan(joined)
    assert joined.filter("node_id = 2").count() == 2000


def test_state_in_force_neither_multiplies_nor_collects_states(spark, tmp_tables):
    root = _small_ledger(spark, tmp_tables)
    days, nodes = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("bank_txns", "customer_nodes"))
    found = states.in_force(days.select("customer_id", "txn_date"), "customer_id", "txn_date", nodes, "start_date", "end_date", ["node_id"])
    assert "Generate" not in _plan(found) and "BroadcastExchange" not in _plan(found)
    assert found.filter("node_id = 2").count() == 2000


def test_node_utilisation_adds_up(spark):
    """Customer 1 holds most rows, customer 2 has no node for a while, and February has no transactions."""
    rng = random.Random(2)
    months = [0, 20, 65, 80, 100]
    txns = [(1 if k % 3 else 2, date(rng.choice(months) + k % 9), rng.choice(("deposit", " Purchase", "gift")), rng.randint(1, 90)) for k in range(300)]
    nodes = [(1, 1, 1, date(0), date(22)), (1, 1, 2, date(23), OPEN), (2, 1, 1, date(0), date(30)), (2, 1, 1, date(70), OPEN)]
    out = ledger.node_utilisation_frame(spark.createDataFrame(txns, TXNS), spark.createDataFrame(nodes, NODES)).collect()
    sign = {"deposit": 1, " Purchase": -1, "gift": 0}
    assert {r.month_start for r in out} == {d.replace(day=1) for _, d, _, _ in txns}
    for month in {r.month_start for r in out}:
        end = (month + 31 * DAY).replace(day=1)
        rows = [r for r in out if r.month_start == month]
        assert sum(r.transactions for r in rows) == sum(month <= d < end for _, d, _, _ in txns)
        assert sum(r.month_end_balance for r in rows) == sum(sign[t] * a for _, d, t, a in txns if d < end)


def test_storage_projection_equals_a_loop_over_days(spark):
    rng = random.Random(3)
    txns = [(c, date(rng.randint(0, 200)), rng.choice(("deposit", "deposit", "withdrawal")), rng.randint(1, 900)) for c in range(12) for _ in range(c)]
    txns = [t for t in txns if not date(60) <= t[1] < date(91)]  # March has no rows
    got = {r.month_start: r for r in ledger.storage_projection_frame(spark.createDataFrame(txns, TXNS)).collect()}
    plain, grown, day, last = dict.fromkeys(range(12), 0), dict.fromkeys(range(12), 0.0), min(t[1] for t in txns).replace(day=1), max(t[1] for t in txns)
    months = 0
    while day.replace(day=1) <= last:
        for c in plain:
            change = sum(a if t == "deposit" else -a for k, d, t, a in txns if k == c and d == day)
            plain[c], x = plain[c] + change, grown[c] + change
            grown[c] = x + max(x, 0) * ledger.DAILY_COMPOUND
        if (day + DAY).day == 1:
            row, months = got[day.replace(day=1)], months + 1
            assert row.storage_plain == sum(max(x, 0) for x in plain.values())
            assert row.storage_with_interest == pytest.approx(sum(max(x, 0) for x in grown.values()), rel=1e-12)
            assert row.storage_with_interest >= row.storage_plain
        day += DAY
    assert len(got) == months


def test_month_end_rules_and_renewals(spark):
    plans = spark.createDataFrame([(1, "monthly", Decimal("9.90"), 1, False, None), (3, "annual", Decimal("99.00"), 12, True, 1),
                                   (5, "quarterly", Decimal("25.00"), 3, False, None)], PLANS)
    log = [(1, 1, dt.date(2020, 1, 31)), (1, 3, dt.date(2020, 5, 5)), (2, 5, dt.date(2019, 11, 30)), (3, 3, dt.date(2020, 2, 29)),
           (3, 4, dt.date(2020, 2, 29)), (4, 1, dt.date(2022, 1, 1))]
    log = spark.createDataFrame(log, "customer_id long, plan_id smallint, start_date date")

    def bills(rule):
        rows = billing_schedule(log, plans, dt.date(2021, 6, 1), rule).orderBy("customer_id", "payment_order").collect()
        return [(r.customer_id, r.payment_date.isoformat(), float(r.amount)) for r in rows]

    annual = [(1, "2020-05-05", 89.1), (1, "2021-05-05", 99.0)]
    assert bills("anchor")[:6] == [(1, "2020-01-31", 9.9), (1, "2020-02-29", 9.9), (1, "2020-03-31", 9.9), (1, "2020-04-30", 9.9), *annual]
    assert bills("drift")[:6] == [(1, "2020-01-31", 9.9), (1, "2020-02-29", 9.9), (1, "2020-03-29", 9.9), (1, "2020-04-29", 9.9), *annual]
    assert [b[1] for b in bills("anchor") if b[0] == 2] == ["2019-11-30", "2020-02-29", "2020-05-30", "2020-08-30", "2020-11-30", "2021-02-28", "2021-05-30"]
    assert [b for b in bills("anchor") if b[0] > 2] == [(3, "2020-02-29", 99.0)]
    with pytest.raises(ValueError):
        billing_schedule(log, plans, dt.date(2021, 6, 1), "first")
