import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.customers import quantile_tiles
from tillroll.operators.history import scd2_store_merge
from tillroll.operators.metrics import percentiles
from tillroll.operators.temporal import sessionize
from tillroll.plans import ledger, models, retail, web
from tillroll.sources.buckets import KeyBuckets


def test_quantile_tiles_equal_ntile(spark):
    rows = [(i, (i * 7919) % 37) for i in range(1, 103)]  # 102 rows, many ties in the value
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    got = quantile_tiles(df, [F.col("v").desc(), F.col("id").asc()], 4, "tile")
    want = df.withColumn("tile", F.ntile(4).over(Window.orderBy(F.col("v").desc(), F.col("id").asc())))
    assert sorted(got.select("id", "tile").collect()) == sorted(want.select("id", "tile").collect())


def test_percentiles_over_all_rows_interpolate_between_ranks(spark):
    import numpy as np

    values = [(i * 7919) % 997 / 4 for i in range(3000)] + [5.0] * 2000 + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    ps = [0.0, 0.1, 0.5, 0.95, 1.0]
    got = percentiles(df, "v", ps, ["a", "b", "c", "d", "e"]).first()
    assert list(got) == pytest.approx(np.percentile([v for v in values if v is not None], [100 * p for p in ps]).tolist())
    assert list(percentiles(df.limit(0), "v", [0.5], ["a"]).first()) == [None]


def test_sessionize_matches_per_key_window(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "odd", "clickstream.parquet")) \
        .filter(F.col("event_time").isNotNull() & F.col("cookie_id").isNotNull())
    got = sessionize(events, "cookie_id", "event_time", 1800, bucket_seconds=600)
    w = Window.partitionBy("cookie_id").orderBy("event_time")
    gap = F.timestamp_diff("SECOND", F.lag("event_time").over(w), F.col("event_time"))
    starts = events.withColumn("_s", F.when(gap.isNull() | (gap > 1800), F.col("event_time")))
    want = starts.withColumn("session_start", F.last("_s", True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cols = ["cookie_id", "visit_id", "event_time", "sequence_number", "session_start"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_sessions_split_exactly_at_thirty_minutes(spark):
    t0 = dt.datetime(2020, 1, 1, 23, 50)
    # made-up events: a gap of exactly 30 minutes stays in, 30 minutes and 1 second starts a new session
    rows = [("c", "v1", t0), ("c", "v1", t0 + dt.timedelta(minutes=30)),
            ("c", "v2", t0 + dt.timedelta(minutes=60, seconds=1)), ("c", "v2", t0 + dt.timedelta(minutes=60, seconds=1))]
    df = spark.createDataFrame(rows, "cookie_id string, visit_id string, event_time timestamp_ntz")
    starts = sorted(r.session_start for r in sessionize(df, "cookie_id", "event_time", 1800).collect())
    assert starts == [t0, t0, t0 + dt.timedelta(minutes=60, seconds=1), t0 + dt.timedelta(minutes=60, seconds=1)]


def test_frequent_itemsets_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "basket_lines.parquet")).collect()
    baskets = {}
    for r in lines:
        if r.txn_id is not None and r.prod_id is not None:
            baskets.setdefault(r.txn_id, set()).add(r.prod_id)
    counts = Counter()
    for items in baskets.values():
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(sorted(items), k))
    need = -(-len(baskets) // 100)
    want = {k: v for k, v in counts.items() if v >= need}
    got = {tuple(r["items"]): r["support_txns"] for r in retail.frequent_itemsets(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_product_reach_within_stated_error(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    got = {r.prod_id: r.approx_txns for r in retail.product_reach_approx(spark, folder).collect()}
    exact = {r.prod_id: r.n for r in spark.read.parquet(os.path.join(folder, "basket_lines.parquet"))
             .filter("prod_id is not null").groupBy("prod_id").agg(F.count_distinct("txn_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 1000:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.10 * n


def test_daily_unique_cookies_within_stated_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.event_date: r for r in web.daily_unique_cookies_approx(spark, folder).collect()}
    exact = (spark.read.parquet(os.path.join(folder, "clickstream.parquet")).filter("event_time is not null")
             .groupBy(F.to_date("event_time").alias("d"))
             .agg(F.count_distinct("cookie_id").alias("c"), F.count_distinct("visit_id").alias("v")).collect())
    assert len(got) == len(exact)
    for r in exact:
        for est, n in ((got[r.d].approx_cookies, r.c), (got[r.d].approx_visits, r.v)):
            assert est == n if n <= 1000 else abs(est - n) <= 0.10 * n


def test_balance_percentiles_have_stated_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    balances = {}
    for r in ledger.closing_balances(spark, folder).collect():
        balances.setdefault(r.month_start, []).append(r.closing_balance)
    for row in ledger.balance_percentiles_approx(spark, folder).collect():
        values = balances[row.month_start]
        n = len(values)
        for p, v in ((0.5, row.p50_balance), (0.9, row.p90_balance), (0.99, row.p99_balance)):
            assert v in values
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x < v for x in values) <= (p + 0.01) * n


def test_daily_interest_matches_day_by_day_loop(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    txns = spark.read.parquet(os.path.join(folder, "bank_txns.parquet")).collect()
    rate = 1.06 ** (1 / 365) - 1
    per = {}
    for r in txns:
        t = (r.txn_type or "").strip().lower()
        sign = 1 if t == "deposit" else -1 if t in ("withdrawal", "purchase") else 0
        per.setdefault(r.customer_id, Counter())[r.txn_date] += sign * r.txn_amount
    got = {r.customer_id: r for r in ledger.daily_interest_accrual(spark, folder).collect()}
    assert set(got) == set(per)
    for cid, amounts in list(per.items())[:200]:
        day, b, total = min(amounts), 0.0, 0.0
        while day <= dt.date(2020, 4, 30):
            x = b + amounts.get(day, 0)
            i = max(x, 0.0) * rate
            b, total, day = x + i, total + i, day + dt.timedelta(days=1)
        assert got[cid].interest == pytest.approx(total, rel=1e-9, abs=1e-9)
        assert got[cid].final_balance == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_scd2_merge_closes_and_opens_rows_once(spark, tmp_path):
    cur = dt.date(9999, 12, 31)
    history = spark.createDataFrame([
        (1, 1, 3, dt.date(2020, 1, 1), dt.date(2020, 1, 10)), (1, 1, 4, dt.date(2020, 1, 11), cur),
        (2, 2, 5, dt.date(2020, 6, 1), cur)],
        "customer_id bigint, region_id smallint, node_id smallint, start_date date, end_date date")
    changes = spark.createDataFrame([(1, dt.date(2020, 1, 11), 5, dt.date(2020, 5, 1)),
                                     (2, dt.date(2020, 6, 1), 1, dt.date(2020, 6, 2))],
                                    "customer_id bigint, start_date date, node_id smallint, effective_date date")
    store = str(tmp_path / "nodes")
    want = sorted([
        (1, 1, 3, dt.date(2020, 1, 1), dt.date(2020, 1, 10)), (1, 1, 4, dt.date(2020, 1, 11), dt.date(2020, 4, 30)),
        (1, 1, 5, dt.date(2020, 5, 1), cur), (2, 2, 5, dt.date(2020, 6, 1), dt.date(2020, 6, 1)),
        (2, 2, 1, dt.date(2020, 6, 2), cur)])
    for _ in range(2):  # running the same merge again changes nothing
        merged = scd2_store_merge(spark, history, changes, store, "0001", key="customer_id", carry=["region_id"],
                                  value="node_id", current_end=cur)
        assert sorted(tuple(r) for r in merged.collect()) == want


def test_purchase_model_beats_chance_on_holdout(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = models.purchase_propensity(spark, os.path.join(data_dir, "sf0.01")).filter("holdout")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="purchased").evaluate(
        scored.withColumn("purchased", F.col("purchased").cast("double")))
    assert auc > 0.6


def test_churn_model_beats_chance_on_holdout(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    held = models.churn_holdout_rows(spark, os.path.join(data_dir, "sf0.01"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="churned").evaluate(held)
    assert auc > 0.55


def test_merge_leaves_other_buckets_alone(spark, tmp_path):
    """Forty made-up customers; a second merge moves one of them, and only its bucket gets a new version."""
    cur, folder = dt.date(9999, 12, 31), str(tmp_path / "nodes")
    history = spark.createDataFrame([(k, 1, 1, dt.date(2020, 1, 1), cur) for k in range(40)] + [(None, 1, 1, None, None)],
                                    "customer_id bigint, region_id smallint, node_id smallint, start_date date, end_date date")
    rest = dict(key="customer_id", carry=["region_id"], value="node_id", current_end=cur)

    def move(batch, customers, since):
        changes = spark.createDataFrame([(k, since, 2, dt.date(2020, 5, int(batch))) for k in customers],
                                        "customer_id bigint, start_date date, node_id smallint, effective_date date")
        return scd2_store_merge(spark, history, changes, folder, batch, **rest)

    assert move("0001", [7, 8], dt.date(2020, 1, 1)).count() == 43
    store = KeyBuckets(spark, folder + "/current", "customer_id", history.schema)
    before = store.heads()
    merged = move("0002", [7], dt.date(2020, 5, 1))
    after = store.heads()
    assert [v for n, v in after.items() if before[n] != v] == ["0002"] and before.keys() == after.keys()
    assert merged.count() == 44 and merged.filter(F.col("end_date") == cur).count() == 40
    assert store.read(store.heads("0001")).filter("customer_id = 7").first().start_date == dt.date(2020, 5, 1)
