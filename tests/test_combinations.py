"""Item combinations and points against counting by hand; all baskets and rules are made up."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from math import prod

import pytest

from tillroll.operators.baskets import item_combinations
from tillroll.plans import loyalty


@pytest.mark.parametrize("k", [2, 3, 4, 5])
def test_combinations_equal_brute_force(spark, k):
    rng = random.Random(k)
    baskets = {b: rng.choices("abcdefg", k=rng.randint(0, 9)) for b in range(40)}
    df = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items] + [(None, "a"), (1, None)], "basket int, item string")
    for distinct, least in ((False, 1), (True, 1), (False, 4)):
        combos, found = Counter(), Counter()
        for items in baskets.values():
            lines = Counter(items)
            for chosen in combinations(sorted(lines), k):
                found[chosen] += 1
                combos[chosen] += 1 if distinct else prod(lines[i] for i in chosen)
        want = {c: (combos[c], n) for c, n in found.items() if n >= least}
        got = item_combinations(df, "basket", "item", k, distinct_items=distinct, min_baskets=least).collect()
        assert {tuple(r["items"]): (r.combos, r.baskets) for r in got} == want


def test_highest_rule_counts_once(spark):
    day = lambda n: dt.date(2020, 1, n)
    lines = spark.createDataFrame([(1, day(n), c, 1.0, 2.0) for n, c in ((1, "A"), (3, "A"), (3, "B"), (9, "B"), (10, "B"), (20, "A"), (20, "B"))],
                                  "customer_id long, order_date date, category string, quantity double, price double")
    members = spark.createDataFrame([(1, day(3))], "customer_id long, join_date date")
    rules = [(1, "A", None, 2, None, None), (2, None, 7, 3, None, None), (3, None, None, 5, day(20), day(21)), (4, "A", None, 2, None, None)]
    statement = loyalty.points_statement(lines, members, spark.createDataFrame(rules, loyalty.RULES)).collect()
    assert [tuple(r) for r in statement] == [(1, day(1), 12.0, 20.0 * (3 + 3 + 3 + 1 + 5 + 5), 400.0)]
    none = loyalty.points_statement(lines, members, spark.createDataFrame([], loyalty.RULES)).first()
    assert none.points == 120.0
