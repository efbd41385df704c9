"""Periodic runs against a brute-force version; all texts are made up."""

import random

import numpy as np
import pytest

from tillroll.llm import periodic


def brute_force(words):
    """``start, length, period`` of every run, by comparing all words for all periods."""
    runs = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for k in range(len(words) - p + 1):
            if k == len(words) - p or words[k] != words[k + p]:
                if k - start + p >= max(6, 4 * p):
                    runs.setdefault((start, k - start + p), p)
                start = k + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        unit = [rng.randint(0, 3) for _ in range(rng.choice((1, 2, 3, 5, 8, 40)))]
        words += (unit * rng.randint(1, 12))[: rng.randint(1, 400)]
    return words


def test_runs_equal_brute_force(monkeypatch):
    rng = random.Random(8)
    texts = [made_up_words(rng) for _ in range(150)] + [[], [1], [1] * 5, [1] * 6, [1, 2] * 4, [7] * 3000]
    for grid in (periodic._GRID, 50):
        monkeypatch.setattr(periodic, "_GRID", grid)
        got = periodic.find_runs([np.array(t, np.int64) for t in texts])
        assert [[tuple(r) for r in runs.tolist()] for runs in got] == [brute_force(t) for t in texts]


def test_shared_lengths_equal_comparison():
    rng = np.random.default_rng(3)
    words = np.r_[np.tile(rng.integers(0, 3, 50), 12), rng.integers(0, 2, 300), -1]
    left, right = rng.integers(0, 900, (2, 3000))
    left, right = left[left != right], right[left != right]
    want = [next(k for k in range(len(words)) if words[a + k] != words[b + k]) for a, b in zip(left, right)]
    assert periodic.Extensions(words).lengths(left, right).tolist() == want


def test_every_difference_is_covered():
    assert {(a - b) % periodic.MODULUS for a in periodic.COVER for b in periodic.COVER} == set(range(periodic.MODULUS))


def test_texts_lose_their_repeats(spark):
    rows = [(1, "so  it goes\ton and on\nand on and on and on and on."), (2, None), (3, ""), (3, " buy now" * 5000 + " end"), (None, "é\u00a0x é\u00a0x " * 4),
            (4, "no repeats here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(3)
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic.periodic_runs(docs).collect()}
    assert got == {(1, "so it goes on and on."): [(3, 10, 2)], (2, ""): [], (3, ""): [], (3, "buy now end"): [(0, 10000, 2)],
                   (None, "é\u00a0x"): [(0, 8, 1)], (4, "no repeats here"): []}
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
