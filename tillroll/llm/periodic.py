"""Runs of words that repeat with one period, such as a sentence said over and over.

A run with period p is a stretch in which words p apart are equal.  If it is at least
four periods long, that holds at 3p places in a row or more, so one of them lies on a grid of
step 3p.  Asking at all grid places of all periods how far the equal words go on, ahead and back,
finds every run; the grids of n words have about n/3 * ln(n) places together.

How far two places agree is found without sorting all suffixes.  Only places whose
number falls into a difference cover are sorted.  From any two places the same few
words lead to two such places, and from there a sparse table of shared lengths answers at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import keyed_texts, map_texts

#: Every number below 31 is the difference of two of these, modulo 31.
COVER, MODULUS = (1, 5, 11, 24, 25, 27), 31

#: Least length of a run, in periods and in words.
PERIODS, WORDS = 4, 6

_GRID = 2_000_000


def agreeing(words: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``left`` and ``right`` on are equal, ``most`` at most."""
    equal = np.zeros(len(left), np.int64)
    open_ = np.flatnonzero(most > 0)
    while len(open_):
        at = equal[open_]
        open_ = open_[words[left[open_] + at] == words[right[open_] + at]]
        equal[open_] += 1
        open_ = open_[equal[open_] < most[open_]]
    return equal


class Extensions:
    """Length of the longest common prefix of any two suffixes of ``words``, which holds its last word once only."""

    def __init__(self, words: np.ndarray):
        self.words = words
        shift = np.zeros(MODULUS, np.int64)
        for a in COVER:
            for b in COVER:
                shift[(b - a) % MODULUS] = a
        self.shift = shift

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Number of every cover place, rank of its suffix, and the sparse table over neighbours' shared blocks.

        A suffix is read in blocks of ``MODULUS`` words, so the next block starts at a cover place too.
        """
        places = np.flatnonzero(np.isin(np.arange(len(self.words)) % MODULUS, COVER))
        number = np.full(len(self.words) + MODULUS, len(places))
        number[places] = np.arange(len(places))
        padded = np.r_[self.words, np.full(MODULUS, self.words.min() - 1)].astype(np.int32)
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, MODULUS)[places])
        rank = np.unique(blocks.view(np.dtype((np.void, 4 * MODULUS))).ravel(), return_inverse=True)[1].astype(np.int64)
        follower = np.r_[number[places + MODULUS], len(places)]
        ranks, followers = [np.r_[rank, -1]], [follower]
        while ranks[-1].max(initial=0) + 1 < len(places):
            rank, follower = ranks[-1], followers[-1]
            both = rank[:-1] * (len(places) + 1) + rank[follower[:-1]] + 1
            ranks.append(np.r_[np.unique(both, return_inverse=True)[1], -1])
            followers.append(follower[follower])
        order = np.argsort(ranks[-1][:-1])
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, len(order) - 1), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = np.flatnonzero((ranks[level][a] == ranks[level][b]) & (a != b))
            shared[same] += 1 << level
            a[same], b[same] = followers[level][a[same]], followers[level][b[same]]
        table = [shared]
        while 2 << (len(table) - 1) <= len(shared):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return number, ranks[-1], table

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The length for every pair of different places."""
        ahead = (self.shift[(right - left) % MODULUS] - left) % MODULUS
        equal = agreeing(self.words, left, right, ahead)
        far = np.flatnonzero(equal == ahead)
        if len(far):
            number, rank, table = self._sorted
            a, b = rank[number[left[far] + ahead[far]]], rank[number[right[far] + ahead[far]]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            blocks = np.zeros(len(far), np.int64)
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                blocks[at] = np.minimum(table[k][low[at]], table[k][high[at] - (1 << k)])
            equal[far] += blocks * MODULUS
            equal[far] += agreeing(self.words, left[far] + equal[far], right[far] + equal[far], np.full(len(far), MODULUS))
        return equal


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Place and period of all grid places of texts that begin at ``starts``, some at a time."""
    periods = np.where(sizes >= WORDS, sizes // PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (PERIODS - 1) * period
    count = -(-(sizes[text] - period) // step)
    total = np.cumsum(count)
    edges = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, _GRID), side="right")
    for a, b in zip(edges, [*edges[1:], len(count)]):
        part = slice(a, b)
        nth = np.arange(count[part].sum()) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        yield np.repeat(starts[text[part]], count[part]) + nth * np.repeat(step[part], count[part]), np.repeat(period[part], count[part])


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array and where each begins; before, between and after them stand numbers that occur once."""
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes + 1) - sizes
    words = np.empty(starts[-1] + sizes[-1] + 1, np.int64)
    words[np.r_[0, starts + sizes]] = -1 - np.arange(len(texts) + 1)
    for start, text in zip(starts, texts):
        words[start : start + len(text)] = text
    return words, starts


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """``start, length, period`` of the runs of every text, given as numbers that stand for words."""
    if not texts:
        return []
    words, starts = _joined(texts)
    sizes = np.array([len(x) for x in texts])
    found = [np.zeros((0, 3), np.int64)]
    ahead, back = Extensions(words), Extensions(words[::-1])
    for place, period in _grid(starts, sizes):
        hit = words[place] == words[place + period]
        place, period = place[hit], period[hit]
        after = ahead.lengths(place, place + period)
        before = back.lengths(len(words) - place - period, len(words) - place)
        length = before + after + period
        long = length >= np.maximum(WORDS, PERIODS * period)
        found.append(np.unique(np.stack([place - before, length, period], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run with period p has 2p and 3p as well; the smallest comes first.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by one space, with the first period of every run only."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)] if len(runs) else words).decode()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed``: the periodic runs of every text, and the text without their repeats.

    Words are what stands between spaces, tabs and line ends.  ``runs`` has ``start`` (a word's number, from 0),
    ``length`` and the smallest ``period`` of every stretch that is at least four periods and six words long and that
    no neighbouring word extends, by start, then period.  ``collapsed`` joins the words by one space and
    keeps the first period of a run.  Null and empty texts have no runs; rows with equal ids stay apart.
    """

    def work(ids: list, texts: list) -> dict:
        split = [x.encode().split() for x in texts]
        number: dict = {}
        runs = find_runs([np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)) for words in split])
        flat = np.concatenate(runs)
        offsets = pa.array(np.r_[0, np.cumsum([len(x) for x in runs])].astype(np.int32))
        fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], ["start", "length", "period"])
        return {"doc_id": pa.array(ids, pa.int64()), "runs": pa.ListArray.from_arrays(offsets, fields),
                "collapsed": pa.array([collapsed(w, r) for w, r in zip(split, runs)], pa.string())}

    return map_texts(keyed_texts(docs, id_col, text_col), work, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def longest(runs: str) -> Column:
    """The longest run of a list; of equally long ones the first, then the one with the smallest period."""
    first = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(first.isNotNull(), F.struct((-first["start"]).alias("start"), first["length"].alias("length"), (-first["period"]).alias("period")))
