"""Encode texts into sentence pieces as sentencepiece does, and decode them.

The pieces form an Aho-Corasick automaton over UTF-8 bytes.  One pass over a
word follows the automaton; at each position the output links name every piece
that ends there.  In a unigram model each relaxes the best score up to that
position.  In a BPE model scores are the order of merges, and exactly one piece
is right: the one that merging leaves apart from the piece before it.  All new
words of a slice of documents advance together, one byte per step.
No piece joins text across the start of a space, so a text's segmentation is
that of its words in a row.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import Lookup, Shared, one_by_one, split

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}| *[^ {SPACE}]+| +")
_NORMAL, _BYTE = 1, 6
#: Below the worst piece by this much, as sentencepiece scores a character without a piece.
_UNKNOWN_PENALTY = 10.0
_BPE = 2
_JUDGED_BITS = 20
#: Ids of words that a worker remembers from slice to slice at most.
_REMEMBERED = 1_000_000


def _read(model_file: str):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    return model


def read_pieces(model_file: str) -> list[tuple[str, float, int]]:
    """``(piece, score, type)`` by id, from a sentencepiece model with byte pieces and no normalisation."""
    return [(p.piece, p.score, p.type) for p in _read(model_file).pieces]


class Merges:
    """The merges of a BPE model: any two neighbours that form a piece, best score first, then from the left."""

    def __init__(self, pieces: list[tuple[str, float, int]]):
        self.ids = {p: k for k, (p, _, kind) in enumerate(pieces) if kind == _NORMAL}
        self.scores = [s for _, s, _ in pieces]
        self.count = len(pieces)
        # When a piece is made, and of which two; single characters are there from the start.
        self.turn = np.full(self.count, -1)
        self.left, self.right = np.arange(self.count), np.arange(self.count)
        keys, made = [], []
        for turn, (piece, k) in enumerate(sorted(self.ids.items(), key=lambda x: (-self.scores[x[1]], x[1]))):
            if len(piece) == 1:
                continue
            self.turn[k] = turn
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    keys.append(a * self.count + b)
                    made.append(turn)
            if piece.strip(SPACE):
                parts, last = self.merge(piece)
                if len(parts) != 1 or last[2] > min(self.scores[last[0]] if len(pieces[last[0]][0]) > 1 else np.inf,
                                                    self.scores[last[1]] if len(pieces[last[1]][0]) > 1 else np.inf):
                    raise ValueError(f"piece {piece!r} does not follow from earlier merges")
                self.left[k], self.right[k] = last[:2]
        # Pairs judged before, each as twice its key plus the answer, at a place that its hash gives.
        self.judged = np.full(1 << _JUDGED_BITS, -1)
        self.pairs, self.made = Lookup(np.array(keys, np.int64)), np.array([*made, np.iinfo(np.int64).max])

    def merge(self, word: str) -> tuple[list[str], tuple[int, int, float] | None]:
        """The pieces and unknown characters of a word, merged one by one, and the last merge: both ids and its score."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        waiting: list[tuple[float, int, str, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (k := self.ids.get(parts[a] + parts[b])) is not None:
                heapq.heappush(waiting, (-self.scores[k], a, parts[a], parts[b]))

        for a in range(len(word) - 1):
            offer(a, a + 1)
        last = None
        while waiting:
            score, a, x, y = heapq.heappop(waiting)
            b = after[a]
            if parts[a] != x or b >= len(parts) or parts[b] != y:
                continue
            last = (self.ids.get(x, 0), self.ids.get(y, 0), -score)
            parts[a], parts[b], after[a] = x + y, None, after[b]
            if after[a] < len(parts):
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [p for p in parts if p is not None], last

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces ends with these two."""
        keys = left * self.count + right
        place = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _JUDGED_BITS)
        found = self.judged[place]
        new = np.flatnonzero(found >> 1 != keys)
        if len(new):
            found[new] = 2 * keys[new] + self._judge(left[new], right[new])
            self.judged[place[new]] = found[new]
        return (found & 1).astype(bool)

    def _judge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``apart``, worked out.

        Merges are undone, the latest first.  If the neighbours at the border form a
        piece whose turn came before the merge undone last, they would have been joined.
        """
        out, rows = np.ones(len(left), bool), np.arange(len(left))
        limit = np.full(len(left), np.iinfo(np.int64).max)
        while len(rows):
            joined = self.made[self.pairs.find(left * self.count + right)] < limit
            out[rows[joined]] = False
            a, b = self.turn[left], self.turn[right]
            on = ~joined & (np.maximum(a, b) >= 0)
            rows, left, right, a, b = rows[on], left[on], right[on], a[on], b[on]
            undo_right = b >= a  # of two equal merges the left one comes first
            limit = np.where(undo_right, b + 1, a)
            left, right = np.where(undo_right, left, self.right[left]), np.where(undo_right, self.left[right], right)
        return out


class Automaton:
    """Aho-Corasick automaton of the pieces, as arrays that step many words at once."""

    def __init__(self, pieces: list[tuple[str, float, int]], merges: Merges | None = None):
        self.merges = merges
        self.forget()
        words = [(p.encode(), k, s) for k, (p, s, kind) in enumerate(pieces) if kind == _NORMAL]
        self.byte_ids = np.full(256, -1)
        for k, (p, _, kind) in enumerate(pieces):
            if kind == _BYTE:
                self.byte_ids[int(p[3:5], 16)] = k
        self.unknown = min((s for _, _, s in words), default=0.0) - _UNKNOWN_PENALTY
        children: list[dict[int, int]] = [{}]
        piece, score, length = [-1], [0.0], [0]
        for data, k, s in words:
            node = 0
            for b in data:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    piece.append(-1)
                    score.append(0.0)
                    length.append(0)
                node = children[node][b]
            piece[node], score[node], length[node] = k, s, len(data)
        self.piece, self.score, self.length = np.array(piece), np.array(score), np.array(length)
        self.next = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
        fail, self.output = np.zeros(len(children), np.int32), np.zeros(len(children), np.int32)
        self.piece_length = np.zeros(len(pieces), np.int64)
        for data, k, _ in words:
            self.piece_length[k] = len(data)
        level = []
        for b, child in children[0].items():
            self.next[0, b] = child
            level.append(child)
        while level:
            below = []
            for node in level:
                # The nearest shorter suffix that is a piece; 0 ends the chain.
                self.output[node] = fail[node] if piece[fail[node]] >= 0 else self.output[fail[node]]
                self.next[node] = self.next[fail[node]]
                for b, child in children[node].items():
                    fail[child] = self.next[fail[node], b]
                    self.next[node, b] = child
                    below.append(child)
            level = below
        self.first = np.where(self.piece >= 0, np.arange(len(children)), self.output)

    def forget(self) -> None:
        """Start with no words; the bare character ``SPACE`` has its bytes, since its piece stands for a space."""
        self.index: dict[str, int] = {}
        self.ids, self.sizes, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merged(self, word: str) -> list[int]:
        """Ids of one word, merged step by step."""
        known = self.merges.ids
        return list(chain.from_iterable([known[p]] if p in known else self.byte_ids[list(p.encode())] for p in self.merges.merge(word)[0]))

    def best(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the right segmentation of every word, in a row, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        width, n = int(sizes[0]), len(words)
        # One row per position, one column per word, longest first: the words still running are a prefix.
        text = np.zeros((n, width + 1), np.uint8)
        text[np.arange(width + 1) < sizes[:, None]] = np.frombuffer(b"".join([words[k] for k in order]), np.uint8)
        text = np.ascontiguousarray(text.T)
        total = np.full((width + 1, n), -np.inf)
        total[0] = 0.0
        came = np.zeros((width + 1, n), np.int32)  # the last piece of the best path, or -length of a character without one
        state, began = np.zeros(n, np.int32), np.zeros(n, np.int64)
        live_at = np.searchsorted(-sizes, -np.arange(width), "left")
        for at in range(width):
            live = live_at[at]
            b = text[at, :live]
            began[:live][(b & 0xC0) != 0x80] = at
            state = self.next[state[:live], b]
            node = self.first[state]
            rows = np.flatnonzero(node)
            node = node[rows]
            score_here, came_here = total[at + 1], came[at + 1]
            while self.merges and len(rows):
                start = at + 1 - self.length[node]
                piece, last = self.piece[node], came[start, rows]
                fits = total[start, rows] > -np.inf
                check = np.flatnonzero(fits & (start > 0) & (last >= 0))
                fits[check] = self.merges.apart(last[check].astype(np.int64), piece[check])
                score_here[rows[fits]] = 0.0
                came_here[rows[fits]] = piece[fits]
                node = self.output[node]
                more = ~fits & (node > 0)
                rows, node = rows[more], node[more]
            while len(rows):
                score = total.take((at + 1 - self.length[node]) * n + rows) + self.score[node]
                better = score > score_here[rows]
                at_better = rows[better]
                score_here[at_better] = score[better]
                came_here[at_better] = self.piece[node[better]]
                node = self.output[node]
                more = node > 0
                rows, node = rows[more], node[more]
            bare = np.flatnonzero(score_here[:live] == -np.inf)  # no piece ends here
            bare = bare[(text[at + 1, bare] & 0xC0) != 0x80]
            score_here[bare] = total[began[bare], bare] + self.unknown
            came_here[bare] = began[bare] - at - 1
        ids = np.full((n, width), -1, np.int32)  # at the position where a piece begins
        rows, at = np.arange(n), sizes.copy()
        while len(rows := rows[at[rows] > 0]):
            step = came[at[rows], rows]
            known = step >= 0
            at[rows] -= np.where(known, self.piece_length[np.maximum(step, 0)], -step)
            ids[rows[known], at[rows[known]]] = step[known]
            for k in range(4):
                rest = rows[-step > k]
                ids[rest, at[rest] + k] = self.byte_ids[text[at[rest] + k, rest]]
        back = np.empty_like(order)
        back[order] = np.arange(n)
        ids = ids[back]
        return ids[ids >= 0], (ids >= 0).sum(axis=1)


def _encode_words(automaton: Automaton, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of different words in a row, and how many each has."""
    data = [w.replace(" ", SPACE).encode() for w in words]
    widths = np.fromiter(map(len, data), np.int64, len(data)) // 16
    sizes, starts, flat, end = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64), [], 0
    for k, word in enumerate(words):
        # The character itself, and runs of spaces, whose pieces share one score and so have no order of their own.
        alone = automaton.byte_ids[list(SPACE.encode())] if word == SPACE else automaton.merged(data[k].decode()) if automaton.merges and word[:2] == "  " else None
        if alone is not None:
            widths[k], sizes[k], starts[k] = -1, len(alone), end
            flat.append(np.asarray(alone, np.int32))
            end += len(alone)
    for width in range(int(np.ceil(np.log2(widths.max() + 2))) + 1):  # words of like length together
        group = np.flatnonzero((widths >= 2**width - 1) & (widths < 2 ** (width + 1) - 1))
        if len(group):
            ids, sizes[group] = automaton.best([data[k] for k in group])
            starts[group] = end + np.cumsum(sizes[group]) - sizes[group]
            flat.append(ids)
            end += len(ids)
    ends = np.cumsum(sizes)
    return np.concatenate(flat)[np.arange(end) + np.repeat(starts + sizes - ends, sizes)], sizes


def encode_texts(automaton: Automaton, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the number of each; a null or empty text has none."""
    found = [_WORDS.findall(" " + text) if text else [] for text in texts]
    every = list(chain.from_iterable(found))
    if not every:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    if len(automaton.ids) > _REMEMBERED:
        automaton.forget()
    index = automaton.index
    new = [w for w in dict.fromkeys(every) if w not in index]
    if new:
        index.update(zip(new, range(len(index), len(index) + len(new))))
        ids, sizes = _encode_words(automaton, new)
        automaton.starts = np.concatenate([automaton.starts, len(automaton.ids) + np.cumsum(sizes) - sizes])
        automaton.sizes = np.concatenate([automaton.sizes, sizes])
        automaton.ids = np.concatenate([automaton.ids, ids])
    codes = np.fromiter(map(index.__getitem__, every), np.int64, len(every))
    picked = automaton.sizes[codes]
    ends = np.cumsum(picked)
    out = automaton.ids[np.arange(ends[-1]) + np.repeat(automaton.starts[codes] + picked - ends, picked)]
    ends = np.concatenate([[0], ends])
    edges = np.concatenate([[0], np.cumsum([len(x) for x in found])])
    return out.astype(np.int32), ends[edges[1:]] - ends[edges[:-1]]


def decoder(pieces: list[tuple[str, float, int]]):
    """A function from ids to text, the inverse of encoding; control pieces and unknown ids give nothing."""
    table = [bytes([int(p[3:5], 16)]) if kind == _BYTE else p.replace(SPACE, " ").encode() if kind == _NORMAL else b""
             for p, _, kind in pieces]

    def decode(ids: list[int] | None) -> str | None:
        if ids is None:
            return None
        return b"".join([table[k] for k in ids if k is not None and 0 <= k < len(table)]).decode(errors="replace")[1:]

    return decode


#: Characters whose distinct words are walked together.
_SLICE = 1_000_000


def with_piece_ids(docs: DataFrame, model_file: str, out: str, text_col: str = "text", restored: str | None = None) -> DataFrame:
    """Add ``out``, the piece ids of the text; a null text gives null, an empty one an empty array.

    With ``restored``, a column of that name tells whether decoding the ids gives the text back.
    """
    docs = docs.drop(out, *([restored] if restored else []))
    bpe = _read(model_file).trainer_spec.model_type == _BPE
    tools = Shared(docs.sparkSession, read_pieces(model_file), lambda pieces: (Automaton(pieces, Merges(pieces) if bpe else None), decoder(pieces)))
    fields = [T.StructField(out, T.ArrayType(T.IntegerType()))] + ([T.StructField(restored, T.BooleanType())] if restored else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, decode = tools.get()
        for batch in batches:
            column = batch.column(text_col)
            for part in split(pc.fill_null(pc.binary_length(column), 0).to_numpy(), _SLICE):
                rows = batch.slice(part.start, part.stop - part.start)
                texts = rows.column(text_col).to_pylist()
                ids, sizes = encode_texts(automaton, texts)
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()), mask=pa.array([x is None for x in texts]))
                new = [ids] + ([pa.array([decode(x) == text for x, text in zip(one_by_one(ids), texts)])] if restored else [])
                yield pa.RecordBatch.from_arrays(rows.columns + new, names=rows.schema.names + [f.name for f in fields])

    return docs.mapInArrow(encode, T.StructType(docs.schema.fields + fields))


def with_decoded(encoded: DataFrame, model_file: str, ids_col: str, out: str) -> DataFrame:
    """Add ``out``, the text that the piece ids stand for."""
    to_text = Shared(encoded.sparkSession, read_pieces(model_file), decoder)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([to_text.get()(x) for x in one_by_one(ids)], pa.string())

    return encoded.withColumn(out, F.arrow_udf(decode, "string")(F.col(ids_col)))
