"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, chat turns and keys below are made up for these tests.
"""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, decontaminate, language_model, neighbours, pieces, quality, repeats, simhash, token_counts

DOCS = "doc_id long, text string, lang string, score double"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def made_up_texts(n=60, seed=1):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("th", "er", "on", "an", "re", "é", "st")) for _ in range(rng.randint(1, 4)))
    return [" ".join(word() for _ in range(rng.randint(5, 120))) + rng.choice(("", ".\n", " ")) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, nulls, empty texts, repeated rows, a very long word; ``score`` clashes with output names."""
    texts = made_up_texts()
    texts += [texts[0], texts[1] + " end", "x " + texts[2], None, None, "", "   ", "one", "a" * 3000, "double  space \t tab", "日本語 ▁ text"]
    rows = [(k, t, "en", 1.0) for k, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None), (5, "another text under a used id", "en", None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_librarys(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    special = odd_docs.sparkSession.createDataFrame([(99, "a <|endoftext|> b<|endoftext|>c  d", "en", 0.0)], DOCS)
    docs = odd_docs.union(special)
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in docs.collect())
    got = token_counts.token_counts(docs, path).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)
    assert token_counts.token_counts(no_docs, path).count() == 0


def test_piece_encoding_round_trip_and_best_segmentation(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    encoded = pieces.with_decoded(pieces.with_piece_ids(odd_docs, path, "ids"), path, "ids", "back")
    assert encoded.filter(~F.col("text").eqNullSafe(F.col("back"))).count() == 0
    assert pieces.with_piece_ids(odd_docs, path, "ids", restored="same").filter("same").count() == odd_docs.count()
    assert pieces.with_piece_ids(no_docs, path, "ids").count() == 0
    # The library's own best-path encoder over the same pieces; extreme scores would cost it precision.
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = max(piece.score, -60000.0)
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    automaton = pieces.Automaton([(p.piece, p.score, p.type) for p in model.pieces])
    words = sorted({w for t in made_up_texts() for w in t.split()})
    ids, sizes = pieces.encode_texts(automaton, words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode(w) for w in words]


def test_piece_ids_equal_the_librarys(odd_docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    more = ["des international organisations", "aaaaa banana " + " " * 77 + "x" + " " * 9, "def f(x):\n        return  x\n"]
    docs = odd_docs.filter("text is not null and text not like '%▁%'").select("text").union(odd_docs.sparkSession.createDataFrame([(t,) for t in more], "text string"))
    for row in pieces.with_piece_ids(docs, path, "ids").collect():
        assert row.ids == library.encode(row.text)


def test_simhash_components_equal_brute_force(spark, no_docs):
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(50)]
    for _ in range(500):  # chains and crowds of near codes
        codes.append(rng.choice(codes) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    codes = sorted({c - (1 << 64) if c >> 63 else c for c in codes})
    from tillroll.llm.components import connected_components

    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "code long"), 4)
    root = {r.node: r.root for r in connected_components(links).collect()}
    bits = np.array(codes).view(np.uint64)
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4):
            a, b = label[i], label[j]
            if a != b:
                label = [min(a, b) if x in (a, b) else x for x in label]
    assert [root.get(c, c) for c in codes] == [codes[x] for x in label]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_duplicates_keep_one_row_of_each_component(odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {63}
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # The text under the used id 5 is a document of its own, beside the component that id 5 names.
    assert kept.count() == len({r.component_id for r in found}) + 1
    assert kept.filter("text = 'another text under a used id'").count() == 1


def test_repeats_equal_brute_force(spark, no_docs):
    texts = made_up_texts(40, seed=5)
    texts += [texts[0][:150] + texts[1][20:170] + texts[0][:150], "ab" * 300, "a" * 500, texts[7], texts[7], None, "", "é" * 80, texts[8][:99]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            gone[start : start + 100] |= part in seen
            seen.add(part)
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(data) else 0
        want[k] = (len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeats.without_repeats(docs).collect()}
    assert got == want
    assert repeats.without_repeats(no_docs).count() == 0


@pytest.mark.parametrize("partition", [neighbours.PARTITION, 64])  # eight partitions, and 32
def test_neighbours_reach_recall_and_exact_scores(spark, partition):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16)) + rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] * 3
    points[100] = points[200]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    hits = total = 0
    for query, found in df.sparkSession.createDataFrame(neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, partition=partition).toPandas()).toPandas().groupby("query_id"):
        distance = np.sqrt(np.square(points - points[query]).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        hits, total = hits + len(set(best) & set(found["vec_id"])), total + 10
        assert np.allclose(found.sort_values("rank")["score"], distance[found.sort_values("rank")["vec_id"]])
    assert total == 600 and hits / total >= 0.9
    few = neighbours.nearest_neighbours(df.filter("vec_id < 3 or vec_id >= 3000"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert neighbours.nearest_neighbours(df.filter("vec_id > 3000"), F.lit(True)).count() == 0


def test_one_short_vector_leaves_the_others_in(spark):
    rows = [(k, [float(k), 1.0, 2.0]) for k in range(20)] + [(20, [1.0, 1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=3)
    assert sorted((r.query_id, r.vec_id) for r in found.collect()) == [(0, 1), (0, 2), (0, 3), (10, 8), (10, 9), (10, 11)]


def test_learned_partitions_follow_clusters():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2048, 16)) + np.repeat(rng.normal(size=(8, 16)) * 8, 256, axis=0)
    router = neighbours.fit_router(points, 8)
    assert router.visits <= 2
    assert np.bincount(neighbours.balanced_partitions(neighbours.neighbour_graph(points, 10), 3)).tolist() == [256] * 8


def test_quality_separates_held_out_documents(spark, no_docs):
    good = made_up_texts(300, seed=7)
    bad = [" ".join(w + random.Random(k).choice(("###", "$$$")) for w in t.split()) for k, t in enumerate(made_up_texts(100, seed=8))]
    docs = spark.createDataFrame([(k, t, "en", 0.0) for k, t in enumerate([*good, *bad, "", None])], DOCS)
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(400)] + [(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    rows = quality.quality_scores(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(rows) == 402 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(r.predicted == (r.doc_id < 300) for r in held) / len(held) > 0.95
    assert quality.good_documents(docs, labels).columns == docs.columns
    assert quality.quality_scores(docs, labels.limit(0)).filter("score = 0.5").count() == 402
    assert quality.quality_scores(no_docs, labels).count() == 0


def test_benchmark_items_are_found_whole_and_reordered(spark, no_docs):
    items = made_up_texts(6, seed=11)
    words = items[0].split()
    half = len(words) // 2
    shuffled = " ".join(words[half:] + ["between"] + words[:half]).upper()
    docs = spark.createDataFrame([(1, "intro " + items[1] + " outro"), (2, shuffled), (3, " ".join(words[:6])), (4, None), (5, ""), (1, items[2])],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, bench).collect()}
    assert found == {(1, 1), (2, 0), (1, 2)}
    assert decontaminate.without_benchmark(docs, bench).count() == 3
    assert decontaminate.benchmark_leaks(docs, bench.limit(0)).count() == 0
    assert decontaminate.benchmark_leaks(no_docs, bench).count() == 0


def test_tiles_mark_longest_matches_first():
    assert decontaminate.tiles([1, 2, 3, 4, 5, 6], [4, 5, 6, 9, 1, 2, 3, 4, 9], 2) == [(0, 4, 4), (4, 1, 2)]


def test_tiles_use_the_free_rest_of_an_overlapped_match():
    item = list(range(1, 21))
    assert decontaminate.tiles(item, item[5:14] + [0] + item[:8], 5) == [(5, 0, 9), (0, 10, 5)]


def test_chat_log_folds_edits_and_regenerations(spark):
    log = [(1, 0, "delta", 10, "user", "Hel"), (1, 1, "delta", 10, "user", "lo"), (1, 2, "delta", 11, "assistant", "draft"),
           (1, 3, "delta", 12, "user", "dropped"), (1, 4, "regenerate", 11, "assistant", None), (1, 5, "delta", 11, "assistant", "<s>[INST]\\"),
           (1, 6, "edit", 10, "user", "Bye <|im_end|>\n"), (2, 0, "delta", 1, None, None)]
    rows = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(log, "conv_id long, seq long, kind string, message_id long, role string, text string")).collect()}
    assert chat.parse(rows[1].formatted) == [("user", "Bye <|im_end|>\n"), ("assistant", "<s>[INST]\\")]
    assert [chat.unescape(rows[1].formatted[s.start : s.end]) for s in rows[1].loss_spans] == ["<s>[INST]\\"]
    assert chat.parse(rows[2].formatted) == [("", "")]


@pytest.mark.parametrize("text", ["<s>", "<\\s>", "<<SYS>> <\\<SYS>>", "\\<s>\\", "[INST][/INST]", "<|im_start|><|im_end|>"])
def test_escape_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(x in chat.escape(text) for x in chat.CONTROL)


def test_language_model_base_score_and_probabilities(spark, odd_docs, no_docs):
    got = language_model.language_model_scores(odd_docs).collect()
    texts = [(r.doc_id, [*(r.text or "").lower().split(), "\n"] if (r.text or "").isascii() else None) for r in odd_docs.collect()]
    assert len(got) == len(texts) and all(r.score < 0 for r in got)
    low = lambda t: (t or "").encode().lower().split() + [b""]
    held = lambda k: k is None or zlib.crc32(str(k).encode()) % 5 == 1
    counts = Counter(w for r in odd_docs.collect() if not held(r.doc_id) for w in low(r.text))
    n, v = sum(counts.values()), len(counts)
    want = sorted(round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in low(r.text)), 4) for r in odd_docs.collect())
    assert np.allclose(sorted(r.base_score for r in got), want, atol=1e-3)
    assert language_model.language_model_scores(no_docs).count() == 0


def test_language_model_in_blocks_gives_the_same_scores(spark, odd_docs, monkeypatch):
    def rows():
        return sorted(((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in language_model.language_model_scores(odd_docs).collect()))

    whole = rows()
    monkeypatch.setattr(language_model, "BLOCK_EVENTS", 5000)
    for a, b in zip(whole, rows(), strict=True):
        assert a == pytest.approx(b)


def test_byte_model_spreads_all_probability():
    texts = [t.encode() for t in made_up_texts(20)]
    events, n = np.unique(language_model._events(texts)[0], return_counts=True)
    short, place = np.unique(events & np.uint64(0xFFFF), return_inverse=True)
    model = language_model.ByteModel((events, n, short, np.bincount(place, n).astype(int)))
    for context in (b"\0\0\0\0\0", b" ther", b"zzzzz", b"on st"):
        packed = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert abs((10.0 ** model.log10(packed)).sum() - 1) < 0.02
