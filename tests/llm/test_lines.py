"""Line removal against a brute-force version; all texts are made up."""

import random
import string

from pyspark.sql import functions as F

from tillroll.llm import lines

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id long, text string, id string, kept double"  # the last two clash with names used inside


def brute_force(rows):
    """``(doc_id, n_lines, n_dropped, kept)`` of every row, smallest id first; a null id comes before all others."""
    owner, out = {}, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        all_lines, kept = (text or "").split("\n"), []
        for line in all_lines:
            key = line.strip(" \t\n\x0b\f\r").translate(FOLD)
            if len(key) < 10 or owner.setdefault(key, doc_id) == doc_id:
                kept.append(line)
        out.append((doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return out


def made_up_rows(n=120):
    rng = random.Random(4)
    pool = ["A common line of text", "a COMMON line of text", "  a common line of text\t", "short", "", "Ünicode line here", "ünicode line here",
            "exactly 10", "nine char", "日本語の行は十文字以上です", "\u00a0no-break space stays"]
    pool += [f"line number {k} of the pool" for k in range(60)]
    rows = [(k * 3, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for k in range(n)]
    return rows + [(5, None), (7, ""), (8, "\n\n"), (10**12, "\n".join(pool * 300)), (None, "line number 3 of the pool\nits own line")]


def key(row):
    return tuple(str(x) for x in row)


def test_lines_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 0.0) for r in rows], DOCS).repartition(5)
    for batches in (1, 8):
        got = [tuple(r) for r in lines.without_repeated_lines(docs, batches=batches, fanout=2).collect()]
        assert sorted(got, key=key) == sorted(brute_force(rows), key=key)


def test_rows_with_one_id_are_one_document(spark):
    rows = [(1, "the same line twice"), (1, "the same line twice"), (1, "other text first\nthe same line twice"), (2, "the same line twice")]
    got = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_dropped) for r in got.collect()) == [(1, 0), (1, 0), (1, 0), (2, 1)]


def test_no_documents(spark):
    assert lines.without_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_runs_are_merged_and_found_again(spark, tmp_path):
    """Nine daily batches; the last one is added again by a later session after a stop."""
    batch = lambda k: spark.createDataFrame([(h, 0, k) for h in range(k, k + 3)], "high long, low long, id long")
    runs = lines.LineRuns(spark, str(tmp_path / "runs"), fanout=2)
    for k in range(9):
        repeated = runs.add(batch(k), k)
        assert sorted(r.high for r in repeated.collect()) == ([] if k == 0 else [k, k + 1])
    assert sorted(runs.runs) == [(0, 7), (8, 8)]
    again = lines.LineRuns(spark, str(tmp_path / "runs"), fanout=2)
    assert sorted(again.runs) == [(0, 7), (8, 8)]
    assert sorted(r.high for r in again.add(batch(8), 8).collect()) == [8, 9]
    assert again.runs[0, 7].agg(F.count_distinct("high"), F.count("*")).first()[:] == (10, 10)
    assert spark.catalog.listTables() == []
