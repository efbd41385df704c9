"""Secret scan: forms of secrets, and precision and recall on held-out findings.

All keys, names, passwords and addresses are made up for these tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import secrets

def test_secrets_without_false_positives(spark):
    rng = random.Random(9)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [f'the token = "{key()}" is here' if k % 2 else f"card number {rng.randint(10**15, 10**16 - 1)} of them" for k in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (80, None), (81, "")], "doc_id long, text string")
    found = secrets.secrets(docs, ["number", "token"]).collect()
    assert {r.doc_id for r in found} == set(range(1, 80, 2)) and {r.length for r in found} == {40}
    again = docs.filter("doc_id < 4").union(docs.filter("doc_id < 2"))  # copies, in an order that changes from reading to reading
    clean = secrets.without_secrets(docs.union(again).repartition(5), ["number"])
    assert clean.count() == 88 and clean.filter(F.col("text").contains("card number")).count() == 43
    assert clean.filter(F.col("text").contains('token = "[SECRET]" is')).count() == 43
    assert secrets.secrets(docs.limit(0), []).count() == 0


def test_secrets_in_all_usual_forms(spark):
    """The keys, names and addresses are made up for this test."""
    key = "04dbeb31c9a2f7785e60d1b4"
    forms = [f"api_key={key}", f"see https://shop.example/list?token={key}&page=2", f"Authorization: Bearer {key}", f'{{"api_key": "{key}"}}',
             f"the key {key} stands alone", "password=hunter2x", 'secret = "correcthorsebattery"', "API_TOKEN=QwErTzUiOpAsDfGhJkLy",
             "https://anna:pa55word@shop.example/", f"AUTH_TOKEN={key}=="]
    secret = [key] * 5 + ["hunter2x", "correcthorsebattery", "QwErTzUiOpAsDfGhJkLy", "pa55word", key + "=="]
    plain = ["card number 4929123412341234 of them", "The key: understanding", "see /archive/2023/international-news", "author = 'Shakespeare'"]
    plain += [f"card number {4929123412341234 + k}" for k in range(10)]
    docs = spark.createDataFrame(list(enumerate(forms + plain)), "doc_id long, text string")
    clean = [r.text for r in secrets.without_secrets(docs, ["understanding", "number"]).orderBy("doc_id").collect()]
    assert clean == [f.replace(s, "[SECRET]") for f, s in zip(forms, secret)] + plain


KEY = "Xk29fLq7TzPw4Rb8VnYc3Md6Hs"


@pytest.mark.parametrize("line", [f'jwt = "{KEY}"', f"pass={KEY}", f"signature={KEY}", f'aws_access_id = "{KEY}"', f"zorgle: {KEY}", f"plain {KEY} text",
                                  f"https://shop.example/list?sig={KEY}&page=2"])
def test_keys_behind_any_name_are_found(spark, line):
    docs = spark.createDataFrame([(1, line), (2, 'monkey = "QWERTZlayout12"'), (3, "card 4929123412341234 of them")], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.without_secrets(docs, ["layout", "number"]).collect()}
    assert clean == {1: line.replace(KEY, "[SECRET]"), 2: 'monkey = "QWERTZlayout12"', 3: "card 4929123412341234 of them"}


def test_precision_and_recall_on_held_out_findings(spark):
    words = ["international", "archive", "number", "understanding", "layout", "garden", "winter", "station"]
    held_out = secrets.examples(secrets.Dictionary(words), 3000, seed=99)
    found = spark.createDataFrame(held_out, "features array<double>, is_secret boolean")
    kept = secrets.confirmed(found, words).groupBy("is_secret").count().collect()
    kept = {r.is_secret: r["count"] for r in kept}
    assert kept[True] / sum(s for _, s in held_out) > 0.95
    assert kept[True] / sum(kept.values()) > 0.95


def test_reviewed_findings_teach_the_forest(spark):
    """Numbers of a length that is never a secret elsewhere become secrets once reviewers say so."""
    docs = spark.createDataFrame([(k, f"badge {10**14 + 7919 * k}") for k in range(300)], "doc_id long, text string")
    found = secrets.with_findings(docs, [], "f").select(F.explode("f").alias("f")).select("f.features", F.lit(True).alias("is_secret"))
    assert secrets.secrets(docs, []).count() == 0
    assert secrets.secrets(docs, [], found).count() > 270


def test_long_texts_and_clashing_columns(spark):
    text = "some words " * 200_000 + f'token = "{KEY}"'
    docs = spark.createDataFrame([(1, text, 5, "a"), (1, text, 6, "b"), (None, f"token={KEY}", 7, "c")], "doc_id long, text string, start int, features string")
    assert sorted((r.start, r.length) for r in secrets.secrets(docs, []).collect()) == [(6, 26), (2_200_009, 26), (2_200_009, 26)]
    clean = secrets.without_secrets(docs, [])
    assert clean.columns == docs.columns and clean.filter(F.col("text").endswith("[SECRET]") | F.col("text").endswith('[SECRET]"')).count() == 3


def test_dictionary_comes_from_texts(spark):
    docs = spark.createDataFrame([("Winter garden, winter",), ("the winter",), (None,), ("extraordinarilylongword garden",)], "text string")
    assert secrets.frequent_words(docs) == ["garden", "winter"]
