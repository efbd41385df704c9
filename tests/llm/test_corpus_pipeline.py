"""All stages one after the other, over sample documents with planted copies, benchmark items and keys."""

import shutil

from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.pieces import with_decoded
from tillroll.llm.queries import tokenizer_path

KEY = "q7Rk2mVx9TbLw4Zs8NcYh3Jd"  # made up for this test


def test_every_stage_takes_effect(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/sf0.001", str(tmp_path)
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("score", F.lit("as given"))
    labels = spark.read.parquet(f"{source}/labels.parquet")
    good = [r.doc_id for r in docs.join(labels.filter("quality = 1"), "doc_id").filter("n_chars between 800 and 5000").orderBy("doc_id").select("doc_id").collect()]
    leaking, with_key = good[:3], good[3:9]
    item = spark.read.parquet(f"{source}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first().text
    text = (F.when(F.col("doc_id").isin(leaking), F.concat("text", F.lit(f"\n{item}\n")))
            .when(F.col("doc_id").isin(with_key), F.concat("text", F.lit(f'\ntoken = "{KEY}"\n'))).otherwise(F.col("text")))
    planted = docs.withColumn("text", text)
    copies = planted.filter(F.col("doc_id").isin(good)).withColumn("doc_id", F.col("doc_id") + 10**9)
    empty = spark.createDataFrame([(2 * 10**9, None), (2 * 10**9 + 1, ""), (None, "")], "doc_id long, text string")
    planted.unionByName(copies).unionByName(empty, allowMissingColumns=True).write.parquet(f"{root}/documents.parquet")

    result = corpus_pipeline.run(spark, root)
    assert result.columns == [*docs.columns, "piece_ids"]
    kept = {r.doc_id: r for r in with_decoded(result, tokenizer_path("piece_bpe_32k.model"), "piece_ids", "back").collect()}
    assert not [k for k in kept if k in leaking or k is not None and 10**9 <= k < 2 * 10**9]
    assert len([r for r in kept.values() if not r.text]) <= 1
    assert len(set(with_key) & set(kept)) >= 4 and len(kept) > len(good) / 2
    for k, row in kept.items():
        assert KEY not in (row.text or "") and row.back == (row.text or "")
        assert k not in with_key or "[SECRET]" in row.text
        assert row.text is None or row.n_chars == len(row.text)
