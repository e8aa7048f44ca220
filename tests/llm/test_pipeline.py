"""The whole corpus preparation on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, _key int, _score string, epoch int, `a.b` string"


def test_all_stages(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    leak = prose(40)
    # Made up for the test: two insults stand for toxic text.
    texts = [prose(80) for _ in range(160)] + [prose(20) + " rotten filth" * 15 + prose(9) for _ in range(40)]
    copies = [texts[0], texts[1] + " end", texts[2].upper()]
    texts += copies + [prose(30) + " " + leak + " " + prose(30), None, "", " \n", "one"]
    rows = [(i, t, f"src{i % 7}", "en" if i % 3 else "de", i, "s", 9, "x") for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(50), None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(200).selectExpr("id AS doc_id", "CAST(id >= 160 AS INT) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.save(stage(spark, kept, str(tmp_path)), f"test-{name}")
        assert kept.columns == docs.columns
    after = {r.doc_id: (r["_key"], r["_score"], r["epoch"], r["a.b"]) for r in kept.collect()}
    assert not set(after) & set(range(160, 204)), "toxic texts, copies and the leak are gone"
    assert len(after) > 100 and all(v == (i, "s", 9, "x") for i, v in after.items() if i is not None)
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in index} == set(after) and len(index) == kept.count()
