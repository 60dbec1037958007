"""The corpus pipeline from documents to sequences on a small corpus that the test builds."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, out_dir):
    r = random.Random(1)
    vocabulary = [f"{a}{b}" for a in "ba de fi go ku la me ni po ru".split() for b in "st nd rt lm ns".split()]
    text = [". ".join(" ".join(r.choice(vocabulary) for _ in range(9)) for _ in range(12)) for _ in range(200)]
    text[100:120] = text[:20]  # made-up copies
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(text)]
    rows += [(1000 + i, " ".join(["WIN!!!"] * (20 + i)), "en", "s0", 1) for i in range(60)]  # made-up junk
    rows.append((2000, None, None, None, None))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{out_dir}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, *_ in rows[:-1]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, out_dir)
    left = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert left and not left & set(range(1000, 1060)) and not left & set(range(20))
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
