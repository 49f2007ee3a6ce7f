"""The whole corpus pipeline on a small folder of made-up tables."""

import random

import corpus_pipeline
from tests.llm.test_corpus_operators import junk, prose


def test_pipeline_packs_each_clean_document_once(spark, scratch):
    good = [(k, prose(k, 120 + k % 50)) for k in range(300)]
    bad = [(k, junk(prose(k, 150))) for k in range(300, 400)]
    item = prose(5000, 40)
    odd = [(400, None), (401, ""), (402, good[7][1]), (403, f"{prose(6000, 80)} {item} {prose(6001, 80)}"), (None, prose(6002, 90))]
    rows = [(k, text, "en", "web", len(text or ""), 0.5) for k, text in good + bad + odd]
    random.Random(1).shuffle(rows)
    tables = {
        "documents": (rows * 2, "doc_id long, text string, lang string, source string, n_chars long, score double"),
        "labels": ([(k, int(k < 300), 0) for k in range(400)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, scratch)
    assert kept.columns == docs.columns and {r["score"] for r in kept.select("score").distinct().collect()} == {0.5}
    packed = corpus_pipeline.run(spark, scratch)
    ids = [r["doc_id"] for r in packed.where("piece = 0").collect()]
    assert len(ids) == len(set(ids))
    assert {k for k, _ in good} <= set(ids) and None in ids
    assert not set(ids) & {*range(300, 400), 402, 403}
