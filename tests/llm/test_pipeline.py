"""The whole pipeline over a small folder of made-up documents."""

import corpus_pipeline
from tarnlake.session import run_folder


def test_pipeline_over_odd_documents(spark):
    # Made-up texts; the insult and the key are invented too.
    story = "The river rose by a metre in one night and nobody in the village slept, number {0} said. " * 8
    texts = [None, "", *(story.format(i) + f"Then house {i * 37} fell, and with it {i * 11} trees and {i} boats." for i in range(40)), "same old words here", "same old words here"]
    toxic = ["you are a stupid worthless idiot and everyone hates you " * 3 + str(i) for i in range(20)]
    secret = "The key is password=Zk38fjQ0aLmX91 as all of us know by now, so please change it soon."
    rows = [(i, text, "en", ["a", "b", None][i % 3], len(text or "")) for i, text in enumerate([*texts, *toxic, secret])]
    folder = run_folder(spark, "test-corpus")
    spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    first = len(texts)
    spark.createDataFrame([(i, 1, int(first <= i < first + 20)) for i in range(len(rows))], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    out = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert out and not out & set(range(first, first + 20))
    assert len(out & {first - 1, first - 2}) <= 1
    assert len(corpus_pipeline.STAGES) == 5
