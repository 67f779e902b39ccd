import random

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_documents(spark, odd, tiny):
    for folder in (odd, tiny):
        docs = before = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, folder)
            assert after.dtypes == before.dtypes
            assert 0 < after.count() <= docs.count()
            docs = after
    assert corpus_pipeline.run(spark, tiny).columns == [*before.columns, "ids"]


def made_up_corpus(spark, folder, docs):
    """Texts of random words, good ones; labels tell them from stuttering ones."""
    pick = random.Random(1)
    words = [a + b for a in "stone water light green field house".split() for b in ("", "s", "ed", "ing", "er", "ly")]
    texts = {i: " ".join(pick.choice(words) for _ in range(80)) for i in range(300)}
    texts |= {i: " ".join([pick.choice(words)] * 80) for i in range(300, 500)}
    item = " ".join(pick.choice(words) for _ in range(12))
    texts |= {500: texts[7], 501: texts[8] + " " + texts[8].split()[-1], 502: f"{texts[9]} {item}"}
    rows = [(i, text, "x") for i, text in texts.items()] if docs else []
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(500)] if docs else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item)] if docs else [], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_the_right_documents_leave(spark, tmp_path):
    """One of two equal texts, one of two nearly equal ones, the one with a benchmark item, and the stuttering ones go."""
    made_up_corpus(spark, tmp_path, docs=True)
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == ["doc_id", "text", "ids", "piece_ids"]
    assert {r["doc_id"] for r in kept.collect()} == set(range(300)) - {7} | {500}


def test_no_documents(spark, tmp_path):
    made_up_corpus(spark, tmp_path, docs=False)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
