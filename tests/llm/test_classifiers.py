import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from footfall.llm import quality, toxicity
from footfall.llm.shared import held_out

#: Made-up words; "vile" and "nasty" stand for toxic language.
PLAIN = "stone water light green field house paper winter garden letter music market".split()
LABELS = "doc_id long, quality int, toxic int"


def corpus(spark, n=900):
    pick = random.Random(3)
    docs, labels = [], []
    for i in range(n):
        words = [pick.choice(PLAIN) for _ in range(40)]
        good, toxic = i % 3 != 0, i % 7 == 0
        if not good:
            words = [w for w in words for _ in range(3)]
        if toxic:
            words[5:5] = ["vile", "nasty"]
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, int(good), int(toxic)))
    docs += [(n, None, None), (n + 1, "", None), (None, "no id", None)]
    labels += [(None, 1, 1), (n, None, None), (5, 1, 0), (n + 7, 1, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string, label string"), spark.createDataFrame(labels, LABELS)


def accuracy(docs, labels, label, score, threshold):
    joined = docs.where(held_out("doc_id")).withColumn("score", score).join(labels.where(f"{label} is not null"), "doc_id")
    return joined.agg(F.avg(((F.col("score") >= threshold).cast("int") == F.col(label)).cast("double"))).first()[0]


def test_quality_on_held_out_documents(spark):
    docs, labels = corpus(spark)
    model = quality.train(docs, labels)
    assert accuracy(docs, labels, "quality", quality.score(F.col("text"), model), 0.5) > 0.97
    scores = docs.select(quality.score(F.col("text"), model).alias("s"))
    assert scores.where("s between 0 and 1").count() == docs.count()


def test_toxicity_on_held_out_documents(spark):
    docs, labels = corpus(spark)
    model = toxicity.train(docs, labels)
    assert accuracy(docs, labels, "toxic", toxicity.score(F.col("text"), model), 0.5) > 0.97
    scores = docs.select(toxicity.score(F.col("text"), model).alias("s"))
    assert scores.where("s between 0 and 1").count() == docs.count()


def test_usual_words_are_counted_in_all_documents(spark):
    # Made-up texts: a tenth of all documents has "forum", and so have 3 of 24 toxic ones.
    docs = [(i, "forum" if i % 10 == 0 else "stone") for i in range(1000)]
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    forum, vile = toxicity.word_buckets("forum"), toxicity.word_buckets("vile")
    both = np.concatenate([forum, vile])
    times, n = toxicity.document_counts(texts, "text", both)
    assert (times.tolist(), n) == ([100] * len(forum) + [0] * len(vile), 1000)
    positive = [np.union1d(vile, forum) if i < 3 else vile for i in range(24)]
    assert toxicity.telling_buckets(positive, texts, "text").tolist() == vile.tolist()
    marked = toxicity.marked(texts, both, "doc_id", "text")
    assert {tuple(r["buckets"]) for r in marked.where("id % 10 = 0").collect()} == {tuple(forum.tolist())}
    assert marked.where("id % 10 != 0 AND size(buckets) > 0").isEmpty() and marked.count() == 1000


def test_the_risk_is_followed_down_and_a_negative_part_up():
    """The direction is compared with numerical derivatives, on made-up texts with few and with many toxic ones expected."""
    pick = np.random.default_rng(2)
    kept = np.arange(6)
    texts = [np.flatnonzero(pick.random(6) < 0.4) for _ in range(40)]
    positive, unlabelled = toxicity.Side.of([np.union1d(x, [0]) for x in texts[:10]], kept), toxicity.Side.of(texts[10:], kept, pick.integers(1, 9, 30).astype(float))
    signs = set()
    for prior, weights in ((0.1, pick.normal(size=6)), (0.95, np.array([5.0, 0, 0, 0, 0, -1]))):
        bias = 0.3

        def followed(change):
            toxic, clean, *_ = toxicity.risk(weights + change[:6], bias + change[6], positive, unlabelled, prior)
            return toxic + clean if clean_now >= 0 else -clean

        _, clean_now, gradient, slope = toxicity.risk(weights, bias, positive, unlabelled, prior)
        signs.add(clean_now >= 0)
        numeric = [(followed(1e-5 * e) - followed(-1e-5 * e)) / 2e-5 for e in np.eye(7)]
        assert np.allclose([*gradient, slope], numeric, atol=1e-7)
    assert signs == {True, False}


def test_all_unlabelled_text_counts_in_shares_too(spark):
    """Models fitted to several shares of the documents agree with one fitted to all."""
    docs, labels = corpus(spark)
    examples = [toxicity.word_buckets("vile nasty stone")] * 20
    kept = toxicity.word_buckets("vile nasty")
    every = toxicity.marked(docs, kept, "doc_id", "text")
    whole, shared = (toxicity.fit_on_all(examples, every, kept, 0.15, share_texts=n) for n in (10_000, 250))
    assert np.allclose(whole.weights, shared.weights, atol=0.3) and whole.buckets.tolist() == shared.buckets.tolist()


def test_quality_updates_equal_a_plain_statement():
    """Follow-the-regularised-leader with dictionaries, a document at a time in the same order."""
    pick = np.random.default_rng(1)
    samples, labels = [pick.integers(0, 30, 12) for _ in range(25)], pick.integers(0, 2, 25)
    model = quality.fit(samples, labels.astype(float), epochs=2, l1=0.01)
    z, n = {}, {}

    def weight(i):
        value = z.get(i, 0.0)
        return 0.0 if abs(value) <= 0.01 else -(value - math.copysign(0.01, value)) / (1.0 + math.sqrt(n.get(i, 0.0)) + 1e-3)

    order = np.random.default_rng(0)
    for _ in range(2):
        for at in order.permutation(25):
            counts = Counter(samples[at].tolist())
            length = max(1.0, math.sqrt(sum(c * c for c in counts.values())))
            x = {i: c / length for i, c in counts.items()} | {"bias": 1.0}
            weights = {i: weight(i) for i in x}
            error = 1 / (1 + math.exp(-sum(weights[i] * v for i, v in x.items()))) - labels[at]
            for i, v in x.items():
                gradient = error * v
                sigma = math.sqrt(n.get(i, 0.0) + gradient**2) - math.sqrt(n.get(i, 0.0))
                z[i] = z.get(i, 0.0) + gradient - sigma * weights[i]
                n[i] = n.get(i, 0.0) + gradient**2
    assert np.allclose(model.weights[:30], [weight(i) for i in range(30)], atol=1e-6)
    assert abs(model.bias - weight("bias")) < 1e-6


def test_models_ignore_held_out_labels(spark):
    docs, labels = corpus(spark, 200)
    flipped = labels.withColumns({c: F.when(held_out("doc_id"), 1 - F.col(c)).otherwise(F.col(c)) for c in ("quality", "toxic")})
    assert np.array_equal(quality.train(docs, labels).weights, quality.train(docs, flipped).weights)
    assert np.array_equal(toxicity.train(docs, labels).weights, toxicity.train(docs, flipped).weights)


def test_no_labels_and_no_documents(spark):
    docs, labels = corpus(spark, 10)
    for module in (quality, toxicity):
        for some_docs, some_labels in ((docs, labels.limit(0)), (docs.limit(0), labels)):
            model = module.train(some_docs, some_labels)
            assert docs.select(module.score(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == docs.count()
