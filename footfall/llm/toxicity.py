"""Toxic text: a linear classifier learned from confirmed toxic examples and unlabelled text.

The unlabelled text holds toxic documents too, so it cannot serve as the negative
class. The risk estimator subtracts their expected share, known from the class
prior, and never lets the remaining negative risk fall below zero.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from footfall.llm.shared import held_out, labelled_sample, written

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
STEMS = (4, 5, 6)
CACHED_WORDS = 200_000
SHARE_TEXTS = 50_000


def buckets_of(word: str) -> list[int]:
    """Buckets of one lower-case word: the word itself, and its beginnings, which inflected forms share."""
    features = [f"={word}", *(word[:length] for length in STEMS if len(word) >= length)]
    return [crc32(x.encode("utf-8", "surrogatepass")) % BUCKETS for x in features]


def word_buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of all words of a text."""
    found = {bucket for word in set(WORD.findall((text or "").lower())) for bucket in buckets_of(word)}
    return np.fromiter(sorted(found), np.int64, len(found))


class Known(dict):
    """Which of the ``wanted`` buckets each word has, remembered for a bounded number of words."""

    def __init__(self, wanted) -> None:
        super().__init__()
        self.wanted = wanted

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(x for x in buckets_of(word) if x in self.wanted)
        if len(word) <= 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def of_text(self, text: str | None) -> set[int]:
        return set().union(*map(self.__getitem__, set(WORD.findall((text or "").lower()))))


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from text to the probability that it is toxic."""
        weights = dict(zip(self.buckets.tolist(), self.weights.tolist()))
        known = Known(weights)

        def score(text: str | None) -> float:
            margin = math.fsum(weights[x] for x in known.of_text(text)) + self.bias
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))

        return score


def document_counts(texts: DataFrame, text_col: str, buckets: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all texts each of the ``buckets`` occurs, and the number of texts."""

    def counted(batches):
        known, times, n = Known(frozenset(buckets.tolist())), Counter(), 0
        for batch in batches:
            for text in batch["t"]:
                times.update(known.of_text(text))
                n += 1
        yield pd.DataFrame({"bucket": [-1, *times], "n": [n, *times.values()]})

    rows = texts.select(F.col(text_col).alias("t")).mapInPandas(counted, "bucket long, n long")
    found = {row["bucket"]: row["n"] for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    return np.array([found.get(x, 0) for x in buckets.tolist()], np.int64), found.get(-1, 0)


def telling_buckets(positive: list[np.ndarray], texts: DataFrame, text_col: str,
                    least_examples: int = 3, least_deviations: float = 4.0) -> np.ndarray:
    """The buckets in at least ``least_examples`` positive examples that are more frequent there than in all ``texts``.

    The examples must outnumber what the texts lead one to expect by ``least_deviations`` standard deviations.
    """
    found, counts = np.unique(np.concatenate(positive) if positive else np.zeros(0, np.int64), return_counts=True)
    found, counts = found[counts >= least_examples], counts[counts >= least_examples]
    if not len(found):
        return found
    times, n = document_counts(texts, text_col, found)
    expected = (times + 1) / (n + 2) * len(positive)
    return found[counts - expected >= least_deviations * np.sqrt(expected)]


def marked(docs: DataFrame, buckets: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Which of the ``buckets`` each text has, as ``id, held_out, buckets``, written to be learned from and scored."""
    wanted = frozenset(buckets.tolist())

    @F.pandas_udf("array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Known(wanted)
        for texts in batches:
            yield pd.Series([np.array(sorted(known.of_text(text)), np.int32) for text in texts], dtype=object)

    return written(docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), found(F.col(text_col)).alias("buckets")), "marked_texts")


@dataclass(frozen=True)
class Side:
    """Texts of one side as places in the list of buckets: ``rows`` and ``at`` name a text and one of its buckets, ``share`` weighs texts."""

    rows: np.ndarray
    at: np.ndarray
    share: np.ndarray

    @staticmethod
    def of(texts: list[np.ndarray], kept: np.ndarray, times: np.ndarray | None = None) -> "Side":
        times = np.ones(len(texts)) if times is None else times
        rows, values = np.repeat(np.arange(len(texts)), [len(x) for x in texts]), np.concatenate(texts)
        at = np.minimum(np.searchsorted(kept, values), len(kept) - 1)
        known = kept[at] == values
        return Side(rows[known], at[known], times / times.sum())

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.at], len(self.share)) + bias


def risk(weights: np.ndarray, bias: float, positive: Side, unlabelled: Side, prior: float) -> tuple[float, float, np.ndarray, float]:
    """The two parts of the positive-unlabelled risk with logistic loss, and the step direction by weights and bias.

    The first part is that of toxic texts. The second, the risk of clean texts, is the
    unlabelled texts' less the expected share of toxic ones among them. The direction is
    the gradient of both; but if the second part is below zero, which no true risk can
    be, it climbs that part alone.
    """
    margin_p, margin_u = positive.margins(weights, bias), unlabelled.margins(weights, bias)
    p, u = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) for margin in (margin_p, margin_u))
    toxic_risk = prior * (np.logaddexp(0, -margin_p) @ positive.share)
    clean_risk = np.logaddexp(0, margin_u) @ unlabelled.share - prior * (np.logaddexp(0, margin_p) @ positive.share)
    by_u, by_p = u * unlabelled.share, -prior * p * positive.share
    if clean_risk >= 0:
        by_p = by_p - prior * (1 - p) * positive.share
    else:
        by_u, by_p = -by_u, -by_p
    gradient = sum(np.bincount(side.at, by[side.rows], len(weights)) for side, by in ((positive, by_p), (unlabelled, by_u)))
    return toxic_risk, clean_risk, gradient, by_p.sum() + by_u.sum()


def fit(positive: Side, unlabelled: Side, size: int, prior: float, steps: int = 300, rate: float = 0.3, l1: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights of ``size`` buckets and a bias that minimise the non-negative risk, by adaptive proximal gradient steps."""
    weights, bias = np.zeros(size), log_odds(prior)
    seen, seen_bias = np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        _, _, gradient, slope = risk(weights, bias, positive, unlabelled, prior)
        seen += gradient**2
        seen_bias += slope**2
        step = rate / np.sqrt(seen)
        weights = weights - step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * l1, 0)
        bias -= rate / np.sqrt(seen_bias) * slope
    return weights, float(bias)


def log_odds(chance: float) -> float:
    return float(np.log(max(chance, 1e-6) / max(1 - chance, 1e-6)))


def fit_on_all(examples: list[np.ndarray], texts: DataFrame, kept: np.ndarray, prior: float, share_texts: int = SHARE_TEXTS) -> ToxicityModel:
    """The model learned from the examples and all marked ``texts``. Without any, or without telling buckets, every text scores the prior.

    Texts with the same telling buckets are one row with a number. They are dealt by
    chance into shares of about ``share_texts``, a task fits a model to each, and the
    models are averaged by the texts behind them.
    """
    texts_in_all = texts.count()
    if not len(kept) or not texts_in_all:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), log_odds(prior))
    share = F.pmod(F.xxhash64("id", "buckets"), F.lit(-(-texts_in_all // share_texts)))
    patterns = texts.select(share.alias("share"), "buckets").groupBy("share", "buckets").agg(F.count("*").alias("n"))
    positive = Side.of(examples, kept)

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(key=[tuple(x) for x in rows["buckets"]]).sort_values("key")
        weights, bias = fit(positive, Side.of([np.asarray(x, np.int64) for x in rows["buckets"]], kept, rows["n"].to_numpy(float)), len(kept), prior)
        return pd.DataFrame({"n": [rows["n"].sum()], "weights": [weights], "bias": [bias]})

    models = patterns.groupBy("share").applyInPandas(fitted, "n long, weights array<double>, bias double").toPandas()
    parts = models["n"].to_numpy() / models["n"].sum()
    weights = parts @ np.stack(models["weights"])
    used = weights != 0
    return ToxicityModel(kept[used], weights[used], float(parts @ models["bias"]))


def learned(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
            max_positive: int = 4000) -> tuple[ToxicityModel, DataFrame]:
    """The model, and all documents as ``marked`` with what it looks at, to be scored by ``score_marked``.

    Learns from at most ``max_positive`` confirmed toxic documents and from every
    document, labels unseen, both outside the held-out fold. The class prior is the
    toxic share of the labelled rows there. The driver gets bucket numbers of the bounded
    examples only. Null texts count as empty.
    """
    positive = F.broadcast(labelled_sample(labels.where(F.col(label_col) == 1), label_col, id_col, max_positive))
    prior = labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).agg(F.avg(F.col(label_col).cast("double"))).first()[0] or 0.0

    def hashed(batches):
        for batch in batches:
            yield pd.DataFrame({"buckets": [word_buckets(x).astype(np.int32).tobytes() for x in batch["sample_text"]]})

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("sample_text"))
    rows = texts.join(positive, F.col("doc") == F.col("sample_id")).select("sample_text").mapInPandas(hashed, "buckets binary").toPandas()
    examples = [np.frombuffer(x, np.int32).astype(np.int64) for x in sorted(rows["buckets"])]
    kept = telling_buckets(examples, texts.where(~held_out("doc")), "sample_text")
    every = marked(docs, kept, id_col, text_col)
    return fit_on_all(examples, every.where("NOT held_out"), kept, float(prior)), every


def train(docs: DataFrame, labels: DataFrame, **options) -> ToxicityModel:
    """The model alone, for texts outside ``docs``; see ``learned``."""
    return learned(docs, labels, **options)[0]


def score_marked(buckets: Column, model: ToxicityModel) -> Column:
    """Toxicity score, 0 to 1, of documents given by the buckets they are marked with."""
    weights = dict(zip(model.buckets.tolist(), model.weights.tolist()))

    @F.pandas_udf(DoubleType())
    def scored(found: pd.Series) -> pd.Series:
        margins = [math.fsum(weights.get(x, 0.0) for x in own.tolist()) + model.bias for own in found]
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))), dtype="float64")

    return scored(buckets)


def score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity score of a text column, 0 to 1; null counts as empty text."""

    @F.pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(map(model.scorer(), texts), dtype="float64")

    return scored(text)
