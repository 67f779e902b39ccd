"""Text quality: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from footfall.llm.shared import labelled_sample

BUCKETS = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEATED = np.uint64(0x9E3779B1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CACHED_TOKENS = 200_000


class TokenHashes(dict):
    """CRC-32 by token, remembered for a bounded number of tokens."""

    def __missing__(self, token: str) -> int:
        value = crc32(token.encode("utf-8", "surrogatepass"))
        if len(token) <= 40:
            if len(self) >= CACHED_TOKENS:
                self.clear()
            self[token] = value
        return value


def ngram_buckets(text: str | None, hashes: TokenHashes) -> np.ndarray:
    """Buckets of a text's words, marks and their adjacent pairs, one entry for each occurrence.

    A word equal to the one before it is replaced by one common marker, so that
    stuttering text looks alike whatever word it repeats.
    """
    tokens = TOKEN.findall(text or "")
    if not tokens:
        return np.zeros(0, np.int64)
    words = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    same = words[1:] == words[:-1]
    words[1:][same] = REPEATED
    pairs = words[:-1] * np.uint64(31) + words[1:] + np.uint64(1 << 40)
    return ((np.concatenate([words, pairs]) * MULTIPLIER) >> np.uint64(46)).astype(np.int64)


def scaled_counts(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets and their counts, scaled to unit length so that long and short texts weigh alike."""
    at, counts = np.unique(buckets, return_counts=True)
    return at, counts / max(1.0, float(np.sqrt((counts.astype(float) ** 2).sum())))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, buckets: np.ndarray) -> float:
        """Probability of good quality: the sparse dot product of scaled n-gram counts and weights, through a sigmoid."""
        at, x = scaled_counts(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.weights[at] @ x + self.bias, -30, 30))))


def fit(samples: list[np.ndarray], labels: np.ndarray, epochs: int = 8, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 1e-3, l2: float = 1e-3) -> QualityModel:
    """Follow-the-regularised-leader logistic regression, one document an update, the bias as one more coordinate."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def leader(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    sparse = []
    for buckets in samples:
        at, x = scaled_counts(buckets)
        sparse.append((np.append(at, BUCKETS), np.append(x, 1.0)))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(sparse)):
            at, x = sparse[i]
            w = leader(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    final = leader(np.arange(BUCKETS + 1))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = 6000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    Executors hash the texts; the driver gets bucket numbers of the bounded sample only.
    Null texts count as empty. Without labelled rows the model scores every text 0.5.
    """
    sample = F.broadcast(labelled_sample(labels, label_col, id_col, max_rows))

    def hashed(batches):
        hashes = TokenHashes()
        for batch in batches:
            yield pd.DataFrame({
                "sample_id": batch["sample_id"].astype(str), "label": batch["label"],
                "buckets": [ngram_buckets(text, hashes).astype(np.int32).tobytes() for text in batch["sample_text"]],
            })

    rows = (
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("sample_text"))
        .join(sample, F.col("doc") == F.col("sample_id")).select("sample_id", "label", "sample_text")
        .mapInPandas(hashed, "sample_id string, label int, buckets binary")
        .toPandas().sort_values(["sample_id", "buckets"])
    )
    return fit([np.frombuffer(b, np.int32) for b in rows["buckets"]], rows["label"].to_numpy(float))


def accepting(model: QualityModel, threshold: float) -> Callable[[], Callable[[str | None], bool]]:
    """A function that makes a predicate: whether a text's quality score reaches the threshold."""
    def predicate() -> Callable[[str | None], bool]:
        hashes = TokenHashes()
        return lambda text: model.score(ngram_buckets(text, hashes)) >= threshold

    return predicate


def score(text: Column, model: QualityModel) -> Column:
    """Quality score of a text column, 0 to 1; null counts as empty text."""

    @F.pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        hashes = TokenHashes()
        return pd.Series([model.score(ngram_buckets(x, hashes)) for x in texts], dtype="float64")

    return scored(text)
