"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the average of the vectors of its character n-grams, a text the average of its words, and a
linear softmax over that average gives the score. Vectors and softmax are trained together, so a
misspelling that no labelled text contains shares most of its n-gram vectors with the word it distorts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Remembered, read_documents, text_or_empty

#: Labelled rows that the model is fitted on; the fit runs on the driver, so this bounds its memory.
TRAINING_ROWS = 4000
THRESHOLD = 0.3
BUCKETS, WIDTH = 2**19, 4
_EPOCHS, _RATE, _PRIOR = 10, 2.0, 0.01
_SPREAD = 50.0  # a text holds few telling words; this keeps their average from vanishing
#: An n-gram is learned from if its share of toxic texts differs from that of the others by so many
#: standard deviations; of half a million n-grams, chance alone takes almost none that far.
_TELLING = 5.0
_WORDS = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def subwords(word: str) -> list[int]:
    """Buckets of the whole word and of its character n-grams of 3 to 5, with the word's ends marked."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)} | {marked}
    return [zlib.crc32(gram.encode("utf-8", "replace")) % BUCKETS for gram in grams]


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs of a trained model: each n-gram's pull towards the toxic class, and the bias."""

    pull: np.ndarray
    bias: float

    def word_pull(self, word: str) -> float:
        return float(self.pull[subwords(word)].mean())

    def score(self, text: str | None, pulls: dict[str, float]) -> float:
        found = words(text)
        logit = self.bias + (sum(map(pulls.__getitem__, found)) / len(found) if found else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _bag(text: str, parts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the weight of each in the average over its words."""
    counts = Counter(words(text))
    buckets = [parts[word] for word in counts]
    weights = [np.full(len(p), n / len(p)) for n, p in zip(counts.values(), buckets, strict=True)]
    used, place = np.unique(np.concatenate([*buckets, []]).astype(int), return_inverse=True)
    return used.astype(np.int32), np.bincount(place, np.concatenate([*weights, []]), len(used)) * _SPREAD / max(1, counts.total())


def _telling(used: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which buckets are met much more often, or much less, in toxic texts than in others."""
    met = np.zeros((2, BUCKETS), np.int64)
    for buckets, kind in zip(used, toxic, strict=True):
        met[kind, buckets] += 1  # a text names each bucket once
    texts = [max(1, int((toxic == kind).sum())) for kind in (0, 1)]
    share = (met[0] + met[1]) / sum(texts)
    deviation = np.sqrt(share * (1 - share) * (1 / texts[0] + 1 / texts[1])) + 1e-9
    return np.abs(met[1] / texts[1] - met[0] / texts[0]) > _TELLING * deviation


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train vectors and softmax together, one text at a time, with steps that shrink for often-met buckets.

    Without rows the model scores every text near 0.
    """
    if not texts:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -10.0)
    parts = Remembered(lambda word: np.array(subwords(word), np.int32), limit=100_000)
    bags = [_bag(text, parts) for text in texts]
    parts.clear()
    met = _telling([used for used, _ in bags], np.array(toxic))
    bags = [(used[met[used]], weight[met[used]]) for used, weight in bags]
    random = np.random.default_rng(7)
    vectors = np.where(met[:, None], random.normal(0, 0.01, (BUCKETS, WIDTH)), 0)
    softmax, bias = random.normal(0, 0.5, (WIDTH, 2)), np.zeros(2)
    slopes, softmax_slopes = np.full(BUCKETS, _PRIOR), 1.0
    target = np.eye(2)
    for epoch in range(_EPOCHS):
        for i in random.permutation(len(bags)):
            used, weight = bags[i]
            text_vector = weight @ vectors[used]
            scores = text_vector @ softmax + bias
            shares = np.exp(scores - scores.max())
            error = shares / shares.sum() - target[toxic[i]]
            back = softmax @ error
            slopes[used] += weight**2 * (back @ back)
            rate = _RATE * (1 - epoch / _EPOCHS)
            vectors[used] -= (rate * weight / np.sqrt(slopes[used]))[:, None] * back
            softmax_slopes += (text_vector @ text_vector) * (error @ error)
            softmax -= rate / np.sqrt(softmax_slopes) * np.outer(text_vector, error)
            bias -= rate * 0.1 * error
    pull = _SPREAD * (vectors @ (softmax[:, 1] - softmax[:, 0]))
    return ToxicityModel(pull.astype(np.float32), float(bias[1] - bias[0]))


def fit_on_tables(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out quarter, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & ~held_out())
        .select(F.col("doc_id").alias("_labelled"), "toxic")
        .orderBy(F.xxhash64("_labelled"), "_labelled", "toxic")
        .limit(rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).select("doc_id", "text", "toxic")
    found = sorted(sample.collect())
    return fit([r["text"] for r in found], [int(r["toxic"] > 0) for r in found])


def held_out():
    """The quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """``docs`` with the score (0 to 1) of the whole text in column ``into``; NULL counts as the empty text."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pulls = Remembered(model.word_pull)
        for texts in batches:
            yield texts.map(lambda text: model.score(text, pulls)).astype("float64")

    return docs.withColumn(into, scored(text_or_empty()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model fitted on the labelled ones outside the held-out quarter."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    model = fit_on_tables(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
