"""Toxicity scores by a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms. A factorization machine
adds, for every pair of terms, the product of their learned vectors, so that an
insult beside the mention of a group counts for more than both alone, also for
pairs that the labelled texts never show together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen.llm.samples import bounded_sample, held_out
from firstseen.llm.words import WordMemory, slices, text_bytes

BUCKETS = 1 << 20  # terms are hashed to so many
TERMS = 4096  # buckets that tell most about the label enter the model
LEAST_SIGMAS = 2.5
FACTORS = 4
STEPS, BATCH = 1500, 256  # of fitting
TOXIC_SCORE = 0.7
# Bound of the labelled texts that the driver gathers for fitting.
MOST_LABELLED = 20_000
# Bytes of text scored at once, to bound a task's memory.
SCORED_BYTES = 1 << 20
PUNCTUATION = b".,;:!?\"'()[]*#$%&|<>-"


class TermBuckets(WordMemory):
    """Bucket of each word, without case and outer punctuation."""

    def __missing__(self, word: bytes) -> int:
        bucket = xxhash.xxh3_64_intdigest(word.lower().strip(PUNCTUATION)) % BUCKETS
        self.remember(word, bucket)
        return bucket


_buckets = TermBuckets()


def text_terms(text: bytes) -> np.ndarray:
    """Distinct term buckets of a text."""
    found = set(map(_buckets.__getitem__, text.split()))
    return np.fromiter(found, np.int32, len(found))


@dataclass
class FactorizationMachine:
    """`place` gives a bucket's row in `weights` and `factors`; row 0 is for
    all terms outside the model and stays zero."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        rows = [self.place[text_terms(t)] for t in texts]
        rows = [np.append(r[r > 0], 0) for r in rows]
        every, starts = np.concatenate(rows), np.cumsum([0, *map(len, rows)])[:-1]
        factors = self.factors[every]
        pairs = np.add.reduceat(factors, starts) ** 2 - np.add.reduceat(factors**2, starts)
        margin = self.bias + np.add.reduceat(self.weights[every], starts) + pairs.sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class Adam:
    rate: float
    moments: dict = field(default_factory=dict)

    def step(self, name: str, value: np.ndarray, slope: np.ndarray) -> np.ndarray:
        first, second, n = self.moments.get(name, (0.0, 0.0, 0))
        first, second, n = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2, n + 1
        self.moments[name] = (first, second, n)
        return value - self.rate * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.999**n)) + 1e-8)


def fit(terms: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> FactorizationMachine:
    """Fit on the term buckets of labelled texts (0 or 1)."""
    place = np.zeros(BUCKETS, np.int32)
    n, toxic = len(labels), labels.astype(bool)
    if not n or toxic.all() or not toxic.any():
        share = (labels.sum() + 0.5) / (n + 1) if n else 0.0
        bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return FactorizationMachine(place, bias, np.zeros(1, np.float32), np.zeros((1, FACTORS), np.float32))
    seen = [np.bincount(np.concatenate([t for t, y in zip(terms, toxic, strict=True) if y == k]), minlength=BUCKETS) for k in (False, True)]
    # Terms whose share of toxic texts differs most from the usual, in sigmas.
    total, usual = seen[0] + seen[1], toxic.mean()
    sigmas = np.abs(seen[1] - total * usual) / np.sqrt(total * usual * (1 - usual) + 1)
    chosen = np.argsort(-sigmas, kind="stable")[:TERMS]
    chosen = chosen[sigmas[chosen] > LEAST_SIGMAS]
    place[chosen] = np.arange(1, len(chosen) + 1)
    rng, size = np.random.default_rng(seed), len(chosen) + 1
    known = [r[r > 0] for r in (place[t] for t in terms)]
    bias, weights = np.array(np.log(usual / (1 - usual))), np.zeros(size, np.float32)
    factors = rng.normal(0, 0.01, (size, FACTORS)).astype(np.float32)
    factors[0] = 0
    adam = Adam(0.02)
    for _ in range(-(-steps * BATCH // n)):
        order = rng.permutation(n)
        for start in range(0, n, BATCH):
            batch = order[start : start + BATCH]
            x = np.zeros((len(batch), size), np.float32)
            for i, b in enumerate(batch):
                x[i, known[b]] = 1
            sums = x @ factors
            margin = bias + x @ weights + ((sums**2).sum(axis=1) - x @ (factors**2).sum(axis=1)) / 2
            slope = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)).astype(np.float32)
            by_term = x.T @ slope
            bias = adam.step("bias", bias, slope.sum())
            weights = adam.step("weights", weights, by_term + 1e-4 * weights)
            factors = adam.step("factors", factors, x.T @ (slope[:, None] * sums) - by_term[:, None] * factors + 1e-3 * factors)
            weights[0], factors[0] = 0, 0
    return FactorizationMachine(place, float(bias), weights.astype(np.float32), factors.astype(np.float32))


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_LABELLED) -> FactorizationMachine:
    """Fit on about `most` of the labelled documents at most, chosen by hash."""
    marked = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    chosen = F.broadcast(bounded_sample(marked, "doc_id", most))  # bounded by `most`
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")

    def run(batches):
        for batch in batches:
            for part in slices(batch, most_bytes=SCORED_BYTES):
                terms = [text_terms(t) for t in text_bytes(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(terms, pa.list_(pa.int32()))], ["label", "terms"])

    found = rows.mapInArrow(run, "label double, terms array<int>").toArrow()
    return fit([np.array(t, np.int32) for t in found["terms"].to_numpy()], found["label"].to_numpy())


def toxicity(model: FactorizationMachine, text: Column | str) -> Column:
    """The model's score (0 to 1) of a text column; a null text is empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), most_bytes=SCORED_BYTES)
        scores = [model.scores(text_bytes(part.column("text"))) for part in parts]
        return pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score(text)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model that never saw the labels of
    the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    out = held_out("doc_id", 3, 1)
    model = fit_on_labels(docs, labels.where(~out))
    return docs.select("doc_id", out.alias("held_out"), toxicity(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )
