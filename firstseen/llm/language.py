"""Language identification by a small convolutional network over bytes.

A text is cut into windows of 128 bytes. In each, filters over two, three and
four neighbouring bytes (of a learned 8-number code each) look for letter
groups, the strongest answer of every filter in the window is kept, and a
softmax over those answers gives the languages' probabilities. A text's
probabilities are the mean over all of its windows. The network is trained in
numpy on windows cut from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen.llm.samples import bounded_sample, held_out
from firstseen.llm.toxicity import Adam
from firstseen.llm.words import text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
CODE = 8
WIDEST = max(WIDTHS)
UNDETERMINED = "und"
# Bounds of what the driver gathers for training.
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_TEXT = 3
WINDOWS_AT_ONCE = 256

# Lower case; digits, marks and white space all count as a gap between words.
_GAPS = bytes(range(65)) + bytes(range(91, 97)) + bytes(range(123, 128))
_FOLD = bytes(32 if b in _GAPS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MARKS = b"0123456789#*$%&|<>@_=+\\/^~`"


def windows_of(text: bytes) -> np.ndarray:
    """The folded text as rows of WINDOW bytes, the last filled up with gaps."""
    folded = text.translate(_FOLD, _MARKS)
    size = max(1, -(-len(folded) // WINDOW)) * WINDOW
    return np.frombuffer(folded.ljust(size), np.uint8).reshape(-1, WINDOW)


def _filter_mask() -> np.ndarray:
    """Narrow filters see only the first bytes of the widest."""
    widths = np.repeat(WIDTHS, FILTERS)
    return (np.arange(WIDEST * CODE)[:, None] < widths * CODE).astype(np.float32)


@dataclass
class ByteNetwork:
    languages: list[str]
    codes: np.ndarray  # 256 x CODE
    filters: np.ndarray  # WIDEST * CODE x filters
    filter_bias: np.ndarray
    top: np.ndarray  # filters x languages
    top_bias: np.ndarray

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """The codes of WIDEST bytes from each place of each window."""
        coded = self.codes[windows].reshape(len(windows), -1)
        places = WINDOW - WIDEST + 1
        view = np.lib.stride_tricks.as_strided(
            coded, (len(windows), places, WIDEST * CODE), (coded.strides[0], CODE * coded.itemsize, coded.itemsize)
        )
        return np.ascontiguousarray(view)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            patches = self._patches(windows[start : start + WINDOWS_AT_ONCE])
            answers = (patches.reshape(-1, WIDEST * CODE) @ self.filters).reshape(*patches.shape[:2], -1).max(axis=1)
            out[start : start + WINDOWS_AT_ONCE] = _softmax(np.maximum(answers + self.filter_bias, 0) @ self.top + self.top_bias)
        return out

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Each text's language and its mean probability over the windows."""
        cut = [windows_of(t) for t in texts]
        starts = np.cumsum([0, *map(len, cut)])[:-1]
        mean = np.add.reduceat(self.probabilities(np.concatenate(cut)), starts) / np.array([[len(c)] for c in cut])
        return [self.languages[i] for i in mean.argmax(axis=1)], np.clip(mean.max(axis=1), 0, 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, languages: list[str], steps: int = 600, batch: int = 128, seed: int = 3) -> ByteNetwork:
    """Train on windows of labelled texts by gradient descent (Adam)."""
    names = sorted(set(languages))
    target = np.searchsorted(names, languages)
    rng, mask = np.random.default_rng(seed), _filter_mask()
    n = mask.shape[1]
    net = ByteNetwork(
        names,
        rng.normal(0, 0.5, (256, CODE)).astype(np.float32),
        rng.normal(0, 0.3, mask.shape).astype(np.float32) * mask,
        np.zeros(n, np.float32),
        rng.normal(0, 0.1, (n, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    adam = Adam(0.01)
    for _ in range(steps):
        rows = rng.integers(0, len(windows), batch)
        seen = windows[rows]
        patches = net._patches(seen)
        answers = (patches.reshape(-1, WIDEST * CODE) @ net.filters).reshape(batch, -1, n)
        place = answers.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(answers, place[:, None], 1)[:, 0] + net.filter_bias, 0)
        slope = _softmax(pooled @ net.top + net.top_bias)
        slope[np.arange(batch), target[rows]] -= 1
        slope /= batch
        back = (slope @ net.top.T) * (pooled > 0)
        # Only the strongest place of each filter passes the slope on.
        strongest = patches[np.arange(batch)[:, None], place]
        by_filter = np.einsum("bf,bfk->kf", back, strongest) * mask
        by_patch = (back[:, :, None] * net.filters.T).reshape(-1, CODE)
        hit = seen[np.arange(batch)[:, None, None], place[:, :, None] + np.arange(WIDEST)].reshape(-1)
        by_code = np.stack([np.bincount(hit, by_patch[:, k], 256) for k in range(CODE)], axis=1)
        net.top = adam.step("top", net.top, pooled.T @ slope).astype(np.float32)
        net.top_bias = adam.step("top_bias", net.top_bias, slope.sum(axis=0)).astype(np.float32)
        net.filters = adam.step("filters", net.filters, by_filter).astype(np.float32)
        net.filter_bias = adam.step("filter_bias", net.filter_bias, back.sum(axis=0)).astype(np.float32)
        net.codes = adam.step("codes", net.codes, by_code).astype(np.float32)
    return net


def train_on_documents(docs: DataFrame, language: str = "lang", most_texts: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on windows from about `most_texts` texts of each language at most;
    None if no text has a language. Windows start at hashed places anywhere in
    the text."""
    named = docs.where(F.col(language).isNotNull()).select("doc_id", F.col(language).alias("language"))
    chosen = F.broadcast(bounded_sample(named, "doc_id", most_texts, "language"))  # bounded by `most_texts`
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
    room = F.greatest(F.char_length("text") - 2 * WINDOW, F.lit(1))
    cuts = [F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(k)), room).cast("int") + 1, F.lit(2 * WINDOW)) for k in range(WINDOWS_PER_TEXT)]
    found = rows.select("language", F.explode(F.array(*cuts)).alias("text")).toArrow()
    windows = [windows_of(t)[:1] for t in text_bytes(found["text"].combine_chunks())]
    return train(np.concatenate(windows), found["language"].to_pylist()) if windows else None


def language_of(net: ByteNetwork | None, text: Column | str) -> Column:
    """`lang_pred` and `score` of a text column, as a struct. A text that is
    null or has no letter is `und` with score 0."""
    schema = "lang_pred string, score double"

    @F.arrow_udf(schema)
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            names, scores = net.predict(text_bytes(column))
            yield pa.StructArray.from_arrays([pa.array(names), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown
    column = F.col(text) if isinstance(text, str) else text
    return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), predict(column)).otherwise(unknown)


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a network that never saw the held-out
    quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = held_out("doc_id", 4, 2)
    net = train_on_documents(docs.where(~out))
    return docs.select("doc_id", out.alias("held_out"), language_of(net, "text").alias("found")).select("doc_id", "held_out", "found.*")
