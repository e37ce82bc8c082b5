"""Words, word codes and five-word shingles of UTF-8 text, batch by batch.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D, which is what `bytes.split()` cuts at. Helpers take the Arrow columns
that Spark hands to a task and return numpy arrays over all words of a batch,
so the work per word stays in compiled code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
# Words remembered per Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 100_000
# Bytes of text that one numpy pass handles, to bound a task's memory.
BATCH_BYTES = 8 << 20

U64 = np.uint64


class WordMemory(dict):
    """What a Python worker has computed for words.

    Workers live on from stage to stage, so their memories would add up. A worker
    keeps one: the first new word in a memory clears the one used before."""

    most_words = REMEMBERED_WORDS
    _kept: WordMemory | None = None

    def remember(self, word: bytes | str, value: int | bytes) -> None:
        if WordMemory._kept is not self:
            if WordMemory._kept is not None:
                WordMemory._kept.clear()
            WordMemory._kept = self
        if len(self) >= self.most_words:
            self.clear()
        self[word] = value


class WordCodes(WordMemory):
    """64-bit code of each word."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        self.remember(word, code)
        return code


_codes = WordCodes()


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `most_bytes` of text at most
    (a longer single text is a part of its own)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of the texts, one after another, and each text's
    number of words."""
    counts = np.zeros(len(texts), np.int64)
    parts = []
    look_up = _codes.__getitem__
    for i, text in enumerate(texts):
        words = text.split()
        counts[i] = len(words)
        parts.append(np.fromiter(map(look_up, words), U64, len(words)))
    return (np.concatenate(parts) if parts else np.zeros(0, U64)), counts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on all inputs."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def windows(codes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all `width`-word windows that lie within one text, the
    position of each window's first word in `codes`, and the windows per text."""
    per_text = np.maximum(counts - width + 1, 0)
    if len(codes) < width:
        return np.zeros(0, U64), np.zeros(0, np.int64), per_text
    n = len(codes) - width + 1
    hashed = np.zeros(n, U64)
    for k in range(width):
        hashed = hashed * U64(0x9E3779B97F4A7C15) + codes[k : k + n]
    hashed = mix(hashed)
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(n) + width <= ends[:n])
    return hashed[starts], starts, per_text


def shingles(texts: list[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles (repeats included) and their number.

    A text of fewer words than `width` has one shingle: all of its words."""
    codes, counts = word_codes(texts)
    hashed, _, per_text = windows(codes, counts, width)
    short = np.flatnonzero(per_text == 0)
    if len(short):
        whole = np.array([xxhash.xxh3_64_intdigest(b" ".join(texts[i].split()), seed=width) for i in short], U64)
        hashed = np.insert(hashed, np.cumsum(per_text)[short], whole)
        per_text[short] = 1
    return hashed, per_text
