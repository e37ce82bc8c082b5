"""Byte-level BPE: encode whole texts by a file of ranks, and decode ids.

Merges are replayed over a corpus and not text by text. Each task gathers the
distinct words of the texts it holds, lays their bytes out one after another
and indexes every adjacent token pair that has a rank by the places where it
stands. Ranks are then taken in order: a merge is applied at all its places,
and only the pairs with the two neighbours of a place are looked up and indexed
anew. A word costs its merges once, however often it occurs, and encoded words
are remembered for the task's next texts.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import unicodedata
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstseen.llm.words import slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How the vocabularies of `.tiktoken` files split text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before anything but white space always begins a new word.
_STRETCH = re.compile("[ ](?=[^\t-\r \x85\xa0  -     　])")
# Stretches of text remembered per Python worker (about 200 bytes each); beyond
# it the memory starts afresh. Longer stretches are not remembered.
REMEMBERED = 450_000
REMEMBERED_CHARS = 64
CORPUS_BYTES = 6 << 20
DECODED_ROWS = 500  # decoded at once
BORDER = -1  # stands between words and pairs with nothing
NEVER = 1 << 62  # rank of tokens that don't merge
# Words' bytes that are merged at once, and places from which on numpy is faster.
REPLAY_BYTES = 1 << 20
TOGETHER = 32
GONE = -2  # the place of a token that was merged into the one before


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank (which is also the id) of each token of a `.tiktoken` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _stand_in(char: str) -> str:
    """A letter, digit or sign of the class that tiktoken's pattern engine gives
    a character which this Python's Unicode tables don't know yet."""
    own_bytes = {bytes([b]): b for b in range(256)}
    for known in "a1":
        probe = tiktoken.Encoding("probe", pat_str=SPLIT_PATTERN, mergeable_ranks=own_bytes | {(known + char).encode(): 256}, special_tokens={})
        if len(probe.encode_ordinary(known + char)) == 1:
            return known
    return "!"


class Merges:
    """The merges of a vocabulary, applied to many words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.width = max(ranks.values()) + 1
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.of_pair = {
            ranks[token[:cut]] * self.width + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(self.of_pair))
        self.pair_ranks = np.array([self.of_pair[p] for p in self.pairs.tolist()])

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; NEVER where they don't merge."""
        pairs = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.pair_ranks[at], NEVER)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Ids (little-endian 32-bit) of each word; no word may be empty."""
        ids = []
        start = size = 0
        for end, word in enumerate(words, 1):
            size += len(word)
            if size > REPLAY_BYTES or end == len(words):
                ids += _Replay(self, words[start:end]).run()
                start, size = end, 0
        return ids


class _Replay:
    """Words laid out one after another, and the places of their ranked pairs."""

    def __init__(self, merges: Merges, words: list[bytes]):
        self.merges = merges
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(sizes + 1) - sizes  # a border before each word
        self.ends = self.starts + sizes
        n = int(self.ends[-1]) + 1
        self.tokens = np.full(n, BORDER, np.int32)
        inside = np.ones(n, bool)
        inside[self.starts - 1] = inside[-1] = False
        self.tokens[inside] = merges.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        self.after, self.before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        self.index: dict[int, list[int]] = {}
        self.due: list[int] = []
        self._note(merges.ranks_of(self.tokens[:-1], self.tokens[1:]), np.arange(n - 1))

    def _note(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Index the places of pairs under their ranks."""
        found = np.flatnonzero(ranks != NEVER)
        found = found[np.argsort(ranks[found], kind="stable")]
        ranks, own = ranks[found], places[found].tolist()
        cuts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[: len(ranks)])
        bounds = cuts.tolist()
        for rank, start, end in zip(ranks[cuts].tolist(), bounds, [*bounds[1:], len(own)], strict=False):
            if rank in self.index:
                self.index[rank] += own[start:end]
            else:
                self.index[rank] = own[start:end]
                heappush(self.due, rank)

    def run(self) -> list[bytes]:
        while self.due:
            rank = heappop(self.due)
            places = self.index.pop(rank, None)
            if places and len(places) >= TOGETHER:
                places = self._merge_together(rank, np.sort(np.array(places)))
            if places:
                self._merge_in_turn(rank, places)
        merged = np.append(0, np.cumsum(self.tokens >= 0))
        ids = self.tokens[self.tokens >= 0].astype("<u4").tobytes()
        return [ids[start:end] for start, end in zip((4 * merged[self.starts]).tolist(), (4 * merged[self.ends]).tolist(), strict=True)]

    def _merge_together(self, rank: int, at: np.ndarray) -> list[int]:
        """Merge at all places (rising) whose order can't matter; the others."""
        tokens, after, before = self.tokens, self.after, self.before
        second = after[at]
        valid = (after[second] - at == self.merges.length[rank]) & (tokens[at] != GONE)
        at, second = at[valid], second[valid]
        third, previous = after[second], before[at]
        merged = np.full(len(at), rank, np.int32)
        left, right = self.merges.ranks_of(tokens[previous], merged), self.merges.ranks_of(merged, tokens[third])
        # Words where places touch or an earlier merge becomes possible go in turn.
        alone = np.minimum(left, right) > rank
        near = at[1:] <= third[:-1]
        alone[1:] &= ~near
        alone[:-1] &= ~near
        rest: list[int] = []
        if not alone.all():
            word = np.searchsorted(self.starts, at, "right")
            alone = ~np.isin(word, word[~alone])
            rest = at[~alone].tolist()
            at, second, third, previous, left, right = (x[alone] for x in (at, second, third, previous, left, right))
        tokens[at], tokens[second] = rank, GONE
        after[at], before[third] = third, at
        self._note(np.append(left, right), np.append(previous, at))
        return rest

    def _merge_in_turn(self, rank: int, places: list[int]) -> None:
        """Merge place by place; stop where an earlier merge becomes possible."""
        tokens, after, before = map(memoryview, (self.tokens, self.after, self.before))
        of_pair, width, index = self.merges.of_pair.get, self.merges.width, self.index
        length = self.merges.length[rank]
        places.sort(reverse=True)
        while places:
            at = places.pop()
            second = after[at]
            if tokens[at] == GONE or after[second] - at != length:
                continue  # one of the two was merged since
            third, previous = after[second], before[at]
            tokens[at], tokens[second] = rank, GONE
            after[at], before[third] = third, at
            sooner = False
            for place, one, other in ((previous, tokens[previous], rank), (at, rank, tokens[third])):
                new = of_pair(one * width + other) if one >= 0 and other >= 0 else None
                if new is not None:
                    sooner = sooner or new < rank
                    if new in index:
                        index[new].append(place)
                    else:
                        index[new] = [place]
                        heappush(self.due, new)
            if sooner and places:
                index[rank] = places
                heappush(self.due, rank)
                return


class BytePairEncoder:
    """Ids of whole texts, as the tiktoken library gives them without special
    tokens."""

    def __init__(self, path: str):
        self.merges = Merges(read_ranks(path))
        self.split = regex.compile(SPLIT_PATTERN)
        self.first: dict[str, bytes] = {}  # stretches at a text's start
        self.spaced: dict[str, bytes] = {}  # stretches after a space

    def _words(self, stretch: str) -> list[str]:
        if not stretch.isascii():
            unknown = {c for c in set(stretch) if unicodedata.category(c) == "Cn"}
            if unknown:
                seen = stretch.translate({ord(c): _stand_in(c) for c in unknown})
                return [stretch[m.start() : m.end()] for m in self.split.finditer(seen)]
        return self.split.findall(stretch)

    def _learn(self, stretches: set[str], space: str, memory: dict[str, bytes]) -> None:
        own = {s: [w.encode() for w in self._words(space + s)] for s in stretches}
        ranks = self.merges.ranks
        ids = {w: ranks[w].to_bytes(4, "little") if w in ranks else b"" for words in own.values() for w in words}
        open_words = [w for w, found in ids.items() if not found]
        ids.update(zip(open_words, self.merges.replay(open_words), strict=True))
        memory.update((s, b"".join(map(ids.__getitem__, words))) for s, words in own.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids (little-endian 32-bit) of each text."""
        cut = [_STRETCH.split(text) for text in texts]
        self._learn({c[0] for c in cut} - self.first.keys(), "", self.first)
        self._learn(set().union(*(c[1:] for c in cut)) - self.spaced.keys(), " ", self.spaced)
        spaced = self.spaced.__getitem__
        out = [self.first[c[0]] + b"".join(map(spaced, c[1:])) for c in cut]
        for memory in (self.first, self.spaced):
            if len(memory) > REMEMBERED:
                memory.clear()
            for long in [s for s in memory if len(s) > REMEMBERED_CHARS]:
                del memory[long]
        return out


@functools.cache
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a ranks file, made once per Python process."""
    return BytePairEncoder(path)


@functools.cache
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each id of a ranks file."""
    return {rank: token for token, rank in read_ranks(path).items()}


def _lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """`doc_id` and `ids` (array of int) of every row's whole text.

    Reads `doc_id` and `text` and ignores other columns. A null or empty text
    has no ids; repeated rows and null ids give a row each; an empty table gives
    none. `ranks_path` must be readable on every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).encode
        for batch in batches:
            for part in slices(batch, most_bytes=CORPUS_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(encode(texts))], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, rows.select("doc_id").schema.add("ids", T.ArrayType(T.IntegerType())))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of `encoded` with `decoded`, the bytes that `ids` stand for.
    A row whose `ids` is null has none; an id that the file lacks is an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = token_bytes(ranks_path).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                ids = part.column("ids")
                tokens = list(map(spelled, ids.flatten().to_numpy().tolist()))
                ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
                texts = [b"".join(tokens[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
                yield part.append_column("decoded", pa.array(texts, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False)))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text they
    decode to, for comparing an encoded corpus with its source."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
