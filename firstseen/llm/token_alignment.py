"""Align the tokens of two tokenizers: which tokens cover the same bytes.

Both tokenizers spell the same bytes, so a text's tokens are two sorted lists of
byte ends, and aligning them is merging the lists: each end closes one overlap
of two tokens, and an end that both lists have closes a group.

The merge is cut by its merge path. A binary search on every k-th diagonal tells
how many ends of either list come before it; the pieces between diagonals have
equally much work and don't depend on each other, so all pieces take their steps
side by side. A running count of common ends stitches the groups that cross a
piece's border.

No token of either vocabulary goes on over a space between words (which is
checked), so the distinct words of many texts are aligned once, as one long
sequence, and texts are put together from their words.

How often two ids are linked in the whole corpus is counted from the stored links.
The most frequent pairs' counts are then broadcast, as a table of bounded size;
links of rarer pairs are shuffled to their counts.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from firstseen.llm.words import slices
from firstseen.sources.tables import stage

BYTE_LEVEL_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECE_STEPS = 64
SLICE_BYTES = 3 << 20  # text whose distinct words are aligned at once
RUN_CHARS = 1 << 15  # words handed to a tokenizer as one text
SPELLED_WORDS = 1 << 13  # words whose groups are spelled at once
HELD_PAIRS = 1 << 18  # pair counts sent to every executor, some 20 MB
_BLANK = "\t-\r \x85\xa0  -     　"
_GAP = re.compile(f"(?<=[^{_BLANK}])[ ](?=[^{_BLANK}])")  # one space between words
_WORD_AND_SPACE = re.compile(f"[^{_BLANK}][ ]")
_OPEN_END = re.compile(f"^[{_BLANK}]|[{_BLANK}]$")


def merge_pieces(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Overlaps of two tilings of one stretch, given by their sorted ends: the
    index in `a` and in `b` of each overlapping pair, in order."""
    n, m = len(a), len(b)
    if not n or not m:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # How many ends of `a` lie before each diagonal; of equal ends, a's is first.
    diagonal = np.arange(0, n + m, steps)
    low, high = np.maximum(diagonal - m, 0), np.minimum(diagonal, n)
    while (low < high).any():
        middle = (low + high) // 2
        other = np.clip(diagonal - middle - 1, 0, m - 1)
        before = (low < high) & (a[np.minimum(middle, n - 1)] <= b[other])
        low, high = np.where(before, middle + 1, low), np.where(before | (low >= high), high, middle)
    i, j = low, diagonal - low
    a, b = np.append(a, a[-1] + 1), np.append(b, b[-1] + 1)  # ends that are never taken
    at_a, at_b = np.empty((2, len(diagonal), steps), np.int32)
    closes = np.empty((len(diagonal), steps), bool)
    for step in range(steps):
        from_a = a[i] <= b[j]
        at_a[:, step], at_b[:, step] = i, j
        # An end of `b` that `a` has too was counted with a's.
        closes[:, step] = from_a | (i == 0) | (a[i - 1] != b[j])
        i, j = np.minimum(i + from_a, n), np.minimum(j + ~from_a, m)
    taken = closes.ravel() & (np.arange(closes.size) < n + m)
    return at_a.ravel()[taken], at_b.ravel()[taken]


class Vocabularies:
    """Two tokenizers, the bytes of their tokens and the spelling of their ids."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        # Byte-level vocabularies spell bytes that don't print as letters from U+0100 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {chr(x): x for x in printed} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printed)}
        tokens = [self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(spelled[c] for c in t) if all(c in spelled for c in t) else t.encode() for t in tokens]
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
            for k in range(self.b.vocab_size())
        ]
        self.by_word = not any(_WORD_AND_SPACE.search(t.decode(errors="replace")) for t in self.a_bytes + self.b_bytes)
        self.a_size, self.b_size = np.array(list(map(len, self.a_bytes))), np.array(list(map(len, self.b_bytes)))
        a, b = ([str(k).encode() for k in range(n)] for n in (len(self.a_bytes), len(self.b_bytes)))
        self.spelling = [x + end for ids, last in ((a, b"|"), (b, b";")) for end in (b",", last) for x in ids]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Both id lists of each text after a space; None if either doesn't
        spell it."""
        for a, b, text in zip(self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False), self.b.encode(texts, num_threads=1), texts, strict=True):
            ids, own = a.ids, (" " + text).encode()
            same = b"".join(map(self.a_bytes.__getitem__, ids)) == own == b"".join(map(self.b_bytes.__getitem__, b))
            yield (ids, b) if same else None


class AlignedWords:
    """Tokens, groups and links of distinct words, in the order of `words`."""

    def __init__(self, vocabularies: Vocabularies, words: list[str]):
        runs, free = [], []
        size = 0
        for k, word in enumerate(words):
            if _OPEN_END.search(word) or len(word) > RUN_CHARS:
                runs.append([k])  # white space would join that of a neighbour
            else:
                free.append(k)
                size += len(word)
                if size > RUN_CHARS:
                    runs.append(free)
                    free, size = [], 0
        runs += [free] if free else []
        order, a, b = [], [], []
        while runs:
            again = []
            for start in range(0, len(runs), 4):
                part = runs[start : start + 4]
                for run, ids in zip(part, vocabularies.encode([" ".join([words[k] for k in run]) for run in part]), strict=True):
                    if ids:
                        order += run
                        a.append(np.array(ids[0], np.int32))
                        b.append(np.array(ids[1], np.int32))
                    elif len(run) > 1:
                        again += [[k] for k in run]
            runs = again
        order = np.array(order, np.int64)
        a, b = (np.concatenate([np.zeros(0, np.int32), *x]) for x in (a, b))
        a_ends, b_ends = np.cumsum(vocabularies.a_size[a]), np.cumsum(vocabularies.b_size[b])
        sizes = np.array([1 + len(words[k].encode()) for k in order], np.int64)
        word_of = functools.partial(np.searchsorted, np.cumsum(sizes))
        in_a, in_b = merge_pieces(a_ends, b_ends)
        count = functools.partial(np.bincount, minlength=len(words))
        self.spelled = np.zeros(len(words), bool)
        self.spelled[order] = True
        self.n_a, self.n_b = count(order[word_of(a_ends)]), count(order[word_of(b_ends)])
        self.link_word = order[word_of(a_ends[in_a])]
        self.n_links = count(self.link_word)
        self.link_pair = a[in_a].astype(np.int64) * len(vocabularies.b_bytes) + b[in_b]
        last = a_ends[in_a] == b_ends[in_b]
        self.n_groups = count(self.link_word[last])
        self.groups = self._spell_groups(vocabularies, a, b, in_a[last] + 1, in_b[last] + 1, order)

    def _spell_groups(self, vocabularies: Vocabularies, a, b, a_until, b_until, order) -> list[bytes]:
        """Each word's groups as text; groups end before `a_until` and `b_until`."""
        # A group's ids of `a` come first, then those of `b`.
        codes = np.empty(len(a) + len(b), np.int32)
        group_a, group_b = (np.searchsorted(until, np.arange(len(x)), "right") for until, x in ((a_until, a), (b_until, b)))
        ends_a, ends_b = (np.isin(np.arange(1, len(x) + 1), until, assume_unique=True) for until, x in ((a_until, a), (b_until, b)))
        n_a, n_b = len(vocabularies.a_bytes), len(vocabularies.b_bytes)
        codes[np.arange(len(a)) + np.append(0, b_until)[group_a]] = a + n_a * ends_a
        codes[np.arange(len(b)) + a_until[group_b]] = 2 * n_a + b + n_b * ends_b
        ends = np.append(0, np.cumsum((self.n_a + self.n_b)[order]))
        texts = [b""] * len(self.n_a)
        for first in range(0, len(order), SPELLED_WORDS):
            own = ends[first : first + SPELLED_WORDS + 1]
            spelled = list(map(vocabularies.spelling.__getitem__, codes[own[0] : own[-1]].tolist()))
            cuts = (own - own[0]).tolist()
            for k, start, end in zip(order[first : first + SPELLED_WORDS].tolist(), cuts, cuts[1:], strict=False):
                texts[k] = b"".join(spelled[start:end])[:-1]
        return texts


class AlignedTexts:
    """Texts as lists of numbers of their distinct words, which are aligned."""

    def __init__(self, vocabularies: Vocabularies, texts: list[str]):
        cut = [(_GAP.split(t) if vocabularies.by_word else [t]) if t else [] for t in texts]
        words = list(set().union(*cut))
        self.words = AlignedWords(vocabularies, words)
        number = dict(zip(words, range(len(words)), strict=True)).__getitem__
        self.numbers = [np.fromiter(map(number, c), np.int64, len(c)) for c in cut]
        # Texts that a tokenizer doesn't spell have no tokens at all.
        self.numbers = [x if self.words.spelled[x].all() else x[:0] for x in self.numbers]
        self.flat = np.concatenate([np.zeros(0, np.int64), *self.numbers])
        self.ends = np.cumsum([len(x) for x in self.numbers])

    def total(self, of_word: np.ndarray) -> np.ndarray:
        """Sum over each text's words."""
        sums = np.append(0, np.cumsum(of_word[self.flat]))
        return np.diff(np.append(0, sums[self.ends]))

    def links(self) -> pa.ListArray:
        """The linked pairs of each text, word by word."""
        by_word = self.words.link_pair[np.argsort(self.words.link_word, kind="stable")]
        each, starts = self.words.n_links[self.flat], (np.cumsum(self.words.n_links) - self.words.n_links)[self.flat]
        at = np.arange(each.sum()) + np.repeat(starts - np.cumsum(each) + each, each)
        ends = np.append(0, np.cumsum(self.total(self.words.n_links)))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(by_word[at]))

    def groups(self) -> list[str]:
        """The groups of each text, spelled out."""
        return [b";".join(map(self.words.groups.__getitem__, x.tolist())).decode() for x in self.numbers]


@functools.cache
def vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    """Both tokenizers, read once per Python process."""
    return Vocabularies(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Every text's tokens by a byte-level BPE (A) and a SentencePiece model (B),
    aligned on the bytes of a space and the text.

    Reads `doc_id` and `text`; other columns are ignored. Returns per row
    `doc_id`, `n_a`, `n_b`, `n_groups`, `groups` (as in `a1,a2|b1;a3|b2`) and
    `links`: for each overlap of two tokens the A id times B's vocabulary size,
    plus the B id. A text that is null, empty or not spelled exactly by both
    tokenizers has no tokens: zeros, '' and no links. Repeated rows and null ids
    give a row each; an empty table gives none. Both files must be readable on
    every executor."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                aligned = AlignedTexts(vocabularies(byte_level, pieces), [t or "" for t in part.column("text").to_pylist()])
                words = aligned.words
                sums = [pa.array(aligned.total(x)) for x in (words.n_a, words.n_b, words.n_groups)]
                columns = [part.column("doc_id"), *sums, pa.array(aligned.groups(), pa.string()), aligned.links()]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counts = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")]
    schema = [rows.schema["doc_id"], *counts, T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))]
    return rows.mapInArrow(align, T.StructType(schema))


def pair_counts(links: DataFrame, n_second: int) -> DataFrame:
    """How often each `pair` is linked in all rows' `links`, and whether it is the
    `best` of its second id (ties included), of which there are `n_second`."""
    counts = stage(links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("uses")), "linked-pairs")
    second = F.col("pair") % n_second
    most = counts.groupBy(second.alias("second")).agg(F.max("uses").alias("most"))
    joined = counts.join(most, second == F.col("second"))
    return stage(joined.select("pair", "uses", (F.col("uses") == F.col("most")).alias("best")), "counted-pairs")


def score_links(aligned: DataFrame, n_second: int, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Replace `links` (see `align_tokens`) by what the corpus says about them:
    `n_links`, `n_best` (links whose pair is the most frequent of its B id) and
    `count_sum` (the corpus-wide counts of the links' pairs, added up).

    The counts of the `held_pairs` most frequent pairs are broadcast, so links of
    these stay where they are; only links of other pairs are shuffled."""
    rows = stage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    pairs = pair_counts(rows, n_second)
    links = rows.select("row", F.explode("links").alias("pair"))
    if pairs.count() <= held_pairs:
        known = links.join(F.broadcast(pairs), "pair")
    else:
        held = stage(pairs.orderBy(F.desc("uses"), "pair").limit(held_pairs), "frequent-pairs")
        rare = links.join(F.broadcast(held.select("pair")), "pair", "left_anti")
        known = links.join(F.broadcast(held), "pair").unionByName(rare.join(pairs, "pair"))
    scores = known.groupBy(F.col("row").alias("of")).agg(F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("uses").alias("count_sum"))
    return (
        rows.withColumn("n_links", F.size("links").cast("long"))
        .drop("links")
        .join(scores, F.col("row") == F.col("of"), "left")
        .drop("row", "of")
        .fillna(0, ["n_best", "count_sum"])
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of each document by a byte-level vocabulary match those by
    a SentencePiece one, for carrying token-level data from one to the other."""
    folder = os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, PIECES_FILE)
    aligned = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, BYTE_LEVEL_FILE), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), n_pieces)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
