"""Remove passages that occur earlier in the corpus, keeping the first copy.

A byte goes if a 100-byte string covers it that also starts earlier (in a
document with a smaller id, or earlier in the same document). In terms of the
corpus' suffix array: a suffix whose longest previous factor has at least 100
bytes. The previous or next smaller position in suffix order gives that factor,
and as only factors of 100 bytes matter, suffixes are ordered by their first
100 bytes: those that agree in them are neighbours, and all but the earliest
have a smaller position beside them.

Ordering every suffix would move many times the corpus, so suffixes are sampled
so that equal strings are sampled alike: each 100-byte string is represented by
the 32-byte gram of least hash inside it, its anchor (about one byte in 35).

1. Anchors are brought together by gram. An anchor whose surroundings (all
   100-byte strings it represents) occur earlier is a copy as a whole.
2. Where one gram has different surroundings, as at the edges of a shared
   passage, the strings it represents are ordered one by one.

Each task settles what its own documents show before anything is shuffled, so
a passage in most documents sends a few rows per task to its gram's group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstseen.llm.row_ids import ROW_ID, with_row_ids
from firstseen.llm.words import U64, mix, text_bytes
from firstseen.sources.tables import stage

LENGTH = 100
GRAM = 32
REACH = LENGTH - GRAM  # from an anchor back to the first string it represents
CHUNK = 1 << 20  # bytes hashed at once, whatever the length of a text
BORDER = 255  # a byte that UTF-8 never has, between texts
EDGE_STRINGS = 1 << 21  # strings that a task compares before it sends them on
EMPTY = U64(np.iinfo(np.uint64).max)

OPEN, COPY, EDGE = 0, 1, 2


def _byte_codes(seed: int) -> np.ndarray:
    return mix(np.arange(256, dtype=U64) + U64(1 + 256 * seed))


def string_hashes(data: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM bytes and of the LENGTH bytes from each position on
    (past the end of `data`: of fewer)."""
    hashed = np.concatenate([_byte_codes(seed)[data], np.zeros(LENGTH, U64)])
    width, gram = 1, hashed
    while width < 64:
        joined = hashed * U64(0x9E3779B97F4A7C15 + 2 * width)
        joined[:-width] += hashed[width:]
        joined ^= joined >> U64(29)
        hashed, width = joined, 2 * width
        gram = hashed if width == GRAM else gram
    whole = hashed[: len(data)] * U64(0xBF58476D1CE4E5B9) + hashed[LENGTH - 64 :][: len(data)]
    return gram[: len(data)], whole ^ (whole >> U64(31))


def sliding(least: Callable, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    """`least` (np.minimum or np.maximum) of the `width` values from each on."""
    done, out = 1, np.append(values, np.full(width, fill, values.dtype))
    while done < width:
        step = min(done, width - done)
        out = least(out[:-step], out[step:])
        done += step
    return out[: len(values)]


def represented(data: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """The least gram hash of the string at each position; 0 where none fits."""
    borders = np.concatenate([[0], np.cumsum(data == BORDER, dtype=np.int32)])
    least = sliding(np.minimum, gram, REACH + 1, EMPTY)
    fits = np.zeros(len(data), bool)
    if len(data) >= LENGTH:
        fits[: len(data) - LENGTH + 1] = borders[LENGTH:] == borders[: len(borders) - LENGTH]
    return np.where(fits, np.minimum(least, EMPTY - U64(1)) | U64(1), U64(0))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of anchors, their gram's hash and their surroundings' hash."""
    found = []
    for start in range(0, len(data), CHUNK):
        begin = max(0, start - REACH)
        part = data[begin : start + CHUNK + 2 * LENGTH]
        gram, whole = string_hashes(part)
        least = represented(part, gram)
        # An anchor is the least gram of a string that begins up to REACH before.
        most = sliding(np.maximum, least[::-1], REACH + 1, 0)[::-1]
        at = np.flatnonzero((gram | U64(1)) == most)
        at = at[(at >= start - begin) & (at < start - begin + CHUNK)]
        around = mix(whole[np.maximum(at - REACH, 0)] * U64(3) + whole[at])
        found.append((at + begin, gram[at], around))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def joined_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after another with borders between; each one's start."""
    border = bytes([BORDER]) * LENGTH
    data = np.frombuffer(border + b"".join(x for t in texts for x in (t, border)), np.uint8)
    sizes = np.array([len(t) + LENGTH for t in texts], np.int64)
    return data, np.cumsum(sizes) - sizes + LENGTH


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _elsewhere(new: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Whether each row's place differs from the first of its run; `new` marks
    where runs start. Equal rows have equal places and are no copies."""
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc != doc[head]) | (pos != pos[head])


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of a task's documents, settled as far as these documents allow."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        by_id = np.argsort(ids, kind="stable")
        texts = text_bytes(batch.column("text"))
        data, starts = joined_texts([texts[i] for i in by_id])
        at, gram, around = anchors(data)
        text = np.searchsorted(starts, at, "right") - 1
        doc, pos = ids[by_id][text], at - starts[text]
        order = np.lexsort((around, gram))  # keeps (doc, pos) order within equals
        gram, around, doc, pos = (x[order] for x in (gram, around, doc, pos))
        new_gram = np.append(True, gram[1:] != gram[:-1])[: len(gram)]
        new = new_gram | np.append(True, around[1:] != around[:-1])[: len(gram)]
        kind = np.where(_elsewhere(new, doc, pos), COPY, OPEN).astype(np.int8)
        # Two surroundings prove to all that a gram has several; more are edges.
        number = np.cumsum(new)
        kind[new & (number - number[np.maximum.accumulate(np.where(new_gram, np.arange(len(new)), 0))] >= 2)] = EDGE
        group = np.where(kind == OPEN, gram, mix(gram + around + pos.astype(U64) + doc.astype(U64) * U64(7)))
        yield _batch("part around id pos kind", group.view(np.int64), around.view(np.int64), doc, pos.astype(np.int32), kind)


def _settle_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (part, around, id, pos): copies and edges."""
    rest = None
    for batch in _with_end(batches):
        if batch is not None:
            columns = [batch.column(i).to_numpy() for i in range(5)]
            columns = columns if rest is None else [np.append(a, b) for a, b in zip(rest, columns, strict=True)]
        else:
            columns = rest
        if columns is None or not len(columns[0]):
            continue
        part = columns[0]
        end = len(part) if batch is None else int(np.searchsorted(part, part[-1], "left"))
        rest = [c[end:] for c in columns]
        part, around, doc, pos, kind = (c[:end] for c in columns)
        if not end:
            continue
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        several = np.repeat(around[starts] != around[np.append(starts[1:], end) - 1], np.diff(np.append(starts, end)))
        again = _elsewhere(np.append(True, (part[1:] != part[:-1]) | (around[1:] != around[:-1])), doc, pos)
        kind = np.where(kind != OPEN, kind, np.where(again, COPY, np.where(several, EDGE, OPEN))).astype(np.int8)
        told = kind != OPEN
        yield _batch("id pos kind", doc[told], pos[told], kind[told])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _edge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings that edge anchors represent: 96 bits of hashes, the place and
    how many strings from there on are known to be later copies.

    Of equal strings in a batch only the earliest is left open (0 later copies), so
    a passage in most documents sends few rows to the places of its strings."""
    for batch in batches:
        found = []
        ids, edges = batch.column("id").to_numpy(), batch.column("edges").to_pylist()
        for k, own in enumerate(edges):
            if not own:
                continue
            data = np.frombuffer(text_bytes(batch.column("text").slice(k, 1))[0], np.uint8)
            edge = np.sort(np.array(own, np.int64))
            for start in range(0, len(data), CHUNK):
                part = data[start : start + CHUNK + 2 * LENGTH]
                here = edge[(edge >= start) & (edge < start + len(part))] - start
                if not len(here):
                    continue
                gram, whole = string_hashes(part)
                marked = np.full(len(part), EMPTY)
                marked[here] = np.minimum(gram[here], EMPTY - U64(1)) | U64(1)
                at = np.flatnonzero(sliding(np.minimum, marked, REACH + 1, EMPTY) == represented(part, gram))
                at = at[at < CHUNK]
                other = (string_hashes(part, 1)[1][at] >> U64(32)).astype(np.uint32).view(np.int32)
                found.append((whole[at].view(np.int64), other, np.full(len(at), ids[k]), (at + start).astype(np.int32)))
            if sum(len(x[0]) for x in found) > EDGE_STRINGS:
                yield _settle_strings(found)
                found = []
        if found:
            yield _settle_strings(found)


def _settle_strings(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Strings of one task: the earliest of each, and runs of later copies."""
    strings = [np.concatenate(x) for x in zip(*found, strict=True)]
    order = np.lexsort(strings[::-1])
    first, second, doc, pos = (x[order] for x in strings)
    new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(first)]
    later = _elsewhere(new, doc, pos)
    by_place = np.lexsort((pos[later], doc[later]))
    told_doc, told_pos = doc[later][by_place], pos[later][by_place]
    starts = np.flatnonzero(np.append(True, (told_doc[1:] != told_doc[:-1]) | (told_pos[1:] > told_pos[:-1] + 1))[: len(told_doc)])
    ends = np.append(starts[1:], len(told_doc))[: len(starts)] - 1
    runs = told_pos[ends] - told_pos[starts] + 1 if len(starts) else told_pos[:0]
    # Open strings go out in the order of their places, which packs better.
    first, second, open_doc, open_pos = (x[np.sort(order[~later])] for x in strings)
    spread = mix(told_doc[starts].astype(U64) * U64(7) + told_pos[starts].astype(U64)).view(np.int64)
    return _batch(
        "first second id pos copies",
        np.append(first, spread),
        np.append(second, np.zeros(len(starts), np.int32)),
        np.append(open_doc, told_doc[starts]),
        np.append(open_pos, told_pos[starts]),
        np.append(np.zeros(len(first), np.int32), runs.astype(np.int32)),
    )


def _later_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings in suffix order, then by place: those with a smaller position
    before them in their run."""
    last = None
    for batch in batches:
        first, second, doc, pos, copies = (batch.column(i).to_numpy() for i in range(5))
        if copies.any():
            known = copies > 0
            each = copies[known]
            steps = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            yield _batch("id pos", np.repeat(doc[known], each), (np.repeat(pos[known], each) + steps).astype(np.int32))
            first, second, doc, pos = (x[~known] for x in (first, second, doc, pos))
        if not len(first):
            continue
        # The run's earliest place; equal places (repeated rows) are not later.
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        if last and last[:2] == (first[0], second[0]):
            new[0] = False
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        head_doc, head_pos = (np.where(head < 0, last[k] if last else 0, c[head]) for k, c in ((2, doc), (3, pos)))
        later = (doc != head_doc) | (pos != head_pos)
        last = (first[-1], second[-1], head_doc[-1], head_pos[-1])
        yield _batch("id pos", doc[later], pos[later])


def covered_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans as maximal runs."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] if len(ends) else ends


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        lists = [batch.column(c).to_pylist() for c in ("copies", "strings")]
        for text, copies, strings in zip(text_bytes(batch.column("text")), *lists, strict=True):
            copies, strings = np.array(copies or [], np.int64), np.array(strings or [], np.int64)
            begin = np.append(np.maximum(copies - REACH, 0), strings)
            end = np.minimum(np.append(copies, strings) + LENGTH, len(text))
            runs = [x.tolist() for x in covered_spans(begin, end)]
            bounds = [0, *(x for run in zip(*runs, strict=True) for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in zip(*runs, strict=True)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, text_bytes(batch.column("text"))), pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every passage of 100 bytes or more that occurs earlier.

    Reads `doc_id` (a number) and `text`; other columns are ignored. Returns
    per row `doc_id`, `n_bytes`, `removed` (maximal runs of removed bytes,
    start and end) and `kept` (the other bytes). A null text is empty. Rows
    without id, and further texts under a used id, are documents of their own
    that come last in the order. Rows equal in id and text count as one
    document and are not repeats of each other. An empty table gives none."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_row_ids(rows, equal_rows_share=True).withColumnRenamed(ROW_ID, "id")
    body = rows.select("id", "text")
    found = (
        body.mapInArrow(_find_anchors, "part long, around long, id long, pos int, kind byte")
        .repartition("part")
        .sortWithinPartitions("part", "around", "id", "pos")
        .mapInArrow(_settle_anchors, "id long, pos int, kind byte")
    )
    found = stage(found, "repeat-anchors")
    edges = found.where(F.col("kind") == EDGE).groupBy("id").agg(F.collect_list("pos").alias("edges"))
    # Both joins take the same columns of the same rows, so that Spark shuffles the
    # texts once.
    rows = rows.where("id is not null")
    strings = (
        rows.join(edges, "id")
        .mapInArrow(_edge_strings, "first long, second int, id long, pos int, copies int")
        .repartition("first")
        .sortWithinPartitions("first", "second", "id", "pos")
        .mapInArrow(_later_strings, "id long, pos int")
    )
    cuts = found.where(F.col("kind") == COPY).select("id", "pos", F.lit(True).alias("copy"))
    cuts = cuts.unionByName(strings.select("id", "pos", F.lit(False).alias("copy")))
    place = F.col("pos")
    cuts = cuts.groupBy("id").agg(
        F.collect_list(F.when(F.col("copy"), place)).alias("copies"),
        F.collect_list(F.when(~F.col("copy"), place)).alias("strings"),
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return rows.join(cuts, "id", "left").mapInArrow(_cut_texts, schema)


@F.pandas_udf(T.StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Text of kept bytes, without the halves of characters that a cut split."""
    return kept.map(lambda x: bytes(x).decode(errors="ignore"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from and leaves of each document."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
