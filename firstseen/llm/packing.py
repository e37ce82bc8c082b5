"""Pack token ids of documents into training sequences by minimum bin slack.

Each task packs the documents it reads, so no token crosses the network. A
document longer than a sequence gives full sequences first; the remainders
form a pool, counted by length. Every next sequence starts with the longest
remainder, and a subset-sum over the pool's lengths (one bit per reachable
total, so a length is added by one shift) picks the multiset of remainders
that comes closest to the capacity; walking back over the recorded bitsets
gives how many of each length to take. If even the best choice leaves a gap, a
remainder is cut to fill it. What is left at a task's end, less than one
sequence, is cut into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstseen.llm.tokens import tokenizer
from firstseen.llm.words import slices

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
# Sequences' worth of remainders that a task gathers before it packs them.
POOL_SEQUENCES = 256
ID_BYTES = 4


def best_fill(lengths: int, copies_of: Callable[[int], int], room: int) -> dict[int, int]:
    """The multiset of lengths whose sum comes closest to `room` from below.

    `lengths` has a bit for each length on offer, and `copies_of` tells how
    many items have it. Longest lengths are offered first and the search ends
    once `room` is reached exactly."""
    reach, steps, upto = 1, [], (2 << room) - 1
    lengths &= upto
    while lengths and not reach >> room:
        length = lengths.bit_length() - 1
        lengths ^= 1 << length
        left, copies = min(copies_of(length), room // length), 1
        while left and not reach >> room:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << length * copies) & upto
            left -= copies
            copies *= 2
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += copies
            total -= length * copies
    return dict(taken)


class _Packer:
    """Packs the documents of one task; `rows` gathers the finished pieces."""

    def __init__(self, first_sequence: int, capacity: int):
        self.sequence, self.capacity = first_sequence, capacity
        self.pool: list[list] = [[] for _ in range(capacity)]  # by length
        self.lengths = 0  # a bit for each length in the pool
        self.pooled = 0
        self.rows: list[tuple] = []
        self.row_bytes = 0

    def add(self, doc_id, ids: bytes) -> None:
        n = len(ids) // ID_BYTES
        whole = n - n % self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([(doc_id, start, ids[start * ID_BYTES : (start + self.capacity) * ID_BYTES], n)])
        if whole < n:
            self._keep((doc_id, whole, ids[whole * ID_BYTES :], n))

    def _keep(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        self.pool[length].append(piece)
        self.lengths |= 1 << length
        self.pooled += length

    def _take(self, length: int) -> tuple:
        items = self.pool[length]
        piece = items.pop()
        if not items:
            self.lengths ^= 1 << length
        self.pooled -= length
        return piece

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, ids, doc_tokens, self.sequence, offset))
            offset += len(ids) // ID_BYTES
            self.row_bytes += len(ids)
        self.sequence += 1

    def _fill(self, room: int) -> list[tuple]:
        """Take pieces of exactly `room` tokens out of the pool."""
        longest = self.lengths.bit_length() - 1
        pieces = []
        if longest <= room:
            pieces.append(self._take(longest))
            room -= longest
        for length, copies in best_fill(self.lengths, lambda x: len(self.pool[x]), room).items():
            pieces += [self._take(length) for _ in range(copies)]
            room -= length * copies
        if room:
            doc_id, start, ids, doc_tokens = self._take(self.lengths.bit_length() - 1)
            pieces.append((doc_id, start, ids[: room * ID_BYTES], doc_tokens))
            self._keep((doc_id, start + room, ids[room * ID_BYTES :], doc_tokens))
        return pieces

    def pack(self, down_to: int) -> None:
        """Fill sequences while the pool holds at least `down_to` tokens."""
        while self.pooled >= max(down_to, self.capacity):
            self._emit(self._fill(self.capacity))

    def finish(self) -> None:
        self.pack(0)
        while self.pooled:
            self._emit(self._fill(1 << self.pooled.bit_length() - 1))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Reads `doc_id` and `text` and ignores other columns. Returns one row per
    piece: `doc_id`, `start` (the document's tokens before the piece), `ids`
    (little-endian 32-bit ids), `doc_tokens`, `sequence_id` and `offset` (the
    place in the sequence). A null or empty text is the end id alone; repeated
    rows and null ids are packed like any other row; an empty table gives none.
    A sequence is full or, at a task's end, a power of two long."""
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        packer = _Packer(TaskContext.get().partitionId() << 33, capacity)
        names = [f.name for f in schema]
        types = None

        def finished() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*packer.rows, strict=True)]
            packer.rows, packer.row_bytes = [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            types = types or [batch.schema.field("doc_id").type, pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for part in slices(batch):
                ids, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
                for doc_id, text in zip(ids, texts, strict=True):
                    packer.add(doc_id, encode(text or "") + end)
                if packer.pooled >= POOL_SEQUENCES * capacity:
                    packer.pack(POOL_SEQUENCES * capacity // 4)
                if packer.row_bytes >= 8 << 20:
                    yield finished()
        packer.finish()
        if packer.rows:
            yield finished()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into 4096-token sequences: one row per piece with
    the checksum of its ids, for checking a packed data set against its source."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
