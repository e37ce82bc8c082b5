"""Packing: every id lies in exactly one piece, sequences have no gap, and the
fill search finds the best sum."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from firstseen.llm.packing import TOKENIZER_FILE, best_fill, pack_documents
from firstseen.llm.tokens import tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def ids_of(text):
    return [*Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids, 2]


def test_best_fill_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room, counts = rng.randint(1, 60), Counter(lengths)
        sums = {sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k)}
        taken = best_fill(sum(1 << x for x in counts), counts.__getitem__, room)
        assert all(n <= counts[x] for x, n in taken.items())
        assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("text", ["It's 12.5% #tag, café.\n\tSTRASSE\x1cx", "", "<|endoftext|>!?", "İI ΣΣ á"])
def test_word_lookup_gives_the_ids_of_the_whole_text(text):
    assert np.frombuffer(tokenizer(PATH).encode(text), "<u4").tolist() == ids_of(text)[:-1]


def test_pieces_hold_each_document_once(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, None), (3, "", "y"), (None, "word " * 900, "z"), (5, "long one " * 700, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    pieces = pack_documents(docs, PATH, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for doc_id in {r[0] for r in rows}:
        expected = sorted(x for r in rows if r[0] == doc_id for x in enumerate(ids_of(r[1])))
        got = sorted(
            x for p in by_doc[doc_id] for x in enumerate(np.frombuffer(p.ids, "<u4").tolist(), start=p.start)
        )
        assert got == expected
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_empty_table_gives_no_piece(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
