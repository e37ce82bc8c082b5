"""Aligned tokens against a plain comparison of every two tokens' byte ranges."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firstseen.llm.token_alignment import BYTE_LEVEL_FILE, PIECES_FILE, align_tokens, aligned_documents, merge_pieces, score_links


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_LEVEL_FILE, PIECES_FILE)]


def plain(texts, paths):
    """Expected rows: (n_a, n_b, n_groups, groups, n_links, n_best, count_sum)."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    bytes_of = {chr(x): x for x in printed} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printed)}

    def spans(tokens):
        out, at = [], 0
        for k, t in tokens:
            out.append((k, at, at + len(t)))
            at += len(t)
        return out

    rows, links = [], []
    for text in texts:
        own = " " + (text or "")
        e = a.encode(own, add_special_tokens=False)
        ta = [(k, bytes(bytes_of[c] for c in t)) for k, t in zip(e.ids, e.tokens, strict=True)]
        tb = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in x) != own.encode() for x in (ta, tb)):
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        sa, sb = spans(ta), spans(tb)
        cuts = sorted({end for _, _, end in sa} & {end for _, _, end in sb})
        groups = [
            "|".join(",".join(str(k) for k, start, end in x if low <= start and end <= high) for x in (sa, sb))
            for low, high in zip([0, *cuts], cuts, strict=False)
        ]
        rows.append((len(ta), len(tb), len(groups), ";".join(groups)))
        links.append([(i, j) for i, p, q in sa for j, r, s in sb if p < s and r < q])
    uses = Counter(x for own in links for x in own)
    most = Counter()
    for (_, j), n in uses.items():
        most[j] = max(most[j], n)
    return [(*r, len(x), sum(uses[p] == most[p[1]] for p in x), sum(uses[p] for p in x)) for r, x in zip(rows, links, strict=True)]


def made_up_texts():
    rng = random.Random(3)
    letters = "aabbcdethe the ing 12  \n\t.,!é漢字ﬁ🎉 　"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    odd = [None, "", " ", "  two  spaces ", "x▁y kept apart", "<|endoftext|> <s> plain </s>", "\0", "a" * 700, "漢" * 300, "one two", "one two"]
    return texts + odd


@pytest.mark.parametrize("held_pairs", [1 << 20, 100])
def test_equal_to_comparing_all_tokens(spark, paths, held_pairs):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(5)
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1]).vocab_size()
    got = {r.doc_id: r for r in score_links(align_tokens(docs, *paths), n_pieces, held_pairs).collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(plain(texts, paths)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) == expected, texts[i]


def test_merge_in_pieces_of_any_size():
    rng = np.random.default_rng(2)
    for steps in (1, 2, 7, 64):
        for _ in range(30):
            total = int(rng.integers(1, 90))
            a, b = (np.append(np.flatnonzero(rng.random(total - 1) < rng.random()) + 1, total) for _ in range(2))
            starts = [np.append(0, x[:-1]) for x in (a, b)]
            expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
            assert list(zip(*(x.tolist() for x in merge_pieces(a, b, steps)), strict=True)) == expected


def test_whole_table_and_an_empty_one(spark, data_dir, paths):
    folder = f"{data_dir}/sf0.001"
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").where(F.length("text") < 1500).collect()]
    got = aligned_documents(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count() and len(texts) > 50
    assert got.where("n_links != n_a + n_b - n_groups or n_best > n_links or length(groups_sha256) != 64 and n_a > 0").isEmpty()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(align_tokens(empty, *paths), 32_000).isEmpty()
