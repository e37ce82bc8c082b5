"""Ids against the tiktoken library's, and exact round trips."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from firstseen.llm.byte_pairs import RANKS_FILE, SPLIT_PATTERN, Merges, decode_ids, encode_texts, encoded_documents, read_ranks


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def made_up_texts():
    rng = random.Random(1)
    letters = "aabbccde the 's 1234567  \n\n\t\r .,!?---é漢字العر 🎉　\x85\x1c\U000323b5՘"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 70))) for _ in range(3000)]
    long = ["a" * 5000, "-" * 3001, " " * 999, "ab" * 3000, "\n" * 100 + "x", "漢字" * 4000, "word, " * 50_000]
    return [*texts, *long, "", "<|endoftext|> is plain text"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks_path, library):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in decode_ids(encode_texts(docs.repartition(5), ranks_path), ranks_path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text)
        assert bytes(got[i].decoded).decode() == text


def test_a_merge_makes_an_earlier_one_possible():
    # "c" must join the first "ab" before the second one is there.
    ranks = {bytes([b]): b for b in range(256)} | {b"cab": 256, b"abc": 257, b"ab": 258}
    [ids] = Merges(ranks).replay([b"abcab"])
    assert ids == b"".join(i.to_bytes(4, "little") for i in (257, 258))
    small = tiktoken.Encoding("small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert small.encode_ordinary("abcab") == [257, 258]


def test_missing_texts_and_ids(spark, ranks_path):
    rows = [(None, "one two"), (1, None), (1, ""), (2, "one two"), (2, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, len(r.ids)) for r in encode_texts(docs, ranks_path).collect()))
    assert got == [(0, 2), (1, 0), (1, 0), (2, 2), (2, 2)]
    assert decode_ids(encode_texts(docs.limit(0), ranks_path), ranks_path).count() == 0
    ids = spark.createDataFrame([([40],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in decode_ids(ids.coalesce(1), ranks_path).collect()][1:] == [None, b""]


def test_documents_come_back_from_their_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    source = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("own"))
    got = encoded_documents(spark, folder).join(source, "doc_id")
    assert got.count() == source.count() and got.where("own != decoded_sha256").isEmpty()
