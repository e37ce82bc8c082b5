"""Removed runs against a brute-force search for earlier 100-byte strings."""

import random

from firstseen.llm.repeats import remove_repeats


def earlier_runs(rows):
    seen, out = {}, {}
    order = sorted({(i, (t or "").encode()) for i, t in rows}, key=lambda r: (r[0] is None, r[0] or 0))
    for i, text in order:
        runs = []
        for p in range(len(text) - 99):
            if seen.setdefault(text[p : p + 100], (i, p)) != (i, p):
                if runs and p <= runs[-1][1]:
                    runs[-1][1] = p + 100
                else:
                    runs.append([p, p + 100])
        out[i] = runs
    return out


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    letters = "abcdefgh é\n"

    def text(n):
        return "".join(rng.choice(letters) for _ in range(n))

    shared = [text(rng.randint(60, 400)) for _ in range(12)]
    rows = [(i, "".join(rng.choice([text(rng.randint(0, 150)), rng.choice(shared)]) for _ in range(rng.randint(0, 9)))) for i in range(300)]
    rows += [(900, "ab" * 400), (901, "x" * 99), (902, "x" * 100), (903, "y" + "x" * 100), (904, None), (905, "")]
    rows += [(906, shared[0] * 3), (906, shared[0] * 3), (None, shared[1] + shared[2])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id int, text string, kept string").repartition(6)
    got = remove_repeats(docs).collect()
    expected = earlier_runs(rows)
    source = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        assert [[x.start, x.end] for x in r.removed] == expected[r.doc_id]
        text_ = (source[r.doc_id] or "").encode()
        left = bytearray()
        end = 0
        for x in r.removed:
            left += text_[end : x.start]
            end = x.end
        assert bytes(r.kept) == bytes(left + text_[end:]) and r.n_bytes == len(text_)


def test_rows_that_share_an_id_keep_a_first_copy(spark):
    rng = random.Random(7)
    a, b, c, d = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, c + b), (None, d), (None, c[:150] + d), (None, "short"), (3, d[:200])]
    for parts in (1, 5):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = [(r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in remove_repeats(docs).collect()]
        assert [k for i, _, k in got if i == 1] == [a, a]
        assert (3, 200, d[:200]) in got and (None, 5, "short") in got
        # Every passage is left exactly once over the other rows.
        rest = "|".join(k for i, _, k in got if i != 1)
        assert len(rest) == 1200 + 5 + len(got) - 3
        for passage in (b, c[:100], c[-100:], d[:200], d[200:]):
            assert rest.count(passage) == 1


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
