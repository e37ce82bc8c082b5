"""Quality measures against a plain Python version, and host verdicts."""

import re
from collections import Counter

from firstseen.llm.host_rules import MEASURES, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(grams)
    repeated = {j for i, g in enumerate(grams) if found[g] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


TEXTS = [
    None,
    "",
    " \n\t ",
    "a b c d e a b c d e",
    "x x x x x x x",
    "été   \x1c #1 <b>|\nsame line\nsame line\n same line",
    "one two three four five six seven eight nine ten eleven",
    "la la la la la la la\n" * 40,
]


def test_measures_equal_plain_version(spark):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, source string, kept int")
    got = {r.doc_id: tuple(r[m] for m in MEASURES) for r in judge_documents(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(TEXTS)}


def test_bad_host_loses_its_documents_and_small_hosts_get_the_benefit_of_doubt(spark):
    good = "plain words that differ from each other in every place of this text {}"
    rows = [(i, good.format(i), f"h{i % 10}") for i in range(400)]
    rows += [(1000 + i, "too short", "bad") for i in range(95)] + [(1100, good, "bad")]
    rows += [(2000, "too short", "small"), (2001, good, "small"), (2001, good, "small")]
    kept = Counter((r.host, r.kept) for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    assert kept["bad", True] == 0 and kept["small", True] == 2 and kept["h3", True] == 40


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_one_page_hosts_are_not_rejected_for_one_failure(spark):
    good = "plain words that differ from each other in every place of this text {}"
    rows = [(i, "too short" if i % 20 == 0 else good.format(i), f"h{i}", "clash") for i in range(600)]
    rows += [(1000 + i, "too short", "bad", "clash") for i in range(200)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, host string")).collect()
    assert {r.host_kept for r in judged if r.host != "bad"} == {True} and {r.host_kept for r in judged if r.host == "bad"} == {False}
    only_small = spark.createDataFrame(rows[:600], "doc_id long, text string, source string, host string")
    rates = {r.base_rate for r in judge_documents(only_small).collect()}
    assert all(abs(x - 0.05) < 1e-6 for x in rates)


def test_rates_equal_a_plain_version(spark):
    good = "plain words that differ from each other in every place of this text"
    fails = {"a": (3, 40), "b": (30, 60), "c": (1, 2), "d": (0, 25), "e": (5, 5)}
    rows = [(0, "short" if i < bad else good, host) for host, (bad, n) in fails.items() for i in range(n)]
    got = {r.host: r.base_rate for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    rates = [bad / n for bad, n in fails.values()]
    mean, chance = sum(rates) / 5, sum(1 / n for _, n in fails.values()) / 5
    spread = sum((x - mean) ** 2 for x in rates) / 5 / (mean * (1 - mean))
    weight = max((1 - chance) / (spread - chance) - 1, 2)
    assert all(abs(got[h] - (bad + mean * weight) / (n + weight)) < 1e-9 for h, (bad, n) in fails.items())
