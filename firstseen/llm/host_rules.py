"""Quality rules by host: text measures, rule failures pooled by host, verdicts.

A rule that fails on many of a host's documents says more about the host than
about one document, but a host with few documents may fail by chance. Each
rule's failure rate is therefore shrunk towards the rate of all hosts: a beta
prior is added to the host's own counts, fitted to the hosts' rates by their first
two moments less the spread that small samples have by chance. Hosts whose shrunk
rate exceeds the limit for any rule are rejected, and that verdict is joined back
to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen.llm.words import U64, mix, slices, text_bytes, windows, word_codes
from firstseen.sources.tables import stage

WINDOW = 5
BLANKS = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MOST_FAILURES = 0.5
# The prior counts as two documents at least, so that no single page condemns its host.
LEAST_PRIOR = 2.0

# Rules over the measures; a document fails where the condition holds.
RULES: dict[str, str] = {
    "base": "n_words < 10 or 100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "lines": "n_dup_lines > 0 and 10 * n_dup_lines > n_words",
}


def _repeat_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many lie in a window that occurs twice."""
    codes, counts = word_codes(texts)
    hashed, starts, per_text = windows(codes, counts, WINDOW)
    hashed = mix(hashed + np.repeat(np.arange(len(texts), dtype=U64), per_text))
    order = np.argsort(hashed, kind="stable")
    same = hashed[order][1:] == hashed[order][:-1]
    twice = np.zeros(len(hashed), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    steps = np.zeros(len(codes) + WINDOW + 1, np.int64)
    steps[starts[twice]] += 1
    steps[starts[twice] + WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps[: len(codes)]) > 0)])
    ends = np.cumsum(counts)
    return counts, covered[ends] - covered[ends - counts]


def _dup_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` and the five measures of every whole text.

    n_words and word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word, equal to an earlier one) and n_repeat_words (words in
    five-word windows found twice or more in the text). A null text has none."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = text_bytes(part.column("text"))
                n_words, n_repeats = _repeat_words(texts)
                blanks = np.array([len(t) - len(t.translate(None, BLANKS)) for t in texts], np.int64)
                chars = pc.fill_null(pc.utf8_length(part.column("text")), 0).to_numpy(zero_copy_only=False)
                columns = [
                    n_words,
                    chars - blanks,
                    [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
                    [_dup_lines(t) for t in texts],
                    n_repeats,
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(c, pa.int64()) for c in columns], [*keep, *MEASURES]
                )

    schema = docs.select(*keep).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.select(*keep, F.col("text").cast("string").alias("text")).mapInArrow(measure, schema)


def host_verdicts(measured: DataFrame, host: str, most_failures: float = MOST_FAILURES) -> DataFrame:
    """One row per host: `host_docs`, each rule's shrunk failure rate
    (`<rule>_rate`) and `host_kept`. A null host is a host of its own."""
    fails = [F.avg(F.expr(rule).cast("double")).alias(name) for name, rule in RULES.items()]
    hosts = measured.groupBy(host).agg(F.count(F.lit(1)).alias("host_docs"), *fails)
    moments = [f(name).alias(f"{name}_{part}") for name in RULES for part, f in (("mean", F.avg), ("var", F.var_pop))]
    prior = hosts.agg(F.avg(1 / F.col("host_docs")).alias("chance"), *moments)
    out = hosts.join(prior, F.lit(True), "left")
    for name in RULES:
        mean, var = F.col(f"{name}_mean"), F.col(f"{name}_var")
        # Share of the spread that lies between hosts and not in small samples;
        # none if hosts of one document leave it open.
        own = F.coalesce(F.try_divide(F.try_divide(var, mean * (1 - mean)) - F.col("chance"), 1 - F.col("chance")), F.lit(0.0))
        # Pseudo-documents of the prior; hosts that all agree share one rate.
        weight = F.when(own > 1e-9, F.greatest(1 / own - 1, F.lit(LEAST_PRIOR))).otherwise(F.lit(1e9))
        out = out.withColumn(f"{name}_rate", (F.col(name) * F.col("host_docs") + mean * weight) / (F.col("host_docs") + weight))
    rates = [F.col(f"{name}_rate") for name in RULES]
    return out.select(host, "host_docs", *rates, (F.greatest(*rates) <= most_failures).alias("host_kept"))


def judge_documents(docs: DataFrame, host: str = "source", most_failures: float = MOST_FAILURES) -> DataFrame:
    """Measures, rule results and the host's verdict for every document.

    Reads `doc_id`, `text` and the host column; other columns are ignored.
    Returns one row per input row (repeated ones too); an empty table gives
    none. `kept` is false if the document fails the base rule, else the host's
    verdict."""
    measured = stage(measure_texts(docs.select("doc_id", "text", F.col(host).alias("host")), ("doc_id", "host")), "text-measures")
    hosts = host_verdicts(measured, "host", most_failures).withColumnRenamed("host", "judged")
    failed = F.expr(RULES["base"])
    return (
        measured.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left")
        .drop("judged")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.col("host_kept"))
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it stays, by its own base
    rule and its source's record."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(docs).select("doc_id", *MEASURES, "base_failed", "kept")
