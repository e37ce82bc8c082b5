"""Prepare a training corpus: drop toxic documents, keep one of each group of
near copies, cut repeated passages, mix the sources, pack into sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; its result is
written and read again before the next stage. All but the last return the
columns of documents. Rows whose doc_id is missing or repeated are documents of
their own in every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen.llm import mixing, near_copies, packing, repeats, toxicity
from firstseen.llm.row_ids import ROW_ID, with_row_ids
from firstseen.sources.tables import stage

# Columns of stages, with names that no table of documents uses.
LEFT, TIMES = "__left", "__times"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxic limit."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, "text") < toxicity.TOXIC_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of least id in each class of near copies."""
    rows = with_row_ids(docs)
    classes = near_copies.near_copy_classes(rows.select(F.col(ROW_ID).alias("doc_id"), "text"))
    copies = classes.where("doc_id != class_id").select(F.col("doc_id").alias(ROW_ID))
    return rows.join(copies, ROW_ID, "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; emptied ones go. Cuts may
    split a character, whose rest is dropped."""
    rows = with_row_ids(docs)
    cut = repeats.remove_repeats(rows.select(F.col(ROW_ID).alias("doc_id"), "text"))
    changed = cut.where(F.size("removed") > 0).select(
        F.col("doc_id").alias(ROW_ID), repeats.whole_characters("kept").alias(LEFT)
    )
    text = F.coalesce(LEFT, "text")
    return (
        rows.join(changed, ROW_ID, "left")
        .where(F.col(LEFT).isNull() | (F.trim(LEFT) != ""))
        .withColumn("text", text)
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it (a part counts as a whole);
    documents that it doesn't reach go."""
    rows = with_row_ids(docs)
    taken = mixing.words_taken(mixing.mix_sources(rows.withColumn("doc_id", F.col(ROW_ID)))).where("taken > 0")
    times = taken.select(F.col("doc_id").alias(ROW_ID), F.ceil(F.col("taken") / F.col("size")).cast("int").alias(TIMES))
    return rows.join(times, ROW_ID).withColumn(TIMES, F.explode(F.sequence(F.lit(1), F.col(TIMES)))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
