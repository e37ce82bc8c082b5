"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each a block of equally many words. Slot i maps to
the i-th van der Corput point, and the source whose stretch of the cumulated
target shares holds that point fills the slot: every stretch of the mix then
holds the sources in nearly their target shares. The k-th slot of a source
takes the k-th block of that source's documents, laid end to end in shuffled
order and repeated as often as the target asks, so slots and blocks meet in one
join on (source, k).

Ranks and running sums are taken in chunks (consecutive slots, ranges of the
shuffle hash) and the chunks' totals are added up afterwards, so a source that
holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from firstseen.sources.tables import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
CHUNK_ROWS = 20_000
CELLS = 1024  # of the unit interval, to find a point's source by an equality join


def van_der_corput(i: Column) -> Column:
    """The base-2 van der Corput point of a non-negative long: its bits mirrored
    at the binary point."""
    for shift, mask in (
        (1, 0x5555555555555555),
        (2, 0x3333333333333333),
        (4, 0x0F0F0F0F0F0F0F0F),
        (8, 0x00FF00FF00FF00FF),
        (16, 0x0000FFFF0000FFFF),
    ):
        i = F.shiftrightunsigned(i, shift).bitwiseAND(F.lit(mask)).bitwiseOR(F.shiftleft(i.bitwiseAND(F.lit(mask)), shift))
    mirrored = F.shiftrightunsigned(i, 32).bitwiseOR(F.shiftleft(i, 32))
    return F.shiftrightunsigned(mirrored, 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Each source's words and target: one row per source.

    Sources in code-point order (null last) take the weights in turn. Targets
    share all words by weight; where a share exceeds `most_repeats` times the
    source's words it stops there and the excess is reshared by weight. In
    order of limit / weight, the sources that stop are a prefix, so running
    sums give the final level at once."""
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    by_limit = W.orderBy("limit_level", "source_no")
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("limit_level", most_repeats * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - most_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        # The level holds from the first source that stays below its limit.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("limit_level"), F.struct("limit_level", "source_no", "level"))).over(everything)["level"])
        .withColumn("target", F.least(most_repeats * F.col("source_size").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))
    )


def _running(rows: DataFrame, amount: Column, order: list[Column | str]) -> DataFrame:
    """Add `before`, the sum of `amount` over the earlier rows of a source by
    (chunk, order), and `place`, the row's number in its chunk."""
    sums = rows.groupBy("source_no", "chunk").agg(F.sum(amount).alias("chunk_sum"))
    earlier = W.partitionBy("source_no").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    offsets = sums.select("source_no", "chunk", F.coalesce(F.sum("chunk_sum").over(earlier), F.lit(0)).alias("chunk_before"))
    inside = W.partitionBy("source_no", "chunk").orderBy(*order)
    earlier_inside = inside.rowsBetween(W.unboundedPreceding, -1)
    return (
        rows.withColumn("place", F.row_number().over(inside))
        .withColumn("inside", F.coalesce(F.sum(amount).over(earlier_inside), F.lit(0)))
        .join(offsets, ["source_no", "chunk"])
        .withColumn("before", F.col("chunk_before") + F.col("inside"))
        .drop("chunk_before", "inside")
    )


def schedule_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix's slots: `slot`, the `source_no` that fills it, and `block`, its
    rank among that source's slots."""
    spark = targets.sparkSession
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    upto = W.orderBy("source_no").rowsBetween(W.unboundedPreceding, 0)
    shares = (
        targets.where("target > 0")
        .withColumn("end", F.sum("target").over(upto) / F.sum("target").over(W.partitionBy()))
        .withColumn("begin", F.coalesce(F.lag("end").over(W.orderBy("source_no")), F.lit(0.0)))
        .withColumn("end", F.when(F.lead("end").over(W.orderBy("source_no")).isNull(), F.lit(1.0)).otherwise(F.col("end")))
        .select("source_no", "begin", "end")
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("begin") * CELLS), F.floor(F.col("end") * CELLS))))
    )
    slots = (
        spark.range(-(-total // block_words))
        .select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point"))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(shares, "cell")
        .where("begin <= point and point < end")
        .select("slot", "source_no", F.floor(F.col("slot") / CHUNK_ROWS).alias("chunk"))
    )
    return _running(slots, F.lit(1), ["slot"]).select("slot", "source_no", F.col("before").alias("block"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The mix of all documents, as pieces of documents in slots.

    Reads `doc_id`, `text` and `source`; other columns are ignored. Returns
    `doc_id`, `size` (words), `source_size`, `target`, `slot`, `repeat`,
    `start` (the first word taken) and `words`; `source_no`, `chunk` and
    `place` together name the input row. A repeat of which the mix takes
    nothing has one row with a null slot and 0 words, so every input row is
    there. A null text has no words; a null source is a source of its own;
    repeated rows count as documents of their own; an empty table gives an
    empty mix. The shuffle hashes doc_id and size, so reruns agree."""
    sizes = stage(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = stage(source_targets(sizes, weights, most_repeats), "mix-targets")
    slots = stage(schedule_slots(targets, block_words), "mix-slots")
    blocks = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("blocks"))
    bits = (sizes.count() // CHUNK_ROWS).bit_length()
    order = F.xxhash64("doc_id", "size")
    placed = _running(
        sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .drop("source", "name")
        .withColumn("order", order)
        .withColumn("chunk", F.shiftrightunsigned("order", 64 - bits) if bits else F.lit(0)),
        F.col("size"),
        ["order", "doc_id", "size"],
    )
    begin = F.col("before") + F.col("repeat") * F.col("source_size")
    pieces = (
        placed.join(blocks, "source_no", "left")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
        .withColumn("begin", begin)
        .withColumn("end", F.least(begin + F.col("size"), F.coalesce("blocks", F.lit(0)) * block_words))
        .withColumn(
            "block",
            F.explode_outer(
                F.when(
                    F.col("begin") < F.col("end"),
                    F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)),
                )
            ),
        )
    )
    first = F.greatest("begin", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    return pieces.join(slots, ["source_no", "block"], "left").select(
        "source_no",
        "chunk",
        "place",
        "doc_id",
        "size",
        "source_size",
        "target",
        "repeat",
        "slot",
        F.when(F.col("block").isNotNull(), first - F.col("begin")).alias("start"),
        F.when(F.col("block").isNotNull(), last - first).otherwise(0).alias("words"),
    )


def words_taken(mix: DataFrame) -> DataFrame:
    """How many words the mix takes of each input row, repeats counted."""
    return mix.groupBy("source_no", "chunk", "place").agg(
        *[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")], F.sum("words").alias("taken")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents at source weights 5, 2, 1 and tell what each gives."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return words_taken(mix_sources(docs)).select("doc_id", "size", "source_size", "target", "taken")
