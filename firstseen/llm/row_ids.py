"""A number for each row of documents whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.sources.tables import stage

LAST = (1 << 63) - 1
# A name that no table of documents uses.
ROW_ID = "__row_id"


def with_row_ids(docs: DataFrame, equal_rows_share: bool = False) -> DataFrame:
    """Documents with the column ROW_ID, a long that no other row has.

    It is the row's doc_id (a number) where that is there and not used by an
    earlier row; other rows get numbers that count down from the largest long,
    so they come last in the order. With `equal_rows_share`, rows of one id and
    one text have one number; rows without id never share."""
    doc_id = F.col("doc_id").cast("long")
    uses = docs.groupBy(doc_id.alias("used")).agg(F.count(F.lit(1)).alias("uses"))
    unclear = stage(uses.where("used is null or uses > 1").select("used"), "unclear-ids")
    if unclear.isEmpty():
        return docs.withColumn(ROW_ID, doc_id)
    # The documents' own columns travel as one, whatever their names.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), doc_id.alias("own_id"))
    named, nameless = rows.where("own_id is not null"), rows.where("own_id is null")
    single = named.join(unclear, F.col("own_id") == F.col("used"), "left_anti").select("doc.*", F.col("own_id").alias(ROW_ID))
    others = nameless.unionByName(named.join(unclear, F.col("own_id") == F.col("used"), "left_semi"))
    others = stage(others.withColumn("row_no", F.monotonically_increasing_id()), "unclear-rows")
    alone = F.col("row_no").cast("string")
    if equal_rows_share:
        alone = F.when(F.col("own_id").isNull(), alone).otherwise(F.md5(F.concat_ws(" ", "own_id", F.coalesce("doc.text", F.lit("")))))
    others = others.withColumn("same", alone)
    numbers = others.groupBy("same").agg(F.min("row_no").alias("number"), F.first("own_id").alias("id"))
    keepers = numbers.where("id is not null").groupBy("id").agg(F.min("number").alias("number"))
    numbers = numbers.drop("id").join(keepers, "number", "left")
    numbers = numbers.select("same", F.coalesce("id", F.lit(LAST) - F.col("number")).alias(ROW_ID))
    return single.unionByName(others.join(numbers, "same").select("doc.*", ROW_ID))
