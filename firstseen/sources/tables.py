"""Reading input tables and reading/writing day-partitioned outputs.

Inputs live under one root folder, one table per name (`<root>/<name>.parquet`,
a file or a folder of files, optionally Hive-partitioned by `pt`). Every read
declares its schema, and day filters are plain predicates on `pt`, so Spark
prunes partitions of a `pt`-partitioned layout and pushes the filter into the
Parquet scan of a flat one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from firstseen.operators.schema_ops import with_packed_text
from firstseen.session import shared_work_dir
from firstseen.sources import schemas

PARQUET = "parquet"
# Avro readers are registered under their class name in builds without the
# short alias.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
COMPRESSION = {PARQUET: {"compression": "zstd"}, AVRO: {"compression": "zstandard"}}


class Tables:
    """A folder of input tables with declared schemas."""

    def __init__(self, root: str, fmt: str = PARQUET, suffix: str = ".parquet"):
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with its declared schema."""
        ddl = schema or schemas.TABLE_SCHEMAS[name]
        return spark.read.format(self.fmt).schema(ddl).load(self.path(name))

    def stored_columns(self, spark: SparkSession, name: str) -> list[str]:
        """Column names found in the table's own files, whatever is declared."""
        return spark.read.format(self.fmt).option("mergeSchema", True).load(self.path(name)).columns

    def __repr__(self) -> str:
        return f"Tables({self.root!r})"


def as_tables(tables: str | Tables) -> Tables:
    return tables if isinstance(tables, Tables) else Tables(tables)


def day_filter(start: str, end: str | None = None) -> Column:
    """Predicate on the text day column `pt` for one day or an inclusive range.

    Days are `yyyy-MM-dd` text, so text comparison orders them by date."""
    if end is None or end == start:
        return F.col("pt") == F.lit(start)
    return (F.col("pt") >= F.lit(start)) & (F.col("pt") <= F.lit(end))


def scan_history_before(history: DataFrame, day: str) -> DataFrame:
    """All rows of a day-partitioned table strictly before `day` (partition-pruned)."""
    return history.where(F.col("pt") < F.lit(day))


def scan_partition(table: DataFrame, day: str) -> DataFrame:
    """Exactly the rows of one day of a day-partitioned table."""
    return table.where(F.col("pt") == F.lit(day))


def read_partitioned(spark: SparkSession, path: str, ddl: str, fmt: str = PARQUET) -> DataFrame:
    """Read a `pt`-partitioned output table with its declared schema.

    A table that does not exist yet reads as empty, so the first run of a job
    treats its own history as empty."""
    try:
        return spark.read.format(fmt).schema(ddl).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], ddl)
        raise


def overwrite_partitions(
    df: DataFrame,
    path: str,
    days: Iterable[str],
    fmt: str = PARQUET,
    dealt: bool = False,
) -> None:
    """Replace the given days of a `pt`-partitioned table and leave all other
    days alone; a day without rows in `df` ends up empty.

    `df` is written first, by one dynamic-overwrite write that replaces exactly
    the days it has rows for once all of them are there, so a failed write
    leaves the table as it was and `df` may be computed from the days it
    replaces. The write notes which days had rows; the others are then cleared
    by an empty write to their partition paths. `df` is filtered to `days`, so
    no other day can be touched. A run that stops between the two steps is
    mended by running it again. Rows that are `dealt` by day already are written
    where they lie.
    """
    days = sorted(set(days))
    if not days:
        return
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c != "pt"]
    data_schema = df.select(*data_cols).schema
    rows, written = note_days(df.where(F.col("pt").isin(days)).select(*data_cols, "pt"))
    if len(days) > 1 and not dealt:
        # Rows of several days: group them by day before the write, or every
        # task would write one small file per day. Adaptive execution packs
        # small days into one task and splits a large day into tasks of the
        # advisory partition size. A single day needs no extra shuffle.
        rows = with_packed_text(rows, ["pt"], lambda packed: packed.hint("rebalance", "pt"))
    (
        rows.write.format(fmt)
        .options(**COMPRESSION.get(fmt, {}))
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pt")
        .save(path)
    )
    stale = sorted(set(days) - set(written.get["days"]))
    for day in existing_days(spark, path, stale, data_schema, fmt) if stale else []:
        spark.createDataFrame([], data_schema).write.format(fmt).mode("overwrite").save(f"{path}/pt={day}")


@contextmanager
def joins_keep_deals(spark: SparkSession) -> Iterator[None]:
    """While this is open, Spark joins rows where they were dealt by some of the join
    keys, instead of shuffling them again by all. The caller's setting returns after."""
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def note_days(df: DataFrame) -> tuple[DataFrame, Observation]:
    """`df`, and an observation whose `days` lists the days (`pt`) that a write
    of it had rows for."""
    written = Observation()
    return df.observe(written, F.collect_set("pt").alias("days")), written


def existing_days(spark: SparkSession, path: str, days: list[str], data_schema, fmt: str = PARQUET) -> list[str]:
    """Which of `days` hold rows in a `pt`-partitioned table (none if the
    table does not exist yet)."""
    ddl_schema = StructType([*data_schema.fields, StructField("pt", StringType())])
    try:
        table = spark.read.format(fmt).schema(ddl_schema).load(path)
        rows = table.where(F.col("pt").isin(days)).select("pt").distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(r["pt"] for r in rows)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    The result is computed once however often later plans use it, and its
    lineage is cut: a lost executor recomputes from the written files, not
    from the raw feeds."""
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/stage-{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").options(**COMPRESSION[PARQUET]).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
