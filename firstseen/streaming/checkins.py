"""Structured Streaming over the check-in feeds.

* `checkin_counts_stream`: running check-in counts per delivery day and
  project. A streaming aggregation whose state lives in the checkpoint, so a
  stopped query resumes without double counting; each micro-batch replaces
  the result table with the full, current counts.
* `event_time_counts_stream`: check-ins per project in daily windows of their
  own check-in time, with a watermark that drops rows arriving too late;
  `latest_window_counts` reads its result.

Sources are file streams over the feed tables (`<root>/<name>.parquet`, a
folder of files or one file), read with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firstseen import spec
from firstseen.sources import schemas

CHECKIN_TABLES = ["checkin_legacy", "checkin_v5", "checkin_open"]


def read_table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table under `root`, a folder of files or one file."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Spark's file stream takes a plain path for a folder; a pattern may also
    # match one file.
    return reader.parquet(f"{root}/{{{name}}}.parquet")


def checkin_stream(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The three check-in feeds as one stream of the given columns."""
    out = None
    for name in CHECKIN_TABLES:
        part = read_table_stream(spark, root, name).select(*columns)
        out = part if out is None else out.unionByName(part)
    return out


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def checkin_counts_stream(spark: SparkSession, root: str, output: str, checkpoint: str) -> StreamingQuery:
    """Start the running count of check-ins per delivery day and project.

    Rows count for the day they were delivered under, whatever their own
    check time, so nothing is late. Runs until the available files are
    processed (`availableNow`); call again later to pick up new files."""
    counts = checkin_stream(spark, root, ["pt", *spec.PROJECT]).groupBy("pt", *spec.PROJECT).agg(
        F.count(F.lit(1)).alias("checkins")
    )
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_table(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def event_time_counts_stream(
    spark: SparkSession,
    root: str,
    output: str,
    checkpoint: str,
    lateness: str = "3 days",
    window: str = "1 day",
) -> StreamingQuery:
    """Start counting check-ins per project in windows of their own check
    time. Rows whose window ended more than `lateness` before the latest check
    time of earlier micro-batches are dropped. Each micro-batch writes the new
    counts of the windows it changed under its batch id, so open windows can be
    read too and a replayed batch replaces its own output."""
    secs = F.col("last_checktime").try_cast("double")
    events = (
        checkin_stream(spark, root, [*spec.PROJECT, "last_checktime"])
        .where(secs.isNotNull())
        .select(*spec.PROJECT, F.timestamp_seconds(F.floor(secs)).alias("checked_at"))
        .withWatermark("checked_at", lateness)
    )
    counts = events.groupBy(F.window("checked_at", window), *spec.PROJECT).agg(F.count(F.lit(1)).alias("checkins"))
    flat = counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *spec.PROJECT,
        "checkins",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (
        flat.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


WINDOW_COUNTS_DDL = (
    "window_start timestamp, window_end timestamp, oem string, product string, region string, "
    "operator string, checkins bigint, batch_id bigint"
)


def latest_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every window and project written by
    `event_time_counts_stream`, open windows included."""
    written = spark.read.schema(WINDOW_COUNTS_DDL).parquet(output)
    return written.groupBy("window_start", "window_end", *spec.PROJECT).agg(
        F.max_by("checkins", "batch_id").alias("checkins")
    )
