"""Feeds read straight from the folders in which they are delivered.

A delivery is `<root>/<day>/<feed>`: the folder names tell the day and the feed,
which the files themselves don't hold. `DeliveryFolders` offers these folders as
the input tables that the jobs read, so nobody has to copy deliveries first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from firstseen import spec
from firstseen.sources import schemas
from firstseen.sources.feeds import FEED_TABLES, MissingFeedsError
from firstseen.sources.tables import AVRO, Tables

CHECKIN_FEEDS = [*spec.GEN3_FEEDS, *spec.GEN4_FEEDS, *spec.GEN5_FEEDS, "v4deviceopen"]


class DeliveryFolders(Tables):
    """The feeds of some days as input tables.

    Only the folders of `days` are listed and read, in one scan a table however
    many days and feeds it spans. Absent folders add no rows."""

    def __init__(self, root: str, days: Sequence[str], fmt: str = AVRO):
        super().__init__(root, fmt, suffix="")
        self.days = sorted(set(days))
        self._delivered: set[tuple[str, str]] | None = None

    def delivered(self, spark: SparkSession) -> set[tuple[str, str]]:
        """The (day, feed) folders that hold files. Only file names are read."""
        if self._delivered is None:
            try:
                files = spark.read.format("binaryFile").load(f"{self.root}/{{{','.join(self.days)}}}/*")
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
                self._delivered = set()
            else:
                self._delivered = {tuple(r) for r in files.select(*_folders("path")).distinct().collect()}
        return self._delivered

    def require_checkins(self, spark: SparkSession) -> None:
        """Fail with `MissingFeedsError` if a day has no check-in feed at all."""
        present = {day for day, feed in self.delivered(spark) if feed in CHECKIN_FEEDS}
        if missing := [day for day in self.days if day not in present]:
            raise MissingFeedsError(f"no check-in feed was delivered on {', '.join(missing)}")

    def read(self, spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
        declared = StructType.fromDDL(schema or schemas.TABLE_SCHEMAS[name])
        feeds = {feed for feed, (table, _) in FEED_TABLES.items() if table == name}
        paths = [f"{self.root}/{day}/{feed}" for day, feed in sorted(self.delivered(spark)) if feed in feeds]
        if not paths:
            return spark.createDataFrame([], declared)
        stored = StructType([f for f in declared.fields if f.name not in ("pt", "feed")])
        rows = spark.read.format(self.fmt).schema(stored).load(paths)
        return rows.select("*", *_folders("_metadata.file_path")).select(*declared.names)


def _folders(path: str) -> list:
    """Day and feed of a delivered file."""
    parts = F.split(F.col(path), "/")
    return [F.element_at(parts, -3).cast(StringType()).alias("pt"), F.element_at(parts, -2).cast(StringType()).alias("feed")]
