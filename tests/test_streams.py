"""Check-in streams over folders to which files are added between runs (rows
made up for the test)."""

import uuid

import pytest

from firstseen.session import shared_work_dir
from firstseen.sources import schemas
from firstseen.sources.tables import Tables
from firstseen.streaming import checkins

HOUR, DAY = 3600, 86400
FIRST = 19_800 * DAY  # 2024-03-18


@pytest.fixture
def paths(spark):
    base = f"{shared_work_dir(spark)}/stream-{uuid.uuid4().hex}"
    return f"{base}/tables", f"{base}/output", f"{base}/checkpoint"


def _deliver(spark, root, rows):
    for name in checkins.CHECKIN_TABLES:
        kind = float if name == "checkin_v5" else int
        typed = [r | {"last_checktime": kind(r["last_checktime"])} for r in rows]
        df = spark.createDataFrame(typed, schemas.TABLE_SCHEMAS[name])
        df.write.mode("append").parquet(f"{root}/{name}.parquet")


def test_restart_counts_each_delivered_row_once(spark, paths):
    row = {"pt": "2024-03-18", "product": "p", "last_checktime": FIRST}

    def counts():
        checkins.checkin_counts_stream(spark, *paths).awaitTermination()
        return {(r["pt"], r["product"]): r["checkins"] for r in spark.read.parquet(paths[1]).collect()}

    _deliver(spark, paths[0], [row, row, row | {"product": None}])
    assert counts() == {("2024-03-18", "p"): 6, ("2024-03-18", None): 3}
    _deliver(spark, paths[0], [row, row | {"pt": "2024-03-19"}])
    expected = {("2024-03-18", "p"): 9, ("2024-03-18", None): 3, ("2024-03-19", "p"): 3}
    assert counts() == expected


def test_late_rows_are_dropped_and_open_windows_counted(spark, paths):
    row = {"product": "p", "last_checktime": FIRST + HOUR}

    def counts():
        checkins.event_time_counts_stream(spark, *paths).awaitTermination()
        rows = checkins.latest_window_counts(spark, paths[1]).selectExpr("unix_timestamp(window_start) AS s", "checkins")
        return {(r["s"] - FIRST) // DAY: r["checkins"] for r in rows.collect()}

    _deliver(spark, paths[0], [row, row | {"last_checktime": FIRST + 10 * DAY}])
    assert counts() == {0: 3, 10: 3}
    late, in_time = row, row | {"last_checktime": FIRST + 8 * DAY}
    _deliver(spark, paths[0], [late, in_time, row | {"last_checktime": FIRST + 10 * DAY}])
    assert counts() == {0: 3, 8: 3, 10: 6}


def test_a_table_may_be_one_file(spark, data_dir, paths):
    root = f"{data_dir}/sf0.001"
    checkins.checkin_counts_stream(spark, root, *paths[1:]).awaitTermination()
    stored = sum(Tables(root).read(spark, name).count() for name in checkins.CHECKIN_TABLES)
    assert spark.read.parquet(paths[1]).groupBy().sum("checkins").first()[0] == stored
