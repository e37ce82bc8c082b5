"""Check-ins unified from delivery folders equal those unified from tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from firstseen.plans.unify import unify_deliveries, unify_feeds
from firstseen.sources.feeds import FEED_TABLES, MissingFeedsError
from firstseen.sources.tables import AVRO, Tables

DAYS = ["2024-03-15", "2024-03-16"]


@pytest.fixture(scope="module")
def delivered(spark, data_dir, tmp_path_factory):
    """Folders of two days, without the second day's v4device, v5device and v3region."""
    root = str(tmp_path_factory.mktemp("deliveries"))
    t = Tables(f"{data_dir}/sf0.01")
    for feed, (table, value) in FEED_TABLES.items():
        rows = t.read(spark, table)
        rows = rows if value is None else rows.where(F.col("feed") == value)
        for day in DAYS:
            if day == DAYS[0] or feed not in ("v4device", "v5device", "v3region"):
                rows.where(F.col("pt") == day).drop("pt", "feed").coalesce(1).write.format(AVRO).save(f"{root}/{day}/{feed}")
    return root


def _rows(df):
    # Any of a key's region rows may serve it.
    geography = ["continent_en", "continent_zh", "country_en", "country_zh", "province_en", "province_zh", "city_en", "city_zh", "country_type"]
    return Counter(map(tuple, df.drop(*geography).collect()))


def test_each_day_equals_the_tables(spark, data_dir, delivered):
    got = unify_deliveries(spark, delivered, DAYS)
    expected = unify_feeds(spark, f"{data_dir}/sf0.01", DAYS[0])
    assert got.dtypes == expected.dtypes
    assert _rows(got.where(F.col("pt") == DAYS[0])) == _rows(expected)
    second = got.where(F.col("pt") == DAYS[1]).count()
    assert 0 < second < unify_feeds(spark, f"{data_dir}/sf0.01", DAYS[1]).count()


def test_a_day_without_checkins_is_an_error(spark, delivered):
    with pytest.raises(MissingFeedsError, match="2024-03-17"):
        unify_deliveries(spark, delivered, [*DAYS, "2024-03-17"])
    with pytest.raises(MissingFeedsError):
        unify_deliveries(spark, f"{delivered}/nowhere", DAYS)
