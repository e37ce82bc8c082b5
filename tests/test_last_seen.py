"""Filled last_ columns against the latest check-in of each device; everything
else in the stored details stays."""

import pytest
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.plans import activations as A

DAYS = ("2024-03-14", "2024-03-17")


@pytest.fixture(scope="module")
def filled(spark, data_dir):
    """The warehouse, its details before and after, and the result of a rerun."""
    warehouse = A.new_warehouse(spark)
    A.run_days(spark, f"{data_dir}/sf0.01", warehouse, *DAYS, seed_history=f"{data_dir}/sf0.01")
    before = warehouse.read(spark, "activation_detail").collect()
    after = A.fill_last_seen(spark, warehouse, *DAYS).collect()
    again = A.fill_last_seen(spark, warehouse, *DAYS).collect()
    return warehouse, before, after, again


def _sorted(rows, without=()):
    return sorted(repr({k: v for k, v in r.asDict().items() if k not in without}) for r in rows)


def test_other_columns_and_rows_stay_and_a_rerun_changes_nothing(filled):
    _, before, after, again = filled
    assert _sorted(before, A.LAST_SEEN_COLUMNS) == _sorted(after, A.LAST_SEEN_COLUMNS)
    assert _sorted(after) == _sorted(again)


def test_values_are_those_of_the_latest_checkin(spark, filled):
    warehouse, _, after, _ = filled
    rows = [r.asDict() for r in warehouse.read(spark, "cleaned_checkins").collect()]
    by_key = {}
    for r in rows:
        pair = [x for x in (r["imei"], r["imei2"]) if x is not None]
        key = (*(r[c] for c in spec.PROJECT), max(pair) if pair else None)
        by_key.setdefault(key, []).append(r)
    compared = 0
    for r in after:
        key = tuple(r[c] for c in spec.IMEI_KEY)
        if None in key:
            assert all(r[c] == "0" for c in A.LAST_SEEN_COLUMNS)
            continue
        newest = max(x["last_checktime"] or 0 for x in by_key[key])
        candidates = [
            (x["ip"], x["appversion"], x["sim1_carrier"], x["secondoperator"], x["secondoperator"], x["city_en"], x["maingid"])
            for x in by_key[key]
            if (x["last_checktime"] or 0) == newest
        ]
        own = (r.last_ip, r.last_app_version, r.last_operator_name, r.last_second_operator, r.last_sim2_mac, r.last_ctiy_en, r.last_main_gid)
        assert own in candidates and r.last_imei2 == r.imei2 and r.last_sim == "0"
        compared += 1
    assert compared > 100


def test_time_is_written_as_text(spark, filled):
    after = filled[0].read(spark, "activation_detail").where(F.col("last_time") != "0")
    assert after.where(~F.col("last_time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")).isEmpty()
