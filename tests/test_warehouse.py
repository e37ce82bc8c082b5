"""Warehouse invariants: a range in one pass equals the catch-up run day by
day, a stop and resume changes nothing, and a rerun replaces its days."""

import pytest
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.operators import dedup
from firstseen.plans import activations
from firstseen.sources.tables import Tables

START, MID, END = "2024-03-13", "2024-03-14", "2024-03-16"


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _totals(df):
    return _sorted(df.groupBy("pt", *spec.PROJECT).agg(F.sum("imei_sum"), F.sum("mid_sum")).collect())


def _history(spark, wh, name):
    return _sorted(wh.read(spark, name).drop("imei").collect())


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_one_pass_equals_day_by_day_with_resume(spark, tables):
    one = activations.new_warehouse(spark, "one-pass")
    range_summary = activations.run_days(spark, tables, one, START, END, seed_history=tables)
    range_totals, range_rows = _totals(range_summary), range_summary.count()

    steps = activations.new_warehouse(spark, "steps")
    first = activations.run_to_date(spark, tables, steps, MID, seed_history=tables, first_day=START)
    assert activations.read_progress(spark, steps) == MID
    rest = activations.run_to_date(spark, tables, steps, END, seed_history=tables)
    assert activations.read_progress(spark, steps) == END
    assert activations.run_to_date(spark, tables, steps, END, seed_history=tables).count() == 0

    assert range_totals == _totals(first.unionByName(rest))
    assert _history(spark, one, "imei_history") == _history(spark, steps, "imei_history")
    assert _history(spark, one, "mid_history") == _history(spark, steps, "mid_history")
    rec = steps.read(spark, "reconciliation").select("pt").distinct().count()
    assert rec == 4

    again = activations.run_days(spark, tables, one, START, END, seed_history=tables)
    assert _totals(again) == range_totals
    assert one.read(spark, "daily_summary").count() == range_rows


def test_bucketed_history_gives_the_same_results(spark, tables):
    plain = activations.new_warehouse(spark, "plain")
    bucketed = activations.new_warehouse(spark, "bucketed", history_buckets=8)
    for wh in (plain, bucketed):
        activations.run_days(spark, tables, wh, START, MID, seed_history=tables)
        activations.record_progress(spark, wh, MID)
    a = _totals(activations.run_to_date(spark, tables, plain, END, seed_history=tables))
    b = _totals(activations.run_to_date(spark, tables, bucketed, END, seed_history=tables))
    assert a == b
    assert _history(spark, plain, "imei_history") == _history(spark, bucketed, "imei_history")
    assert _history(spark, plain, "mid_history") == _history(spark, bucketed, "mid_history")
    # A rerun of a day replaces it in the bucketed table too.
    activations.run_days(spark, tables, bucketed, END, END, seed_history=tables)
    assert _history(spark, plain, "imei_history") == _history(spark, bucketed, "imei_history")
    hist = activations._history(spark, bucketed, Tables(tables), "imei_history", "2024-03-16")
    cleaned = bucketed.read(spark, "cleaned_checkins").where("pt = '2024-03-16'")
    # History this small would be broadcast; disable that to see the plan
    # used when history is large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = dedup.first_seen_by_imei(cleaned, hist)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    # The warehouse's own history keeps its buckets beside the seed history.
    at = [i for i, line in enumerate(lines) if "FileScan" in line and bucketed.table_name("imei_history") in line][0]
    assert "Bucketed: true" in lines[at]
    assert "SortMergeJoin" in plan and "Exchange" not in lines[at - 1]


def test_malformed_target_is_rejected(spark, tables):
    wh = activations.new_warehouse(spark, "bad")
    for bad in ["", "2024-3-5", "2024-02-30", None]:
        with pytest.raises(ValueError):
            activations.run_to_date(spark, tables, wh, bad, first_day=START)


def test_recompute_from_day_keeps_earlier_days(spark, tables):
    wh = activations.new_warehouse(spark, "recompute")
    activations.run_days(spark, tables, wh, START, END, seed_history=tables)
    summary_before = _totals(wh.read(spark, "daily_summary"))
    history_before = _history(spark, wh, "imei_history")
    activations.recompute_from_day(spark, tables, wh, "2024-03-15", END, seed_history=tables)
    assert _totals(wh.read(spark, "daily_summary")) == summary_before
    assert _history(spark, wh, "imei_history") == history_before


def test_stopped_recompute_is_completed_by_the_next_run(spark, tables, monkeypatch):
    """One project's check-ins of the first day go missing in the corrected
    feeds, so its devices count as new on later days."""
    wh = activations.new_warehouse(spark, "stopped")
    activations.run_days(spark, tables, wh, START, END, seed_history=tables)
    activations.record_progress(spark, wh, END)
    before = _totals(wh.read(spark, "daily_summary"))

    project = wh.read(spark, "imei_history").where(F.col("pt") == START).groupBy("product").count().orderBy(F.desc("count"))
    product = project.first()["product"]
    whole = activations.cleaned_checkins

    def corrected(*args, **kwargs):
        return whole(*args, **kwargs).where((F.col("pt") != START) | ~F.col("product").eqNullSafe(F.lit(product)))

    monkeypatch.setattr(activations, "cleaned_checkins", corrected)
    write = activations.Warehouse.write_days

    def stopping(self, df, name, days):
        if name == "mid_history":
            raise RuntimeError("stopped")
        write(self, df, name, days)

    with monkeypatch.context() as stop:
        stop.setattr(activations.Warehouse, "write_days", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            activations.recompute_from_day(spark, tables, wh, START, MID, seed_history=tables)
    activations.run_to_date(spark, tables, wh, END, seed_history=tables)

    fresh = activations.new_warehouse(spark, "uninterrupted")
    activations.run_days(spark, tables, fresh, START, END, seed_history=tables)
    after = _totals(wh.read(spark, "daily_summary"))
    assert after == _totals(fresh.read(spark, "daily_summary")) != before
    assert activations.read_progress(spark, wh) == END
