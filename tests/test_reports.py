"""Report operators on small rows made up for the test."""

from firstseen.plans import reports

PROJ = "oem string, product string, region string, operator string"


def test_reconcile_by_project_full_outer_with_zeros(spark):
    ours = spark.createDataFrame(
        [("2024-01-01", "o", "p", "r", "c", 3), ("2024-01-01", "o", "p", "r", "c", 2), ("2024-01-01", "o", "q", "r", None, 1)],
        f"pt string, {PROJ}, imei_sum long",
    )
    base = spark.createDataFrame(
        [("2024-01-01", "o", "p", "r", "c", 4), ("2024-01-01", "o", "z", "r", "c", 7), ("2024-01-02", "o", "p", "r", "c", 9)],
        f"pt string, {PROJ}, imei_sum long",
    )
    got = {tuple(r) for r in reports.reconcile_by_project(ours, base, "2024-01-01", "2024-01-01").collect()}
    assert got == {
        ("2024-01-01", "o", "p", "r", "c", 5, 4, 1),
        ("2024-01-01", "o", "q", "r", None, 1, 0, 1),
        ("2024-01-01", "o", "z", "r", "c", 0, 7, -7),
    }


def test_mid_reset_report(spark):
    new_mid = spark.createDataFrame(
        [
            ("2024-01-02", "o", "p", "r", "c", "m1r"),   # reset of a MID in history
            ("2024-01-02", "o", "p", "r", "c", "m2r"),   # reset of a MID new the same day
            ("2024-01-02", "o", "p", "r", "c", "m2"),
            ("2024-01-02", "o", "p", "r", "c", "m3r"),   # base never counted
            ("2024-01-02", "o", "q", "r", "c", "m1r"),   # other project
            ("2024-01-02", "o", "p", "r", "c", "r"),
        ],
        f"pt string, {PROJ}, mid string",
    )
    history = spark.createDataFrame([("o", "p", "r", "c", "m1", "2024-01-01")], f"{PROJ}, mid string, pt string")
    got = [tuple(r) for r in reports.mid_reset_report(new_mid, history).collect()]
    assert got == [("2024-01-02", "o", "p", "r", "c", 2)]


def test_slot_order_counts(spark):
    # Made-up check-ins: swapped pair, ordered pair, single SIM, invalid IMEI, equal ids.
    rows = [
        ("2024-01-01", "222", "111"),
        ("2024-01-01", "111", "222"),
        ("2024-01-01", "333", ""),
        ("2024-01-01", "bad imei", "444"),
        ("2024-01-01", "555", "555"),
        ("2024-01-02", "9", "10"),
    ]
    df = spark.createDataFrame(rows, "pt string, imei string, CO4 string")
    got = {r["pt"]: (r["dual_sim_rows"], r["swapped_rows"]) for r in reports.slot_order_counts(df, "CO4").collect()}
    assert got == {"2024-01-01": (2, 1), "2024-01-02": (1, 1)}
