"""Estimates from stored daily summaries against exact counts."""

from firstseen.plans.sketches import active_devices, store_device_sketches

COLUMNS = "pt string, oem string, product string, region string, operator string, imei string, imei2 string"


def test_ranges_from_summaries_match_exact_counts(spark, tmp_path):
    days = [f"2024-03-{d:02}" for d in range(1, 11)]
    rows = [(day, "a", "p", None, "x", str(k), str(k + n * 200)) for n, day in enumerate(days) for k in range(600)]
    rows += [(days[2], "b", None, "eu", "x", None, None), (days[4], "b", None, "eu", "x", None, None), (days[4], "b", None, "eu", "x", "7", "")]
    path = str(tmp_path / "sketches")
    cleaned = spark.createDataFrame(rows, COLUMNS)
    store_device_sketches(cleaned, path, days)

    def found():
        return {tuple(r)[:-1]: r.approx_devices for r in active_devices(spark, path, days[0], days[-1], (1, 7)).collect()}

    exact = {}
    for day, *project, imei, imei2 in rows:
        device = max((x for x in (imei, imei2) if x is not None), default=None)
        for length in (1, 7):
            for end in days[days.index(day) : days.index(day) + length]:
                exact.setdefault((end, length, *project), set()).add(device)
    first = found()
    assert first.keys() == exact.keys()
    assert all(abs(first[k] - len(v)) <= 0.05 * len(v) + 2 for k, v in exact.items())
    store_device_sketches(cleaned, path, days[3:5])
    assert found() == first
