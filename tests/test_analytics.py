"""Range analytics against brute-force Python versions computed from the
same cleaned check-ins, processed day by day in date order."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from firstseen import spec
from firstseen.plans import analytics

START, END = "2024-03-01", "2024-03-30"


@pytest.fixture(scope="module")
def act(spark, data_dir):
    return analytics.range_activity(spark, f"{data_dir}/sf0.01", START, END)


@pytest.fixture(scope="module")
def model(act, spark, data_dir):
    """Day-by-day model: new IMEI keys and new MID keys per day."""
    cleaned = [r.asDict() for r in act.cleaned.collect()]
    seen_imei = {tuple(r[k] for k in spec.IMEI_KEY) for r in act.imei_history.collect()}
    seen_imei = {k for k in seen_imei if None not in k}
    new_imei, new_mid = defaultdict(set), defaultdict(set)
    mid_history = spark.read.parquet(f"{data_dir}/sf0.01/mid_history.parquet").where(f"pt < '{START}'")
    seen_mid = {tuple(r[k] for k in spec.MID_KEY) for r in mid_history.collect()}
    seen_mid = {k for k in seen_mid if None not in k}
    by_day = defaultdict(list)
    for r in cleaned:
        by_day[r["pt"]].append(r)
    for day in sorted(by_day):
        for r in by_day[day]:
            k = tuple(r[c] for c in spec.IMEI_KEY)
            if k not in seen_imei:
                new_imei[day].add(k)
        seen_imei |= {k for k in new_imei[day] if None not in k}
        for r in by_day[day]:
            k = tuple(r[c] for c in spec.MID_KEY)
            if k not in seen_mid:
                new_mid[day].add(k)
        seen_mid |= {k for k in new_mid[day] if None not in k}
    return {"cleaned": cleaned, "by_day": by_day, "new_imei": new_imei, "new_mid": new_mid}


def test_new_imei_keys_match_day_by_day(act, model):
    got = defaultdict(set)
    for r in act.new_imei.select("pt", *spec.IMEI_KEY).collect():
        got[r["pt"]].add(tuple(r[c] for c in spec.IMEI_KEY))
    assert dict(got) == {d: s for d, s in model["new_imei"].items() if s}


def _project_counts(model):
    counts = defaultdict(lambda: [0, 0])
    for day, keys in model["new_imei"].items():
        for k in keys:
            counts[(day, *k[:4])][0] += 1
    return counts


def test_trailing_seven_day_sum(act, model):
    daily = _project_counts(model)
    got = {(r["pt"], r["oem"], r["product"], r["region"], r["operator"]): (r["new_imei"], r["new_imei_7d"])
           for r in analytics.daily_activation_trend(act).collect()}
    for (day, *proj), (n, _) in daily.items():
        d0 = date.fromisoformat(day)
        for off in range(7):
            target = (d0 + timedelta(days=off)).isoformat()
            if target > END:
                continue
            key = (target, *proj)
            assert key in got
    for (day, *proj), (n, n7) in got.items():
        d0 = date.fromisoformat(day)
        window = [(d0 - timedelta(days=i)).isoformat() for i in range(7)]
        assert n == daily.get((day, *proj), [0])[0]
        assert n7 == sum(daily.get((w, *proj), [0])[0] for w in window)


def test_cumulative_installed_base_never_decreases(act, model):
    rows = analytics.cumulative_installed_base(act).collect()
    series = defaultdict(list)
    for r in rows:
        series[(r["oem"], r["product"], r["region"], r["operator"])].append((r["pt"], r["installed"]))
    before = {tuple(r[c] for c in spec.IMEI_KEY) for r in act.imei_history.collect()}
    for proj, points in series.items():
        points.sort()
        values = [v for _, v in points]
        assert values == sorted(values)
        day, value = points[-1]
        keys = {k for k in before if k[:4] == proj}
        for d, ks in model["new_imei"].items():
            keys |= {k for k in ks if k[:4] == proj}
        assert value == len(keys)


def test_top_products(act, model):
    per = defaultdict(lambda: defaultdict(int))
    for day, keys in model["new_imei"].items():
        for k in keys:
            per[day][(k[0], k[1])] += 1
    got = defaultdict(list)
    for r in analytics.top_products_by_new_devices(act).collect():
        got[r["pt"]].append((r["rank"], r["oem"], r["product"], r["new_imei"]))
    for day, counts in per.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0] is None, kv[0][0] or "", kv[0][1] is None, kv[0][1] or ""))
        expected = [(i + 1, o, p, n) for i, ((o, p), n) in enumerate(ranked[:5])]
        assert sorted(got[day]) == expected


def test_retention(act, model):
    seen_days = defaultdict(set)
    for r in model["cleaned"]:
        seen_days[tuple(r[c] for c in spec.IMEI_KEY)].add(r["pt"])
    expected = defaultdict(lambda: [0, 0])
    for day, keys in model["new_imei"].items():
        if day > "2024-03-23":
            continue
        d0 = date.fromisoformat(day)
        horizon = {(d0 + timedelta(days=i)).isoformat() for i in range(1, 8)}
        for k in keys:
            if None in k:
                continue
            expected[(day, k[0])][0] += 1
            expected[(day, k[0])][1] += bool(seen_days[k] & horizon)
    got = {(r["pt"], r["oem"]): [r["new_devices"], r["returned_devices"]]
           for r in analytics.activation_retention(act, "2024-03-23").collect()}
    assert got == dict(expected)


def test_quantiles_and_approximations(act, model):
    per_key = defaultdict(lambda: defaultdict(int))
    for r in model["cleaned"]:
        per_key[r["pt"]][tuple(r[c] for c in spec.IMEI_KEY)] += 1
    for r in analytics.approx_checkin_quantiles(act).collect():
        counts = sorted(per_key[r["pt"]].values())
        assert r["keys"] == len(counts)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert r[name] in counts
    devices = defaultdict(set)
    for r in model["cleaned"]:
        devices[(r["pt"], *[r[c] for c in spec.PROJECT])].add(r["imei2"])
    for r in analytics.approx_distinct_devices(act).collect():
        exact = len(devices[(r["pt"], r["oem"], r["product"], r["region"], r["operator"])])
        assert abs(r["approx_devices"] - exact) <= 0.05 * exact + 2
    exact_new = _project_counts(model)
    for r in analytics.approx_first_seen_counts(act).collect():
        exact = exact_new[(r["pt"], r["oem"], r["product"], r["region"], r["operator"])][0]
        assert 0.99 * exact <= r["approx_new_imei"] <= exact


def test_test_device_share(act, model):
    expected = {}
    groups = defaultdict(list)
    for r in model["cleaned"]:
        groups[(r["pt"], *[r[c] for c in spec.PROJECT])].append(r)
    for g, rows in groups.items():
        keys = {r["imei2"] for r in rows}
        test_keys = {r["imei2"] for r in rows if r["istest_device"] == 1}
        expected[g] = (len(rows), sum(r["istest_device"] == 1 for r in rows), len(keys), len(test_keys))
    got = {(r["pt"], r["oem"], r["product"], r["region"], r["operator"]):
           (r["checkins"], r["test_checkins"], r["devices"], r["test_devices"])
           for r in analytics.test_device_share(act).collect()}
    assert got == expected


def test_firmware_version_adoption(act, model):
    devices = defaultdict(set)
    totals = defaultdict(set)
    for r in model["cleaned"]:
        key = tuple(r[c] for c in spec.IMEI_KEY)
        devices[(r["pt"], r["oem"], r["product"], r["origin_version"])].add(key)
        totals[(r["pt"], r["oem"], r["product"])].add(key)
    got = {(r["pt"], r["oem"], r["product"], r["origin_version"]): (r["devices"], round(r["share"], 9))
           for r in analytics.firmware_version_adoption(act).collect()}
    expected = {g: (len(keys), round(len(keys) / len(totals[g[:3]]), 9)) for g, keys in devices.items()}
    assert got == expected


def test_new_devices_by_country(act, model):
    rows = analytics.new_devices_by_country(act).collect()
    per_day = defaultdict(lambda: [0, 0])
    for r in rows:
        per_day[r["pt"]][0] += r["new_imei"]
        per_day[r["pt"]][1] += r["new_mid"]
    for day, keys in model["new_imei"].items():
        assert per_day[day][0] == len(keys)
    for day, keys in model["new_mid"].items():
        assert per_day[day][1] == sum(1 for k in keys if k[-1] is not None)
