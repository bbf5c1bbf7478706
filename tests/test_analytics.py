"""Custom analytic operators checked against brute-force versions on small inputs."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from wardflow.operators.analytics import exact_median, sessionize
from wardflow.operators.graph import connected_components
from wardflow.operators.sketches import merge_summaries, misra_gries_summary
from wardflow.plans.clinical import next_admissions
from wardflow.operators.ordering import with_positions


def test_exact_median_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 9))) for g in ("a", "b", None) for _ in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    low = {r.g: r.m for r in exact_median(df, ["g"], "v", "m", lower=True).collect()}
    for group in ("a", "b", None):
        values = sorted(v for g, v in rows if g == group)
        n = len(values)
        want = values[n // 2] if n % 2 else (values[n // 2 - 1] + values[n // 2]) / 2
        assert got[group] == want
        assert low[group] == values[math.ceil(n / 2) - 1]


def brute_next(stays, stay):
    _, pid, adm, dis = stay
    later = [s for s in stays if s[1] == pid and s[0] != stay[0] and s[2] >= dis]
    return min(later, key=lambda s: (s[2], s[0]))[0] if later else None


def test_next_admission_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    stays = []
    for i in range(60):
        adm = base + dt.timedelta(hours=rng.randint(0, 400))
        dis = adm + dt.timedelta(hours=rng.randint(-5, 60))  # made-up stays, some reversed
        stays.append((f"e{i:02d}", f"p{rng.randint(0, 4)}", adm, dis))
    stays.append(("e98", "p1", base + dt.timedelta(hours=100), base + dt.timedelta(hours=100)))
    stays.append(("e99", "p1", base + dt.timedelta(hours=100), base + dt.timedelta(hours=120)))
    df = spark.createDataFrame(stays, "encounter_id string, patient_id string, admission_time timestamp, "
                                      "discharge_time timestamp")
    got = {r.encounter_id: r.next_encounter_id for r in next_admissions(df).collect()}
    assert got == {s[0]: brute_next(stays, s) for s in stays}


def test_sessionize_uses_greatest_end_so_far(spark):
    def h(hours):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)

    rows = [("p", h(0), h(100), "a"), ("p", h(10), h(11), "b"), ("p", h(120), h(121), "c"),
            ("p", h(150), h(151), "d"), ("q", h(0), h(1), "e")]
    df = spark.createDataFrame(rows, "k string, s timestamp, e timestamp, id string")
    got = {r.id: r.run_no for r in sessionize(df, "k", "s", "e", ["s", "id"], 24 * 3600).collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "d": 2, "e": 1}


def test_heavy_hitter_summary_bounds(spark):
    rng = random.Random(5)
    items = ["hot"] * 3000 + ["warm"] * 400 + [f"cold{rng.randint(0, 2000)}" for _ in range(6600)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "name string").repartition(6)
    k = 49
    summary = {r["item"]: r["count"] for r in merge_summaries(misra_gries_summary(df, "name", k), k).collect()}
    n = len(items)
    for name in set(items):
        exact = items.count(name)
        estimate = summary.get(name, 0)
        assert exact - n / (k + 1) <= estimate <= exact
    assert "hot" in summary and "warm" in summary


def test_connected_components_are_transitive(spark):
    nodes = spark.createDataFrame([(x,) for x in ["", "a", "b", "c", "d", "e"]], "id string")
    links = spark.createDataFrame([("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("", "k3"),
                                   ("e", "k3")], "id string, key string")
    got = {r.id: r.component for r in connected_components(spark, nodes, links).collect()}
    assert got == {"": "", "e": "", "a": "a", "b": "a", "c": "a", "d": "d"}


def test_ordered_positions_are_global(spark):
    ids = [f"x{i:04d}" for i in range(500)]
    random.Random(2).shuffle(ids)
    df = spark.createDataFrame([(x,) for x in ids], "id string")
    got = {r.id: r.position + 1 for r in with_positions(df, [F.col("id")], partitions=7).collect()}
    assert got == {x: i + 1 for i, x in enumerate(sorted(ids))}
    assert list(itertools.islice(sorted(got.values()), 3)) == [1, 2, 3]


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_census_matches_brute_force(spark, data_root, scale):
    from wardflow.operators.history import current_versions
    from wardflow.plans.clinical import encounter_daily_census
    from wardflow.plans.layers import Layers
    data_dir = f"{data_root}/{scale}"
    encounters = current_versions(Layers(spark, data_dir).history("Encounter")) \
        .where(F.col("admission_time").isNotNull()).collect()
    got = {(r.day, r.encounter_class): r.census
           for r in encounter_daily_census(spark, data_dir).collect()}
    want = {}
    day = dt.date(2026, 9, 1)
    while day <= dt.date(2026, 12, 31):
        instant = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        for e in encounters:
            if e.admission_time < instant and (e.discharge_time is None or e.discharge_time >= instant):
                want[(day, e.encounter_class)] = want.get((day, e.encounter_class), 0) + 1
        day += dt.timedelta(days=1)
    assert got == want
