"""The binned range join equals a brute-force containment test, whatever the zone sizes."""

import random
from collections import Counter

import pytest

from geoheat.operators.grid import DEFAULT_GRID
from geoheat.operators.rangejoin import count_points_in_zones, overlap_pairs, parse_zones, point_bins, range_join, split_hot_bins, zone_bins
from geoheat.plans.zones import hot_zones, zone_cells

# Points and zones from a small worked example: corners count, repeated points
# count, zones listed twice count twice, inverted and empty zones give no row.
POINTS = ["(0,0)", "(1,1)", "(1,1)", "(2,2)", "( 3 , 3 )", "(9,9)"]
ZONES = ["0,0,2,2", "1,1,1,1", "1.0,1.0,1.0,1.0", "2,2,0,0", "2,2,4,4", "2,2,4,4", "5,5,6,6"]


def test_worked_example(spark):
    trips = spark.createDataFrame([(p,) for p in POINTS], "pickup_point string")
    zones = parse_zones(spark.createDataFrame([(z,) for z in ZONES], "rectangle string"))
    got = [(r["rectangle"], r["hotness"]) for r in hot_zones(trips, zones).collect()]
    assert got == [("0,0,2,2", 4), ("1,1,1,1", 2), ("1.0,1.0,1.0,1.0", 2), ("2,2,4,4", 4)]


def _brute(points, zones):
    out = []
    for zi, (x0, y0, x1, y1) in enumerate(zones):
        for pi, (x, y) in enumerate(points):
            if x0 <= x <= x1 and y0 <= y <= y1:
                out.append((zi, pi))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_zones_and_points(spark, seed):
    rng = random.Random(seed)
    points = [(round(rng.uniform(-74.3, -73.7), 4), round(rng.uniform(40.5, 40.9), 4)) for _ in range(400)]
    points += [(-74.0, 40.7)] * 20 + [(-73.99, 40.73)] * 5
    zones = []
    for _ in range(60):
        x0, y0 = rng.uniform(-74.3, -73.7), rng.uniform(40.5, 40.9)
        w, h = rng.choice([0.0, 0.001, 0.01, 0.05, 0.3, 2.0, 40.0]), rng.choice([0.0, 0.002, 0.02, 0.1, 0.4, 3.0])
        zones.append((round(x0, 3), round(y0, 3), round(x0 + w, 3), round(y0 + h, 3)))
    zones.append((-74.0, 40.7, -74.0, 40.7))
    zones.append((-1e7, -1e7, 1e7, 1e7))
    pdf = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "pid long, lon double, lat double")
    zdf = spark.createDataFrame([(i, f"{a},{b},{c},{d}") for i, (a, b, c, d) in enumerate(zones)], "zid long, rectangle string")
    for bins_per_axis in (4, 64):
        got = range_join(pdf, parse_zones(zdf), max_bins_per_axis=bins_per_axis).select("zid", "pid").collect()
        assert sorted((r["zid"], r["pid"]) for r in got) == _brute(points, zones)
    for task_rows in (10, 5_000_000):
        shuffled = range_join(pdf, parse_zones(zdf), broadcast_limit=0, task_rows=task_rows).select("zid", "pid").collect()
        assert sorted((r["zid"], r["pid"]) for r in shuffled) == _brute(points, zones)
    expected = Counter(zdf_text for zdf_text, _ in ((",".join(map(str, zones[z])), p) for z, p in _brute(points, zones)))
    for limit in (0, 2_000_000):
        counts = count_points_in_zones(pdf, parse_zones(zdf), broadcast_limit=limit).collect()
        assert {r["rectangle"]: r["hotness"] for r in counts} == expected


def test_a_dominant_point_is_dealt_over_parts(spark):
    points = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -74.5, -73.99) as lon", "40.75 as lat")
    bins = zone_bins(parse_zones(spark.createDataFrame([("-74,40.7,-73.9,40.8",), ("-75,40,-73,41",)], "rectangle string")))
    dealt, zones = split_hot_bins(point_bins(points, [0, 1]), bins, task_rows=100)
    sizes = [r["count"] for r in dealt.groupBy("level", "bx", "by", "part").count().collect()]
    assert sum(sizes) == 6000 and max(sizes) <= 150
    assert dealt.join(zones, ["level", "bx", "by", "part"]).count() == 2000 + 3000


def test_cells_of_far_reaching_zones_stay_in_the_study_area(spark):
    texts = ["-1e9,-1e9,1e9,1e9", "-1e300,40.75,-73.995,40.755", "5,5,6,6", "-73.99,40.7,-73.98,40.7"]
    zones = parse_zones(spark.createDataFrame([(t,) for t in texts], "rectangle string"))
    found = Counter(r["rectangle"] for r in zone_cells(zones, within=DEFAULT_GRID).collect())
    assert found == {texts[0]: 81 * 41, texts[1]: 7450 - 7400 + 1, texts[3]: 2}


def test_overlap_pairs_match_brute_force(spark):
    rng = random.Random(5)
    zones = {}
    for i in range(80):
        x0, y0 = rng.uniform(0, 1), rng.uniform(0, 1)
        w, h = rng.choice([0.0, 0.005, 0.03, 0.2, 1.5]), rng.choice([0.0, 0.01, 0.05, 0.4])
        zones[f"z{i:03d}"] = (x0, y0, x0 + w, y0 + h)
    zones["touch"] = (zones["z000"][2], zones["z000"][3], zones["z000"][2] + 0.1, zones["z000"][3] + 0.1)
    df = spark.createDataFrame([(k, *v) for k, v in zones.items()], "rectangle string, xmin double, ymin double, xmax double, ymax double")
    got = sorted((r["rect_a"], r["rect_b"]) for r in overlap_pairs(df, max_bins_per_axis=8).collect())
    names = sorted(zones)
    exp = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            p, q = zones[a], zones[b]
            if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]:
                exp.append((a, b))
    assert got == exp


def test_sql_statement_bins_wide_zones(spark, tmp_path):
    from geoheat.plans.sql_analyses import sql_hot_zones

    rng = random.Random(7)
    points = [(round(rng.uniform(-80, -60), 3), round(rng.uniform(30, 50), 3)) for _ in range(300)]
    points += [(-74.0, 40.0)] * 3
    # A small zone (0.01-degree bins), an 18-degree one (coarse bins) and a
    # 60-degree one (too wide for any level, matched by the exact fallback).
    zones = [(-74.0, 40.0, -73.9, 40.1), (-79.0, 31.0, -61.0, 49.0), (-100.0, 0.0, -40.0, 80.0), (-75.0, 39.0, -70.0, 45.0)]
    trips = spark.createDataFrame([(i, f"({x},{y})") for i, (x, y) in enumerate(points)], "trip_id long, pickup_point string")
    trips.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    texts = [f"{a},{b},{c},{d}" for a, b, c, d in zones]
    spark.createDataFrame(list(enumerate(texts, 1)), "zone_line long, rectangle string").write.parquet(str(tmp_path / "zone_rects.parquet"))
    got = {r["rectangle"]: r["hotness"] for r in sql_hot_zones(spark, str(tmp_path)).collect()}
    expected = {}
    for t, (zi, _) in zip(texts, enumerate(zones)):
        n = sum(1 for _ in _brute(points, [zones[zi]]))
        if n:
            expected[t] = n
    assert got == expected


def test_zone_beyond_bin_range_is_matched_exactly(spark):
    # A point zone at 1e10 degrees: no bin level holds it, so it takes the exact path.
    trips = spark.createDataFrame([("(1e10,1e10)",), ("(1,1)",), ("(1e10,1e10)",)], "pickup_point string")
    zones = parse_zones(spark.createDataFrame([("1e10,1e10,1e10,1e10",), ("0,0,2,2",)], "rectangle string"))
    got = [(r["rectangle"], r["hotness"]) for r in hot_zones(trips, zones).collect()]
    assert got == [("0,0,2,2", 1), ("1e10,1e10,1e10,1e10", 2)]


def test_a_zone_wider_than_any_bin_level_pairs_with_all_it_overlaps(spark):
    rows = [("a", 0.0, 0.0, 1.0, 1.0), ("b", 0.5, 0.5, 2.0, 2.0), ("wide", -1e9, -1e9, 1e9, 1e9), ("far", 2e9, 2e9, 3e9, 3e9)]
    df = spark.createDataFrame(rows, "rectangle string, xmin double, ymin double, xmax double, ymax double")
    got = sorted((r["rect_a"], r["rect_b"]) for r in overlap_pairs(df).collect())
    assert got == [("a", "b"), ("a", "wide"), ("b", "wide")]
