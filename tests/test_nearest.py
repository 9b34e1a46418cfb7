"""Nearest zones against a comparison of every point with every zone."""

import math
import random

from pyspark.sql import functions as F

from geoheat.operators.nearest import nearest_zone, patches_of, zones_near
from geoheat.operators.rangejoin import parse_zones


def plain(points, texts):
    bounds = {t: [float(v) for v in t.split(",")] for t in texts}
    bounds = {t: b for t, b in bounds.items() if b[0] <= b[2] and b[1] <= b[3]}

    def away(x, y, b):
        dx, dy = max(b[0] - x, x - b[2], 0.0), max(b[1] - y, y - b[3], 0.0)
        return math.sqrt(dx * dx + dy * dy)

    return {i: min((away(x, y, b), t) for t, b in bounds.items()) for i, x, y in points}


def test_near_and_far_points_find_the_nearest_zone(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(400):
        x, y = round(rng.gauss(-73.9, 0.2), 3), round(rng.gauss(40.7, 0.2), 3)
        texts.append(f"{x},{y},{x + rng.choice([0, 0.004, 0.3]):.3f},{y + rng.choice([0, 0.02]):.3f}")
    texts += ["5e8,5e8,5e8,6e8", "-1e9,-1e9,-1e8,-1e8", "3,3,2,2", texts[0], texts[0].replace(",", ",0", 1) if not texts[0].split(",")[1].startswith("-") else texts[1]]
    points = [(i, rng.gauss(-73.9, 0.6), rng.gauss(40.7, 0.6)) for i in range(300)]
    points += [(1000 + i, x, y) for i, (x, y) in enumerate([(0.0, 0.0), (180.0, -90.0), (1e7, -1e7), (5e8, 4e8), (1e12, 3.0), (-1e300, 1e300), (40.7, -73.9)])]
    zones = parse_zones(spark.createDataFrame([(t,) for t in texts], "rectangle string"))
    located = spark.createDataFrame(points, "id long, lon double, lat double")
    expected = plain(points, texts)
    for limit in (2_000_000, 0):
        found = nearest_zone(located, zones, broadcast_limit=limit).collect()
        assert len(found) == len(points)
        assert {r["id"]: (r["distance"], r["rectangle"]) for r in found} == expected


def test_without_valid_zones_there_are_no_rows(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "id long, lon double, lat double")
    assert nearest_zone(points, parse_zones(spark.createDataFrame([("3,3,2,2",), (None,)], "rectangle string"))).count() == 0


def test_crowded_points_share_one_search(spark):
    texts = [f"{x},{y},{x + 1},{y + 1}" for x in range(0, 40, 2) for y in range(0, 40, 2)]
    zones = parse_zones(spark.createDataFrame([(t,) for t in texts], "rectangle string"))
    crowd = spark.range(1000).select("id", (F.lit(1.2) + F.col("id") / 1e6).alias("lon"), F.lit(0.5).alias("lat"))
    met = zones_near(patches_of(crowd.withColumns({"px": F.lit(0), "py": F.lit(0)})), zones).collect()
    assert [[z["rectangle"] for z in r["near"]] for r in met] == [["0,0,1,1"]]
    assert nearest_zone(crowd, zones).where("rectangle = '0,0,1,1'").count() == 1000
