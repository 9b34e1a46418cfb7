"""Service order, space-time scan and monthly files against plain versions."""

import glob
import math
import os
import random
import tempfile
from collections import Counter

from geoheat.operators.grid import GridSpec
from geoheat.operators.rangejoin import parse_zones
from geoheat.plans.coverage import service_order
from geoheat.plans.lines import write_monthly_files
from geoheat.plans.scan import best_apart, scan_counts, score_windows


def picked_one_by_one(points, texts):
    zones = {t: [float(v) for v in t.split(",")] for t in texts}
    left, order, covered = list(points), [], 0
    while True:
        best = None
        for text, (x0, y0, x1, y1) in zones.items():
            if x0 < x1 and y0 < y1:
                new = sum(x0 <= x <= x1 and y0 <= y <= y1 for x, y in left)
                best = min(best or (0, "", 0), (-new / ((x1 - x0) * (y1 - y0)), text, new))
        if not best or not best[2]:
            return order
        x0, y0, x1, y1 = zones[best[1]]
        left = [(x, y) for x, y in left if not (x0 <= x <= x1 and y0 <= y <= y1)]
        covered += best[2]
        order.append((len(order) + 1, best[1], best[2], covered))


def test_service_order_equals_picking_one_zone_at_a_time(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        x, y = rng.randrange(20) / 4, rng.randrange(20) / 4
        texts.append(f"{x},{y},{x + rng.choice([0, 0.5, 1, 2])},{y + rng.choice([0.5, 1, 2])}")
    texts += [texts[0], texts[1].replace(",", ", ", 1), "3,3,2,2"]
    points = [(rng.randrange(28) / 4, rng.randrange(28) / 4) for _ in range(500)]
    zones = parse_zones(spark.createDataFrame([(t,) for t in texts], "rectangle string"))
    found = service_order(spark.createDataFrame(points, "lon double, lat double"), zones)
    assert sorted(map(tuple, found.collect())) == picked_one_by_one(points, texts)


def test_service_order_without_points_in_zones_is_empty(spark):
    zones = parse_zones(spark.createDataFrame([("0,0,1,1",), (None,)], "rectangle string"))
    assert service_order(spark.createDataFrame([(5.0, 5.0), (None, None)], "lon double, lat double"), zones).count() == 0


GRID = GridSpec(x_min=0, x_max=6, y_min=0, y_max=5)


def plain_scan(counts, k):
    total, windows = sum(counts.values()), []
    days = [d for d, _, _ in counts]
    for side in range(1, 6):
        for x in range(GRID.x_min, GRID.x_max - side + 2):
            for y in range(GRID.y_min, GRID.y_max - side + 2):
                here = Counter()
                for (d, a, b), n in counts.items():
                    if x <= a < x + side and y <= b < y + side:
                        here[d] += n
                for length in range(1, 8):
                    for first in range(min(days) - 6, max(days) + 1):
                        c = sum(here[d] for d in range(first, first + length))
                        expected = sum(here.values()) * sum(n for (d, _, _), n in counts.items() if first <= d < first + length) / total
                        if c > expected:
                            rest = (total - c) * math.log((total - c) / (total - expected)) if c < total else 0
                            windows.append((-round(c * math.log(c / expected) + rest, 6), side, length, first, x, y, c))
    chosen = []
    for w in sorted(windows):
        _, side, length, first, x, y, _ = w
        if len(chosen) < k and not any(
            x < a + s and a < x + side and y < b + s and b < y + side and first < f + n and f < first + length for _, s, n, f, a, b, _ in chosen
        ):
            chosen.append(w)
    return chosen


def test_scan_equals_scoring_every_window(spark):
    rng = random.Random(5)
    counts = Counter((rng.choice([0, 1, 2, 3, 5, 9, 20]), rng.randrange(7), rng.randrange(6)) for _ in range(120))
    counts.update({(d, x, y): 6 for d in (2, 3) for x in (2, 3) for y in (1, 2)})
    df = spark.createDataFrame([(*place, n) for place, n in counts.items()], "day int, x int, y int, trips long")
    found = [(-r["score"], r["side"], r["days"], r["first_date"].toordinal() - 719163, r["x"], r["y"], r["trips"]) for r in scan_counts(df, 12, GRID).orderBy("rank").collect()]
    assert found == plain_scan(counts, 12)
    windows = score_windows(df, GRID)
    assert best_apart(windows, 12, batch=3) == best_apart(windows, 12)


def test_scan_of_nothing_and_of_one_place(spark):
    empty = spark.createDataFrame([], "day int, x int, y int, trips long")
    assert scan_counts(empty).count() == 0
    assert scan_counts(spark.createDataFrame([(4, 1, 1, 9)], empty.schema), grid=GRID).count() == 0


def test_each_month_is_written_alone_and_in_order(spark):
    # Made-up trip lines: two months over two files, one line too short, one ending in a carriage return.
    rows = [
        ("b", 1, "v;2015-01-02 10:00:00;;;;(1,2);x\r"),
        ("a", 2, "v;2015-01-02 10:00:00;;;;(1,2)"),
        ("a", 1, " v;2015-02-01;;;;(1,2)"),
        ("b", 2, "v;2015-01-01;;;;1,2"),
        ("b", 3, "v;2015-01-01"),
    ]
    rows += [("c", i, f"v;2015-03-{1 + i * 7 % 30:02d} 00:00:{i % 60:02d};;;;(0,{i})") for i in range(500)]
    path = os.path.join(tempfile.mkdtemp(prefix="months-"), "trips")
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string").repartition(7)
    listed = write_monthly_files(lines, path).collect()
    months = {}
    for r in sorted(listed):
        months.setdefault(r["month"], []).append(r["line"])
        assert r["position"] == len(months[r["month"]])
    assert months["2015-01"] == [rows[3][2], rows[1][2], rows[0][2]] and months["2015-02"] == [rows[2][2]]
    assert months["2015-03"] == [r[2] for r in sorted(rows[5:], key=lambda r: (r[2].split(";")[1], r[1]))]
    for month, expected in months.items():
        text = "".join(open(f, newline="").read() for f in sorted(glob.glob(f"{path}/month={month}/*.txt")))
        assert text.split("\n")[:-1] == expected
