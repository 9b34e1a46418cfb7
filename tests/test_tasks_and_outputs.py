"""Task lists, result files and incremental merging."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geoheat.plans import incremental, lines, tasks, zones
from geoheat.sources import publish_table, read_published, read_trip_lines, write_csv


def test_split_tasks(spark):
    # Made-up argument lists covering every status.
    calls = [
        (1, ["out/a", "HotZoneAnalysis", "t", "z", "hotcellanalysis", "t"]),
        (2, ["out/b", "ignored", "hotcellanalysis", "t", "u", "hotzoneanalysis", "t", "z"]),
        (3, ["out/c", "reportanalysis", "t", "hotcellanalysis", "t"]),
        (4, ["out/d"]),
        (5, []),
        (6, ["out/f", "x", "y"]),
    ]
    df = spark.createDataFrame(calls, "call_id long, args array<string>")
    got = [tuple(r) for r in tasks.split_tasks(df).orderBy("call_id", "task_index").collect()]
    assert got == [
        (1, 0, "hotzoneanalysis", ["t", "z"], "out/a0", "ok"),
        (1, 1, "hotcellanalysis", ["t"], "out/a1", "ok"),
        (2, 0, "hotcellanalysis", ["t", "u"], "out/b0", "wrong_arity"),
        (2, 1, "hotzoneanalysis", ["t", "z"], "out/b1", "not_reached"),
        (3, 0, "reportanalysis", ["t"], "out/c0", "unknown_task"),
        (3, 1, "hotcellanalysis", ["t"], "out/c1", "not_reached"),
    ]


def test_calls_run_on_the_text_files_they_name(spark, small):
    root = tempfile.mkdtemp(prefix="tasks-")
    read_trip_lines(spark, small).select("line").write.text(os.path.join(root, "data", "trips"))
    own_zones = ["-74,40.7,-73.9,40.8", "-73.98,40.75,-73.97,40.76", "0,0,1,1", ""]
    spark.createDataFrame([(z,) for z in own_zones], "rectangle string").write.text(os.path.join(root, "data", "own_zones"))
    calls = [
        (1, ["out/a", "HotZoneAnalysis", "data/trips", "data/own_zones", "hotcellanalysis", "data/trips"]),
        (2, ["out/b", "hotcellanalysis", "data/nowhere", "hotcellanalysis", "data/trips"]),
        (3, ["out/c", "hotcellanalysis", "data/own_zones", "hotcellanalysis", "data/trips", "data/trips", "hotcellanalysis", "data/trips"]),
    ]
    found = tasks.run_analysis_calls(spark, spark.createDataFrame(calls, "call_id long, args array<string>"), root, root)
    got = {}
    for r in found.orderBy("call_id", "task_index", "line_no").collect():
        got.setdefault((r["call_id"], r["task_index"], r["status"]), []).append((r["line_no"], r["line"]))
    nothing = [(0, None)]
    assert {k: v for k, v in got.items() if k[0] > 1} == {
        (2, 0, "missing_input"): nothing,
        (2, 1, "not_reached"): nothing,
        (3, 0, "done"): nothing,
        (3, 1, "wrong_arity"): nothing,
        (3, 2, "not_reached"): nothing,
    }
    zone_rows, cell_rows = _read_csv(os.path.join(root, "out", "a0")), _read_csv(os.path.join(root, "out", "a1"))
    points = [(r["lon"], r["lat"]) for r in lines.line_points(read_trip_lines(spark, small)).where("lon is not null").collect()]
    bounds = {z: [float(v) for v in z.split(",")] for z in own_zones if z}
    counts = {z: sum(b[0] <= x <= b[2] and b[1] <= y <= b[3] for x, y in points) for z, b in bounds.items()}
    assert zone_rows == [[z, str(n)] for z, n in sorted(counts.items()) if n]
    assert got[1, 0, "done"] == [(i + 1, f'"{z}",{n}') for i, (z, n) in enumerate(zone_rows)]
    assert [line.split(",") for _, line in got[1, 1, "done"]] == cell_rows and len(cell_rows) == 50


def test_a_task_that_fails_ends_its_own_call_only(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tasks-")
    spark.createDataFrame([("",)], "line string").write.text(os.path.join(root, "empty"))
    run_task = tasks.run_task

    def failing(spark, name, inputs, output):
        if output.endswith("a0"):
            spark.sql("select raise_error('made up for the test')").collect()
        run_task(spark, name, inputs, output)

    monkeypatch.setattr(tasks, "run_task", failing)
    calls = [(i, [prefix, "hotcellanalysis", "empty", "hotcellanalysis", "empty"]) for i, prefix in enumerate("ab")]
    found = tasks.run_analysis_calls(spark, spark.createDataFrame(calls, "call_id long, args array<string>"), root, root)
    assert {(r["call_id"], r["task_index"]): r["status"] for r in found.collect()} == {(0, 0): "failed", (0, 1): "not_reached", (1, 0): "done", (1, 1): "done"}


def test_refused_files_leave_no_row(spark):
    good = "QRX;2010-03-04 05:06:07;;1;2.5;(-73.98,40.75);;;;;"
    rows = [("a", 2, good), ("a", 1, good), ("b", 3, good), ("b", 2, ""), ("b", 1, good.replace("-03-", "-13-")), ("c", 7, good.replace("40.75", "x"))]
    table = os.path.join(tempfile.mkdtemp(prefix="strict-"), "trips")
    report = lines.load_trip_files(spark.createDataFrame(rows, "source_file string, line_no long, line string"), table)
    assert sorted(map(tuple, report.collect())) == [("a", 2, True, 0, None, None), ("b", 3, False, 2, 1, "bad_time"), ("c", 1, False, 1, 7, "bad_point")]
    assert sorted((r["source_file"], r["line_no"], r["lon"]) for r in read_published(spark, table).collect()) == [("a", 1, -73.98), ("a", 2, -73.98)]


def test_readers_keep_the_old_version_until_the_new_one_is_whole(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    publish_table(spark.range(3), table)
    before = read_published(spark, table)
    broken = spark.range(5).selectExpr("if(id = 4, cast(raise_error('made up for the test') as long), id) as id")
    with pytest.raises(Exception, match="made up for the test"):
        publish_table(broken, table)
    assert read_published(spark, table).count() == 3
    publish_table(spark.range(4), table)
    assert (before.count(), read_published(spark, table).count()) == (3, 4)


def _read_csv(folder):
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, newline="") as f:
            rows.extend(csv.reader(f))
    return rows


def test_zone_text_is_quoted_in_csv(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "zones")
    write_csv(zones.hot_zone_analysis(spark, small), out)
    first = open(sorted(glob.glob(os.path.join(out, "part-*")))[0]).readline()
    assert first.startswith('"') and first.count('"') == 2


def test_incremental_merge_counts_each_file_once(spark, small):
    state = tempfile.mkdtemp(prefix="incremental-")
    all_lines = read_trip_lines(spark, small)
    zt = zones.zones_table(spark, small)
    names = sorted(r[0] for r in all_lines.select("source_file").distinct().collect())
    v1 = incremental.merge_files(spark, all_lines.where(F.col("source_file") == names[0]), zt, state)
    again = incremental.merge_files(spark, all_lines.where(F.col("source_file") == names[0]), zt, state)
    assert again == v1
    incremental.merge_files(spark, all_lines, zt, state)
    _, counts, merged = incremental.current_counts(spark, state)
    assert merged == set(names)
    exact = {r["rectangle"]: r["hotness"] for r in lines.hot_zone_analysis_from_lines(spark, small).collect()}
    assert {r["rectangle"]: r["hotness"] for r in counts.collect()} == exact


def test_waiting_files_are_counted_in_one_pass(spark, small, monkeypatch):
    passes, count = [], incremental.file_zone_counts
    monkeypatch.setattr(incremental, "file_zone_counts", lambda *args: passes.append(args) or count(*args))
    found = incremental.incremental_zone_counts(spark, small)
    exact = {r["rectangle"]: r["hotness"] for r in lines.hot_zone_analysis_from_lines(spark, small).collect()}
    assert {r["rectangle"]: r["hotness"] for r in found.collect()} == exact
    assert len(passes) == 1
