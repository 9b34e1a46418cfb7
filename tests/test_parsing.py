"""Small exact fixtures for point, time and rectangle parsing and cell indices."""

import datetime as dt

from pyspark.sql import functions as F

from geoheat.functions import cell_index, parse_time, with_point, with_rectangle
from geoheat.operators.grid import DEFAULT_GRID, trip_cells


def test_points(spark):
    rows = [
        ("(-73.985,40.755)", (-73.985, 40.755)),
        ("( -73.98 , 40.75 )", (-73.98, 40.75)),
        ("-73.98,40.75", (-73.98, 40.75)),
        ("(-73.98,40.75,0)", (-73.98, 40.75)),
        ("(-73.98)", (None, None)),
        ("(NaN,NaN)", (None, None)),
        ("(−73.98,40.75)", (None, None)),
        ("", (None, None)),
        (None, (None, None)),
        ("(1e400,40)", (None, None)),
        ("(0,0)", (0.0, 0.0)),
        ("(40.75,-73.98)", (40.75, -73.98)),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "p string")
    got = [(r["lon"], r["lat"]) for r in with_point(df, "p").collect()]
    assert got == [r[1] for r in rows]


def test_times(spark):
    rows = [
        ("2009-01-15 00:05:00", dt.datetime(2009, 1, 15, 0, 5)),
        ("2009-01-15 12:30:00", dt.datetime(2009, 1, 15, 12, 30)),
        ("2009-01-15 13:05:00", dt.datetime(2009, 1, 15, 13, 5)),
        ("  2009-01-15T13:05:00 ", dt.datetime(2009, 1, 15, 13, 5)),
        ("2009-01-15", dt.datetime(2009, 1, 15)),
        ("2009-01-15 24:00:00", None),
        ("2009-02-30 10:00:00", None),
        ("2010/05/06 10:00:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2030-01-15 10:00:00", dt.datetime(2030, 1, 15, 10)),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got == [r[1] for r in rows]


def test_rectangles(spark):
    rows = [
        ("0,0,2,2", (0.0, 0.0, 2.0, 2.0)),
        ("2,2,0,0", (2.0, 2.0, 0.0, 0.0)),
        ("-73.95, 40.7, -73.9, 40.8", (-73.95, 40.7, -73.9, 40.8)),
        ("1,2,3", (None,) * 4),
        ("1,2,3,4,5", (None,) * 4),
        ("1,NaN,3,4", (None,) * 4),
        (None, (None,) * 4),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "rectangle string")
    got = [tuple(r[c] for c in ("xmin", "ymin", "xmax", "ymax")) for r in with_rectangle(df).collect()]
    assert got == [r[1] for r in rows]


def test_binary_division_cells(spark):
    df = spark.createDataFrame([(-73.985, 40.755), (-73.99, 40.73), (-73.93, 40.76)], "lon double, lat double")
    got = [(r[0], r[1]) for r in df.select(cell_index(F.col("lon"), 0.01), cell_index(F.col("lat"), 0.01)).collect()]
    assert got == [(-7399, 4075), (-7399, 4072), (-7394, 4075)]


def test_cube_bounds(spark):
    pts = [
        ("(-74.5,40.5)", True),
        ("(-73.695,40.905)", True),
        ("(-73.69,40.75)", False),
        ("(-74.500001,40.75)", False),
    ]
    df = spark.createDataFrame([(i, p, "2009-01-15 10:00:00") for i, (p, _) in enumerate(pts)], "trip_id long, pickup_point string, pickup_time string")
    kept = {r["trip_id"] for r in trip_cells(df, DEFAULT_GRID).collect()}
    assert kept == {i for i, (_, inside) in enumerate(pts) if inside}


def test_text_that_ends_in_a_line_break_is_not_a_time_or_number(spark):
    from geoheat.functions.parse import NUMBER_PATTERN, TIME_PATTERN

    df = spark.createDataFrame([("2010-01-01", "1.5"), ("2010-01-01\n", "1.5\n")], "t string, n string")
    got = df.select(F.col("t").rlike(TIME_PATTERN), F.col("n").rlike(NUMBER_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
