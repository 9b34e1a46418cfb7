"""Plan shape: built-in expressions only, equi-joins for the range join, pruned scans."""

from geoheat.functions import with_point
from geoheat.operators.grid import assign_cells, count_by_cell
from geoheat.plans import cells, zones
from geoheat.plans.lines import parse_trip_lines
from geoheat.sources import read_trip_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_zones_plan_is_a_broadcast_equi_join(spark, small):
    plan = _plan(zones.hot_zone_analysis(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_hot_cells_plan_has_no_python_or_theta_join(spark, small):
    df = cells.hot_cell_analysis_scored(spark, small)
    plan = _plan(df)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert "TakeOrderedAndProject" in plan


def test_trip_scan_reads_only_needed_columns(spark, small):
    plan = _plan(cells.cell_trip_counts(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "pickup_point" in scan and "pickup_time" in scan
    assert "fare_amount" not in scan and "dropoff_point" not in scan


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_trip_line_has_its_time_read_once(spark, small):
    rows = parse_trip_lines(read_trip_lines(spark, small)).where("reason is null")
    plan = _optimized(count_by_cell(assign_cells(rows)))
    assert plan.count("[0-9]{4}-[0-9]{2}") == 1


def test_parentheses_are_not_looked_up_letter_by_letter(spark):
    points = with_point(spark.createDataFrame([("((1.5),é2)",), ("(1.5,(2))",)], "p string"), "p")
    assert [tuple(r) for r in points.select("lon", "lat").collect()] == [(None, None), (1.5, 2.0)]
    assert "translate(" not in _optimized(points)
