"""Task lists: turn entry-point argument lists into checked analysis tasks and run them.

An argument list is an output prefix followed by task names, each followed by
its input paths. Any argument whose lower-cased text contains 'analysis'
starts a task. The split is done with array expressions inside each row, so
no shuffle or per-row Python is involved.
"""

from __future__ import annotations

import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.plans.lines import hot_cells_of_lines, hot_zones_of_lines
from geoheat.session import job_dir, path_exists
from geoheat.sources import read_task_calls, read_trip_text, read_zone_text, write_csv

log = logging.getLogger(__name__)

TASK_ARITY = {"hotcellanalysis": 1, "hotzoneanalysis": 2}


def split_tasks(calls: DataFrame) -> DataFrame:
    """(call_id, task_index, task_name, inputs, output_path, status) per task of each call.

    status is 'ok', 'unknown_task', 'wrong_arity', or 'not_reached' for every
    task after the first one that is not ok in the same call.
    """
    args = F.col("args")
    n = F.size(args)
    starts = F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: (i < n) & F.lower(F.get(args, i)).contains("analysis"))
    starts = F.when(n >= 2, starts).otherwise(F.array().cast("array<int>"))

    def task(s, k):
        nxt = F.coalesce(F.get(starts, k + 1), n)
        name = F.lower(F.get(args, s))
        inputs = F.slice(args, s + 2, nxt - s - 1)
        arity = F.size(inputs)
        status = (
            F.when((name == "hotcellanalysis") & (arity == 1), F.lit("ok"))
            .when((name == "hotzoneanalysis") & (arity == 2), F.lit("ok"))
            .when(name.isin(*TASK_ARITY), F.lit("wrong_arity"))
            .otherwise(F.lit("unknown_task"))
        )
        return F.struct(k.alias("task_index"), name.alias("task_name"), inputs.alias("inputs"), status.alias("status"))

    tasks = calls.select("call_id", F.get(args, 0).alias("prefix"), F.transform(starts, task).alias("tasks"))
    first_bad = F.array_position(F.transform("tasks", lambda t: t["status"] != "ok"), True)
    tasks = tasks.withColumn("first_bad", first_bad)
    out = tasks.select("call_id", "prefix", "first_bad", F.explode("tasks").alias("t"))
    status = F.when((F.col("first_bad") > 0) & (F.col("t.task_index") + 1 > F.col("first_bad")), F.lit("not_reached")).otherwise(F.col("t.status"))
    return out.select(
        "call_id",
        F.col("t.task_index").cast("int").alias("task_index"),
        F.col("t.task_name").alias("task_name"),
        F.col("t.inputs").alias("inputs"),
        F.concat(F.col("prefix"), F.col("t.task_index").cast("string")).alias("output_path"),
        status.alias("status"),
    )


def analysis_task_runner(spark: SparkSession, folder: str) -> DataFrame:
    """The checked task list of every recorded call, with numbered output folders."""
    return split_tasks(read_task_calls(spark, folder))


ANALYSIS_TASK_RUNNER_SQL = """
WITH c AS (SELECT call_id, args, len(args) AS n FROM task_calls WHERE len(args) >= 2),
s AS (
  SELECT call_id, args, n, list_filter(range(2, n + 1), lambda i: contains(lower(args[i]), 'analysis')) AS starts FROM c),
t AS (
  SELECT call_id, args, n, starts, unnest(range(1, len(starts) + 1)) AS k FROM s WHERE len(starts) > 0),
u AS (
  SELECT call_id, args[1] AS prefix, CAST(k - 1 AS INTEGER) AS task_index, lower(args[starts[k]]) AS task_name,
    args[starts[k] + 1 : coalesce(starts[k + 1], n + 1) - 1] AS inputs
  FROM t),
v AS (
  SELECT *, CASE WHEN task_name = 'hotcellanalysis' AND len(inputs) = 1 THEN 'ok'
    WHEN task_name = 'hotzoneanalysis' AND len(inputs) = 2 THEN 'ok'
    WHEN task_name IN ('hotcellanalysis', 'hotzoneanalysis') THEN 'wrong_arity' ELSE 'unknown_task' END AS s0
  FROM u),
w AS (
  SELECT *, min(CASE WHEN s0 <> 'ok' THEN task_index END) OVER (PARTITION BY call_id) AS first_bad FROM v)
SELECT call_id, task_index, task_name, inputs, prefix || CAST(task_index AS VARCHAR) AS output_path,
  CASE WHEN first_bad IS NOT NULL AND task_index > first_bad THEN 'not_reached' ELSE s0 END AS status
FROM w"""


#: The columns of a run's result.
RUN_LINES = "call_id long, task_index int, line_no long, line string, status string"


def run_task(spark: SparkSession, name: str, inputs: list[str], output: str) -> None:
    """Run one checked task on its text files and write its result as headerless CSV."""
    trips = read_trip_text(spark, inputs[0])
    if name == "hotzoneanalysis":
        write_csv(hot_zones_of_lines(trips, read_zone_text(spark, inputs[1])), output)
    else:
        write_csv(hot_cells_of_lines(trips).orderBy("rank").select("x", "y", "z"), output)


def written_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of the text files under `path`, numbered in the order they were written in."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    lines = spark.read.text(path).select(F.struct(*(p.alias(f"p{i}") for i, p in enumerate(place))).alias("place"), F.col("value").alias("line"))
    return lines.select(F.row_number().over(Window.orderBy("place")).cast("long").alias("line_no"), "line")


def run_call(spark: SparkSession, tasks: list[Row], input_root: str, output_root: str, kept: str) -> None:
    """Run one call's tasks in order up to the first failure, and store what each wrote and its status below `kept`."""
    ended = False
    for task in tasks:
        status, output = task["status"], os.path.join(output_root, task["output_path"])
        inputs = [os.path.join(input_root, path) for path in task["inputs"]]
        if ended:
            status = "not_reached"
        elif status == "ok" and not all(path_exists(spark, path) for path in inputs):
            status = "missing_input"
        elif status == "ok":
            try:
                run_task(spark, task["task_name"], inputs, output)
                status = "done"
            except (PySparkException, Py4JError):
                log.exception("task %s of call %s failed", task["task_index"], task["call_id"])
                status = "failed"
        ended = ended or status != "done"
        own = spark.range(1).select(F.lit(task["call_id"]).cast("long").alias("call_id"), F.lit(task["task_index"]).alias("task_index"), F.lit(status).alias("status"))
        lines = written_lines(spark, output) if status == "done" else spark.createDataFrame([], "line_no long, line string")
        found = own.join(lines, how="left").select("call_id", "task_index", F.coalesce("line_no", F.lit(0)).alias("line_no"), "line", "status")
        found.write.parquet(os.path.join(kept, uuid.uuid4().hex))


def run_analysis_calls(spark: SparkSession, calls: DataFrame, input_root: str, output_root: str, at_once: int = 4) -> DataFrame:
    """Run every call's tasks on the text files they name, and return the lines written with each task's status.

    `calls` has call_id and args (see `split_tasks`). Input paths are taken below
    `input_root`; each task's result replaces the folder `output_root`/<prefix><task_index>.
    A task that names a missing path or fails ends its own call only. Up to `at_once` calls
    run side by side, but those with the same prefix one after the other. Only the task
    list comes to the driver.

    Returns call_id, task_index, line_no from 1, line and status; a task that wrote nothing
    has one row with line_no 0. status is 'done', 'missing_input', 'failed', 'not_reached'
    or the fault that `split_tasks` found.
    """
    kept = os.path.join(job_dir(spark, "analysis_runs"), "lines")
    spark.createDataFrame([], RUN_LINES).write.parquet(os.path.join(kept, "none"))
    by_prefix: dict[str, dict[int, list[Row]]] = {}
    for task in split_tasks(calls).orderBy("call_id", "task_index").collect():
        prefix = task["output_path"].removesuffix(str(task["task_index"]))
        by_prefix.setdefault(prefix, {}).setdefault(task["call_id"], []).append(task)

    def run(own_calls: dict[int, list[Row]]) -> None:
        for tasks in own_calls.values():
            run_call(spark, tasks, input_root, output_root, kept)

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(inheritable_thread_target(spark)(run), by_prefix.values()))
    return spark.read.schema(RUN_LINES).option("recursiveFileLookup", True).parquet(kept)
