"""Jobs over raw ';'-separated trip file lines: typed loading, quarantine, analyses.

A line is split on ';' into fields numbered from 0 (no header, no quoting).
Field 0 is the vendor, field 1 the pickup time and field 5 the pickup point.
Lines that cannot become a pickup row are routed to a quarantine with the
first reason they fail, so nothing is silently lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions import with_point
from geoheat.operators.grid import DEFAULT_GRID, assign_cells
from geoheat.plans import reference_sql as R
from geoheat.plans.cells import TOP_K, gi_scores, ranked_cells
from geoheat.operators.rangejoin import count_points_in_zones, parse_zones
from geoheat.session import ensure_checkpoint_dir, job_dir
from geoheat.sources import publish_table, read_trip_lines, read_zone_rects, split_trip_lines, write_table

MIN_FIELDS = 6


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Add n_fields, vendor, pickup_ts, lon, lat and reason to raw line rows.

    reason is null for a good line, else the first failing test:
    'too_few_fields', 'bad_time' or 'bad_point'.
    """
    df = split_trip_lines(lines)
    enough = F.col("n_fields") >= MIN_FIELDS
    vendor = F.trim(F.get(F.col("fields"), 0))
    df = df.withColumns(
        {
            "vendor": F.when(enough & (vendor != ""), vendor),
            "_time": F.when(enough, F.get(F.col("fields"), 1)),
            "_point": F.when(enough, F.get(F.col("fields"), 5)),
        }
    )
    df = with_point(df, "_point", times={"pickup_ts": "_time"}).drop("_point", "_time", "fields")
    reason = (
        F.when(~enough, F.lit("too_few_fields"))
        .when(F.col("pickup_ts").isNull(), F.lit("bad_time"))
        .when(F.col("lon").isNull(), F.lit("bad_point"))
    )
    return df.withColumn("reason", reason)


def load_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pickup rows from the lines whose time and point both parse."""
    parsed = parse_trip_lines(read_trip_lines(spark, folder))
    return parsed.where(F.col("reason").isNull()).select("source_file", "line_no", "vendor", "pickup_ts", "lon", "lat")


def trip_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that cannot become a pickup row, with the first reason it fails."""
    parsed = parse_trip_lines(read_trip_lines(spark, folder))
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line")


def run_load_trip_lines(spark: SparkSession, folder: str, good_path: str, quarantine_path: str) -> None:
    """Write the typed rows and the quarantined lines as two tables, from one parse."""
    parsed = parse_trip_lines(read_trip_lines(spark, folder))
    write_table(parsed.where(F.col("reason").isNull()).select("source_file", "line_no", "vendor", "pickup_ts", "lon", "lat"), good_path)
    write_table(parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line"), quarantine_path)


_LINES = """
WITH f AS (SELECT *, string_split(line, ';') AS fields, len(string_split(line, ';')) AS n_fields FROM trip_lines),
g AS (
  SELECT source_file, line_no, line, n_fields,
    CASE WHEN n_fields >= 6 AND trim(fields[1]) <> '' THEN trim(fields[1]) END AS vendor,
    CASE WHEN n_fields >= 6 THEN fields[2] END AS time_text,
    CASE WHEN n_fields >= 6 THEN fields[6] END AS point_text
  FROM f),""" + R.parsed_points("g", "point_text", "time_text") + """,
classified AS (
  SELECT *, CASE WHEN n_fields < 6 THEN 'too_few_fields' WHEN pickup_ts IS NULL THEN 'bad_time'
    WHEN lon IS NULL THEN 'bad_point' END AS reason
  FROM parsed)"""

LOAD_TRIP_LINES_SQL = _LINES + """
SELECT source_file, line_no, vendor, pickup_ts, lon, lat FROM classified WHERE reason IS NULL"""

TRIP_LINE_QUARANTINE_SQL = _LINES + """
SELECT source_file, line_no, reason, line FROM classified WHERE reason IS NOT NULL"""


def line_points(lines: DataFrame) -> DataFrame:
    """Lines with lon, lat from field 5 (null for lines with fewer than six fields)."""
    df = split_trip_lines(lines)
    df = df.withColumn("_point", F.when(F.col("n_fields") >= MIN_FIELDS, F.get(F.col("fields"), 5)))
    return with_point(df, "_point").drop("_point", "fields")


#: Why a line is faulty, in the order in which the reasons are looked for.
FAULTS = ("too_few_fields", "bad_time", "bad_point")


def check_trip_files(lines: DataFrame) -> DataFrame:
    """One row per source_file: its lines, whether none is faulty, and the first faulty line with its reason.

    Lines fold to a few numbers per file where they are read, so a file with most of the
    lines costs one row per task.
    """
    reason = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("reason"))
    faults = parse_trip_lines(lines).select("source_file", reason.alias("fault"), F.when(F.col("reason").isNotNull(), F.col("line_no")).alias("bad_line"))
    files = faults.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("bad_line").alias("faulty_lines"),
        F.min("bad_line").alias("first_bad_line"),
        F.min_by("fault", "bad_line").alias("fault"),
    )
    reason = F.when(F.col("faulty_lines") > 0, F.element_at(F.array(*map(F.lit, FAULTS)), F.col("fault").cast("int")))
    return files.select("source_file", "lines", (F.col("faulty_lines") == 0).alias("loaded"), "faulty_lines", "first_bad_line", reason.alias("reason"))


def load_trip_files(lines: DataFrame, table: str) -> DataFrame:
    """Publish the typed rows of every file without a faulty line at `table`; return the report on all files.

    A file with any faulty line is refused whole. All files are checked before a row is
    written, and the rows appear at once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    report = check_trip_files(lines).checkpoint()
    good = lines.join(report.where("loaded").select("source_file"), "source_file", "left_semi")
    publish_table(parse_trip_lines(good).select("source_file", "line_no", "vendor", "pickup_ts", "lon", "lat"), table)
    return report


def strict_trip_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trip files strictly and report which were refused, and why."""
    return load_trip_files(read_trip_lines(spark, folder), os.path.join(job_dir(spark, "strict_trip_file_load"), "trips"))


STRICT_TRIP_FILE_LOAD_SQL = _LINES + """
SELECT source_file, CAST(count(*) AS BIGINT) AS lines, count(reason) = 0 AS loaded, CAST(count(reason) AS BIGINT) AS faulty_lines,
  min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line,
  arg_min(reason, line_no) FILTER (WHERE reason IS NOT NULL) AS reason
FROM classified GROUP BY source_file"""



def order_by_month(lines: DataFrame) -> DataFrame:
    """(month, position, line) of every usable line: its place by pickup time in its month, from 1.

    The lines are sorted over all tasks at once, whatever a month's share of them. A line's
    place is its place in its task plus the month's lines in earlier tasks. The result keeps
    that order: its partitions follow each other, each sorted by month and position.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    month = F.substring(F.col("pickup_ts").cast("string"), 1, 7).alias("month")
    usable = parse_trip_lines(lines).where("reason is null").select(month, "pickup_ts", "source_file", "line_no", "line")
    ordered = usable.orderBy("month", "pickup_ts", "source_file", "line_no").select("month", "line", F.monotonically_increasing_id().alias("n")).checkpoint()
    # The upper bits of n number the task. Tasks hold successive ranges, so there are fewer rows here than tasks and months.
    task = F.shiftright("n", 33)
    shares = ordered.groupBy("month", task.alias("task")).agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("month").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("month", "task", (F.col("first") - F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - 1).alias("before"))
    placed = ordered.withColumn("task", task).join(F.broadcast(shares), ["month", "task"])
    return placed.select("month", (F.col("n") - F.col("before")).alias("position"), "line")


def write_monthly_files(lines: DataFrame, path: str) -> DataFrame:
    """Write the usable lines as text to `path`/month=yyyy-MM, in pickup order; return `order_by_month`.

    Each month's folder can be read alone as trip input. `path` must not exist yet. Lines
    end in a line feed; a carriage return before it belongs to the line.
    """
    ordered = order_by_month(lines)
    ordered.sortWithinPartitions("month", "position").select("month", "line").write.partitionBy("month").option("lineSep", "\n").text(path)
    return ordered


def monthly_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the monthly trip files, so that each holds the trips picked up in its month and nothing else."""
    return write_monthly_files(read_trip_lines(spark, folder), os.path.join(job_dir(spark, "monthly_trip_files"), "trips"))


MONTHLY_TRIP_FILES_SQL = _LINES + """
SELECT strftime(pickup_ts, '%Y-%m') AS month,
  row_number() OVER (PARTITION BY strftime(pickup_ts, '%Y-%m') ORDER BY pickup_ts, source_file, line_no) AS position, line
FROM classified WHERE reason IS NULL"""


def hot_zones_of_lines(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per non-empty zone text of raw trip lines, sorted by text; `zones` has `rectangle` texts."""
    z = parse_zones(zones).select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid")
    return count_points_in_zones(line_points(lines), z).orderBy("rectangle")


def hot_cells_of_lines(lines: DataFrame) -> DataFrame:
    """Top 50 Gi* cells of the raw trip lines with a valid time and point."""
    rows = parse_trip_lines(lines).where(F.col("reason").isNull())
    return ranked_cells(gi_scores(assign_cells(rows, DEFAULT_GRID)))


def hot_zone_analysis_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per non-empty zone counted from raw trip lines, sorted by zone text."""
    return hot_zones_of_lines(read_trip_lines(spark, folder), read_zone_rects(spark, folder))


HOT_ZONE_ANALYSIS_FROM_LINES_SQL = _LINES + "," + R.zones_cte() + "," + R.matches_cte("classified") + """
SELECT rectangle, CAST(count(*) AS BIGINT) AS hotness FROM matches GROUP BY rectangle ORDER BY rectangle"""


def hot_cell_analysis_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 Gi* cells from raw trip lines with a valid time and point."""
    return hot_cells_of_lines(read_trip_lines(spark, folder))


HOT_CELL_ANALYSIS_FROM_LINES_SQL = (
    _LINES + "," + R.cells_from("(SELECT * FROM classified WHERE reason IS NULL)") + "," + R.gi_ctes() + R.top_select(TOP_K)
)
