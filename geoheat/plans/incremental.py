"""Hot-zone totals maintained incrementally as trip files arrive.

The running table lives in versioned folders under a state folder. Version k
holds the merged counts and the list of files merged so far, and a marker
file written last commits it. Merging a batch of new files builds version
k+1 from version k and the batch's own counts, so a crash before the marker
leaves version k current and the batch is simply merged again; a file already
listed is skipped, so offering a file twice never counts it twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators.rangejoin import count_points_in_zones
from geoheat.plans import reference_sql as R
from geoheat.plans.lines import line_points
from geoheat.plans.zones import zones_table
from geoheat.session import ensure_checkpoint_dir, job_dir, write_marker
from geoheat.sources import read_trip_lines
from geoheat.sources.versions import COMMITTED, committed_versions

def current_counts(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame | None, set[str]]:
    """(version, counts table, merged file names) of the committed state; version -1 when empty."""
    versions = committed_versions(spark, state_dir)
    if not versions:
        return -1, None, set()
    v = versions[-1]
    base = os.path.join(state_dir, f"v={v}")
    files = {r["source_file"] for r in spark.read.parquet(os.path.join(base, "files")).collect()}
    return v, spark.read.parquet(os.path.join(base, "counts")), files


def file_zone_counts(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """(source_file, rectangle, hotness) for the given raw lines, all files in one pass."""
    zones = zones.select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid")
    return count_points_in_zones(line_points(lines), zones, keys=("source_file",)).groupBy("source_file", "rectangle").agg(F.sum("hotness").alias("hotness"))


def merge_counts(spark: SparkSession, counts: DataFrame, offered: list[str], state_dir: str) -> int:
    """Merge the `offered` files' rows of `counts` (see `file_zone_counts`), but for files merged before; return the version."""
    version, running, merged = current_counts(spark, state_dir)
    new = sorted(set(offered) - merged)
    if not new:
        return version
    fresh = counts.where(F.col("source_file").isin(new))
    fresh = fresh.groupBy("rectangle").agg(F.sum("hotness").alias("hotness"), F.count(F.lit(1)).alias("files_seen"))
    total = fresh if running is None else running.unionByName(fresh)
    total = total.groupBy("rectangle").agg(F.sum("hotness").alias("hotness"), F.sum("files_seen").alias("files_seen"))
    target = os.path.join(state_dir, f"v={version + 1}")
    total.write.mode("overwrite").parquet(os.path.join(target, "counts"))
    files = spark.createDataFrame([(f,) for f in sorted(merged | set(new))], "source_file string")
    files.write.mode("overwrite").parquet(os.path.join(target, "files"))
    write_marker(spark, os.path.join(target, COMMITTED), str(len(new)))
    return version + 1


def merge_files(spark: SparkSession, lines: DataFrame, zones: DataFrame, state_dir: str) -> int:
    """Merge the counts of every file in `lines` not merged before; return the new version.

    The list of file names is the only thing read back to the driver; it grows with
    the number of files, not with their size.
    """
    version, _, merged = current_counts(spark, state_dir)
    new = sorted({r["source_file"] for r in lines.select("source_file").distinct().collect()} - merged)
    if not new:
        return version
    return merge_counts(spark, file_zone_counts(lines.where(F.col("source_file").isin(new)), zones), new, state_dir)


def incremental_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final running hot-zone totals after merging every trip file, one at a time, in name order.

    The lines are read and counted once for all waiting files; each merge then takes its own file's few rows.
    """
    ensure_checkpoint_dir(spark)
    state = job_dir(spark, "incremental_zone_counts")
    lines = read_trip_lines(spark, folder)
    names = sorted(r["source_file"] for r in lines.select("source_file").distinct().collect())
    waiting = file_zone_counts(lines, zones_table(spark, folder)).checkpoint()
    for name in names:
        merge_counts(spark, waiting, [name], state)
    _, counts, _ = current_counts(spark, state)
    if counts is None:
        return spark.createDataFrame([], "rectangle string, hotness bigint, files_seen bigint")
    return counts.select("rectangle", "hotness", "files_seen")


INCREMENTAL_ZONE_COUNTS_SQL = """
WITH f AS (SELECT *, string_split(line, ';') AS fields FROM trip_lines),
g AS (SELECT source_file, CASE WHEN len(fields) >= 6 THEN fields[6] END AS point_text FROM f),""" + R.parsed_points("g", "point_text", None) + "," + R.zones_cte() + "," + R.matches_cte() + """
SELECT rectangle, CAST(count(*) AS BIGINT) AS hotness, CAST(count(DISTINCT source_file) AS BIGINT) AS files_seen
FROM matches GROUP BY rectangle"""
