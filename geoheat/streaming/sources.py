"""Streaming sources: the trip feed and raw trip file lines, read as file streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.session import list_names
from geoheat.sources.tables import TABLE_SCHEMAS

# Rows received more than this long after their pickup are late.
LATENESS_LIMIT_SECONDS = 48 * 3600


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table `name` at `path` (a folder, or a single file).

    New files appearing in the folder are picked up in arrival order; a single
    file is streamed by watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if list_names(spark, path) == [os.path.basename(path)]:  # a file lists only itself
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def trip_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return read_stream(spark, os.path.join(folder, "taxi_trips.parquet"), "taxi_trips", **kw)


def trip_line_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return read_stream(spark, os.path.join(folder, "trip_lines.parquet"), "trip_lines", **kw)


def is_late(pickup_ts, received_at):
    """True when the row was received more than the lateness limit after its pickup."""
    return received_at > pickup_ts + F.expr(f"INTERVAL {LATENESS_LIMIT_SECONDS} SECONDS")
