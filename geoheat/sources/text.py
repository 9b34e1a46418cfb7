"""Delimited text inputs: trip files with ';' fields and one-rectangle-per-line zone files.

Trip files are headerless, ';'-separated, unquoted. Field 1 is the pickup time
and field 5 the pickup point. A line is split once with `split`, so a malformed
line (too few fields, a ',' delimiter, junk) simply yields missing fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Positions of the fields of a well-formed trip line.
TRIP_LINE_FIELDS = (
    "vendor",
    "pickup_time",
    "dropoff_time",
    "passenger_count",
    "trip_distance",
    "pickup_point",
    "dropoff_point",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def split_trip_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `fields` (array) and `n_fields` from ';'-separated line text.

    An empty line has one (empty) field; trailing empty fields are kept.
    """
    fields = F.split(F.col(line_col), ";", -1)
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def read_trip_text(spark: SparkSession, path: str) -> DataFrame:
    """Read trip text files as (source_file, line) rows.

    Each line is kept whole, so field splitting follows one rule for every
    line, whatever its number of fields.
    """
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))


def read_zone_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone file: one rectangle text per line, kept exactly."""
    return spark.read.text(path).toDF("rectangle")
