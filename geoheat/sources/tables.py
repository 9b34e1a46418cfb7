"""Declared schemas and readers for the project's tables.

Each table is one Parquet dataset named '<name>.parquet' inside a data folder.
Reading with a declared schema (instead of inferring one) keeps plans stable
and lets the scan prune to the columns a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAXI_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("dropoff_time", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_point", T.StringType()),
        T.StructField("dropoff_point", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TRIP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ZONE_RECTS_SCHEMA = T.StructType(
    [
        T.StructField("zone_line", T.LongType()),
        T.StructField("rectangle", T.StringType()),
    ]
)

TASK_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("args", T.ArrayType(T.StringType())),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "taxi_trips": TAXI_TRIPS_SCHEMA,
    "trip_lines": TRIP_LINES_SCHEMA,
    "zone_rects": ZONE_RECTS_SCHEMA,
    "task_calls": TASK_CALLS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_trips(spark: SparkSession, folder: str, spread_scan: bool = True) -> DataFrame:
    """The trip feed; by default spread over the cores when its files give too few splits."""
    df = read_table(spark, folder, "taxi_trips")
    return spread(df) if spread_scan else df


def read_trip_lines(spark: SparkSession, folder: str, spread_scan: bool = True) -> DataFrame:
    """Raw trip file lines; by default spread like `read_trips`."""
    df = read_table(spark, folder, "trip_lines")
    return spread(df) if spread_scan else df


def read_zone_rects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zone_rects")


def read_task_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_calls")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when its files give fewer splits.

    A large input arrives in many files and row groups, so its scan already
    has far more tasks than cores and this returns it unchanged. A few big
    unsplittable files (one Parquet row group, a gzip text file) would leave
    the parsing that follows on a single core; then the rows are dealt round
    robin (no key, so a hot location cannot pile up on one task). Column
    pruning still applies: only the columns used later are moved.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
