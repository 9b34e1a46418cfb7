"""Tables replaced as a whole: readers see the old version or the new one, never a part.

Every version is a folder of its own under the table's path. A marker file, written
last, commits it; readers take the newest committed version. A crash before the marker
leaves the old version current. Old versions stay, for readers that still use them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from geoheat.session import list_names, path_exists, write_marker

COMMITTED = "_COMMITTED"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the committed versions under `path`, ascending."""
    names = [d for d in list_names(spark, path) if d.startswith("v=")]
    return sorted(int(d[2:]) for d in names if path_exists(spark, os.path.join(path, d, COMMITTED)))


def publish_table(df: DataFrame, path: str) -> int:
    """Write `df` as the next version of the table at `path` and make it current. For one writer at a time."""
    spark = df.sparkSession
    version = max(committed_versions(spark, path), default=-1) + 1
    target = os.path.join(path, f"v={version}")
    df.write.mode("overwrite").parquet(os.path.join(target, "rows"))
    write_marker(spark, os.path.join(target, COMMITTED), "")
    return version


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at `path`."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(os.path.join(path, f"v={versions[-1]}", "rows"))
