"""Result writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with headerless comma-separated text.

    Text columns containing ',' are quoted by Spark's CSV writer. Row order of
    a sorted DataFrame is kept: part files are numbered in partition order.
    """
    df.write.mode("overwrite").option("header", "false").csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite `path` with a Parquet table."""
    df.write.mode("overwrite").parquet(path)
