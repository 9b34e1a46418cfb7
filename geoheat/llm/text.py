"""Readers and column expressions the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words and is stripped from lines: tab to carriage return, and space.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of `<folder>/<table>.parquet`."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII text takes the faster built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def hex_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 bytes, in lower-case hexadecimal."""
    return F.sha2(text.cast("binary"), 256)
