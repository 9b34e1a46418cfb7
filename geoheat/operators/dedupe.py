"""Reduction of a re-sending, correcting trip feed to one current row per trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_trip(trips: DataFrame, key: str = "trip_id", order: str = "received_at") -> DataFrame:
    """Keep, per trip id, the row with the latest received_at.

    Rows equal in key and received_at are copies, so the choice is unique. This
    is one hash aggregation with max_by over a struct of the row: partial
    aggregation on the map side folds exact re-sends before the shuffle, and
    no group is ever sorted or collected, however many versions a trip has.
    """
    cols = [c for c in trips.columns if c != key]
    row = F.struct(*[F.col(c) for c in cols])
    agg = trips.groupBy(key).agg(F.max_by(row, F.col(order)).alias("_row"))
    return agg.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*trips.columns)


def latest_values(rows: DataFrame, *values: str, key: str = "trip_id", order: str = "received_at") -> DataFrame:
    """Per key the `values` of its latest row, for columns of fixed width (numbers, dates, times).

    Parse text first: the running maxima then fit a hash aggregation, so versions of
    a key fold where they are read, one narrow row per key and task is shuffled, and
    nothing is sorted.
    """
    return rows.groupBy(key).agg(*[F.max_by(v, order).alias(v) for v in values])
