"""Windowed counts that are published once their window can no longer change.

A row counts only if it was received at most 48 hours after its pickup, so a
window ending at time E is final once the feed's receipt clock (the largest
received_at seen) passes E + 48 hours. The rule is a property of each row, so
the result does not depend on how the stream is cut into batches; a pickup
time far in the future (a dirty row) cannot hold windows open or close them
early, as an event-time watermark on pickup time would.

Each micro-batch, inside `foreachBatch`:

1. counts its rows per (keys, close_at) and writes these partial counts to
   the state folder under its batch id, sorted by close_at so that Parquet
   row-group statistics let later reads skip closed ranges;
2. records its largest received_at;
3. publishes the groups whose close_at lies between the previous clock and
   the new one, summed over all partial counts, under its batch id. Files may
   arrive out of receipt order: windows that had closed before and get rows
   now are published again, whole, and readers see the latest version.

Every write replaces the folder of its own batch id, so a batch replayed
after a restart rewrites the same files and nothing is counted twice.
`finish` publishes the groups still open when a bounded feed has ended.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

Finalize = Callable[[DataFrame], DataFrame]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _last_batch(spark: SparkSession, state_dir: str) -> int:
    clocks = _read(spark, os.path.join(state_dir, "clock"))
    return 0 if clocks is None else clocks.agg(F.max("batch_id")).first()[0] or 0


def _clock_before(spark: SparkSession, state_dir: str, batch_id: int):
    clocks = _read(spark, os.path.join(state_dir, "clock"))
    if clocks is None:
        return None
    return clocks.where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]


def _ts(value) -> F.Column:
    """A timestamp_ntz literal from a naive datetime, without any time-zone step."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _publish(spark, state_dir, out_dir, keys, finalize, lo, hi, tag, batch_id=None):
    """Publish windows closing in (lo, hi], and those closed by `lo` that batch `batch_id` adds to."""
    partials = _read(spark, os.path.join(state_dir, "partials"))
    if partials is None:
        return
    sel = partials
    if lo is not None:
        sel = sel.where(F.col("close_at") > _ts(lo))
    if hi is not None:
        sel = sel.where(F.col("close_at") <= _ts(hi))
    if lo is not None and batch_id is not None:
        closed_before = partials.where(F.col("close_at") <= _ts(lo))
        touched = closed_before.where(F.col("batch_id") == batch_id).select("close_at").distinct()
        sel = sel.unionByName(closed_before.join(touched, "close_at", "left_semi"))
    closed = sel.groupBy(*keys, "close_at").agg(F.sum("n").alias("n"))
    finalize(closed).write.mode("overwrite").parquet(os.path.join(out_dir, f"emitted_by={tag}"))


def closing_batch(
    batch: DataFrame,
    batch_id: int,
    *,
    keyed: Callable[[DataFrame], DataFrame],
    keys: list[str],
    state_dir: str,
    out_dir: str,
    finalize: Finalize,
) -> None:
    """Process one micro-batch: `keyed(batch)` gives counted rows with keys and close_at.

    `finalize` turns the counts of whole windows into published rows and keeps close_at.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        clock = batch.agg(F.max("received_at")).first()[0]
        parts = keyed(batch).groupBy(*keys, "close_at").agg(F.count(F.lit(1)).alias("n"))
        parts = parts.sortWithinPartitions("close_at")
        parts.write.mode("overwrite").parquet(os.path.join(state_dir, "partials", f"batch_id={batch_id}"))
    finally:
        batch.unpersist()
    prev = _clock_before(spark, state_dir, batch_id)
    new = clock if prev is None or (clock is not None and clock > prev) else prev
    spark.createDataFrame([(new,)], "clock timestamp_ntz").write.mode("overwrite").parquet(
        os.path.join(state_dir, "clock", f"batch_id={batch_id}")
    )
    if new is not None:
        _publish(spark, state_dir, out_dir, keys, finalize, prev, new, f"batch-{batch_id:012d}", batch_id)


def finish(spark: SparkSession, state_dir: str, out_dir: str, keys: list[str], finalize: Finalize) -> None:
    """Publish every group not yet published: the feed has ended, so none can change."""
    last = _clock_before(spark, state_dir, 1 << 62)
    _publish(spark, state_dir, out_dir, keys, finalize, last, None, f"batch-{_last_batch(spark, state_dir):012d}-end")


def read_published(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The latest version of every published window (DDL `schema`), without the publishing batch tag."""
    df = _read(spark, out_dir)
    if df is None:
        return spark.createDataFrame([], schema)
    columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    latest = df.groupBy("close_at").agg(F.max("emitted_by").alias("emitted_by"))
    return df.join(latest, ["close_at", "emitted_by"]).select(*columns)
