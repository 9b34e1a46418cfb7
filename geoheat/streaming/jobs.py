"""Structured Streaming jobs over the trip feed and raw trip files.

Every job has a `start_*` function that starts a streaming query writing to
output folders and recovering from its checkpoint folder after a stop, and a
registered job taking (spark, folder) that streams the folder's table to the
end (trigger availableNow) into fresh folders under the shared folder and
returns the final result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoheat.operators.dedupe import latest_per_trip
from geoheat.operators.grid import DEFAULT_GRID, assign_cells, count_by_cell, with_pickup
from geoheat.operators.rangejoin import range_join
from geoheat.plans import reference_sql as R
from geoheat.plans.cells import gi_from_counts, ranked_cells
from geoheat.plans.lines import parse_trip_lines
from geoheat.plans.zones import trip_points, zones_table
from geoheat.session import job_dir, list_names, path_exists
from geoheat.sources.versions import committed_versions, publish_table, read_published
from geoheat.streaming import closing
from geoheat.streaming.sources import LATENESS_LIMIT_SECONDS, is_late, trip_line_stream, trip_stream



def _late_limit() -> F.Column:
    return F.expr(f"INTERVAL {LATENESS_LIMIT_SECONDS} SECONDS")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def counted_cells(trips: DataFrame) -> DataFrame:
    """Trips with a valid point and time, not late, inside the cube, with x, y, z."""
    parsed = with_pickup(trips)
    on_time = parsed.where(~is_late(F.col("pickup_ts"), F.col("received_at")))
    return assign_cells(on_time, DEFAULT_GRID)


# ------------------------------------------------------------- cell counts ---

def start_cell_counts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running trips per cell, late rows ignored; the output table is replaced after each batch.

    The per-cell state is bounded by the cube (at most N keys), so the whole
    result is rewritten each batch (complete mode).
    """
    counts = count_by_cell(counted_cells(stream))
    w = _writer(counts, checkpoint, available_now, "complete")
    return w.foreachBatch(_overwrite_each_batch(out_path)).start()


def stream_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-cell counts of on-time trips after streaming the whole feed."""
    base = job_dir(spark, "stream_cell_counts")
    out = os.path.join(base, "out")
    _run(start_cell_counts(trip_stream(spark, folder), out, os.path.join(base, "checkpoint"), True))
    return _read_or_empty(spark, out, "x int, y int, z int, trips_cnt bigint")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# ------------------------------------------------------------- zone counts ---

def start_zone_counts(stream: DataFrame, zones: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running hot-zone counts: each batch of trips is range-joined with the fixed zones.

    The zone side is broadcast, so matching happens where the trips are read;
    the per-zone state is bounded by the number of zone texts.
    """
    pts = trip_points(stream).select("lon", "lat")
    pairs = range_join(pts, zones.select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid"))
    counts = pairs.groupBy("rectangle").agg(F.count(F.lit(1)).alias("hotness"))
    w = _writer(counts, checkpoint, available_now, "complete")
    return w.foreachBatch(_overwrite_each_batch(out_path)).start()


def stream_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final hot-zone counts after streaming the whole feed; every row counts, however late."""
    base = job_dir(spark, "stream_zone_counts")
    out = os.path.join(base, "out")
    _run(start_zone_counts(trip_stream(spark, folder), zones_table(spark, folder), out, os.path.join(base, "checkpoint"), True))
    return _read_or_empty(spark, out, "rectangle string, hotness bigint")


# ------------------------------------------------------- closing windows ---

def _closing(stream: DataFrame, keyed, keys, finalize, state_dir, out_dir, checkpoint, available_now) -> StreamingQuery:
    def batch(df: DataFrame, batch_id: int) -> None:
        closing.closing_batch(df, batch_id, keyed=keyed, keys=keys, state_dir=state_dir, out_dir=out_dir, finalize=finalize)

    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.foreachBatch(batch).start()


def _daily_keyed(df: DataFrame) -> DataFrame:
    cells = counted_cells(df).withColumn("pickup_date", F.to_date("pickup_ts"))
    close_at = F.col("pickup_date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY") + _late_limit()
    return cells.select("pickup_date", "x", "y", close_at.alias("close_at"))


def _daily_top(closed: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("pickup_date").orderBy(F.col("n").desc(), "x", "y")
    ranked = closed.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("pickup_date", "rank", "x", "y", F.col("n").alias("trips"), "close_at")


DAILY_KEYS = ["pickup_date", "x", "y"]
DAILY_SCHEMA = "pickup_date date, rank int, x int, y int, trips bigint"


def start_daily_top_cells(stream: DataFrame, state_dir: str, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per pickup day, the ten busiest (x, y) locations, appended once the day is final."""
    return _closing(stream, _daily_keyed, DAILY_KEYS, _daily_top, state_dir, out_dir, checkpoint, available_now)


def stream_daily_top_cells(spark: SparkSession, folder: str) -> DataFrame:
    base = job_dir(spark, "stream_daily_top_cells")
    state, out = os.path.join(base, "state"), os.path.join(base, "out")
    _run(start_daily_top_cells(trip_stream(spark, folder), state, out, os.path.join(base, "checkpoint"), True))
    closing.finish(spark, state, out, DAILY_KEYS, _daily_top)
    return closing.read_published(spark, out, DAILY_SCHEMA)


def _hourly_keyed(df: DataFrame) -> DataFrame:
    cells = counted_cells(df).withColumn("window_start", F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz"))
    close_at = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + _late_limit()
    return cells.select("window_start", "x", "y", close_at.alias("close_at"))


def _hourly_rows(closed: DataFrame) -> DataFrame:
    return closed.select("window_start", "x", "y", F.col("n").alias("trips"), "close_at")


HOURLY_KEYS = ["window_start", "x", "y"]
HOURLY_SCHEMA = "window_start timestamp_ntz, x int, y int, trips bigint"


def start_hourly_cell_counts(stream: DataFrame, state_dir: str, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Trips per (x, y) location per clock hour, appended once the hour is final."""
    return _closing(stream, _hourly_keyed, HOURLY_KEYS, _hourly_rows, state_dir, out_dir, checkpoint, available_now)


def stream_hourly_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = job_dir(spark, "stream_hourly_cell_counts")
    state, out = os.path.join(base, "state"), os.path.join(base, "out")
    _run(start_hourly_cell_counts(trip_stream(spark, folder), state, out, os.path.join(base, "checkpoint"), True))
    closing.finish(spark, state, out, HOURLY_KEYS, _hourly_rows)
    return closing.read_published(spark, out, HOURLY_SCHEMA)


SLIDING_KEYS = ["rectangle", "window_start"]
SLIDING_SCHEMA = "rectangle string, window_start timestamp_ntz, hotness bigint"


def _sliding_keyed(zones: DataFrame):
    def keyed(df: DataFrame) -> DataFrame:
        parsed = with_pickup(df)
        on_time = parsed.where(F.col("pickup_ts").isNotNull() & ~is_late(F.col("pickup_ts"), F.col("received_at")))
        pairs = range_join(on_time.select("lon", "lat", "pickup_ts"), zones.select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid"))
        win = pairs.withColumn("w", F.window("pickup_ts", "1 hour", "15 minutes"))
        start = F.col("w.start").cast("timestamp_ntz")
        return win.select("rectangle", start.alias("window_start"), (start + F.expr("INTERVAL 1 HOUR") + _late_limit()).alias("close_at"))

    return keyed


def _sliding_rows(closed: DataFrame) -> DataFrame:
    return closed.select("rectangle", "window_start", F.col("n").alias("hotness"), "close_at")


def start_sliding_zone_counts(stream: DataFrame, zones: DataFrame, state_dir: str, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per zone text, pickups in one-hour windows sliding every 15 minutes, appended once final."""
    return _closing(stream, _sliding_keyed(zones), SLIDING_KEYS, _sliding_rows, state_dir, out_dir, checkpoint, available_now)


def sliding_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = job_dir(spark, "sliding_zone_counts")
    state, out = os.path.join(base, "state"), os.path.join(base, "out")
    zones = zones_table(spark, folder)
    _run(start_sliding_zone_counts(trip_stream(spark, folder), zones, state, out, os.path.join(base, "checkpoint"), True))
    closing.finish(spark, state, out, SLIDING_KEYS, _sliding_rows)
    return closing.read_published(spark, out, SLIDING_SCHEMA)


# --------------------------------------------------------------- late rows ---

def late_rows(trips: DataFrame) -> DataFrame:
    """Rows received more than 48 hours after their (valid) pickup, with the delay in seconds."""
    parsed = trips.select("trip_id", "received_at", F.expr("pickup_time").alias("_t"))
    from geoheat.functions import parse_time

    parsed = parsed.withColumn("pickup_ts", parse_time("_t")).drop("_t")
    late = parsed.where(F.col("pickup_ts").isNotNull() & is_late(F.col("pickup_ts"), F.col("received_at")))
    return late.select("trip_id", "received_at", "pickup_ts", F.timestamp_diff("SECOND", F.col("pickup_ts"), F.col("received_at")).alias("delay_seconds"))


def start_late_rows(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append every late trip row to a Parquet table (the file sink is exactly-once)."""
    w = _writer(late_rows(stream), checkpoint, available_now)
    return w.format("parquet").option("path", out_path).start()


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    base = job_dir(spark, "stream_late_rows")
    out = os.path.join(base, "out")
    _run(start_late_rows(trip_stream(spark, folder), out, os.path.join(base, "checkpoint"), True))
    return spark.read.parquet(out).select("trip_id", "received_at", "pickup_ts", "delay_seconds")


# ------------------------------------------------------ line validation ---

GOOD_COLUMNS = ["source_file", "line_no", "vendor", "pickup_ts", "lon", "lat"]
BAD_COLUMNS = ["source_file", "line_no", "reason", "line"]


def start_trip_line_validation(stream: DataFrame, good_path: str, quarantine_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Parse raw lines as files arrive: good rows to one table, bad lines with a reason to another.

    Each batch writes its own folder in both tables, so a replayed batch
    replaces its files instead of adding them again.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_trip_lines(df).persist()
        try:
            tag = f"batch_id={batch_id}"
            parsed.where(F.col("reason").isNull()).select(*GOOD_COLUMNS).write.mode("overwrite").parquet(os.path.join(good_path, tag))
            parsed.where(F.col("reason").isNotNull()).select(*BAD_COLUMNS).write.mode("overwrite").parquet(os.path.join(quarantine_path, tag))
        finally:
            parsed.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.foreachBatch(batch).start()


def _validated(spark: SparkSession, folder: str) -> tuple[str, str]:
    base = job_dir(spark, "stream_trip_line_validation")
    good, bad = os.path.join(base, "good"), os.path.join(base, "quarantine")
    _run(start_trip_line_validation(trip_line_stream(spark, folder), good, bad, os.path.join(base, "checkpoint"), True))
    return good, bad


def stream_trip_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The good-line table after streaming every trip file line."""
    good, _ = _validated(spark, folder)
    return _read_or_empty(spark, good, "source_file string, line_no bigint, vendor string, pickup_ts timestamp_ntz, lon double, lat double").select(*GOOD_COLUMNS)


# ---------------------------------------------------------- latest trips ---

#: Parts of the current-trip table by hash of trip_id: the least that a batch rewrites.
TRIP_BUCKETS = 32


def _held_buckets(spark: SparkSession, target: str, below: int | None = None) -> dict[int, int]:
    """The version that holds each bucket, by the newest whole list; before version `below` if given."""
    lists = os.path.join(target, "held")
    versions = [int(d[2:]) for d in list_names(spark, lists) if d.startswith("v=") and path_exists(spark, os.path.join(lists, d, "_SUCCESS"))]
    versions = [v for v in versions if below is None or v < below]
    if not versions:
        return {}
    return {r["bucket"]: r["version"] for r in spark.read.parquet(os.path.join(lists, f"v={max(versions)}")).collect()}


def _read_buckets(spark: SparkSession, target: str, held: dict[int, int], schema) -> DataFrame:
    paths = [os.path.join(target, "rows", f"v={version}", f"bucket={bucket}") for bucket, version in held.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def start_latest_trips(stream: DataFrame, target: str, checkpoint: str, available_now: bool = False, buckets: int = TRIP_BUCKETS) -> StreamingQuery:
    """Upsert each batch into a table holding one current row per trip id.

    The table is cut into buckets by trip id. Batch N merges its rows with the buckets
    they fall in, writes those anew under version N and leaves the others; a list of which
    version holds each bucket, written last, makes the batch visible at once. Per trip id
    the row with the latest received_at wins, so an exact re-send or an older version
    changes nothing, and a replayed batch rebuilds the same version from the same buckets.
    Choose `buckets` once per table, so many that a task can hold one.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        bucket = F.pmod(F.xxhash64("trip_id"), F.lit(buckets)).cast("int").alias("bucket")
        touched = {r["bucket"] for r in df.select(bucket).distinct().collect()}
        held = _held_buckets(spark, target, batch_id)
        before = _read_buckets(spark, target, {b: v for b, v in held.items() if b in touched}, df.schema)
        merged = latest_per_trip(before.unionByName(df)).select("*", bucket).repartition("bucket")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(target, "rows", f"v={batch_id}"))
        now = held | dict.fromkeys(touched, batch_id)
        spark.createDataFrame(list(now.items()), "bucket int, version long").coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "held", f"v={batch_id}"))

    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.foreachBatch(batch).start()


def read_latest_trips(spark: SparkSession, target: str, schema) -> DataFrame:
    """The current row of every trip."""
    return _read_buckets(spark, target, _held_buckets(spark, target), schema)


def stream_latest_trips(spark: SparkSession, folder: str) -> DataFrame:
    from geoheat.sources.tables import TAXI_TRIPS_SCHEMA

    base = job_dir(spark, "stream_latest_trips")
    target = os.path.join(base, "target")
    _run(start_latest_trips(trip_stream(spark, folder), target, os.path.join(base, "checkpoint"), True))
    return read_latest_trips(spark, target, TAXI_TRIPS_SCHEMA).select(*[f.name for f in TAXI_TRIPS_SCHEMA.fields])


# -------------------------------------------------------------- rescoring ---

def start_hot_cells_rescore(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False, k: int = 50) -> StreamingQuery:
    """Keep per-cell counts as streaming state and publish the Gi* top k after each batch, as a whole.

    Every row with a valid point and time counts, however late. The state
    and each batch's full count table hold at most one row per cube cell.
    """
    counts = count_by_cell(assign_cells(with_pickup(stream), DEFAULT_GRID))

    def batch(df: DataFrame, batch_id: int) -> None:
        settled = df.persist()
        try:
            publish_table(ranked_cells(gi_from_counts(settled), k), out_path)
        finally:
            settled.unpersist()

    w = _writer(counts, checkpoint, available_now, "complete")
    return w.foreachBatch(batch).start()


def stream_hot_cells_rescore(spark: SparkSession, folder: str) -> DataFrame:
    base = job_dir(spark, "stream_hot_cells_rescore")
    out = os.path.join(base, "out")
    _run(start_hot_cells_rescore(trip_stream(spark, folder), out, os.path.join(base, "checkpoint"), True))
    if not committed_versions(spark, out):
        return spark.createDataFrame([], "rank int, x int, y int, z int, g_score double")
    return read_published(spark, out).select("rank", "x", "y", "z", "g_score")


# ------------------------------------------------ reference SQL of results ---

_ON_TIME = (
    "WITH" + R.parsed_points("(SELECT * FROM taxi_trips)", "pickup_point", "pickup_time", "p0")
    + ", parsed AS (SELECT * FROM p0 WHERE NOT (received_at > pickup_ts + INTERVAL 48 HOUR))"
)

STREAM_CELL_COUNTS_SQL = _ON_TIME + "," + R.cells_from("parsed") + """
SELECT x, y, z, CAST(count(*) AS BIGINT) AS trips_cnt FROM cells GROUP BY x, y, z"""

STREAM_DAILY_TOP_CELLS_SQL = _ON_TIME + "," + R.cells_from("parsed") + """,
d AS (SELECT CAST(pickup_ts AS DATE) AS pickup_date, x, y, count(*) AS trips FROM cells GROUP BY 1, 2, 3)
SELECT pickup_date, CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, x, y) AS INTEGER) AS rank,
  x, y, CAST(trips AS BIGINT) AS trips
FROM d QUALIFY rank <= 10"""

STREAM_HOURLY_CELL_COUNTS_SQL = _ON_TIME + "," + R.cells_from("parsed") + """
SELECT date_trunc('hour', pickup_ts) AS window_start, x, y, CAST(count(*) AS BIGINT) AS trips
FROM cells GROUP BY 1, 2, 3"""

SLIDING_ZONE_COUNTS_SQL = _ON_TIME + "," + R.zones_cte() + "," + R.matches_cte("(SELECT * FROM parsed WHERE pickup_ts IS NOT NULL)") + """,
w AS (
  SELECT rectangle, date_trunc('hour', pickup_ts) + to_minutes(CAST(15 * (minute(pickup_ts) // 15) AS BIGINT))
    - to_minutes(CAST(15 * k AS BIGINT)) AS window_start
  FROM matches, range(4) r(k))
SELECT rectangle, window_start, CAST(count(*) AS BIGINT) AS hotness FROM w GROUP BY 1, 2"""

STREAM_LATE_ROWS_SQL = f"""
WITH t AS (SELECT trip_id, received_at, {R.ts('pickup_time')} AS pickup_ts FROM taxi_trips)
SELECT trip_id, received_at, pickup_ts,
  CAST(trunc((epoch_us(received_at) - epoch_us(pickup_ts)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM t WHERE pickup_ts IS NOT NULL AND received_at > pickup_ts + INTERVAL 48 HOUR"""
