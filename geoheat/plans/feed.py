"""Feed hygiene jobs: de-duplication of re-sent trips and reports on dirty or late rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions import cell_index, parse_time, with_point
from geoheat.operators.dedupe import latest_per_trip
from geoheat.operators.grid import DEFAULT_GRID
from geoheat.plans import reference_sql as R
from geoheat.session import job_dir
from geoheat.sources import publish_table, read_published, read_trips


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per trip id: exact re-sends dropped, the latest correction kept."""
    return latest_per_trip(read_trips(spark, folder))


DEDUPE_TRIPS_SQL = "WITH" + R.latest_trips_cte() + """
SELECT * FROM latest"""


def run_dedupe_trips(spark: SparkSession, folder: str, output_path: str, buckets: int = 64) -> None:
    """Write the current rows as a table bucketed and sorted by trip_id.

    Bucketing by the key lets later joins and aggregations on trip_id read
    the table without another shuffle.
    """
    df = dedupe_trips(spark, folder)
    df.write.mode("overwrite").option("path", output_path).bucketBy(buckets, "trip_id").sortBy("trip_id").saveAsTable("geoheat_current_trips")


def curate_trips(trips: DataFrame) -> DataFrame:
    """One typed row per trip: its latest version, with real times, coordinates and uniform codes.

    Text that can't be read becomes null and never drops a row; other columns stay as given.
    """

    def code(column: str, case) -> Column:
        text = case(F.trim(column))
        return F.when(text != "", text)

    payment = code("payment_type", F.lower)
    times = {"pickup_ts": "pickup_time", "dropoff_ts": "dropoff_time"}
    current = with_point(latest_per_trip(trips), "pickup_point", "pickup_lon", "pickup_lat", times)
    current = with_point(current, "dropoff_point", "dropoff_lon", "dropoff_lat")
    return current.select(
        "trip_id",
        code("vendor", F.upper).alias("vendor"),
        "pickup_ts",
        "dropoff_ts",
        "pickup_lon",
        "pickup_lat",
        "dropoff_lon",
        "dropoff_lat",
        "passenger_count",
        "trip_distance",
        F.when(payment == "csh", F.lit("cash")).otherwise(payment).alias("payment_type"),
        "fare_amount",
        "tip_amount",
        "total_amount",
        "received_at",
    )


def curated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The clean, typed trip table that later analyses start from, published as a whole and read back."""
    table = os.path.join(job_dir(spark, "curated_trips"), "trips")
    publish_table(curate_trips(read_trips(spark, folder)), table)
    return read_published(spark, table)


CURATED_TRIPS_SQL = (
    "WITH" + R.latest_trips_cte() + "," + R.parsed_points("latest", "pickup_point", "pickup_time", "p") + """,
q AS (SELECT * RENAME (lon AS pickup_lon, lat AS pickup_lat, pickup_ts AS from_ts) FROM p),""" + R.parsed_points("q", "dropoff_point", "dropoff_time", "d") + """
SELECT trip_id, nullif(upper(trim(vendor)), '') AS vendor, from_ts AS pickup_ts, pickup_ts AS dropoff_ts,
  pickup_lon, pickup_lat, lon AS dropoff_lon, lat AS dropoff_lat, passenger_count, trip_distance,
  CASE lower(trim(payment_type)) WHEN 'csh' THEN 'cash' WHEN '' THEN NULL ELSE lower(trim(payment_type)) END AS payment_type,
  fare_amount, tip_amount, total_amount, received_at
FROM d"""
)


def restate_revenue(trips: DataFrame) -> DataFrame:
    """Trips and revenue of each pickup date as known at the end of each day that changed it.

    A trip's versions first fold to one per day of receipt. Each takes its date's trip
    and amount from the version it replaces and adds its own, so a running sum of these changes
    gives every state without looking at a trip again.
    """
    amount = F.when(F.abs("total_amount") < float("inf"), F.round(F.col("total_amount") * 100).try_cast("long"))
    read = trips.select(
        "trip_id", "received_at", F.to_date("received_at").alias("known_on"), F.to_date(parse_time("pickup_time")).alias("pickup_date"), F.coalesce(amount, F.lit(0)).alias("cents")
    )
    versions = read.groupBy("trip_id", "known_on").agg(*[F.max_by(c, "received_at").alias(c) for c in ("pickup_date", "cents")])
    earlier = Window.partitionBy("trip_id").orderBy("known_on")
    replaced = F.struct(F.lag("pickup_date").over(earlier).alias("pickup_date"), F.lit(-1).alias("trips"), (-F.lag("cents").over(earlier)).alias("cents"))
    added = F.struct("pickup_date", F.lit(1).alias("trips"), "cents")
    changes = versions.select("known_on", F.array(added, replaced).alias("changes")).select("known_on", F.inline("changes"))
    days = changes.where("pickup_date is not null").groupBy("pickup_date", "known_on").agg(F.sum("trips").alias("trips"), F.sum("cents").alias("cents"))
    so_far = Window.partitionBy("pickup_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("pickup_date", "known_on", F.sum("trips").over(so_far).alias("trips"), F.sum("cents").over(so_far).alias("revenue_cents"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How late trips and corrections changed each pickup date's trips and revenue after the fact."""
    return restate_revenue(read_trips(spark, folder))


REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS (
  SELECT trip_id, CAST(received_at AS DATE) AS since, CAST({R.ts("pickup_time")} AS DATE) AS pickup_date,
    CASE WHEN isfinite(total_amount) THEN CAST(round(total_amount * 100) AS BIGINT) ELSE 0 END AS cents
  FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY trip_id, CAST(received_at AS DATE) ORDER BY received_at DESC) = 1),
held AS (SELECT a.*, (SELECT min(b.since) FROM v b WHERE b.trip_id = a.trip_id AND b.since > a.since) AS until FROM v a),
touched AS (SELECT pickup_date, since AS known_on FROM held UNION SELECT pickup_date, until FROM held)
SELECT t.pickup_date, t.known_on, count(h.trip_id) AS trips, CAST(coalesce(sum(h.cents), 0) AS BIGINT) AS revenue_cents
FROM touched t LEFT JOIN held h ON h.pickup_date = t.pickup_date AND h.since <= t.known_on AND (h.until IS NULL OR h.until > t.known_on)
WHERE t.pickup_date IS NOT NULL AND t.known_on IS NOT NULL GROUP BY ALL"""


def trip_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids delivered more than once: rows, versions, first and last receipt, total changed.

    Two aggregations, both partial on the map side: first per (trip, receipt
    time), which folds exact re-sends, then per trip over its versions.
    """
    trips = read_trips(spark, folder)
    versions = trips.groupBy("trip_id", "received_at").agg(
        F.count(F.lit(1)).alias("n"), F.first("total_amount", ignorenulls=False).alias("total_amount")
    )
    per_trip = versions.groupBy("trip_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by(F.struct("total_amount"), "received_at").alias("_first"),
        F.max_by(F.struct("total_amount"), "received_at").alias("_last"),
    )
    changed = ~F.col("_first.total_amount").eqNullSafe(F.col("_last.total_amount"))
    return per_trip.where(F.col("rows") >= 2).select(
        "trip_id", "rows", "versions", "first_received", "last_received", changed.alias("total_changed")
    )


TRIP_DUPLICATE_REPORT_SQL = """
WITH v AS (SELECT trip_id, received_at, count(*) AS n, any_value(total_amount) AS total_amount
           FROM taxi_trips GROUP BY trip_id, received_at),
t AS (
  SELECT trip_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
    min(received_at) AS first_received, max(received_at) AS last_received,
    list(total_amount ORDER BY received_at) AS totals
  FROM v GROUP BY trip_id)
SELECT trip_id, rows, versions, first_received, last_received,
  totals[1] IS DISTINCT FROM totals[len(totals)] AS total_changed
FROM t WHERE rows >= 2"""


QUALITY_REASONS = ("bad_point", "bad_time", "outside_cube", "ok")


def trip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows by the first reason they do or do not enter the hot-cell cube (4 rows)."""
    grid = DEFAULT_GRID
    trips = with_point(read_trips(spark, folder), "pickup_point").withColumn("pickup_ts", parse_time("pickup_time"))
    x = cell_index(F.col("lon"), grid.step)
    y = cell_index(F.col("lat"), grid.step)
    inside = F.coalesce(grid.in_area(x, y), F.lit(False))
    reason = (
        F.when(F.col("lon").isNull(), F.lit("bad_point"))
        .when(F.col("pickup_ts").isNull(), F.lit("bad_time"))
        .when(~inside, F.lit("outside_cube"))
        .otherwise(F.lit("ok"))
    )
    counts = trips.select(reason.alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    labels = spark.createDataFrame([(r,) for r in QUALITY_REASONS], "reason string")
    out = labels.join(F.broadcast(counts), "reason", "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))
    total = F.sum("rows").over(Window.partitionBy())
    return out.select("reason", "rows", F.coalesce(F.try_divide("rows", total), F.lit(0.0)).alias("share"))


TRIP_QUALITY_REPORT_SQL = "WITH" + R.parsed_points("taxi_trips", "pickup_point", "pickup_time") + """,
r AS (
  SELECT CASE WHEN lon IS NULL THEN 'bad_point' WHEN pickup_ts IS NULL THEN 'bad_time'
    WHEN NOT (floor(lon / 0.01::DOUBLE) BETWEEN -7450 AND -7370 AND floor(lat / 0.01::DOUBLE) BETWEEN 4050 AND 4090)
      THEN 'outside_cube' ELSE 'ok' END AS reason
  FROM parsed),
c AS (SELECT reason, count(*) AS n FROM r GROUP BY reason),
labels AS (SELECT * FROM (VALUES ('bad_point'), ('bad_time'), ('outside_cube'), ('ok')) t(reason))
SELECT l.reason, CAST(coalesce(n, 0) AS BIGINT) AS rows,
  CAST(coalesce(n, 0) AS DOUBLE) / CAST(sum(coalesce(n, 0)) OVER () AS DOUBLE) AS share
FROM labels l LEFT JOIN c USING (reason)"""


LATE_BUCKETS = ("no_time", "before_pickup", "within_1h", "within_48h", "later")


def delay_seconds(pickup_ts, received_at):
    """Whole seconds from pickup to receipt (negative when received before pickup)."""
    return F.timestamp_diff("SECOND", pickup_ts, received_at)


def late_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows by how long after pickup the feed received them (5 buckets)."""
    trips = read_trips(spark, folder).select(parse_time("pickup_time").alias("pickup_ts"), "received_at")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("received_at"))
    bucket = (
        F.when(F.col("pickup_ts").isNull(), F.lit("no_time"))
        .when(delay_us < 0, F.lit("before_pickup"))
        .when(delay_us <= 3600 * 1_000_000, F.lit("within_1h"))
        .when(delay_us <= 48 * 3600 * 1_000_000, F.lit("within_48h"))
        .otherwise(F.lit("later"))
    )
    rows = trips.select(bucket.alias("bucket"), delay_seconds(F.col("pickup_ts"), F.col("received_at")).alias("d"))
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.max("d").alias("max_delay_seconds"))
    labels = spark.createDataFrame([(b,) for b in LATE_BUCKETS], "bucket string")
    out = labels.join(F.broadcast(counts), "bucket", "left")
    return out.select("bucket", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), F.col("max_delay_seconds").cast("long"))


LATE_TRIP_REPORT_SQL = f"""
WITH t AS (SELECT {R.ts('pickup_time')} AS pickup_ts, received_at FROM taxi_trips),
d AS (
  SELECT pickup_ts, CAST(epoch_us(received_at) - epoch_us(pickup_ts) AS BIGINT) AS us FROM t),
b AS (
  SELECT CASE WHEN pickup_ts IS NULL THEN 'no_time' WHEN us < 0 THEN 'before_pickup'
    WHEN us <= 3600000000 THEN 'within_1h' WHEN us <= 172800000000 THEN 'within_48h' ELSE 'later' END AS bucket,
    CASE WHEN pickup_ts IS NOT NULL THEN CAST(trunc(us / 1000000.0) AS BIGINT) END AS s
  FROM d),
c AS (SELECT bucket, count(*) AS n, max(s) AS mx FROM b GROUP BY bucket),
labels AS (SELECT * FROM (VALUES ('no_time'), ('before_pickup'), ('within_1h'), ('within_48h'), ('later')) t(bucket))
SELECT l.bucket, CAST(coalesce(n, 0) AS BIGINT) AS rows, CAST(mx AS BIGINT) AS max_delay_seconds
FROM labels l LEFT JOIN c USING (bucket)"""
