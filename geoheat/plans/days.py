"""Jobs that follow a place through the day or from week to week: taxi balance and demand surges.

Both count the current version of each trip. Trips are read once and folded to counts
per place and hour or date, whose number the study area and the calendar bound; all that
follows works on those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions import cell_index, with_point
from geoheat.operators.dedupe import latest_values
from geoheat.operators.grid import DEFAULT_GRID, GridSpec, settle_counts, with_pickup
from geoheat.plans import reference_sql as R
from geoheat.sources import read_trips

#: A day is compared with the same weekday this many days earlier.
EARLIER_DAYS = (7, 14, 21, 28)


def _place(lon: str, lat: str, grid: GridSpec) -> tuple[Column, Column]:
    """The grid column and row of a point, both null outside the study area."""
    x, y = cell_index(F.col(lon), grid.step), cell_index(F.col(lat), grid.step)
    inside = grid.in_area(x, y)
    return F.when(inside, x), F.when(inside, y)


def trip_ends(trips: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(hour_start, x, y, arrived) for each start and end of a trip's current version with a valid time and place."""
    parsed = with_point(trips, "pickup_point", "lon", "lat", {"from_ts": "pickup_time", "to_ts": "dropoff_time"})
    parsed = with_point(parsed, "dropoff_point", "to_lon", "to_lat")
    (x, y), (to_x, to_y) = _place("lon", "lat", grid), _place("to_lon", "to_lat", grid)
    placed = parsed.select("trip_id", "received_at", "from_ts", "to_ts", x.alias("x"), y.alias("y"), to_x.alias("to_x"), to_y.alias("to_y"))
    latest = latest_values(placed, "from_ts", "to_ts", "x", "y", "to_x", "to_y")
    ends = F.array(
        F.struct(F.col("from_ts").alias("ts"), "x", "y", F.lit(0).alias("arrived")),
        F.struct(F.col("to_ts").alias("ts"), F.col("to_x").alias("x"), F.col("to_y").alias("y"), F.lit(1).alias("arrived")),
    )
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start")
    return latest.select(F.inline(ends)).where("ts is not null and x is not null").select(hour, "x", "y", "arrived")


def taxi_balance_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per place and clock hour, and the taxis gathered there since midnight.

    The running sum goes over at most 24 hours of one place and date, however busy.
    """
    counts = trip_ends(read_trips(spark, folder)).groupBy("hour_start", "x", "y").agg(
        F.count(F.when(F.col("arrived") == 0, 1)).alias("departures"), F.count(F.when(F.col("arrived") == 1, 1)).alias("arrivals")
    )
    day = Window.partitionBy(F.to_date("hour_start"), "x", "y").orderBy("hour_start")
    return counts.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(day.rowsBetween(Window.unboundedPreceding, 0)))


_AREA = "x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090"

TAXI_BALANCE_BY_HOUR_SQL = "WITH" + R.latest_trips_cte() + "," + R.parsed_points("latest", "pickup_point", "pickup_time", "p") + "," + R.parsed_points("latest", "dropoff_point", "dropoff_time", "d") + f""",
ends AS (
  SELECT pickup_ts AS ts, floor(lon / 0.01::DOUBLE) AS x, floor(lat / 0.01::DOUBLE) AS y, 0 AS arrived FROM p
  UNION ALL SELECT pickup_ts, floor(lon / 0.01::DOUBLE), floor(lat / 0.01::DOUBLE), 1 FROM d),
c AS (
  SELECT date_trunc('hour', ts)::TIMESTAMP AS hour_start, x::INTEGER AS x, y::INTEGER AS y,
    count(*) FILTER (WHERE arrived = 0) AS departures, count(*) FILTER (WHERE arrived = 1) AS arrivals
  FROM ends WHERE ts IS NOT NULL AND {_AREA} GROUP BY 1, 2, 3)
SELECT a.hour_start, a.x, a.y, a.departures, a.arrivals, CAST(sum(b.arrivals - b.departures) AS BIGINT) AS balance
FROM c a JOIN c b ON a.x = b.x AND a.y = b.y AND a.hour_start::DATE = b.hour_start::DATE AND b.hour_start <= a.hour_start
GROUP BY ALL"""


def surges(counts: DataFrame, earlier: tuple[int, ...] = EARLIER_DAYS) -> DataFrame:
    """Places and dates with far more trips than usual, from counts (pickup_date, x, y, trips).

    Each count is sent on to the later dates that it is compared with, so no row looks back.
    Only dates for which every earlier date holds trips somewhere are judged. A surge has
    over three standard deviations more than usual, taking counts as Poisson with a mean of at least 1.
    """
    days_on = F.explode(F.array(*(F.lit(d) for d in (0, *earlier)))).alias("days_on")
    later = F.date_add("pickup_date", F.col("days_on"))
    own = F.col("days_on") == 0
    judged = counts.select("pickup_date").distinct().select("pickup_date", days_on).groupBy(later.alias("pickup_date")).count()
    judged = judged.where(F.col("count") == len(earlier) + 1).select("pickup_date")
    places = counts.select("*", days_on).groupBy(later.alias("pickup_date"), "x", "y").agg(
        F.sum(F.when(own, F.col("trips"))).alias("trips"), (F.coalesce(F.sum(F.when(~own, F.col("trips"))), F.lit(0)) / len(earlier)).alias("usual")
    )
    surge = F.col("trips") > F.col("usual") + 3 * F.sqrt(F.greatest("usual", F.lit(1.0)))
    return places.where(surge).join(judged, "pickup_date", "left_semi").select("pickup_date", "x", "y", "trips", "usual")


def demand_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Places and dates with far more pickups than on the same weekday of the four weeks before."""
    grid = DEFAULT_GRID
    trips = with_pickup(read_trips(spark, folder))
    x, y = _place("lon", "lat", grid)
    latest = latest_values(trips.select("trip_id", "received_at", F.to_date("pickup_ts").alias("pickup_date"), x.alias("x"), y.alias("y")), "pickup_date", "x", "y")
    counts = latest.where("pickup_date is not null and x is not null").groupBy("pickup_date", "x", "y").agg(F.count(F.lit(1)).alias("trips"))
    return surges(settle_counts(counts))


DEMAND_SURGES_SQL = "WITH" + R.latest_trips_cte() + "," + R.parsed_points("latest", "pickup_point", "pickup_time") + f""",
c AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date, floor(lon / 0.01::DOUBLE)::INTEGER AS x, floor(lat / 0.01::DOUBLE)::INTEGER AS y, count(*) AS trips
  FROM parsed WHERE pickup_ts IS NOT NULL AND floor(lon / 0.01::DOUBLE) BETWEEN -7450 AND -7370 AND floor(lat / 0.01::DOUBLE) BETWEEN 4050 AND 4090
  GROUP BY 1, 2, 3),
days AS (SELECT DISTINCT pickup_date AS d FROM c),
judged AS (SELECT a.d FROM days a JOIN days b ON a.d - b.d IN (7, 14, 21, 28) GROUP BY a.d HAVING count(*) = 4),
u AS (
  SELECT a.pickup_date, a.x, a.y, a.trips, CAST(coalesce(sum(b.trips), 0) AS DOUBLE) / 4 AS usual
  FROM c a LEFT JOIN c b ON a.x = b.x AND a.y = b.y AND a.pickup_date - b.pickup_date IN (7, 14, 21, 28)
  WHERE a.pickup_date IN (SELECT d FROM judged) GROUP BY ALL)
SELECT pickup_date, x, y, trips, usual FROM u WHERE trips > usual + 3 * sqrt(greatest(usual, 1))"""
