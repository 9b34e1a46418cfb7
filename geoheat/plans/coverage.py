"""Coverage of demand by zones: pickups outside all zones, and the order of zones that reaches most pickups first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions import with_point
from geoheat.operators.nearest import nearest_zone
from geoheat.operators.rangejoin import containing_zones
from geoheat.plans import reference_sql as R
from geoheat.plans.zones import zones_table
from geoheat.session import ensure_checkpoint_dir
from geoheat.sources import read_trips


def uncovered_pickups_nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct pickup point text outside all zones, with its trips, the nearest zone and the distance in degrees.

    Trips are folded to distinct texts before they are parsed, so a busy stand is one row.
    """
    zones = zones_table(spark, folder).select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid")
    texts = read_trips(spark, folder).groupBy("pickup_point").agg(F.count(F.lit(1)).alias("trips"))
    points = with_point(texts, "pickup_point").where("lon is not null")
    uncovered = containing_zones(points, zones).where(F.size("zones") == 0)
    return nearest_zone(uncovered.select("pickup_point", "lon", "lat", "trips"), zones)


UNCOVERED_PICKUPS_NEAREST_ZONE_SQL = "WITH" + R.parsed_points("taxi_trips", "pickup_point", None) + "," + R.zones_cte() + """,
p AS (SELECT pickup_point, lon, lat, count(*) AS trips FROM parsed WHERE lon IS NOT NULL GROUP BY ALL),
z AS (SELECT DISTINCT rectangle, xmin, ymin, xmax, ymax FROM zones WHERE valid),
m AS (
  SELECT p.*, rectangle, greatest(xmin - lon, lon - xmax, 0) AS dx, greatest(ymin - lat, lat - ymax, 0) AS dy FROM p, z),
best AS (
  SELECT pickup_point, lon, lat, trips, min(struct_pack(d := sqrt(dx * dx + dy * dy), r := rectangle)) AS b
  FROM m GROUP BY ALL HAVING min(dx + dy) > 0)
SELECT pickup_point, lon, lat, trips, b.r AS rectangle, b.d AS distance FROM best"""


def service_order(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones in the order of most new points per area, each point counting for the first zone that holds it.

    `points` has lon and lat, `zones` the columns of `parse_zones`. Points fold to one row per
    set of zones that holds them. A zone that is better than every zone it shares points with
    keeps its points whatever is picked elsewhere, since the others can only lose some. Each
    round picks all such zones at once; sorted by points per area they
    stand as if picked one by one.
    """
    ensure_checkpoint_dir(points.sparkSession)
    area = (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))
    usable = zones.where("valid and xmin < xmax and ymin < ymax").dropDuplicates(["rectangle"])
    sets = containing_zones(points, usable).where(F.size("zones") > 0).groupBy(F.array_sort("zones").alias("zones")).agg(F.count(F.lit(1)).alias("n"))
    # Places are numbered and written before they are repeated for each zone, so that their numbers hold.
    places = sets.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    left = places.select("place", "n", F.explode("zones").alias("rectangle")).join(usable.select("rectangle", area.alias("area")), "rectangle").checkpoint()
    picks = []
    while not picks or not left.isEmpty():
        density = F.sum("n") / F.first("area")
        zone = left.groupBy("rectangle").agg(F.struct((-density).alias("order"), "rectangle", F.sum("n").alias("n"), F.count(F.lit(1)).alias("places")).alias("zone"))
        best = left.select("place", "rectangle").join(zone, "rectangle").groupBy("place").agg(F.min("zone").alias("zone"))
        picked = best.groupBy("zone").count().where("count = zone.places").select("zone.*").checkpoint()
        picks.append(picked)
        covered = left.join(picked, "rectangle", "left_semi").select("place")
        left = left.join(covered, "place", "left_anti").checkpoint()
    by_order = Window.orderBy("order", "rectangle")
    return reduce(DataFrame.unionAll, picks).select(
        F.row_number().over(by_order).alias("place"), "rectangle", F.col("n").alias("new_trips"), F.sum("n").over(by_order).alias("covered_trips")
    )


def zone_service_order(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a fleet should take on the zones to reach the most pickups on the least ground."""
    points = with_point(read_trips(spark, folder).select("pickup_point"), "pickup_point").where("lon is not null").select("lon", "lat")
    return service_order(points, zones_table(spark, folder))
