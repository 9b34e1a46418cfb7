"""Hot-zone jobs: how many pickups fall inside each rectangle zone, and variants.

A zone is identified by its text exactly as given. Every (zone line, trip row)
pair with the point inside counts, so a zone listed twice counts twice and
overlapping zones share points. The pairs come from the binned range join;
counts are aggregated per zone text with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions import cell_index, parse_time, with_point
from geoheat.operators.dedupe import latest_values
from geoheat.operators.grid import DEFAULT_GRID, GridSpec
from geoheat.operators.rangejoin import containing_zones, count_points_in_zones, parse_zones, range_join
from geoheat.plans import reference_sql as R
from geoheat.sources import read_trips, read_zone_rects

_TRIP_POINTS = "WITH" + R.parsed_points("taxi_trips", "pickup_point", "pickup_time") + "," + R.zones_cte()
_MATCHES = _TRIP_POINTS + "," + R.matches_cte()


def trip_points(trips: DataFrame, point_col: str = "pickup_point") -> DataFrame:
    return with_point(trips, point_col)


def zones_table(spark: SparkSession, folder: str) -> DataFrame:
    return parse_zones(read_zone_rects(spark, folder))


def count_by_zone(pairs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """hotness = matching pairs per zone text (and keys)."""
    return pairs.groupBy("rectangle", *keys).agg(F.count(F.lit(1)).alias("hotness"))


def hot_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """(rectangle, hotness) for every zone text holding at least one pickup, sorted by text."""
    z = zones.select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid")
    return count_points_in_zones(trip_points(trips), z).orderBy("rectangle")


def hot_zone_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per non-empty zone, sorted by zone text in binary order."""
    return hot_zones(read_trips(spark, folder), zones_table(spark, folder))


HOT_ZONE_ANALYSIS_SQL = _MATCHES + """
SELECT rectangle, CAST(count(*) AS BIGINT) AS hotness FROM matches GROUP BY rectangle ORDER BY rectangle"""


def zone_point_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (zone line, trip row) pair with the pickup inside the zone."""
    trips = trip_points(read_trips(spark, folder)).select("trip_id", "received_at", "lon", "lat")
    zones = zones_table(spark, folder).select("zone_line", "rectangle", "xmin", "ymin", "xmax", "ymax", "valid")
    pairs = range_join(trips, zones)
    return pairs.select("zone_line", "rectangle", "trip_id", "received_at", "lon", "lat")


ZONE_POINT_MATCHES_SQL = _MATCHES + """
SELECT zone_line, rectangle, trip_id, received_at, lon, lat FROM matches"""


def hot_zones_all(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone text for every non-null text, 0 for zones without a pickup."""
    zones = zones_table(spark, folder)
    counts = hot_zones(read_trips(spark, folder), zones)
    texts = zones.where(F.col("rectangle").isNotNull()).select("rectangle").distinct()
    out = texts.join(counts, "rectangle", "left")
    return out.select("rectangle", F.coalesce("hotness", F.lit(0).cast("long")).alias("hotness")).orderBy("rectangle")


HOT_ZONES_ALL_SQL = _MATCHES + """,
c AS (SELECT rectangle, count(*) AS n FROM matches GROUP BY rectangle)
SELECT t.rectangle, CAST(coalesce(c.n, 0) AS BIGINT) AS hotness
FROM (SELECT DISTINCT rectangle FROM zone_rects WHERE rectangle IS NOT NULL) t LEFT JOIN c USING (rectangle)
ORDER BY t.rectangle"""


def zone_hotness_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty zones with a competition rank by hotness and their share of all matches.

    Both windows span the non-empty zone texts only, whose number the zone
    file bounds, not the number of trips.
    """
    counts = hot_zones(read_trips(spark, folder), zones_table(spark, folder))
    everything = Window.partitionBy()
    return counts.select(
        "rectangle",
        "hotness",
        F.rank().over(Window.orderBy(F.col("hotness").desc())).cast("int").alias("hot_rank"),
        (F.col("hotness") / F.sum("hotness").over(everything)).alias("share"),
    )


ZONE_HOTNESS_RANK_SQL = _MATCHES + """,
c AS (SELECT rectangle, CAST(count(*) AS BIGINT) AS hotness FROM matches GROUP BY rectangle)
SELECT rectangle, hotness, CAST(rank() OVER (ORDER BY hotness DESC) AS INTEGER) AS hot_rank,
  CAST(hotness AS DOUBLE) / CAST(sum(hotness) OVER () AS DOUBLE) AS share
FROM c"""


def zone_edge_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone text: matches lying exactly on the boundary, and all matches."""
    trips = trip_points(read_trips(spark, folder)).select("lon", "lat")
    pairs = range_join(trips, zones_table(spark, folder).select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid"))
    edge = (
        (F.col("lon") == F.col("xmin"))
        | (F.col("lon") == F.col("xmax"))
        | (F.col("lat") == F.col("ymin"))
        | (F.col("lat") == F.col("ymax"))
    )
    agg = pairs.groupBy("rectangle").agg(
        F.count(F.when(edge, F.lit(1))).alias("edge_matches"), F.count(F.lit(1)).alias("hotness")
    )
    return agg.where(F.col("edge_matches") > 0)


ZONE_EDGE_MATCHES_SQL = _MATCHES + """
SELECT rectangle,
  CAST(count(*) FILTER (WHERE lon = xmin OR lon = xmax OR lat = ymin OR lat = ymax) AS BIGINT) AS edge_matches,
  CAST(count(*) AS BIGINT) AS hotness
FROM matches GROUP BY rectangle
HAVING count(*) FILTER (WHERE lon = xmin OR lon = xmax OR lat = ymin OR lat = ymax) > 0"""


def zone_density(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per square degree for zones of positive area, empty ones included."""
    zones = zones_table(spark, folder).where((F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")))
    counts = hot_zones(read_trips(spark, folder), zones)
    shapes = zones.select("rectangle", "xmin", "ymin", "xmax", "ymax").dropDuplicates(["rectangle"])
    out = shapes.join(counts, "rectangle", "left").withColumn("hotness", F.coalesce("hotness", F.lit(0).cast("long")))
    area = (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))
    return out.select("rectangle", "hotness", area.alias("area"), (F.col("hotness") / area).alias("density"))


ZONE_DENSITY_SQL = _TRIP_POINTS + """,
kept AS (SELECT * FROM zones WHERE xmin < xmax AND ymin < ymax),
""" + R.matches_cte(zones="kept").strip() + """,
c AS (SELECT rectangle, count(*) AS n FROM matches GROUP BY rectangle),
shapes AS (SELECT DISTINCT rectangle, xmin, ymin, xmax, ymax FROM kept)
SELECT s.rectangle, CAST(coalesce(c.n, 0) AS BIGINT) AS hotness,
  (s.xmax - s.xmin) * (s.ymax - s.ymin) AS area,
  CAST(coalesce(c.n, 0) AS DOUBLE) / ((s.xmax - s.xmin) * (s.ymax - s.ymin)) AS density
FROM shapes s LEFT JOIN c USING (rectangle)"""


def trip_zone_membership(spark: SparkSession, folder: str) -> DataFrame:
    """For every trip row with a point, the number of distinct zone texts containing it.

    Zone texts are made distinct, grouped per grid bin and broadcast as a
    lookup; each trip row looks up its bin and tests the few candidates in
    place, so rows (repeats included) are neither regrouped nor shuffled.
    """
    trips = trip_points(read_trips(spark, folder)).where(F.col("lon").isNotNull()).select("trip_id", "received_at", "lon", "lat")
    zones = zones_table(spark, folder).select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid").dropDuplicates(["rectangle"])
    found = containing_zones(trips, zones)
    return found.select("trip_id", "received_at", F.size(F.array_distinct("zones")).cast("long").alias("zone_count"))


TRIP_ZONE_MEMBERSHIP_SQL = _TRIP_POINTS + """,
pts AS (SELECT row_number() OVER () AS _row, trip_id, received_at, lon, lat FROM parsed WHERE lon IS NOT NULL),
dz AS (SELECT DISTINCT rectangle, xmin, ymin, xmax, ymax FROM zones WHERE xmin IS NOT NULL),
m AS (
  SELECT p._row, count(*) AS n FROM pts p JOIN dz z
    ON z.xmin <= p.lon AND p.lon <= z.xmax AND z.ymin <= p.lat AND p.lat <= z.ymax
  GROUP BY p._row)
SELECT trip_id, received_at, CAST(coalesce(n, 0) AS BIGINT) AS zone_count FROM pts LEFT JOIN m USING (_row)"""


def hot_zones_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Hot zones on one current row per trip and one row per zone text."""
    trips = latest_values(trip_points(read_trips(spark, folder)), "lon", "lat")
    zones = zones_table(spark, folder).select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid").dropDuplicates(["rectangle"])
    pairs = range_join(trips, zones)
    # One row per trip id and one per zone text, so every pair is distinct.
    return pairs.groupBy("rectangle").agg(F.count(F.lit(1)).alias("hotness"))


HOT_ZONES_CLEAN_SQL = "WITH" + R.latest_trips_cte() + "," + R.parsed_points("latest", "pickup_point", "pickup_time") + "," + R.zones_cte() + """,
dz AS (SELECT DISTINCT rectangle, xmin, ymin, xmax, ymax FROM zones WHERE xmin IS NOT NULL)
SELECT z.rectangle, CAST(count(DISTINCT p.trip_id) AS BIGINT) AS hotness
FROM parsed p JOIN dz z ON z.xmin <= p.lon AND p.lon <= z.xmax AND z.ymin <= p.lat AND p.lat <= z.ymax
GROUP BY z.rectangle"""


def _timed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    trips = trip_points(read_trips(spark, folder)).withColumn("pickup_ts", parse_time("pickup_time"))
    trips = trips.where(F.col("pickup_ts").isNotNull()).select("lon", "lat", "pickup_ts")
    return range_join(trips, zones_table(spark, folder).select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid"))


def hot_zones_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-zone counts per zone text and pickup date."""
    pairs = _timed_pairs(spark, folder).withColumn("pickup_date", F.to_date("pickup_ts"))
    return count_by_zone(pairs, ("pickup_date",)).select("rectangle", "pickup_date", "hotness")


HOT_ZONES_BY_DAY_SQL = _MATCHES + """
SELECT rectangle, CAST(pickup_ts AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS hotness
FROM matches WHERE pickup_ts IS NOT NULL GROUP BY 1, 2"""


def hot_zones_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-zone counts per zone text and hour of day, all dates folded."""
    pairs = _timed_pairs(spark, folder).withColumn("hour", F.hour("pickup_ts").cast("int"))
    return count_by_zone(pairs, ("hour",)).select("rectangle", "hour", "hotness")


HOT_ZONES_BY_HOUR_SQL = _MATCHES + """
SELECT rectangle, CAST(hour(pickup_ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS hotness
FROM matches WHERE pickup_ts IS NOT NULL GROUP BY 1, 2"""


def hot_zones_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-zone counts per zone text and pickup month (yyyy-MM)."""
    pairs = _timed_pairs(spark, folder).withColumn("month", F.date_format("pickup_ts", "yyyy-MM"))
    return count_by_zone(pairs, ("month",)).select("rectangle", "month", "hotness")


HOT_ZONES_BY_MONTH_SQL = _MATCHES + """
SELECT rectangle, strftime(pickup_ts, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS hotness
FROM matches WHERE pickup_ts IS NOT NULL GROUP BY 1, 2"""


# ------------------------------------------------------------ zone file ---

def load_zone_rects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zone line: its text, four parsed bounds (or nulls) and whether it can match."""
    return zones_table(spark, folder).select("zone_line", "rectangle", "xmin", "ymin", "xmax", "ymax", "valid")


LOAD_ZONE_RECTS_SQL = "WITH" + R.zones_cte() + """
SELECT zone_line, rectangle, xmin, ymin, xmax, ymax, valid FROM zones"""


def zone_cells(zones: DataFrame, step: float = 0.01, within: GridSpec | None = None) -> DataFrame:
    """Distinct valid zone texts with every grid (x, y) their rectangle touches.

    With `within`, only cells of that grid's study area, however far the zone reaches beyond it.
    """
    z = zones.where("valid").select("rectangle", "xmin", "ymin", "xmax", "ymax").dropDuplicates(["rectangle"])
    if within:
        inner = {"xmin": within.x_min, "ymin": within.y_min}, {"xmax": within.x_max, "ymax": within.y_max}
        first = {c: F.greatest(F.floor(F.greatest(F.col(c) / within.step, F.lit(v - 1.0))), F.lit(v)) for c, v in inner[0].items()}
        last = {c: F.least(F.floor(F.least(F.col(c) / within.step, F.lit(v + 1.0))), F.lit(v)) for c, v in inner[1].items()}
        z = z.select("rectangle", *(v.cast("int").alias(c) for c, v in (first | last).items())).where("xmin <= xmax and ymin <= ymax")
    else:
        z = z.select("rectangle", *(cell_index(F.col(c), step).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")))
    z = z.withColumn("x", F.explode(F.sequence("xmin", "xmax")))
    z = z.withColumn("y", F.explode(F.sequence("ymin", "ymax")))
    return z.select("rectangle", "x", "y")


def zone_cell_cover(spark: SparkSession, folder: str) -> DataFrame:
    """The 0.01-degree grid columns and rows each zone's rectangle touches."""
    return zone_cells(zones_table(spark, folder))


_COVER = "WITH" + R.zones_cte() + """,
dz AS (SELECT DISTINCT rectangle, xmin, ymin, xmax, ymax FROM zones WHERE valid),
cover AS (
  SELECT rectangle, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y
  FROM dz, range(CAST(floor(xmin / 0.01::DOUBLE) AS BIGINT), CAST(floor(xmax / 0.01::DOUBLE) AS BIGINT) + 1) rx(x),
           range(CAST(floor(ymin / 0.01::DOUBLE) AS BIGINT), CAST(floor(ymax / 0.01::DOUBLE) AS BIGINT) + 1) ry(y))"""

ZONE_CELL_COVER_SQL = _COVER + """
SELECT rectangle, x, y FROM cover"""


def zone_peak_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone text, its highest-scoring occupied Gi* cell among the grid cells it touches.

    The scores hold at most one row per cube cell, a bound fixed by the grid
    and not by the trips, so they are broadcast to the zone cover.
    """
    from geoheat.operators.grid import trip_cells as cells_of
    from geoheat.plans.cells import gi_scores

    scores = gi_scores(cells_of(read_trips(spark, folder))).where(F.col("g_score").isNotNull())
    scores = scores.select("x", "y", "z", "g_score")
    cover = zone_cells(zones_table(spark, folder), within=DEFAULT_GRID)
    joined = cover.join(F.broadcast(scores), ["x", "y"])
    best_key = F.struct(F.col("g_score"), -F.col("x"), -F.col("y"), -F.col("z"))
    best = joined.groupBy("rectangle").agg(F.max_by(F.struct("x", "y", "z", "g_score"), best_key).alias("b"))
    return best.select("rectangle", "b.x", "b.y", "b.z", "b.g_score")


ZONE_PEAK_CELLS_SQL = (
    _COVER + "," + R.parsed_points("taxi_trips", "pickup_point", "pickup_time") + "," + R.cells_from("parsed") + ","
    + R.gi_ctes() + """
SELECT rectangle, x, y, z, g_score FROM (
  SELECT c.rectangle, s.x, s.y, s.z, s.g_score,
    row_number() OVER (PARTITION BY c.rectangle ORDER BY s.g_score DESC, s.x, s.y, s.z) AS r
  FROM cover c JOIN scores s ON s.x = c.x AND s.y = c.y WHERE s.g_score IS NOT NULL)
WHERE r = 1"""
)


def zone_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct zone texts (a < b) whose rectangles touch or overlap."""
    from geoheat.operators.rangejoin import overlap_pairs

    z = zones_table(spark, folder).where("valid").select("rectangle", "xmin", "ymin", "xmax", "ymax")
    return overlap_pairs(z.dropDuplicates(["rectangle"]))


ZONE_OVERLAP_PAIRS_SQL = "WITH" + R.zones_cte() + """,
dz AS (SELECT DISTINCT rectangle, xmin, ymin, xmax, ymax FROM zones WHERE valid)
SELECT a.rectangle AS rect_a, b.rectangle AS rect_b
FROM dz a JOIN dz b ON a.rectangle < b.rectangle
  AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax"""


def duplicate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone shapes held by two or more lines, with their line count and distinct texts."""
    z = zones_table(spark, folder).where(F.col("xmin").isNotNull())
    shapes = z.groupBy("xmin", "ymin", "xmax", "ymax").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_set("rectangle")).alias("texts"),
    )
    shapes = shapes.where(F.col("line_count") >= 2)
    return shapes.select("xmin", "ymin", "xmax", "ymax", "line_count", F.size("texts").cast("long").alias("text_count"), "texts")


DUPLICATE_ZONES_SQL = "WITH" + R.zones_cte() + """
SELECT xmin, ymin, xmax, ymax, CAST(count(*) AS BIGINT) AS line_count,
  CAST(count(DISTINCT rectangle) AS BIGINT) AS text_count, list_sort(list(DISTINCT rectangle)) AS texts
FROM zones WHERE xmin IS NOT NULL GROUP BY xmin, ymin, xmax, ymax HAVING count(*) >= 2"""


def zone_shape_hotness(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-zone counts merged per parsed shape, for shapes holding at least one pickup.

    Texts of one rectangle written differently (a seventh decimal, spaces after
    the commas, trailing zeros dropped) are separate zones in the hot-zone
    count; here they are one shape. pickups counts each trip row inside the
    shape once; hotness is what the shape's lines add up to in the hot-zone
    count (pickups x line_count). The shape table is bounded by the zone file,
    so the points are matched against distinct shapes only and the lines are
    multiplied back afterwards.
    Columns: xmin, ymin, xmax, ymax, line_count, texts, pickups, hotness.
    """
    bounds = ["xmin", "ymin", "xmax", "ymax"]
    shapes = zones_table(spark, folder).where("valid").groupBy(*bounds).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_set("rectangle")).alias("texts"),
    )
    # A text fixes its shape, so the first text names the shape uniquely.
    keyed = shapes.withColumn("rectangle", F.col("texts")[0]).withColumn("valid", F.lit(True))
    counts = count_points_in_zones(trip_points(read_trips(spark, folder)), keyed.select("rectangle", *bounds, "valid"))
    out = keyed.join(counts.withColumnRenamed("hotness", "pickups"), "rectangle")
    return out.select(*bounds, "line_count", "texts", "pickups", (F.col("pickups") * F.col("line_count")).alias("hotness")).orderBy(*bounds)


ZONE_SHAPE_HOTNESS_SQL = _TRIP_POINTS + """,
shapes AS (
  SELECT xmin, ymin, xmax, ymax, CAST(count(*) AS BIGINT) AS line_count, list_sort(list(DISTINCT rectangle)) AS texts
  FROM zones WHERE valid GROUP BY xmin, ymin, xmax, ymax),
hits AS (
  SELECT s.xmin, s.ymin, s.xmax, s.ymax, CAST(count(*) AS BIGINT) AS pickups
  FROM parsed p JOIN shapes s ON s.xmin <= p.lon AND p.lon <= s.xmax AND s.ymin <= p.lat AND p.lat <= s.ymax
  GROUP BY s.xmin, s.ymin, s.xmax, s.ymax)
SELECT s.xmin, s.ymin, s.xmax, s.ymax, s.line_count, s.texts, h.pickups, h.pickups * s.line_count AS hotness
FROM shapes s JOIN hits h ON s.xmin = h.xmin AND s.ymin = h.ymin AND s.xmax = h.xmax AND s.ymax = h.ymax
ORDER BY s.xmin, s.ymin, s.xmax, s.ymax"""


def hot_zone_gi_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Gi* of every distinct valid zone text over the graph of touching or overlapping zones.

    A zone's value is the trip rows whose pickup lies inside it (once per
    text, however many lines repeat it); its block is itself plus every other
    zone text whose rectangle touches or overlaps it, each with weight 1; the
    moments are taken over all zone texts, empty ones included. A high score
    marks a zone that, with its neighbours, is much busier than zones are on
    average. Neighbour pairs come from the binned overlap search, so no zone
    is tested against every other; after the one pass over the trips, all
    steps are bounded by the zone file.
    Columns: rectangle, pickups, overlapping_zones, block_pickups, g_score,
    ordered by g_score (highest first, undefined last), then text.
    """
    from geoheat.operators.gistar import gi_star_expr
    from geoheat.operators.rangejoin import overlap_pairs
    from geoheat.session import ensure_checkpoint_dir

    z = zones_table(spark, folder).where("valid").select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid")
    z = z.dropDuplicates(["rectangle"])
    counts = count_points_in_zones(trip_points(read_trips(spark, folder)), z)
    values = z.select("rectangle").join(counts, "rectangle", "left").select(
        "rectangle", F.coalesce("hotness", F.lit(0).cast("long")).alias("pickups")
    )
    # One row per zone text, used three times (block sums, output, moments):
    # written once so the trips are scanned and matched once.
    ensure_checkpoint_dir(spark)
    values = values.checkpoint()
    pairs = overlap_pairs(z.select("rectangle", "xmin", "ymin", "xmax", "ymax"))
    both_ways = pairs.select(F.col("rect_a").alias("rectangle"), F.col("rect_b").alias("other")).unionByName(
        pairs.select(F.col("rect_b").alias("rectangle"), F.col("rect_a").alias("other"))
    )
    others = both_ways.join(values.select(F.col("rectangle").alias("other"), F.col("pickups").alias("p")), "other")
    nb = others.groupBy("rectangle").agg(F.count(F.lit(1)).alias("overlapping_zones"), F.sum("p").alias("other_pickups"))
    out = values.join(nb, "rectangle", "left").select(
        "rectangle",
        "pickups",
        F.coalesce("overlapping_zones", F.lit(0).cast("long")).alias("overlapping_zones"),
        (F.col("pickups") + F.coalesce("other_pickups", F.lit(0).cast("long"))).alias("block_pickups"),
    )
    sq = F.col("pickups").cast("decimal(38,0)") * F.col("pickups").cast("decimal(38,0)")
    m = values.agg(
        F.count(F.lit(1)).alias("n"), F.sum("pickups").alias("sum_x"), F.sum(sq).alias("sum_sq")
    ).select(F.struct("n", "sum_x", "sum_sq").alias("m")).scalar()
    n_d = m["n"].cast("double")
    mean = m["sum_x"].cast("double") / n_d
    std = F.sqrt(F.greatest(m["sum_sq"].cast("double") / n_d - mean * mean, F.lit(0.0)))
    n_defined = F.when(m["n"] > 1, m["n"])
    g = gi_star_expr(F.col("block_pickups"), F.col("overlapping_zones") + 1, n_defined, mean, std)
    return out.withColumn("g_score", g).orderBy(F.col("g_score").desc_nulls_last(), "rectangle")


HOT_ZONE_GI_SCORES_SQL = _TRIP_POINTS + """,
dz AS (SELECT DISTINCT rectangle, xmin, ymin, xmax, ymax FROM zones WHERE valid),
v AS (
  SELECT d.rectangle, CAST(count(p.lon) AS BIGINT) AS pickups
  FROM dz d LEFT JOIN parsed p ON d.xmin <= p.lon AND p.lon <= d.xmax AND d.ymin <= p.lat AND p.lat <= d.ymax
  GROUP BY d.rectangle),
m AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, CAST(sum(pickups) AS DOUBLE) / count(*) AS mean,
    sqrt(greatest(CAST(sum(pickups * pickups) AS DOUBLE) / count(*)
      - (CAST(sum(pickups) AS DOUBLE) / count(*)) * (CAST(sum(pickups) AS DOUBLE) / count(*)), 0.0)) AS std
  FROM v),
nb AS (
  SELECT a.rectangle, CAST(count(*) AS DOUBLE) AS w, CAST(sum(vb.pickups) AS BIGINT) AS s
  FROM dz a JOIN dz b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
  JOIN v vb ON vb.rectangle = b.rectangle
  GROUP BY a.rectangle)
SELECT v.rectangle, v.pickups, CAST(nb.w - 1 AS BIGINT) AS overlapping_zones, nb.s AS block_pickups,
  CASE WHEN m.n > 1 AND m.std * sqrt((m.n * nb.w - nb.w * nb.w) / (m.n - 1.0)) > 0
    THEN (CAST(nb.s AS DOUBLE) - m.mean * nb.w) / (m.std * sqrt((m.n * nb.w - nb.w * nb.w) / (m.n - 1.0))) END AS g_score
FROM v JOIN nb USING (rectangle) CROSS JOIN m
ORDER BY g_score DESC NULLS LAST, v.rectangle"""
