"""Both analyses written as Spark SQL over registered views, using the named SQL functions.

The statements express the same plans as the DataFrame jobs: the zone match
is an equi-join on grid bins with `rect_contains` as the residual test, and
the neighbourhood is a scatter over the 27 offsets of each occupied cell
grouped by receiving cell. Parsed values come out of a one-row
`LATERAL VIEW inline(...)`, so filters on them stay above the parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoheat.functions.sql import register_sql_functions
from geoheat.plans.cells import HOT_CELL_ANALYSIS_SCORED_SQL
from geoheat.plans.zones import HOT_ZONE_ANALYSIS_SQL
from geoheat.session import ensure_checkpoint_dir
from geoheat.sources import read_trips, read_zone_rects

MAX_BINS_PER_ZONE = 4096
BROADCAST_BIN_LIMIT = 2_000_000
# Bin widths in degrees: level 0 is the 0.01-degree grid, level 1 bins zones
# too wide for it (up to about 40 degrees a side within MAX_BINS_PER_ZONE).
LEVEL_WIDTHS = (0.01, 0.64)


def _bin(v: str, width: float) -> str:
    """SQL bin index of `v` at `width`, null beyond the integer range."""
    return f"CASE WHEN abs({v} / {width}D) < 2147483647D THEN CAST(floor({v} / {width}D) AS INT) END"


def _bins_at(width: float) -> str:
    nx = f"(CAST({_bin('r.xmax', width)} AS DOUBLE) - {_bin('r.xmin', width)} + 1)"
    ny = f"(CAST({_bin('r.ymax', width)} AS DOUBLE) - {_bin('r.ymin', width)} + 1)"
    return f"{nx} * {ny}"


ZONE_BINS_SQL = f"""
WITH zs AS (
  SELECT rectangle, r.xmin, r.ymin, r.xmax, r.ymax,
    CASE WHEN {_bins_at(LEVEL_WIDTHS[0])} <= {MAX_BINS_PER_ZONE} THEN 0
         WHEN {_bins_at(LEVEL_WIDTHS[1])} <= {MAX_BINS_PER_ZONE} THEN 1 END AS level
  FROM (SELECT rectangle, parse_rect(rectangle) AS rect FROM {{zones}}) LATERAL VIEW inline(array(rect)) r
  WHERE r.xmin <= r.xmax AND r.ymin <= r.ymax),
zl AS (
  SELECT rectangle, xmin, ymin, xmax, ymax, level,
    CASE level WHEN 0 THEN {_bin('xmin', LEVEL_WIDTHS[0])} WHEN 1 THEN {_bin('xmin', LEVEL_WIDTHS[1])} END AS bx0,
    CASE level WHEN 0 THEN {_bin('xmax', LEVEL_WIDTHS[0])} WHEN 1 THEN {_bin('xmax', LEVEL_WIDTHS[1])} END AS bx1,
    CASE level WHEN 0 THEN {_bin('ymin', LEVEL_WIDTHS[0])} WHEN 1 THEN {_bin('ymin', LEVEL_WIDTHS[1])} END AS by0,
    CASE level WHEN 0 THEN {_bin('ymax', LEVEL_WIDTHS[0])} WHEN 1 THEN {_bin('ymax', LEVEL_WIDTHS[1])} END AS by1
  FROM zs)
SELECT *, CAST((CAST(bx1 AS BIGINT) - bx0 + 1) * (CAST(by1 AS BIGINT) - by0 + 1) AS BIGINT) AS n_bins FROM zl"""

HOT_ZONES_STATEMENT = """
WITH pts AS (
  SELECT p.lon, p.lat
  FROM (SELECT parse_point(pickup_point) AS point FROM {trips}) LATERAL VIEW inline(array(point)) p),
pk AS (
  SELECT lon, lat, k.level, k.bx, k.by FROM pts LATERAL VIEW inline(array({point_keys})) k),
zb AS (
  SELECT rectangle, xmin, ymin, xmax, ymax, level, bx, by FROM zone_shapes
  LATERAL VIEW explode(sequence(bx0, bx1)) AS bx
  LATERAL VIEW explode(sequence(by0, by1)) AS by
  WHERE level IS NOT NULL),
pairs AS (
  SELECT {hint} zb.rectangle FROM pk JOIN zb ON pk.level = zb.level AND pk.bx = zb.bx AND pk.by = zb.by
  WHERE rect_contains(zb.xmin, zb.ymin, zb.xmax, zb.ymax, pk.lon, pk.lat)
  UNION ALL
  SELECT z.rectangle FROM pts JOIN (SELECT * FROM zone_shapes WHERE level IS NULL) z
    ON rect_contains(z.xmin, z.ymin, z.xmax, z.ymax, pts.lon, pts.lat))
SELECT rectangle, count(*) AS hotness FROM pairs GROUP BY rectangle ORDER BY rectangle"""


def sql_hot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-zone counts from one SQL statement over views of the trips and zone lines.

    One small query over the zone lines gives their bin count (broadcast only
    within BROADCAST_BIN_LIMIT) and the bin levels in use, so each point gets
    one key per level in use. Only zones too wide for every level (beyond
    about 40 degrees a side) are tested against every point; such a zone
    contains most points, so that test costs about as much as its output.
    """
    register_sql_functions(spark)
    read_trips(spark, folder).createOrReplaceTempView("trips")
    read_zone_rects(spark, folder).createOrReplaceTempView("zone_lines")
    spark.sql(ZONE_BINS_SQL.format(zones="zone_lines")).createOrReplaceTempView("zone_shapes")
    plan = spark.sql(
        "SELECT coalesce(sum(n_bins), 0) AS n, coalesce(bit_or(shiftleft(1L, level)), 0) AS mask FROM zone_shapes"
    ).first()
    levels = [lv for lv in range(len(LEVEL_WIDTHS)) if int(plan["mask"]) >> lv & 1] or [0]
    point_keys = ", ".join(
        f"named_struct('level', {lv}, 'bx', {_bin('lon', LEVEL_WIDTHS[lv])}, 'by', {_bin('lat', LEVEL_WIDTHS[lv])})" for lv in levels
    )
    hint = "/*+ BROADCAST(zb) */" if plan["n"] <= BROADCAST_BIN_LIMIT else ""
    return spark.sql(HOT_ZONES_STATEMENT.format(trips="trips", hint=hint, point_keys=point_keys))


SQL_HOT_ZONES_SQL = HOT_ZONE_ANALYSIS_SQL

CELL_COUNTS_STATEMENT = """
WITH t AS (
  SELECT cell_x(p.lon) AS x, cell_y(p.lat) AS y, cell_z(p.ts) AS z
  FROM (SELECT named_struct('point', parse_point(pickup_point), 'ts', pickup_time(pickup_time)) AS parsed FROM {trips})
  LATERAL VIEW inline(array(named_struct('lon', parsed.point.lon, 'lat', parsed.point.lat, 'ts', parsed.ts))) p)
SELECT x, y, z, count(*) AS trips_cnt FROM t
WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31
GROUP BY x, y, z"""

HOT_CELLS_STATEMENT = """
WITH moments AS (
  SELECT n, sum_x / CAST(n AS DOUBLE) AS mean, sum_sq / CAST(n AS DOUBLE) AS mean_sq
  FROM (SELECT CAST(102951 AS BIGINT) AS n, coalesce(sum(trips_cnt), 0) AS sum_x,
          CAST(coalesce(sum(CAST(trips_cnt AS DECIMAL(38, 0)) * CAST(trips_cnt AS DECIMAL(38, 0))), 0) AS DOUBLE) AS sum_sq
        FROM cell_counts)),
sent AS (
  SELECT x + dx AS x, y + dy AS y, z + dz AS z, trips_cnt, dx = 0 AND dy = 0 AND dz = 0 AS centre
  FROM cell_counts
  LATERAL VIEW explode(sequence(-1, 1)) AS dx
  LATERAL VIEW explode(sequence(-1, 1)) AS dy
  LATERAL VIEW explode(sequence(-1, 1)) AS dz),
neigh AS (
  SELECT x, y, z, sum(trips_cnt) AS s, count(*) AS w, max(CASE WHEN centre THEN trips_cnt END) AS c
  FROM sent WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31
  GROUP BY x, y, z),
scored AS (
  SELECT x, y, z, gi_star(s, w, m.n, m.mean, sqrt(greatest(m.mean_sq - m.mean * m.mean, 0D))) AS g_score
  FROM neigh JOIN moments m WHERE c IS NOT NULL),
top AS (SELECT * FROM scored ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY g_score DESC NULLS LAST, x, y, z) AS INT) AS rank, x, y, z, g_score FROM top"""


def sql_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The scored top 50 Gi* cells from SQL statements over a view of the trips.

    The first statement counts trips per cell; its result, bounded by the
    cube, is checkpointed and registered as a view for the second.
    """
    register_sql_functions(spark)
    read_trips(spark, folder).createOrReplaceTempView("trips")
    ensure_checkpoint_dir(spark)
    spark.sql(CELL_COUNTS_STATEMENT.format(trips="trips")).checkpoint().createOrReplaceTempView("cell_counts")
    return spark.sql(HOT_CELLS_STATEMENT)


SQL_HOT_CELLS_SQL = HOT_CELL_ANALYSIS_SCORED_SQL
