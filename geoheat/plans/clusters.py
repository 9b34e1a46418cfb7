"""Connected groups: clusters of significant hot cells and components of overlapping zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators.components import connected_components
from geoheat.operators.grid import DEFAULT_GRID, trip_cells as cells_of
from geoheat.operators.neighbours import OFFSETS
from geoheat.operators.rangejoin import overlap_pairs
from geoheat.plans import reference_sql as R
from geoheat.plans.cells import _GI, gi_scores
from geoheat.plans.zones import zones_table
from geoheat.sources import read_trips

HOT_THRESHOLD = 1.96


def hot_cell_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each occupied cell with Gi* >= 1.96, labelled with its space-time cluster.

    Two hot cells are adjacent when every index differs by at most 1. The
    cluster is named by its member smallest by (x, y, z), whose cell id is
    the smallest, so it is the component label.
    """
    grid = DEFAULT_GRID
    hot = gi_scores(cells_of(read_trips(spark, folder))).where(F.col("g_score") >= HOT_THRESHOLD)
    hot = hot.select("x", "y", "z", grid.cell_id(F.col("x"), F.col("y"), F.col("z")).alias("id"))
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in OFFSETS if (a, b, c) != (0, 0, 0)])
    sent = hot.select(F.col("id").alias("src"), "x", "y", "z", F.explode(offsets).alias("o"))
    sent = sent.select("src", (F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"), (F.col("z") + F.col("o.dz")).alias("z"))
    edges = sent.join(hot, ["x", "y", "z"]).select("src", F.col("id").alias("dst"))
    comp = connected_components(hot.select("id"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = hot.join(comp, "id").join(sizes, "component")
    per_x = grid.ny * grid.nz
    c = F.col("component")
    return out.select(
        "x",
        "y",
        "z",
        (F.lit(grid.x_min) + F.floor(c / per_x)).cast("int").alias("cluster_x"),
        (F.lit(grid.y_min) + F.floor((c % per_x) / grid.nz)).cast("int").alias("cluster_y"),
        (F.lit(grid.z_min) + c % grid.nz).cast("int").alias("cluster_z"),
        "cluster_size",
    )


HOT_CELL_CLUSTERS_SQL = "WITH RECURSIVE" + _GI[len("WITH"):] + """,
hv AS (
  SELECT x, y, z, CAST((x + 7450) * 41 * 31 + (y - 4050) * 31 + (z - 1) AS BIGINT) AS id
  FROM scores WHERE g_score >= 1.96),
e AS (
  SELECT a.id AS src, b.id AS dst FROM hv a JOIN hv b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1
   AND a.id <> b.id),
lab(id, label) AS (
  SELECT id, id FROM hv
  UNION
  SELECT e.dst, l.label FROM lab l JOIN e ON e.src = l.id WHERE l.label < e.dst),
comp AS (SELECT id, min(label) AS c FROM lab GROUP BY id),
sizes AS (SELECT c, count(*) AS n FROM comp GROUP BY c)
SELECT hv.x, hv.y, hv.z, CAST(-7450 + c // (41 * 31) AS INTEGER) AS cluster_x,
  CAST(4050 + (c % (41 * 31)) // 31 AS INTEGER) AS cluster_y, CAST(1 + c % 31 AS INTEGER) AS cluster_z,
  CAST(n AS BIGINT) AS cluster_size
FROM hv JOIN comp USING (id) JOIN sizes USING (c)"""


def zone_overlap_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid zone text with the component of touching or overlapping zones it belongs to."""
    z = zones_table(spark, folder).where("valid").select("rectangle", "xmin", "ymin", "xmax", "ymax").dropDuplicates(["rectangle"])
    pairs = overlap_pairs(z).select(F.col("rect_a").alias("src"), F.col("rect_b").alias("dst"))
    comp = connected_components(z.select(F.col("rectangle").alias("id")), pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("rectangle"), "component", "component_size")


ZONE_OVERLAP_COMPONENTS_SQL = "WITH RECURSIVE" + R.zones_cte() + """,
dz AS (SELECT DISTINCT rectangle AS id, xmin, ymin, xmax, ymax FROM zones WHERE valid),
e AS (
  SELECT a.id AS src, b.id AS dst FROM dz a JOIN dz b ON a.id <> b.id
    AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax),
lab(id, label) AS (
  SELECT id, id FROM dz
  UNION
  SELECT e.dst, l.label FROM lab l JOIN e ON e.src = l.id WHERE l.label < e.dst),
comp AS (SELECT id, min(label) AS component FROM lab GROUP BY id),
sizes AS (SELECT component, count(*) AS n FROM comp GROUP BY component)
SELECT id AS rectangle, component, CAST(n AS BIGINT) AS component_size FROM comp JOIN sizes USING (component)"""
