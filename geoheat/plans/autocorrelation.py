"""Spatial autocorrelation of trip counts over the space-time cube: Moran's I.

Both statistics use binary weights between distinct cube cells whose indices
each differ by at most 1, empty cells included with count 0. The block sums
come from the same scatter aggregation as Gi*; a cell's neighbour sum of
deviations is (S - c) - m * (W - 1), with W the block's size inside the cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators.grid import DEFAULT_GRID, count_by_cell, settle_counts, trip_cells as cells_of
from geoheat.operators.neighbours import block_size, dense_neighborhood_sums, neighborhood_sums
from geoheat.plans import reference_sql as R
from geoheat.sources import read_trips


def _mean(counts: DataFrame, n: int) -> F.Column:
    """The mean count over all n cube cells, as a scalar subquery over the (small) counts."""
    return counts.agg((F.coalesce(F.sum("trips_cnt"), F.lit(0)).cast("double") / F.lit(float(n))).alias("m")).scalar()


def global_morans_i(spark: SparkSession, folder: str) -> DataFrame:
    """Global Moran's I of trips per cell over the whole cube, with its expectation -1/(N-1)."""
    grid = DEFAULT_GRID
    n = grid.n_cells
    counts = settle_counts(count_by_cell(cells_of(read_trips(spark, folder))))
    dense = dense_neighborhood_sums(spark, counts, grid).withColumn("m", _mean(counts, n))
    dev = F.col("trips_cnt") - F.col("m")
    nb_dev = (F.col("sum_neighbour_trips") - F.col("trips_cnt")) - F.col("m") * (F.col("num_neighbors") - 1)
    agg = dense.agg(
        F.sum(F.col("num_neighbors") - 1).alias("s0"),
        F.sum(dev * nb_dev).alias("num"),
        F.sum(dev * dev).alias("den"),
    )
    i = F.when(F.col("den") > 0, (F.lit(float(n)) / F.col("s0")) * F.col("num") / F.col("den"))
    return agg.select(
        F.lit(n).cast("long").alias("n_cells"),
        F.col("s0").cast("long"),
        i.alias("morans_i"),
        (F.lit(-1.0) / F.lit(float(n - 1))).alias("expected"),
    )


_DENSE_CUBE = "WITH" + R.trip_cells_ctes() + f""",
counts AS (SELECT x, y, z, count(*) AS c FROM cells GROUP BY x, y, z),
cube AS (
  SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z
  FROM range(-7450, -7369) a(x), range(4050, 4091) b(y), range(1, 32) c(z)),
full_cube AS (SELECT cube.x, cube.y, cube.z, CAST(coalesce(c, 0) AS DOUBLE) AS c FROM cube LEFT JOIN counts USING (x, y, z)),
mean AS (SELECT sum(c) / {DEFAULT_GRID.n_cells}.0 AS m FROM full_cube),
nb AS (
  SELECT a.x, a.y, a.z, a.c, sum(CAST(b.c AS DOUBLE)) AS s
  FROM full_cube a JOIN counts b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
    AND b.z BETWEEN a.z - 1 AND a.z + 1 AND NOT (a.x = b.x AND a.y = b.y AND a.z = b.z)
  GROUP BY a.x, a.y, a.z, a.c),
blocks AS (
  SELECT f.x, f.y, f.z, f.c, coalesce(nb.s, 0) AS s,
    (least(f.x + 1, -7370) - greatest(f.x - 1, -7450) + 1) * (least(f.y + 1, 4090) - greatest(f.y - 1, 4050) + 1)
      * (least(f.z + 1, 31) - greatest(f.z - 1, 1) + 1) - 1 AS k
  FROM full_cube f LEFT JOIN nb USING (x, y, z))"""

GLOBAL_MORANS_I_SQL = _DENSE_CUBE + f"""
SELECT CAST({DEFAULT_GRID.n_cells} AS BIGINT) AS n_cells, CAST(sum(k) AS BIGINT) AS s0,
  CASE WHEN sum((c - m) * (c - m)) > 0 THEN
    ({DEFAULT_GRID.n_cells}.0 / sum(k)) * sum((c - m) * (s - m * k)) / sum((c - m) * (c - m)) END AS morans_i,
  -1.0 / {DEFAULT_GRID.n_cells - 1}.0 AS expected
FROM blocks, mean"""


def local_morans_i(spark: SparkSession, folder: str) -> DataFrame:
    """Local Moran's I of every occupied cell and its quadrant (HH, HL, LH, LL)."""
    grid = DEFAULT_GRID
    n = grid.n_cells
    counts = settle_counts(count_by_cell(cells_of(read_trips(spark, folder))))
    dense = dense_neighborhood_sums(spark, counts, grid).withColumn("m", _mean(counts, n))
    m2 = dense.agg((F.sum((F.col("trips_cnt") - F.col("m")) ** 2) / F.lit(float(n))).alias("m2")).scalar()
    neigh = neighborhood_sums(counts, grid).withColumns({"m": _mean(counts, n), "m2": m2})
    w = block_size(grid, F.col("x"), F.col("y"), F.col("z"))
    dev = F.col("trips_cnt") - F.col("m")
    nb_dev = (F.col("sum_neighbour_trips") - F.col("trips_cnt")) - F.col("m") * (w - 1)
    quadrant = F.concat(F.when(dev > 0, "H").otherwise("L"), F.when(nb_dev > 0, "H").otherwise("L"))
    return neigh.select(
        "x", "y", "z", "trips_cnt", ((dev / F.col("m2")) * nb_dev).alias("local_i"), quadrant.alias("quadrant")
    )


LOCAL_MORANS_I_SQL = _DENSE_CUBE + f""",
m2 AS (SELECT sum((c - m) * (c - m)) / {DEFAULT_GRID.n_cells}.0 AS m2 FROM full_cube, mean)
SELECT b.x, b.y, b.z, CAST(b.c AS BIGINT) AS trips_cnt,
  ((b.c - m) / m2) * (b.s - m * b.k) AS local_i,
  (CASE WHEN b.c - m > 0 THEN 'H' ELSE 'L' END) || (CASE WHEN b.s - m * b.k > 0 THEN 'H' ELSE 'L' END) AS quadrant
FROM blocks b, mean, m2 WHERE b.c > 0"""
