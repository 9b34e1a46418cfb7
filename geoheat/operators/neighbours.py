"""Neighbourhood sums over the 3x3x3 block of every cell, by scatter aggregation.

Instead of joining the cell table with itself on |dx|, |dy|, |dz| <= 1 (a theta
join that Spark can only run as a nested loop), every occupied cell sends its
count to the 27 cells of its block, and the messages are grouped by receiving
cell. Work is 27 rows per occupied cell, and the occupied cells are bounded by
the size of the cube, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.grid import DEFAULT_GRID, GridSpec

OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _scatter(counts: DataFrame, grid: GridSpec, keys: tuple[str, ...]) -> DataFrame:
    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in OFFSETS]
    )
    sent = counts.select(*keys, "x", "y", "z", "trips_cnt", F.explode(offsets).alias("o"))
    tx = F.col("x") + F.col("o.dx")
    ty = F.col("y") + F.col("o.dy")
    tz = F.col("z") + F.col("o.dz")
    centre = (F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)
    out = sent.select(
        *keys,
        tx.alias("x"),
        ty.alias("y"),
        tz.alias("z"),
        F.col("trips_cnt"),
        centre.alias("is_centre"),
    )
    return out.where(grid.in_cube(F.col("x"), F.col("y"), F.col("z")))


def neighborhood_sums(
    counts: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    include_self: bool = True,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Per occupied cell: trips_cnt, sum_neighbour_trips and num_neighbors.

    The block holds the occupied cells whose indices each differ by at most 1;
    with `include_self` the cell itself is one of them (1 to 27), otherwise it
    is left out (0 to 26). Only occupied cells are reported.
    """
    sent = _scatter(counts, grid, keys)
    member = F.lit(True) if include_self else ~F.col("is_centre")
    agg = sent.groupBy(*keys, "x", "y", "z").agg(
        F.max(F.when(F.col("is_centre"), F.col("trips_cnt"))).alias("trips_cnt"),
        F.coalesce(F.sum(F.when(member, F.col("trips_cnt"))), F.lit(0).cast("long")).alias("sum_neighbour_trips"),
        F.count(F.when(member, F.lit(1))).alias("num_neighbors"),
    )
    return agg.where(F.col("trips_cnt").isNotNull())


def block_size(grid: GridSpec, x, y, z):
    """Number of cube cells in the 3x3x3 block around (x, y, z): 27 inside, 8 at a corner."""

    def span(c, lo, hi):
        return F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1

    return (span(x, grid.x_min, grid.x_max) * span(y, grid.y_min, grid.y_max) * span(z, grid.z_min, grid.z_max)).cast("long")


def _cell_of_id(idx, grid: GridSpec) -> list:
    """x, y, z columns of cube cell number `idx` (0 to N - 1)."""
    per_x = grid.ny * grid.nz
    return [
        (F.lit(grid.x_min) + (idx / per_x).cast("int")).cast("int").alias("x"),
        (F.lit(grid.y_min) + ((idx % per_x) / grid.nz).cast("int")).cast("int").alias("y"),
        (F.lit(grid.z_min) + (idx % grid.nz)).cast("int").alias("z"),
    ]


def cube_cells(spark, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every cell of the study cube, as (x, y, z); N rows, generated by Spark."""
    return spark.range(grid.n_cells).select(*_cell_of_id(F.col("id"), grid))


def keyed_cube_cells(key_rows: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every cube cell once per row of `key_rows` (distinct keys): keys..., x, y, z.

    The few key rows would sit in one partition, so each key is first cut into
    its x slices (a few rows per key), the slices are dealt over up to nx
    partitions, and each slice then generates its y x z cells where it sits.
    No join is involved; the result is N x (number of keys) rows.
    """
    keys = key_rows.columns
    parts = max(1, min(grid.nx, key_rows.sparkSession.sparkContext.defaultParallelism))
    slices = key_rows.select(*keys, F.explode(F.sequence(F.lit(grid.x_min), F.lit(grid.x_max))).alias("x")).repartition(parts)
    per_slice = grid.ny * grid.nz
    ids = slices.select(*keys, "x", F.explode(F.sequence(F.lit(0), F.lit(per_slice - 1))).alias("_id"))
    return ids.select(
        *keys,
        F.col("x").cast("int").alias("x"),
        (F.lit(grid.y_min) + (F.col("_id") / grid.nz).cast("int")).cast("int").alias("y"),
        (F.lit(grid.z_min) + (F.col("_id") % grid.nz)).cast("int").alias("z"),
    )


def dense_neighborhood_sums(spark, counts: DataFrame, grid: GridSpec = DEFAULT_GRID, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per cube cell, occupied or not: trips_cnt, sum_neighbour_trips and num_neighbors.

    Empty cells are zero-valued members of every block they fall in, so
    num_neighbors is the block's size inside the cube. With `keys` (a month,
    say), every key present in the counts gets its own full cube.
    """
    sent = _scatter(counts, grid, keys)
    sums = sent.groupBy(*keys, "x", "y", "z").agg(
        F.sum("trips_cnt").alias("sum_neighbour_trips"),
        F.max(F.when(F.col("is_centre"), F.col("trips_cnt"))).alias("trips_cnt"),
    )
    cube = keyed_cube_cells(counts.select(*keys).distinct(), grid) if keys else cube_cells(spark, grid)
    joined = cube.join(sums, [*keys, "x", "y", "z"], "left")
    return joined.select(
        *keys,
        "x",
        "y",
        "z",
        F.coalesce("trips_cnt", F.lit(0).cast("long")).alias("trips_cnt"),
        F.coalesce("sum_neighbour_trips", F.lit(0).cast("long")).alias("sum_neighbour_trips"),
        block_size(grid, F.col("x"), F.col("y"), F.col("z")).alias("num_neighbors"),
    )
