"""The space-time grid: cell assignment, per-cell counts and global moments.

A cell is an integer triple (x, y, z): x = floor(lon / step), y = floor(lat /
step) and z = a time step of the pickup (day of month by default). The study
cube bounds the indices; everything outside it is dropped before any
statistic, so outside trips are never anyone's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions import cell_index, with_point
from geoheat.session import ensure_checkpoint_dir

DAY_OF_MONTH = "day_of_month"
DAY_OF_YEAR = "day_of_year"


@dataclass(frozen=True)
class GridSpec:
    """A regular longitude x latitude x time grid and its study cube.

    Bounds are inclusive integer cell indices. The defaults are 0.01-degree
    cells over x in [-7450, -7370], y in [4050, 4090] and days 1..31 of the
    month: 81 x 41 x 31 = 102,951 cells.
    """

    step: float = 0.01
    x_min: int = -7450
    x_max: int = -7370
    y_min: int = 4050
    y_max: int = 4090
    time_axis: str = DAY_OF_MONTH

    @property
    def z_min(self) -> int:
        return 1

    @property
    def z_max(self) -> int:
        return 366 if self.time_axis == DAY_OF_YEAR else 31

    @property
    def nx(self) -> int:
        return self.x_max - self.x_min + 1

    @property
    def ny(self) -> int:
        return self.y_max - self.y_min + 1

    @property
    def nz(self) -> int:
        return self.z_max - self.z_min + 1

    @property
    def n_cells(self) -> int:
        return self.nx * self.ny * self.nz

    def time_step(self, ts: Column) -> Column:
        if self.time_axis == DAY_OF_YEAR:
            return F.dayofyear(ts)
        return F.dayofmonth(ts)

    def in_area(self, x: Column, y: Column) -> Column:
        return x.between(self.x_min, self.x_max) & y.between(self.y_min, self.y_max)

    def in_cube(self, x: Column, y: Column, z: Column) -> Column:
        return self.in_area(x, y) & z.between(self.z_min, self.z_max)

    def cell_id(self, x: Column, y: Column, z: Column) -> Column:
        """One bigint per cell, ordered like (x, y, z)."""
        return (
            (x - F.lit(self.x_min)).cast("long") * F.lit(self.ny * self.nz)
            + (y - F.lit(self.y_min)).cast("long") * F.lit(self.nz)
            + (z - F.lit(self.z_min)).cast("long")
        )


DEFAULT_GRID = GridSpec()
DAY_OF_YEAR_GRID = GridSpec(time_axis=DAY_OF_YEAR)
# The same study area with cells twice as wide: 41 x 21 x 31 = 26,691 cells.
COARSE_GRID = GridSpec(step=0.02, x_min=-3725, x_max=-3685, y_min=2025, y_max=2045)


def with_pickup(df: DataFrame, point_col: str = "pickup_point", time_col: str = "pickup_time") -> DataFrame:
    """Add parsed lon, lat and pickup_ts columns from point and time text."""
    return with_point(df, point_col, times={"pickup_ts": time_col})


def assign_cells(df: DataFrame, grid: GridSpec = DEFAULT_GRID, lon: str = "lon", lat: str = "lat", ts: str = "pickup_ts") -> DataFrame:
    """Add x, y, z and keep the rows whose cell lies in the study cube.

    Rows without a point or a time have null indices and are dropped.
    """
    x = cell_index(F.col(lon), grid.step)
    y = cell_index(F.col(lat), grid.step)
    z = grid.time_step(F.col(ts))
    out = df.withColumns({"x": x, "y": y, "z": z})
    return out.where(grid.in_cube(F.col("x"), F.col("y"), F.col("z")))


def trip_cells(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, point_col: str = "pickup_point", time_col: str = "pickup_time") -> DataFrame:
    """Parse point and time text and keep trips inside the cube, with x, y, z."""
    return assign_cells(with_pickup(trips, point_col, time_col), grid)


def count_by_cell(cells: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Trips per occupied cell: (keys..., x, y, z, trips_cnt).

    The aggregation is partial on the map side, so a cell holding a large share
    of all rows costs one row per input partition in the shuffle.
    """
    return cells.groupBy(*keys, "x", "y", "z").agg(F.count(F.lit(1)).alias("trips_cnt"))


def settle_counts(counts: DataFrame) -> DataFrame:
    """Checkpoint per-cell counts, which the cube bounds to at most N rows per key.

    Gi* uses the counts twice (moments and neighbourhood sums). Writing the few
    rows once to the reliable checkpoint folder means the trips are scanned
    once, and a lost executor later in the job never re-reads them.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    return counts.checkpoint()


def cell_moments(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean and population standard deviation of trips over all cube cells.

    Empty cells count as zeros: mean = sum(c) / N and
    std = sqrt(sum(c^2) / N - mean^2), clamped at 0. The squares are summed as
    decimal(38,0), so a cell holding billions of trips cannot overflow.
    With `keys`, one row per key group; with none, exactly one row.
    """
    n = F.lit(grid.n_cells).cast("long")
    sq = F.col("trips_cnt").cast("decimal(38,0)") * F.col("trips_cnt").cast("decimal(38,0)")
    if keys:
        agg = counts.groupBy(*keys).agg(
            F.sum("trips_cnt").alias("sum_x"), F.sum(sq).alias("sum_sq")
        )
    else:
        agg = counts.agg(
            F.coalesce(F.sum("trips_cnt"), F.lit(0).cast("long")).alias("sum_x"),
            F.coalesce(F.sum(sq), F.lit(0).cast("decimal(38,0)")).alias("sum_sq"),
        )
    n_d = n.cast("double")
    mean = F.col("sum_x").cast("double") / n_d
    var = F.col("sum_sq").cast("double") / n_d - mean * mean
    return agg.select(
        *keys,
        n.alias("n_cells"),
        F.col("sum_x"),
        F.col("sum_sq").try_cast("long").alias("sum_sq_x"),
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"),
    )
