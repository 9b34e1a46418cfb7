"""Nearest rectangles: for each point the closest zone, however far away.

Points are gathered into small patches, and each patch looks for the zones that can be
nearest to any of its points. A point then compares only the zones of its patch, so the
search costs as much as there are places, not points, and no point meets all zones.

For that search, zones are grouped by their centres into ever coarser grid squares, each
with the box that bounds its zones. Every patch starts at the coarsest squares and goes
down level by level. A square's box gives the least and the most distance at which it
holds a zone, so squares farther than the nearest one's farthest side drop out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.session import ensure_checkpoint_dir

#: Width of the finest squares in degrees, and how often their side can be multiplied by 16.
FINEST, LEVELS = 0.01 / 256, 16
#: A coarser level is used only if it has at most this fraction of the squares of the next.
SPARSER = 1 / 16
#: Width of a patch of points in degrees.
PATCH = 0.005

BOUNDS = ("xmin", "ymin", "xmax", "ymax")
#: The bounds of a patch's own points.
EDGES = ("west", "south", "east", "north")


def distance(lon: Column, lat: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Distance in degrees from a point to a rectangle, 0 inside."""
    dx = F.greatest(xmin - lon, lon - xmax, F.lit(0.0))
    dy = F.greatest(ymin - lat, lat - ymax, F.lit(0.0))
    return F.sqrt(dx * dx + dy * dy)


def _least() -> Column:
    """The least distance between a patch's points and a rectangle."""
    dx = F.greatest(F.col("xmin") - F.col("east"), F.col("west") - F.col("xmax"), F.lit(0.0))
    dy = F.greatest(F.col("ymin") - F.col("north"), F.col("south") - F.col("ymax"), F.lit(0.0))
    return F.sqrt(dx * dx + dy * dy)


def _most(of_zone: bool) -> Column:
    """The most that a patch's points can be away from a zone, or from any zone between the given bounds."""
    if of_zone:
        dx = F.greatest(F.col("xmin") - F.col("west"), F.col("east") - F.col("xmax"), F.lit(0.0))
        dy = F.greatest(F.col("ymin") - F.col("south"), F.col("north") - F.col("ymax"), F.lit(0.0))
    else:
        dx = F.greatest(F.col("xmax") - F.col("west"), F.col("east") - F.col("xmin"))
        dy = F.greatest(F.col("ymax") - F.col("south"), F.col("north") - F.col("ymin"))
    return F.sqrt(dx * dx + dy * dy)


def _index(value: Column, width: float) -> Column:
    """The number of the grid square that holds a coordinate; far-off ones share the outermost."""
    return F.floor(F.greatest(F.least(value / width, F.lit(2.0**62)), F.lit(-(2.0**62))))


def _square(level: int) -> Column:
    return F.struct(F.shiftright("_cx", 4 * level).alias("i"), F.shiftright("_cy", 4 * level).alias("j"))


def _levels(zones: DataFrame) -> tuple[int, list[int]]:
    """The number of zones and the levels worth stopping at, coarsest first, by rough numbers of squares; one small job."""
    *sizes, n = zones.agg(*(F.approx_count_distinct(_square(k)) for k in range(LEVELS)), F.count(F.lit(1))).first()
    chosen, size = [], n
    for level in range(LEVELS):
        if 1 < sizes[level] <= size * SPARSER:
            chosen.insert(0, level)
            size = sizes[level]
    return n, chosen


def zones_near(patches: DataFrame, zones: DataFrame, broadcast_limit: int = 2_000_000) -> DataFrame:
    """(px, py, near): for each patch the zones that can be nearest to one of its points, with their bounds.

    `patches` has px, py and EDGES; `zones` has the columns of `parse_zones`. A level is
    broadcast up to `broadcast_limit` zones and joined by shuffling beyond.
    """
    leaves = zones.where("valid").select("rectangle", *BOUNDS).dropDuplicates(["rectangle"])
    middle = [F.col(low) / 2 + F.col(high) / 2 for low, high in (("xmin", "xmax"), ("ymin", "ymax"))]
    leaves = leaves.withColumns({"_cx": _index(middle[0], FINEST), "_cy": _index(middle[1], FINEST)})
    n, levels = _levels(leaves)
    small = n <= broadcast_limit
    known = ["px", "py", *EDGES]
    of_patch = Window.partitionBy("px", "py")

    def step(found: DataFrame, level: int | None, above: int | None) -> DataFrame:
        """Replace each square by those of the next level inside it (by its zones at last) and drop what is too far."""
        parent = (F.lit(0) if above is None else _square(above)).alias("_parent")
        if level is None:
            below = leaves.select(parent, "rectangle", *BOUNDS)
        else:
            box = [F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")]
            below = leaves.groupBy(parent, _square(level).alias("_square")).agg(*box)
        met = found.join(F.broadcast(below) if small else below, F.col("_at") == F.col("_parent"))
        near = met.withColumns({"_near": _least(), "_bound": F.min(_most(level is None)).over(of_patch)}).where("_near <= _bound")
        return near.select("px", "py", "rectangle", *BOUNDS) if level is None else near.select(*known, F.col("_square").alias("_at"))

    start = patches.select(*known, F.lit(0).alias("_at"))
    last = reduce(lambda found, pair: step(found, *pair), zip([*levels, None], [None, *levels]), start)
    return last.groupBy("px", "py").agg(F.collect_list(F.struct("rectangle", *BOUNDS)).alias("near"))


def patches_of(located: DataFrame) -> DataFrame:
    """The patches of points that have px and py, each with the bounds of its points."""
    edges = [F.min("lon"), F.min("lat"), F.max("lon"), F.max("lat")]
    return located.groupBy("px", "py").agg(*(e.alias(name) for e, name in zip(edges, EDGES)))


def nearest_zone(points: DataFrame, zones: DataFrame, broadcast_limit: int = 2_000_000) -> DataFrame:
    """The rows of `points` with `rectangle` and `distance` of their nearest zone; ties go to the smaller text.

    `points` has lon and lat, never null. `zones` has the columns of `parse_zones`; invalid
    ones take no part. Without a valid zone there are no rows. See `zones_near` for
    `broadcast_limit`. The points are written once, since they are read twice.
    """
    ensure_checkpoint_dir(points.sparkSession)
    located = points.withColumns({"px": _index(F.col("lon"), PATCH), "py": _index(F.col("lat"), PATCH)}).checkpoint()
    met = located.join(zones_near(patches_of(located), zones, broadcast_limit), ["px", "py"])
    away = F.transform("near", lambda z: F.struct(distance(F.col("lon"), F.col("lat"), *(z[b] for b in BOUNDS)).alias("distance"), z["rectangle"].alias("rectangle")))
    return met.withColumn("_best", F.array_min(away)).select(*points.columns, "_best.rectangle", "_best.distance")
