"""Binned range join: pair points with the rectangles that contain them.

Spark has no range join, and a join on 'xmin <= lon <= xmax and ...' plans as
a nested loop that tests every point against every zone. Here both sides get
integer bin keys and meet in an equi-join:

* a point gets the bin (floor(lon / b), floor(lat / b));
* a zone is expanded to every bin between its lower and upper corners.

floor(v / b) never decreases as v grows, so a point inside a zone always lies
in one of its bins, and a point has one bin per level, so no pair repeats.
The containment test then runs on the few candidates of each bin.

Very large zones would expand to too many bins, so each zone picks the finest
of a few levels (bin widths b, 16b, 256b, ...) at which it covers at most
`max_bins_per_axis` bins; points get one key per level in use.

The zone side is broadcast when its bin count, measured before the join, is
within `broadcast_limit` rows; the trip side is then never shuffled, so a hot
point (one taxi stand holding a large share of all pickups) costs nothing
extra. Beyond that limit the join is a shuffle join on the bin key, with the
points of hot bins dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions import cell_index, with_rectangle

LEVEL_FACTOR = 16
MAX_LEVELS = 8
_EVERYWHERE = float("inf")


def parse_zones(zones: DataFrame, rect_col: str = "rectangle") -> DataFrame:
    """Add xmin, ymin, xmax, ymax and valid to zone rows; the text is kept as is.

    valid means the four bounds read and the corners are not inverted; an
    invalid zone matches no point.
    """
    out = with_rectangle(zones, rect_col)
    valid = F.coalesce((F.col("xmin") <= F.col("xmax")) & (F.col("ymin") <= F.col("ymax")), F.lit(False))
    return out.withColumn("valid", valid)


def _width(level: Column, bin_size: float) -> Column:
    return F.lit(bin_size) * F.pow(F.lit(float(LEVEL_FACTOR)), level.cast("double"))


def _with_level(zones: DataFrame, bin_size: float, max_bins_per_axis: int) -> DataFrame:
    """Valid zones with their bin level and bin ranges; level is null when no level fits.

    The level is the smallest k with the zone's larger side at most
    (max_bins_per_axis - 3) bins of width bin_size * 16^k, so it spans at most
    max_bins_per_axis bins on each axis even after rounding.
    """
    z = zones.where("valid")
    span = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    fit = F.lit(bin_size * (max_bins_per_axis - 3))
    level = F.when(span <= fit, F.lit(0)).otherwise(F.ceil(F.log(float(LEVEL_FACTOR), span / fit)).cast("int"))
    z = z.withColumn("level", F.when(level < MAX_LEVELS, level))
    w = _width(F.col("level"), bin_size)
    lim = F.lit(2147483647.0)
    z = z.withColumns(
        {
            "_qx0": F.col("xmin") / w,
            "_qx1": F.col("xmax") / w,
            "_qy0": F.col("ymin") / w,
            "_qy1": F.col("ymax") / w,
        }
    )
    fits = (F.abs("_qx0") < lim) & (F.abs("_qx1") < lim) & (F.abs("_qy0") < lim) & (F.abs("_qy1") < lim)
    z = z.withColumn("level", F.when(fits, F.col("level")))
    # Bin bounds only where a level fits: elsewhere they would overflow an int.
    binned = F.col("level").isNotNull()
    z = z.withColumns(
        {
            "bx0": F.when(binned, F.floor("_qx0").cast("int")),
            "bx1": F.when(binned, F.floor("_qx1").cast("int")),
            "by0": F.when(binned, F.floor("_qy0").cast("int")),
            "by1": F.when(binned, F.floor("_qy1").cast("int")),
        }
    )
    return z.drop("_qx0", "_qx1", "_qy0", "_qy1")


def zone_bins(zones: DataFrame, bin_size: float = 0.01, max_bins_per_axis: int = 64) -> DataFrame:
    """Valid zones expanded to (level, bx, by) bin keys, one row per bin.

    `whole` marks the bins between a zone's outermost ones: all their points lie inside it.
    """
    z = _with_level(zones, bin_size, max_bins_per_axis).where(F.col("level").isNotNull())
    z = z.withColumn("bx", F.explode(F.sequence("bx0", "bx1")))
    z = z.withColumn("by", F.explode(F.sequence("by0", "by1")))
    between = (F.col("bx") > F.col("bx0")) & (F.col("bx") < F.col("bx1")) & (F.col("by") > F.col("by0")) & (F.col("by") < F.col("by1"))
    return z.withColumn("whole", between).drop("bx0", "bx1", "by0", "by1")


def plan_zone_side(zones: DataFrame, bin_size: float = 0.01, max_bins_per_axis: int = 64) -> tuple[int, list[int], int]:
    """Measure the zone side in one small job: bin rows, levels in use, unbinnable zones."""
    z = _with_level(zones, bin_size, max_bins_per_axis)
    n = (F.col("bx1") - F.col("bx0") + 1).cast("long") * (F.col("by1") - F.col("by0") + 1).cast("long")
    row = z.agg(
        F.sum(F.when(F.col("level").isNotNull(), n)).alias("n"),
        F.bit_or(F.expr("shiftleft(1L, level)")).alias("levels"),
        F.count(F.when(F.col("level").isNull(), F.lit(1))).alias("rest"),
    ).first()
    mask = int(row["levels"] or 0)
    return int(row["n"] or 0), [lv for lv in range(MAX_LEVELS) if mask >> lv & 1], int(row["rest"] or 0)


def point_bins(points: DataFrame, levels: list[int], bin_size: float = 0.01, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Points with one (level, bx, by) key per level in use; points without lon/lat drop."""
    pts = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    keys = [
        F.struct(
            F.lit(lv).alias("level"),
            cell_index(F.col(lon), bin_size * LEVEL_FACTOR**lv).alias("bx"),
            cell_index(F.col(lat), bin_size * LEVEL_FACTOR**lv).alias("by"),
        )
        for lv in levels
    ]
    if len(keys) == 1:
        k = keys[0]
        return pts.withColumns({"level": k["level"], "bx": k["bx"], "by": k["by"]})
    pts = pts.withColumn("_k", F.explode(F.array(*keys)))
    return pts.withColumns({"level": F.col("_k.level"), "bx": F.col("_k.bx"), "by": F.col("_k.by")}).drop("_k")


def inside(lon: Column, lat: Column) -> Column:
    """Containment with edges included: xmin <= lon <= xmax and ymin <= lat <= ymax."""
    return (F.col("xmin") <= lon) & (lon <= F.col("xmax")) & (F.col("ymin") <= lat) & (lat <= F.col("ymax"))


def split_hot_bins(points: DataFrame, zones: DataFrame, task_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join by bin with a column `part` that deals the points of a hot bin over several tasks.

    A bin with more than `task_rows` points gets as many parts as it needs; its zones are
    repeated for each part. The points are counted by bin first. Hot bins are few, at most one for every `task_rows`
    points, and are broadcast.
    """
    place = ["level", "bx", "by"]
    parts = F.ceil(F.count(F.lit(1)) / task_rows).cast("int").alias("parts")
    hot = F.broadcast(points.groupBy(*place).agg(parts).where("parts > 1"))
    dealt = points.withColumn("_n", F.monotonically_increasing_id()).join(hot, place, "left")
    dealt = dealt.withColumn("part", F.coalesce(F.pmod(F.xxhash64("_n"), "parts"), F.lit(0)).cast("int")).drop("_n", "parts")
    last = F.coalesce(F.col("parts"), F.lit(1)) - 1
    return dealt, zones.join(hot, place, "left").withColumn("part", F.explode(F.sequence(F.lit(0), last))).drop("parts")


def range_join(
    points: DataFrame,
    zones: DataFrame,
    bin_size: float = 0.01,
    max_bins_per_axis: int = 64,
    broadcast_limit: int = 2_000_000,
    lon: str = "lon",
    lat: str = "lat",
    how: str = "inner",
    zone_plan: tuple[int, list[int], int] | None = None,
    task_rows: int = 5_000_000,
) -> DataFrame:
    """Every (zone row, point row) pair with the point inside the zone.

    With more zone bins than `broadcast_limit`, points and zones are shuffled by bin, and
    bins with more than `task_rows` points are split over several tasks.

    With how="left", points inside no zone are kept too, with null zone
    columns (a point may then also appear once per level without a match;
    count a zone column, not rows, to count matches).

    `zones` must carry the columns of `parse_zones`. Repeated zone rows and
    repeated point rows each give their own pairs. The result has the point
    columns followed by the zone columns. `zone_plan` is the result of
    `plan_zone_side` for these zones, when it is already known.

    Zones that no level can bin (absurdly wide, or with coordinates beyond
    any bin range) are still matched exactly, by a plain containment join of
    the points against just those zones.
    """
    total, levels, rest = zone_plan or plan_zone_side(zones, bin_size, max_bins_per_axis)
    out_cols = list(points.columns) + [c for c in zones.columns if c not in points.columns]
    zb = zone_bins(zones, bin_size, max_bins_per_axis)
    pb = point_bins(points, levels or [0], bin_size, lon, lat)
    if total <= broadcast_limit:
        pb, right = pb.withColumn("part", F.lit(0)), F.broadcast(zb.withColumn("part", F.lit(0)))
    else:
        pb, right = split_hot_bins(pb, zb, task_rows)
    if how == "left":
        cond = [*(pb[c] == right[c] for c in ("level", "bx", "by", "part")), inside(pb[lon], pb[lat])]
        joined = pb.join(right, cond, "left").select(*[pb[c] for c in points.columns], *[right[c] for c in out_cols if c not in points.columns])
    else:
        joined = pb.join(right, ["level", "bx", "by", "part"]).where(inside(F.col(lon), F.col(lat))).select(*out_cols)
    if rest:
        wide = _with_level(zones, bin_size, max_bins_per_axis).where(F.col("level").isNull()).select(*zones.columns)
        wide = F.broadcast(wide) if rest <= broadcast_limit else wide
        extra = points.join(wide, inside(F.col(lon), F.col(lat))).select(*out_cols)
        joined = joined.unionByName(extra)
    return joined


def overlap_pairs(zones: DataFrame, bin_size: float = 0.01, max_bins_per_axis: int = 64) -> DataFrame:
    """Pairs (rect_a < rect_b) of distinct zone texts whose rectangles touch or overlap.

    `zones` holds one row per text with parsed, non-inverted bounds. Each zone
    is expanded to bins at its own level (the left side) and at every coarser
    level in use (the right side). A pair is examined only in the bin that
    holds the lower-left corner of the two rectangles' intersection, at the
    coarser of their two levels, so every overlapping pair is produced exactly
    once and no distinct step is needed.
    """
    z = zones.withColumn("valid", F.lit(True))
    in_use = {r["level"] for r in _with_level(z, bin_size, max_bins_per_axis).select("level").distinct().collect()}
    levels = sorted(in_use - {None})
    leveled = _with_level(z, bin_size, max_bins_per_axis).where(F.col("level").isNotNull()).drop("bx0", "bx1", "by0", "by1")
    own = leveled.withColumn("at", F.col("level"))
    coarser = leveled.withColumn("at", F.explode(F.array(*[F.lit(lv) for lv in levels]).cast("array<int>"))).where(F.col("at") >= F.col("level"))

    def expand(df: DataFrame) -> DataFrame:
        w = _width(F.col("at"), bin_size)
        df = df.withColumn("bx", F.explode(F.sequence(F.floor(F.col("xmin") / w).cast("int"), F.floor(F.col("xmax") / w).cast("int"))))
        return df.withColumn("by", F.explode(F.sequence(F.floor(F.col("ymin") / w).cast("int"), F.floor(F.col("ymax") / w).cast("int"))))

    left = expand(own).select(*[F.col(c).alias(f"l_{c}") for c in ("rectangle", "xmin", "ymin", "xmax", "ymax", "level", "at", "bx", "by")])
    right = expand(coarser).select(*[F.col(c).alias(f"r_{c}") for c in ("rectangle", "xmin", "ymin", "xmax", "ymax", "level", "at", "bx", "by")])
    cond = [left["l_at"] == right["r_at"], left["l_bx"] == right["r_bx"], left["l_by"] == right["r_by"]]
    cand = left.join(right, cond)
    w = _width(F.col("l_at"), bin_size)
    corner_bx = F.floor(F.greatest("l_xmin", "r_xmin") / w).cast("int")
    corner_by = F.floor(F.greatest("l_ymin", "r_ymin") / w).cast("int")
    keep = (
        (F.col("l_rectangle") != F.col("r_rectangle"))
        & ((F.col("l_level") > F.col("r_level")) | (F.col("l_rectangle") < F.col("r_rectangle")))
        & (F.col("l_xmin") <= F.col("r_xmax"))
        & (F.col("r_xmin") <= F.col("l_xmax"))
        & (F.col("l_ymin") <= F.col("r_ymax"))
        & (F.col("r_ymin") <= F.col("l_ymax"))
        & (F.col("l_bx") == corner_bx)
        & (F.col("l_by") == corner_by)
    )
    names = F.least("l_rectangle", "r_rectangle").alias("rect_a"), F.greatest("l_rectangle", "r_rectangle").alias("rect_b")
    pairs = cand.where(keep).select(*names)
    if None not in in_use:
        return pairs
    # The rare zones too wide or too far off for any level are compared with every zone.
    bounds = ["rectangle", "xmin", "ymin", "xmax", "ymax"]
    off = _with_level(z, bin_size, max_bins_per_axis).where(F.col("level").isNull()).select(*[F.col(c).alias(f"l_{c}") for c in bounds])
    overlap = (
        (F.col("l_rectangle") != F.col("r_rectangle"))
        & (F.col("l_xmin") <= F.col("r_xmax"))
        & (F.col("r_xmin") <= F.col("l_xmax"))
        & (F.col("l_ymin") <= F.col("r_ymax"))
        & (F.col("r_ymin") <= F.col("l_ymax"))
    )
    return pairs.unionByName(z.select(*[F.col(c).alias(f"r_{c}") for c in bounds]).join(off, overlap).select(*names).distinct())


def containing_zones(
    points: DataFrame,
    zones: DataFrame,
    bin_size: float = 0.01,
    max_bins_per_axis: int = 64,
    broadcast_limit: int = 2_000_000,
    lon: str = "lon",
    lat: str = "lat",
    out: str = "zones",
) -> DataFrame:
    """Add column `out`: the texts of the zones containing each point (an array, maybe empty).

    Every point row is kept, once. The zones are grouped per bin into a
    lookup (bin -> zones covering it), joined to the points by bin, and the
    containment test runs on the short list inside each row, so no point row
    is regrouped or shuffled when the lookup is broadcast. Points without a
    location get an empty array.
    """
    total, levels, rest = plan_zone_side(zones, bin_size, max_bins_per_axis)
    levels = levels or [0]
    zb = zone_bins(zones, bin_size, max_bins_per_axis)
    entry = F.struct("rectangle", "xmin", "ymin", "xmax", "ymax")
    lookup = zb.groupBy("level", "bx", "by").agg(F.collect_list(entry).alias("_cands"))
    right = F.broadcast(lookup) if total <= broadcast_limit else lookup
    df = points.withColumn(out, F.array().cast("array<string>"))
    p = F.col(lon)
    q = F.col(lat)

    def hits(cands):
        inside_zone = F.filter(cands, lambda z: (z["xmin"] <= p) & (p <= z["xmax"]) & (z["ymin"] <= q) & (q <= z["ymax"]))
        return F.transform(inside_zone, lambda z: z["rectangle"])

    for lv in levels:
        width = bin_size * LEVEL_FACTOR**lv
        keyed = df.withColumns(
            {"_level": F.lit(lv), "_bx": cell_index(p, width), "_by": cell_index(q, width)}
        )
        r = right.where(F.col("level") == lv).select(
            F.col("level").alias("_level"), F.col("bx").alias("_bx"), F.col("by").alias("_by"), "_cands"
        )
        joined = keyed.join(r, ["_level", "_bx", "_by"], "left")
        found = F.coalesce(hits(F.col("_cands")), F.array().cast("array<string>"))
        df = joined.withColumn(out, F.concat(F.col(out), found)).drop("_level", "_bx", "_by", "_cands")
    if rest:
        wide = _with_level(zones, bin_size, max_bins_per_axis).where(F.col("level").isNull())
        wide_list = wide.agg(F.collect_list(entry).alias("_wide")).scalar()
        df = df.withColumn(out, F.concat(F.col(out), hits(wide_list)))
    return df


def _count_by_bin(points: DataFrame, zones: DataFrame, levels: list[int], keys: tuple[str, ...], bin_size: float, max_bins_per_axis: int) -> DataFrame:
    """(rectangle, keys..., hotness) for zones that fit a bin level and are few enough to broadcast.

    Points in a bin that lies wholly in some zones are counted once, for the bin; the
    zones then add up their bins. Only at its edge is a zone compared with single points.
    Both counts come from one pass: a bin inside zones joins like one more zone without
    bounds, whose text is null.
    """
    place = ["level", "bx", "by"]
    bins = zone_bins(zones.select("rectangle", "xmin", "ymin", "xmax", "ymax", "valid"), bin_size, max_bins_per_axis)
    whole = bins.where("whole").select(*place, F.col("rectangle").alias("around"))
    bounds = {"xmin": -_EVERYWHERE, "ymin": -_EVERYWHERE, "xmax": _EVERYWHERE, "ymax": _EVERYWHERE}
    unbounded = whole.select(*place).distinct().select(*place, F.lit(None).cast("string").alias("rectangle"), *(F.lit(v).alias(k) for k, v in bounds.items()))
    edges = bins.where("not whole").select(*unbounded.columns)
    met = point_bins(points, levels, bin_size).join(F.broadcast(edges.unionByName(unbounded)), place).where(inside(F.col("lon"), F.col("lat")))
    of_bin = [F.when(F.col("rectangle").isNull(), F.col(c)).alias(c) for c in place]
    counts = met.groupBy("rectangle", *of_bin, *keys).agg(F.count(F.lit(1)).alias("n"))
    spread_out = counts.join(F.broadcast(whole), place, "left")
    return spread_out.groupBy(F.coalesce("rectangle", "around").alias("rectangle"), *keys).agg(F.sum("n").alias("hotness"))


def count_points_in_zones(
    points: DataFrame,
    zones: DataFrame,
    keys: tuple[str, ...] = (),
    bin_size: float = 0.0025,
    max_bins_per_axis: int = 64,
    broadcast_limit: int = 2_000_000,
) -> DataFrame:
    """(rectangle, keys..., hotness): matching (zone row, point row) pairs per zone text.

    With a broadcast zone side, points are counted where they are read, by whole bins
    inside the zones (see `_count_by_bin`).
    Otherwise the points are first folded to distinct (lon, lat, keys) with a
    weight, so a location holding a large share of all points (a taxi stand)
    is one row in the shuffle join, and the weights are summed.
    """
    plan = plan_zone_side(zones, bin_size, max_bins_per_axis)
    pts = points.select("lon", "lat", *keys)
    if plan[0] <= broadcast_limit:
        counts = _count_by_bin(pts, zones, plan[1] or [0], keys, bin_size, max_bins_per_axis)
        if not plan[2]:
            return counts
        wide = _with_level(zones, bin_size, max_bins_per_axis).where(F.col("level").isNull())
        met = pts.join(F.broadcast(wide) if plan[2] <= broadcast_limit else wide, inside(F.col("lon"), F.col("lat")))
        return counts.unionByName(met.groupBy("rectangle", *keys).agg(F.count(F.lit(1)).alias("hotness")))
    folded = pts.where(F.col("lon").isNotNull()).groupBy("lon", "lat", *keys).agg(F.count(F.lit(1)).alias("_w"))
    pairs = range_join(folded, zones, bin_size, max_bins_per_axis, broadcast_limit, zone_plan=plan)
    return pairs.groupBy("rectangle", *keys).agg(F.sum("_w").alias("hotness"))
