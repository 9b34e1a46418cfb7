"""Space-time scan: areas and spells, of varying size and length, with more pickups than place and date explain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions import cell_index
from geoheat.operators.dedupe import latest_values
from geoheat.operators.grid import DEFAULT_GRID, GridSpec, settle_counts, with_pickup
from geoheat.sources import read_trips

#: The longest side of a window in cells, its most days, and the windows reported.
MAX_SIDE, MAX_DAYS, TOP_WINDOWS = 5, 7, 50
#: Windows read at a time, best first, while looking for some that share nothing.
BATCH = 10_000
SQUARE = ("side", "x", "y")
BEST_FIRST = (F.desc, "score"), (F.asc, "side"), (F.asc, "days"), (F.asc, "day"), (F.asc, "x"), (F.asc, "y")


def in_squares(counts: DataFrame, grid: GridSpec, max_side: int) -> DataFrame:
    """Counts (day, x, y, trips) summed over every square of cells in the study area, by day."""

    def lowest(at: str, low: int, high: int):
        return F.explode(F.sequence(F.greatest(F.lit(low), F.col(at) - F.col("side") + 1), F.least(F.col(at), F.lit(high + 1) - F.col("side")))).alias(at)

    sides = counts.withColumn("side", F.explode(F.sequence(F.lit(1), F.lit(max_side))))
    columns = sides.select("day", "side", "y", "trips", lowest("x", grid.x_min, grid.x_max)).groupBy("day", "side", "x", "y").agg(F.sum("trips").alias("trips"))
    return columns.select("day", "side", "x", "trips", lowest("y", grid.y_min, grid.y_max)).groupBy(*SQUARE, "day").agg(F.sum("trips").alias("trips"))


def score_windows(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, max_side: int = MAX_SIDE, max_days: int = MAX_DAYS) -> DataFrame:
    """Every square over successive days with more trips than expected, and its log-likelihood ratio.

    Windows whose first or last day has no trip in the square are left out: without that
    day they hold as much and expect no more, so they never rank first among those that overlap.
    """
    lengths = range(1, max_days + 1)
    square = Window.partitionBy(*SQUARE)

    def span(days: int):
        within = square.orderBy("day").rangeBetween(0, days - 1)
        return F.struct(F.lit(days).alias("days"), F.sum("trips").over(within).alias("trips"), F.max("day").over(within).alias("last"))

    windows = in_squares(counts, grid, max_side).select(*SQUARE, "day", F.sum("trips").over(square).alias("in_square"), F.array(*map(span, lengths)).alias("spans"))
    windows = windows.select(*SQUARE, "day", "in_square", F.inline("spans")).where("last = day + days - 1").drop("last")
    starts = F.array(*(F.struct((F.col("day") - back).alias("day"), F.lit(days).alias("days")) for days in lengths for back in range(days)))
    on_days = counts.select("trips", F.inline(starts)).groupBy("day", "days").agg(F.sum("trips").alias("on_days"))
    total = counts.agg(F.sum("trips").cast("double").alias("total"))
    expected = F.col("in_square").cast("double") * F.col("on_days") / F.col("total")
    found = windows.join(on_days, ["day", "days"]).join(F.broadcast(total)).withColumn("expected", expected).where("trips > expected")
    others = F.col("total") - F.col("trips")
    outside = F.when(others > 0, others * F.ln(others / (F.col("total") - F.col("expected")))).otherwise(0.0)
    return found.select(*SQUARE, "day", "days", "trips", "expected", F.round(F.col("trips") * F.ln(F.col("trips") / F.col("expected")) + outside, 6).alias("score"))


def share_a_cell(a: Row, b: Row) -> bool:
    """Whether two windows have a cell on a day in common."""
    return all(a[at] < b[at] + b[size] and b[at] < a[at] + a[size] for at, size in (("x", "side"), ("y", "side"), ("day", "days")))


def best_apart(windows: DataFrame, k: int, batch: int = BATCH) -> list[Row]:
    """The k best windows of which none shares a cell on a day with a better one.

    Windows come to the driver in batches, best first; those that meet a chosen one are
    left out of the next batch, so each batch gives at least one more.
    """
    chosen: list[Row] = []
    order = [way(column) for way, column in BEST_FIRST]
    while True:
        found = windows.orderBy(*order).limit(batch).collect()
        for window in found:
            if len(chosen) < k and not any(share_a_cell(window, c) for c in chosen):
                chosen.append(window)
        if len(chosen) == k or len(found) < batch:
            return chosen
        meets = (
            reduce(lambda a, b: a & b, ((F.col(at) < c[at] + c[size]) & (F.col(at) + F.col(size) > c[at]) for at, size in (("x", "side"), ("y", "side"), ("day", "days"))))
            for c in chosen
        )
        windows = windows.where(~reduce(lambda a, b: a | b, meets))


def scan_counts(counts: DataFrame, k: int = TOP_WINDOWS, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The k windows that most exceed what place and date alone explain, from counts (day, x, y, trips).

    `day` counts days from 1970-01-01. No reported window shares a cell on a day with a better one.
    """
    spark = counts.sparkSession
    chosen = best_apart(settle_counts(score_windows(counts, grid)), k)
    rows = [(i, w["x"], w["y"], w["side"], w["day"], w["days"], w["trips"], w["expected"], w["score"]) for i, w in enumerate(chosen, 1)]
    found = spark.createDataFrame(rows, "rank int, x int, y int, side int, day int, days int, trips long, expected double, score double")
    return found.select("rank", "x", "y", "side", F.date_from_unix_date("day").alias("first_date"), "days", "trips", "expected", "score")


def space_time_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The areas and spells with unusually many pickups, however large or long, up to five cells and a week."""
    grid = DEFAULT_GRID
    placed = with_pickup(read_trips(spark, folder)).select(
        "trip_id", "received_at", F.unix_date(F.to_date("pickup_ts")).alias("day"), cell_index(F.col("lon"), grid.step).alias("x"), cell_index(F.col("lat"), grid.step).alias("y")
    )
    latest = latest_values(placed, "day", "x", "y").where("day is not null").where(grid.in_area(F.col("x"), F.col("y")))
    return scan_counts(settle_counts(latest.groupBy("day", "x", "y").agg(F.count(F.lit(1)).alias("trips"))))
