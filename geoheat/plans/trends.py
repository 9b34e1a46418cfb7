"""Change over time: emerging hot spots and next-day demand."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators.grid import DEFAULT_GRID, GridSpec, with_pickup
from geoheat.plans.cells import dense_gi_scores
from geoheat.functions import cell_index
from geoheat.sources import read_trips

HOT = 1.96
PERSISTENT_SHARE = 0.9


def mann_kendall_z(series: F.Column) -> F.Column:
    """Mann-Kendall trend z-score of an array of doubles in time order (no tie correction).

    S counts rising minus falling pairs; var(S) = n(n-1)(2n+5)/18 and
    z = (S - sign(S)) / sqrt(var(S)).
    """
    n = F.size(series)
    idx = F.sequence(F.lit(0), n - 1)
    s = F.aggregate(
        idx,
        F.lit(0).cast("long"),
        lambda acc, i: acc
        + F.aggregate(
            F.slice(series, i + 2, n),
            F.lit(0).cast("long"),
            lambda a, v: a + F.signum(v - F.get(series, i)).cast("long"),
        ),
    )
    var = n.cast("double") * (n - 1) * (n * 2 + 5) / 18.0
    return F.when(var > 0, (s - F.signum(s)) / F.sqrt(var))


@dataclass(frozen=True)
class DatesGrid(GridSpec):
    """The study area over consecutive calendar dates, numbered from 1."""

    days: int = 91

    @property
    def z_max(self) -> int:
        return self.days


def classify_series(series: DataFrame) -> DataFrame:
    """Add hot_steps, last_g, trend_z and category to rows with `g`, a location's Gi* scores in time order.

    With hot = g >= 1.96 and the trend the Mann-Kendall z of the series:

    * new: hot at the last step and at no earlier one;
    * intensifying: hot at the last step and before, with a rising trend (z >= 1.96);
    * fading: hot before, and by now not hot or with a falling trend (z <= -1.96);
    * persistent: hot at the last step and in at least 90% of all, without a trend;
    * sporadic: hot at the last step and at some others.

    Locations that are never hot are left out.
    """
    hot = F.filter("g", lambda g: g >= HOT)
    series = series.withColumns({"hot_steps": F.size(hot).cast("long"), "last_g": F.element_at("g", -1)}).where("hot_steps > 0")
    series = series.withColumn("trend_z", mann_kendall_z(F.col("g")))
    category = (
        F.when(F.col("last_g") < HOT, "fading")
        .when(F.col("hot_steps") == 1, "new")
        .when(F.col("trend_z") >= HOT, "intensifying")
        .when(F.col("trend_z") <= -HOT, "fading")
        .when(F.col("hot_steps") >= PERSISTENT_SHARE * F.size("g"), "persistent")
        .otherwise("sporadic")
    )
    return series.withColumn("category", category)


def emerging_hot_spots(spark: SparkSession, folder: str, days: int = 91) -> DataFrame:
    """Classify grid locations by the trend of their Gi* over the last `days` calendar dates.

    The dates end with that of the last pickup received on time. Each date's score is the
    textbook Gi* of a location's 3 x 3 cells over that date and its neighbours, a window
    that slides along the dates; empty cells count 0. See `classify_series` for the
    categories. A location's series holds one value per date.
    Columns: x, y, category, hot_steps, last_g, trend_z.
    """
    grid, trips = DatesGrid(days=days), read_trips(spark, folder)
    last = last_on_time_date(trips)
    located = with_pickup(trips).select(cell_index(F.col("lon"), grid.step).alias("x"), cell_index(F.col("lat"), grid.step).alias("y"), "pickup_ts")
    dated = located.withColumn("z", F.date_diff(F.to_date("pickup_ts"), F.lit(last).cast("date")) + days)
    scored = dense_gi_scores(spark, dated.where(grid.in_cube(F.col("x"), F.col("y"), F.col("z"))), grid)
    in_order = F.array_sort(F.collect_list(F.struct("z", F.coalesce("g_score", F.lit(0.0)).alias("g"))))
    series = scored.groupBy("x", "y").agg(F.transform(in_order, lambda s: s["g"]).alias("g"))
    return classify_series(series).select("x", "y", "category", "hot_steps", "last_g", "trend_z")


RECENT_DAYS = 7
SEASONAL_WEEKS = 4


def daily_location_counts(trips: DataFrame) -> DataFrame:
    """Trips per (x, y) location of the study area and pickup date."""
    grid = DEFAULT_GRID
    parsed = with_pickup(trips)
    loc = parsed.select(
        cell_index(F.col("lon"), grid.step).alias("x"),
        cell_index(F.col("lat"), grid.step).alias("y"),
        F.to_date("pickup_ts").alias("pickup_date"),
    )
    loc = loc.where(F.col("pickup_date").isNotNull() & grid.in_area(F.col("x"), F.col("y")))
    return loc.groupBy("x", "y", "pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def forecast_next_day(daily: DataFrame, target: F.Column) -> DataFrame:
    """Forecast of trips on date `target` per location from the days before it.

    forecast = 0.5 * (mean over the last 7 days) + 0.5 * (mean over the same
    weekday in the last 4 weeks), days without trips counting 0. It is one
    aggregation over the last 28 days of counts.
    """
    past = daily.where((F.col("pickup_date") < target) & (F.col("pickup_date") >= F.date_sub(target, 7 * SEASONAL_WEEKS)))
    recent = F.sum(F.when(F.col("pickup_date") >= F.date_sub(target, RECENT_DAYS), F.col("trips")).otherwise(0)) / RECENT_DAYS
    weekday = F.sum(F.when(F.dayofweek("pickup_date") == F.dayofweek(target), F.col("trips")).otherwise(0)) / SEASONAL_WEEKS
    agg = past.groupBy("x", "y").agg((0.5 * recent + 0.5 * weekday).alias("forecast_trips"))
    return agg.withColumn("forecast_date", target)


def last_on_time_date(trips: DataFrame) -> datetime.date | None:
    """Date of the last pickup among rows received 0 to 48 hours after their pickup."""
    delay = F.col("received_at") - F.col("pickup_ts")
    on_time = delay.between(F.expr("interval '0' hour"), F.expr("interval '48' hour"))
    return with_pickup(trips).where(on_time).agg(F.max(F.to_date("pickup_ts"))).first()[0]


def cell_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day trips per grid location, for the day after the last on-time pickup.

    On time is a row received 0 to 48 hours after its pickup. So neither a pickup
    time in a wrong far-off year nor rows that trickle in long after the last real
    pickup can move the day; only pickups in the four weeks before it feed the
    forecast.
    Columns: x, y, forecast_date, forecast_trips.
    """
    trips = read_trips(spark, folder)
    last = last_on_time_date(trips)
    if last is None:
        return spark.createDataFrame([], "x int, y int, forecast_date date, forecast_trips double")
    target = F.date_add(F.lit(last), 1)
    return forecast_next_day(daily_location_counts(trips), target).select("x", "y", "forecast_date", "forecast_trips")
