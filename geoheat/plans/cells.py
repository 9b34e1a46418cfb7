"""Hot-cell jobs: parsing, cell counts, moments, neighbourhoods and Gi* rankings.

Every job takes a SparkSession and the folder holding the tables, and returns
a DataFrame; nothing is collected. The main analysis reads the trips once:
both uses of the per-cell counts (moments and neighbourhood sums) share one
exchange in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions import parse_time, with_point
from geoheat.operators.dedupe import latest_values
from geoheat.operators.gistar import score_gi_star, top_k
from geoheat.operators.grid import (
    COARSE_GRID,
    DAY_OF_YEAR_GRID,
    DEFAULT_GRID,
    GridSpec,
    assign_cells,
    cell_moments,
    count_by_cell,
    settle_counts,
    trip_cells as assign_trip_cells,
    with_pickup,
)
from geoheat.operators.neighbours import dense_neighborhood_sums, neighborhood_sums
from geoheat.plans import reference_sql as R
from geoheat.sources import read_trips

TOP_K = 50


def gi_scores(cells: DataFrame, grid: GridSpec = DEFAULT_GRID, include_self: bool = True, keys: tuple[str, ...] = ()) -> DataFrame:
    """Gi* of every occupied cell of `cells` (rows with x, y, z and any `keys`).

    Columns: keys..., x, y, z, trips_cnt, sum_neighbour_trips, num_neighbors, g_score.
    """
    return gi_from_counts(settle_counts(count_by_cell(cells, keys)), grid, include_self, keys)


def gi_from_counts(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, include_self: bool = True, keys: tuple[str, ...] = ()) -> DataFrame:
    """Gi* of every occupied cell from per-cell counts (keys..., x, y, z, trips_cnt)."""
    moments = cell_moments(counts, grid, keys)
    neigh = neighborhood_sums(counts, grid, include_self, keys)
    if not include_self:
        neigh = neigh.where(F.col("num_neighbors") > 0)
    scored = score_gi_star(neigh, moments, keys)
    return scored.select(*keys, "x", "y", "z", "trips_cnt", "sum_neighbour_trips", "num_neighbors", "g_score")


def ranked_cells(scored: DataFrame, k: int = TOP_K, ascending: bool = False) -> DataFrame:
    return top_k(scored, k, ascending=ascending).select("rank", "x", "y", "z", "g_score")


def _cells(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return assign_trip_cells(read_trips(spark, folder), grid)


# ---------------------------------------------------------------- parsing ---

def pickup_points_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip row with its pickup point read as numeric lon and lat (or nulls)."""
    return with_point(read_trips(spark, folder), "pickup_point").select("trip_id", "received_at", "lon", "lat")


PICKUP_POINTS_PARSED_SQL = "WITH" + R.parsed_points("taxi_trips", "pickup_point", None) + """
SELECT trip_id, received_at, lon, lat FROM parsed"""


def pickup_times_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip row with its pickup time read as a wall-clock timestamp (or null)."""
    ts = parse_time("pickup_time")
    return read_trips(spark, folder).select(
        "trip_id",
        "received_at",
        ts.alias("pickup_ts"),
        F.dayofmonth(ts).alias("day_of_month"),
        F.dayofyear(ts).alias("day_of_year"),
    )


PICKUP_TIMES_PARSED_SQL = f"""
WITH t AS (SELECT trip_id, received_at, {R.ts('pickup_time')} AS pickup_ts FROM taxi_trips)
SELECT trip_id, received_at, pickup_ts, CAST(day(pickup_ts) AS INTEGER) AS day_of_month,
  CAST(dayofyear(pickup_ts) AS INTEGER) AS day_of_year
FROM t"""


def trip_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Trips inside the study cube, with their cell (x, y, z)."""
    return _cells(spark, folder).select("trip_id", "received_at", "x", "y", "z")


TRIP_CELLS_SQL = "WITH" + R.trip_cells_ctes() + """
SELECT trip_id, received_at, x, y, z FROM cells"""


# ------------------------------------------------------ counts and moments ---

def cell_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per occupied cell of the study cube: the sparse cube."""
    return count_by_cell(_cells(spark, folder))


CELL_TRIP_COUNTS_SQL = "WITH" + R.trip_cells_ctes() + """
SELECT x, y, z, CAST(count(*) AS BIGINT) AS trips_cnt FROM cells GROUP BY x, y, z"""


def cell_trip_counts_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Every cube cell with its trip count, 0 for empty cells (N rows)."""
    dense = dense_neighborhood_sums(spark, count_by_cell(_cells(spark, folder)))
    return dense.select("x", "y", "z", "trips_cnt")


CELL_TRIP_COUNTS_DENSE_SQL = "WITH" + R.trip_cells_ctes() + f""",
counts AS (SELECT x, y, z, count(*) AS n FROM cells GROUP BY x, y, z),
cube AS (
  SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z
  FROM range({DEFAULT_GRID.x_min}, {DEFAULT_GRID.x_max + 1}) a(x), range({DEFAULT_GRID.y_min}, {DEFAULT_GRID.y_max + 1}) b(y),
       range(1, 32) c(z))
SELECT cube.x, cube.y, cube.z, CAST(coalesce(n, 0) AS BIGINT) AS trips_cnt
FROM cube LEFT JOIN counts USING (x, y, z)"""


def cell_moments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Global moments of trips per cell over all N cube cells (one row)."""
    return cell_moments(count_by_cell(_cells(spark, folder)))


CELL_MOMENTS_SQL = "WITH" + R.trip_cells_ctes() + "," + R.gi_ctes() + """
SELECT n_cells, sum_x, sum_sq_x, mean, std FROM moments"""


def cube_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day-of-month step 1..31: in-cube trips, occupied cells and the busiest cell's trips."""
    counts = count_by_cell(_cells(spark, folder))
    per_day = counts.groupBy("z").agg(
        F.sum("trips_cnt").alias("trips"),
        F.count(F.lit(1)).alias("occupied_cells"),
        F.max("trips_cnt").alias("max_cell_trips"),
    )
    days = spark.range(1, 32).select(F.col("id").cast("int").alias("z"))
    out = days.join(per_day, "z", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "z",
        F.coalesce("trips", zero).alias("trips"),
        F.coalesce("occupied_cells", zero).alias("occupied_cells"),
        F.coalesce("max_cell_trips", zero).alias("max_cell_trips"),
    )


CUBE_DAILY_SUMMARY_SQL = "WITH" + R.trip_cells_ctes() + """,
counts AS (SELECT x, y, z, count(*) AS n FROM cells GROUP BY x, y, z),
per_day AS (SELECT z, sum(n) AS trips, count(*) AS occ, max(n) AS mx FROM counts GROUP BY z)
SELECT CAST(d.z AS INTEGER) AS z, CAST(coalesce(trips, 0) AS BIGINT) AS trips,
  CAST(coalesce(occ, 0) AS BIGINT) AS occupied_cells, CAST(coalesce(mx, 0) AS BIGINT) AS max_cell_trips
FROM range(1, 32) d(z) LEFT JOIN per_day p ON p.z = d.z"""


# ---------------------------------------------------------- neighbourhoods ---

def neighborhood_sums_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per occupied cell: trips and occupied cells in its 3x3x3 block."""
    neigh = neighborhood_sums(count_by_cell(_cells(spark, folder)))
    return neigh.select("x", "y", "z", "sum_neighbour_trips", "num_neighbors")


NEIGHBORHOOD_SUMS_SQL = "WITH" + R.trip_cells_ctes() + "," + R.gi_ctes() + """
SELECT x, y, z, sum_neighbour_trips, num_neighbors FROM neigh"""


def neighborhood_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied cells numbered by block trips, largest first, ties by x, y, z.

    The numbering window spans all occupied cells, which the cube bounds
    (at most N rows), so it never grows with the number of trips.
    """
    neigh = neighborhood_sums(count_by_cell(_cells(spark, folder)))
    order = Window.orderBy(F.col("sum_neighbour_trips").desc(), "x", "y", "z")
    return neigh.select(
        F.row_number().over(order).cast("long").alias("position"),
        "x",
        "y",
        "z",
        "sum_neighbour_trips",
        "num_neighbors",
    )


NEIGHBORHOOD_RANKING_SQL = "WITH" + R.trip_cells_ctes() + "," + R.gi_ctes() + """
SELECT CAST(row_number() OVER (ORDER BY sum_neighbour_trips DESC, x, y, z) AS BIGINT) AS position,
  x, y, z, sum_neighbour_trips, num_neighbors FROM neigh"""


# ------------------------------------------------------------------- Gi* ---

def cell_gi_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Gi* z-score of every occupied cell."""
    return gi_scores(_cells(spark, folder))


_GI = "WITH" + R.trip_cells_ctes() + "," + R.gi_ctes()

CELL_GI_SCORES_SQL = _GI + """
SELECT x, y, z, trips_cnt, sum_neighbour_trips, num_neighbors, g_score FROM scores"""


def hot_cell_analysis_scored(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 occupied cells with the highest Gi*, with rank and score."""
    return ranked_cells(gi_scores(_cells(spark, folder)))


HOT_CELL_ANALYSIS_SCORED_SQL = _GI + R.top_select(TOP_K)


def hot_cell_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 occupied cells with the highest Gi*, in rank order, score dropped."""
    return hot_cell_analysis_scored(spark, folder).select("rank", "x", "y", "z")


HOT_CELL_ANALYSIS_SQL = f"SELECT rank, x, y, z FROM ({HOT_CELL_ANALYSIS_SCORED_SQL})"


def top_k_cells(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """The k highest Gi* cells (default 500), stable under ties."""
    return ranked_cells(gi_scores(_cells(spark, folder)), k)


TOP_K_CELLS_SQL = _GI + R.top_select(500)


def cold_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 occupied cells with the lowest Gi*: busy cells in quiet surroundings."""
    return ranked_cells(gi_scores(_cells(spark, folder)), TOP_K, ascending=True)


COLD_CELLS_SQL = _GI + R.top_select(TOP_K, ascending=True)


def hot_cell_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied cells with |Gi*| >= 1.96, labelled hot or cold with 95 or 99 confidence."""
    scored = gi_scores(_cells(spark, folder))
    g = F.col("g_score")
    return scored.where(F.abs(g) >= 1.96).select(
        "x",
        "y",
        "z",
        "g_score",
        F.when(g > 0, "hot").otherwise("cold").alias("spot"),
        F.when(F.abs(g) >= 2.576, 99).otherwise(95).cast("int").alias("confidence"),
    )


HOT_CELL_SIGNIFICANCE_SQL = _GI + """
SELECT x, y, z, g_score, CASE WHEN g_score > 0 THEN 'hot' ELSE 'cold' END AS spot,
  CAST(CASE WHEN abs(g_score) >= 2.576 THEN 99 ELSE 95 END AS INTEGER) AS confidence
FROM scores WHERE abs(g_score) >= 1.96"""


def hot_cells_gi_without_self(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 by the Gi variant whose block leaves the cell itself out."""
    return ranked_cells(gi_scores(_cells(spark, folder), include_self=False))


HOT_CELLS_GI_WITHOUT_SELF_SQL = (
    "WITH" + R.trip_cells_ctes() + "," + R.gi_ctes(include_self=False)
    + R.top_select(TOP_K, source="(SELECT * FROM scores WHERE num_neighbors > 0)")
)


def hot_cells_day_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 Gi* cells with day of year (1..366) as the time step."""
    return ranked_cells(gi_scores(_cells(spark, folder, DAY_OF_YEAR_GRID), DAY_OF_YEAR_GRID))


HOT_CELLS_DAY_OF_YEAR_SQL = (
    "WITH" + R.trip_cells_ctes(DAY_OF_YEAR_GRID) + "," + R.gi_ctes(DAY_OF_YEAR_GRID) + R.top_select(TOP_K)
)


def hot_cells_coarse_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 Gi* cells on 0.02-degree cells over the same study area."""
    return ranked_cells(gi_scores(_cells(spark, folder, COARSE_GRID), COARSE_GRID))


HOT_CELLS_COARSE_GRID_SQL = (
    "WITH" + R.trip_cells_ctes(COARSE_GRID) + "," + R.gi_ctes(COARSE_GRID) + R.top_select(TOP_K)
)


def dropoff_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 Gi* cells of drop-off points and times."""
    cells = assign_trip_cells(read_trips(spark, folder), DEFAULT_GRID, "dropoff_point", "dropoff_time")
    return ranked_cells(gi_scores(cells))


DROPOFF_HOT_CELLS_SQL = (
    "WITH" + R.trip_cells_ctes(point_col="dropoff_point", time_col="dropoff_time") + "," + R.gi_ctes()
    + R.top_select(TOP_K)
)


def hot_cells_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 Gi* cells after keeping one current row per trip id."""
    trips = latest_values(with_pickup(read_trips(spark, folder)), "lon", "lat", "pickup_ts")
    return ranked_cells(gi_scores(assign_cells(trips)))


HOT_CELLS_DEDUPED_SQL = (
    "WITH" + R.latest_trips_cte() + "," + R.parsed_points("latest", "pickup_point", "pickup_time") + ","
    + R.cells_from("parsed") + "," + R.gi_ctes() + R.top_select(TOP_K)
)


# ------------------------------------------------------- dense weighting ---

def dense_gi_scores(spark: SparkSession, cells: DataFrame, grid: GridSpec = DEFAULT_GRID, keys: tuple[str, ...] = ()) -> DataFrame:
    """Textbook Gi* of every cube cell (per key): empty cells are zero-valued neighbours."""
    counts = settle_counts(count_by_cell(cells, keys))
    moments = cell_moments(counts, grid, keys)
    dense = dense_neighborhood_sums(spark, counts, grid, keys)
    return score_gi_star(dense, moments, keys)


def hot_cells_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 cells by textbook Gi*, empty cells scored too; no rows without in-cube trips."""
    cells = _cells(spark, folder)
    scored = dense_gi_scores(spark, cells)
    return ranked_cells(scored.where(F.col("g_score").isNotNull()))


_DENSE = "WITH" + R.trip_cells_ctes() + "," + R.gi_ctes() + f""",
cube AS (
  SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z
  FROM range({DEFAULT_GRID.x_min}, {DEFAULT_GRID.x_max + 1}) a(x), range({DEFAULT_GRID.y_min}, {DEFAULT_GRID.y_max + 1}) b(y),
       range(1, 32) c(z)),
dense_neigh AS (
  SELECT c.x, c.y, c.z, CAST(coalesce(sum(k.trips_cnt), 0) AS BIGINT) AS s,
    CAST((least(c.x + 1, {DEFAULT_GRID.x_max}) - greatest(c.x - 1, {DEFAULT_GRID.x_min}) + 1)
       * (least(c.y + 1, {DEFAULT_GRID.y_max}) - greatest(c.y - 1, {DEFAULT_GRID.y_min}) + 1)
       * (least(c.z + 1, 31) - greatest(c.z - 1, 1) + 1) AS BIGINT) AS w
  FROM cube c LEFT JOIN counts k
    ON k.x BETWEEN c.x - 1 AND c.x + 1 AND k.y BETWEEN c.y - 1 AND c.y + 1 AND k.z BETWEEN c.z - 1 AND c.z + 1
  GROUP BY c.x, c.y, c.z),
dense_scores AS (
  SELECT d.x, d.y, d.z,
    CASE WHEN m.std * sqrt((CAST(m.n_cells AS DOUBLE) * CAST(w AS DOUBLE) - CAST(w AS DOUBLE) * CAST(w AS DOUBLE)) / (CAST(m.n_cells AS DOUBLE) - 1.0)) > 0
      THEN (CAST(s AS DOUBLE) - m.mean * CAST(w AS DOUBLE))
        / (m.std * sqrt((CAST(m.n_cells AS DOUBLE) * CAST(w AS DOUBLE) - CAST(w AS DOUBLE) * CAST(w AS DOUBLE)) / (CAST(m.n_cells AS DOUBLE) - 1.0))) END AS g_score
  FROM dense_neigh d CROSS JOIN moments m)"""

HOT_CELLS_DENSE_SQL = _DENSE + R.top_select(TOP_K, source="(SELECT * FROM dense_scores WHERE g_score IS NOT NULL)")


def weight_rule_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cells in exactly one of the two top-50 lists: occupied-neighbour versus textbook Gi*."""
    cells = _cells(spark, folder)
    sparse = ranked_cells(gi_scores(cells)).select("x", "y", "z", F.col("rank").alias("rank_sparse"))
    dense = ranked_cells(dense_gi_scores(spark, cells).where(F.col("g_score").isNotNull()))
    dense = dense.select("x", "y", "z", F.col("rank").alias("rank_dense"))
    both = sparse.join(dense, ["x", "y", "z"], "full_outer")
    return both.where(F.col("rank_sparse").isNull() | F.col("rank_dense").isNull())


WEIGHT_RULE_DISAGREEMENT_SQL = _DENSE + f""",
sp AS ({R.top_select(TOP_K)}),
de AS ({R.top_select(TOP_K, source="(SELECT * FROM dense_scores WHERE g_score IS NOT NULL)")})
SELECT coalesce(sp.x, de.x) AS x, coalesce(sp.y, de.y) AS y, coalesce(sp.z, de.z) AS z,
  sp.rank AS rank_sparse, de.rank AS rank_dense
FROM sp FULL OUTER JOIN de ON sp.x = de.x AND sp.y = de.y AND sp.z = de.z
WHERE sp.rank IS NULL OR de.rank IS NULL"""


# ------------------------------------------------------------ per month ---

def _month_cells(spark: SparkSession, folder: str) -> DataFrame:
    cells = _cells(spark, folder)
    return cells.withColumn("month", F.date_format("pickup_ts", "yyyy-MM"))


def hot_cells_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 Gi* cells of each pickup month computed on that month alone."""
    from geoheat.operators.gistar import top_k_per_group

    scored = gi_scores(_month_cells(spark, folder), keys=("month",))
    return top_k_per_group(scored, ("month",), TOP_K).select("month", "rank", "x", "y", "z", "g_score")


_MONTH = (
    "WITH" + R.parsed_points("taxi_trips", "pickup_point", "pickup_time", "parsed0")
    + ", parsed AS (SELECT *, strftime(pickup_ts, '%Y-%m') AS month FROM parsed0),"
    + R.cells_from("parsed") + "," + R.gi_ctes(keys=("month",))
)

HOT_CELLS_BY_MONTH_SQL = _MONTH + R.top_select(TOP_K, keys=("month",))


def hot_cells_dense_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Textbook Gi* top 50 cells of each pickup month, computed on that month alone.

    Each month present in the trips gets its own full cube, empty cells being
    zero-valued neighbours that can be scored themselves. The cube rows are
    N per month (bounded by the grid and the months present, not by trips).
    """
    from geoheat.operators.gistar import top_k_per_group

    scored = dense_gi_scores(spark, _month_cells(spark, folder), keys=("month",)).where(F.col("g_score").isNotNull())
    return top_k_per_group(scored, ("month",), TOP_K).select("month", "rank", "x", "y", "z", "g_score")


HOT_CELLS_DENSE_BY_MONTH_SQL = _MONTH + f""",
cube AS (
  SELECT m.month, CAST(a.x AS INTEGER) AS x, CAST(b.y AS INTEGER) AS y, CAST(c.z AS INTEGER) AS z
  FROM (SELECT DISTINCT month FROM counts) m, range({DEFAULT_GRID.x_min}, {DEFAULT_GRID.x_max + 1}) a(x),
       range({DEFAULT_GRID.y_min}, {DEFAULT_GRID.y_max + 1}) b(y), range(1, 32) c(z)),
dense_neigh AS (
  SELECT c.month, c.x, c.y, c.z, CAST(coalesce(sum(k.trips_cnt), 0) AS BIGINT) AS s,
    CAST((least(c.x + 1, {DEFAULT_GRID.x_max}) - greatest(c.x - 1, {DEFAULT_GRID.x_min}) + 1)
       * (least(c.y + 1, {DEFAULT_GRID.y_max}) - greatest(c.y - 1, {DEFAULT_GRID.y_min}) + 1)
       * (least(c.z + 1, 31) - greatest(c.z - 1, 1) + 1) AS BIGINT) AS w
  FROM cube c LEFT JOIN counts k
    ON k.month = c.month AND k.x BETWEEN c.x - 1 AND c.x + 1 AND k.y BETWEEN c.y - 1 AND c.y + 1 AND k.z BETWEEN c.z - 1 AND c.z + 1
  GROUP BY c.month, c.x, c.y, c.z),
dense_scores AS (
  SELECT d.month, d.x, d.y, d.z,
    CASE WHEN m.std * sqrt((CAST(m.n_cells AS DOUBLE) * CAST(w AS DOUBLE) - CAST(w AS DOUBLE) * CAST(w AS DOUBLE)) / (CAST(m.n_cells AS DOUBLE) - 1.0)) > 0
      THEN (CAST(s AS DOUBLE) - m.mean * CAST(w AS DOUBLE))
        / (m.std * sqrt((CAST(m.n_cells AS DOUBLE) * CAST(w AS DOUBLE) - CAST(w AS DOUBLE) * CAST(w AS DOUBLE)) / (CAST(m.n_cells AS DOUBLE) - 1.0))) END AS g_score
  FROM dense_neigh d JOIN moments m ON d.month = m.month)
""" + R.top_select(TOP_K, source="(SELECT * FROM dense_scores WHERE g_score IS NOT NULL)", keys=("month",))


def hot_cell_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid location: in how many months' top 50 it appears, and its best rank."""
    monthly = hot_cells_by_month(spark, folder)
    return monthly.groupBy("x", "y").agg(
        F.countDistinct("month").alias("months"), F.min("rank").cast("int").alias("best_rank")
    )


HOT_CELL_PERSISTENCE_SQL = _MONTH + f""",
monthly AS ({R.top_select(TOP_K, keys=("month",))})
SELECT x, y, CAST(count(DISTINCT month) AS BIGINT) AS months, CAST(min(rank) AS INTEGER) AS best_rank
FROM monthly GROUP BY x, y"""


# ------------------------------------------------------ origin-destination ---

def od_cell_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between pickup and drop-off 0.01-degree cells, both inside the study area."""
    from geoheat.functions import cell_index

    grid = DEFAULT_GRID
    trips = with_point(read_trips(spark, folder), "pickup_point", "plon", "plat")
    trips = with_point(trips, "dropoff_point", "dlon", "dlat")
    cells = trips.select(
        cell_index(F.col("plon"), grid.step).alias("pickup_x"),
        cell_index(F.col("plat"), grid.step).alias("pickup_y"),
        cell_index(F.col("dlon"), grid.step).alias("dropoff_x"),
        cell_index(F.col("dlat"), grid.step).alias("dropoff_y"),
    )
    cells = cells.where(grid.in_area(F.col("pickup_x"), F.col("pickup_y")) & grid.in_area(F.col("dropoff_x"), F.col("dropoff_y")))
    return cells.groupBy("pickup_x", "pickup_y", "dropoff_x", "dropoff_y").agg(F.count(F.lit(1)).alias("trips"))


OD_CELL_FLOWS_SQL = (
    "WITH" + R.parsed_points("taxi_trips", "pickup_point", None, "p")
    + "," + R.parsed_points("(SELECT * EXCLUDE (lon, lat, pickup_ts), lon AS plon, lat AS plat FROM p)", "dropoff_point", None, "d")
    + """,
c AS (
  SELECT floor(plon / 0.01::DOUBLE) AS px, floor(plat / 0.01::DOUBLE) AS py,
    floor(lon / 0.01::DOUBLE) AS dx, floor(lat / 0.01::DOUBLE) AS dy
  FROM d WHERE plon IS NOT NULL AND lon IS NOT NULL)
SELECT CAST(px AS INTEGER) AS pickup_x, CAST(py AS INTEGER) AS pickup_y, CAST(dx AS INTEGER) AS dropoff_x,
  CAST(dy AS INTEGER) AS dropoff_y, CAST(count(*) AS BIGINT) AS trips
FROM c
WHERE px BETWEEN -7450 AND -7370 AND py BETWEEN 4050 AND 4090 AND dx BETWEEN -7450 AND -7370 AND dy BETWEEN 4050 AND 4090
GROUP BY 1, 2, 3, 4"""
)


# ---------------------------------------------------------- vendor shares ---

def cell_vendor_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per occupied cube cell and vendor: trips, the cell's trips and the vendor's share.

    The vendor code is trimmed and upper-cased, so `qrx` and `QRX` are one
    vendor; a missing code stays null and is reported as its own row. A hot
    spot that one vendor makes up alone is then visible as a share of 1.
    Counting is partial on the map side, so a busy cell is one row per task and
    vendor in the shuffle; the cell totals are a window over those few
    aggregated rows (at most cells x vendors), not over trips.
    Columns: x, y, z, vendor, trips, cell_trips, share.
    """
    cells = _cells(spark, folder).withColumn("vendor", F.upper(F.trim(F.col("vendor"))))
    counts = cells.groupBy("x", "y", "z", "vendor").agg(F.count(F.lit(1)).alias("trips"))
    cell_total = F.sum("trips").over(Window.partitionBy("x", "y", "z"))
    out = counts.withColumn("cell_trips", cell_total)
    return out.select("x", "y", "z", "vendor", "trips", "cell_trips", (F.col("trips") / F.col("cell_trips")).alias("share"))


CELL_VENDOR_SHARES_SQL = "WITH" + R.trip_cells_ctes() + """,
v AS (SELECT x, y, z, upper(trim(vendor)) AS vendor, CAST(count(*) AS BIGINT) AS trips FROM cells GROUP BY 1, 2, 3, 4)
SELECT x, y, z, vendor, trips, CAST(sum(trips) OVER (PARTITION BY x, y, z) AS BIGINT) AS cell_trips,
  trips / sum(trips) OVER (PARTITION BY x, y, z) AS share
FROM v"""
