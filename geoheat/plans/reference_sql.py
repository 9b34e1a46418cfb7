"""Building blocks of the reference SQL that states what each query returns.

The reference queries are plain DuckDB SQL over the tables registered as
views under their own names. They use the textbook forms on purpose: the
neighbourhood is a theta self-join and the zone match a containment join, so
they check the scatter aggregation and the binned range join independently.
Each query module builds its constant from these pieces.
"""

from __future__ import annotations

from geoheat.functions.parse import NUMBER_PATTERN, TIME_PATTERN
from geoheat.operators.grid import DAY_OF_YEAR, DEFAULT_GRID, GridSpec


def num(expr: str) -> str:
    """Trimmed text read as a finite double, else NULL."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def ts(expr: str) -> str:
    """Trimmed wall-clock text as TIMESTAMP, else NULL (hour 24 rejected)."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{TIME_PATTERN}') "
        f"AND (length({t}) = 10 OR TRY_CAST(substr({t}, 12, 2) AS INTEGER) BETWEEN 0 AND 23) "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END)"
    )


def parsed_points(source: str, point_col: str, time_col: str | None, name: str = "parsed") -> str:
    """CTEs giving `name` = source rows plus lon, lat (both or neither) and pickup_ts."""
    time_expr = ts(time_col) if time_col else "NULL::TIMESTAMP"
    return f"""
{name}_s AS (
  SELECT *, string_split(replace(replace({point_col}, '(', ''), ')', ''), ',') AS _pp
  FROM {source}),
{name}_n AS (
  SELECT *, {num('_pp[1]')} AS _lon, {num('_pp[2]')} AS _lat, {time_expr} AS pickup_ts
  FROM {name}_s),
{name} AS (
  SELECT * EXCLUDE (_pp, _lon, _lat),
    CASE WHEN _lon IS NOT NULL AND _lat IS NOT NULL THEN _lon END AS lon,
    CASE WHEN _lon IS NOT NULL AND _lat IS NOT NULL THEN _lat END AS lat
  FROM {name}_n)"""


def cells_from(parsed: str, grid: GridSpec = DEFAULT_GRID, name: str = "cells") -> str:
    """CTE of rows inside the cube with integer x, y, z."""
    zfun = "dayofyear" if grid.time_axis == DAY_OF_YEAR else "day"
    step = repr(float(grid.step))
    return f"""
{name}_d AS (
  SELECT *, floor(lon / {step}::DOUBLE) AS _xd, floor(lat / {step}::DOUBLE) AS _yd,
    CAST({zfun}(pickup_ts) AS INTEGER) AS z
  FROM {parsed} WHERE lon IS NOT NULL AND pickup_ts IS NOT NULL),
{name} AS (
  SELECT * EXCLUDE (_xd, _yd), CAST(_xd AS INTEGER) AS x, CAST(_yd AS INTEGER) AS y
  FROM {name}_d
  WHERE _xd BETWEEN {grid.x_min} AND {grid.x_max} AND _yd BETWEEN {grid.y_min} AND {grid.y_max}
    AND z BETWEEN {grid.z_min} AND {grid.z_max})"""


def trip_cells_ctes(grid: GridSpec = DEFAULT_GRID, source: str = "taxi_trips", point_col: str = "pickup_point", time_col: str = "pickup_time") -> str:
    return parsed_points(source, point_col, time_col) + "," + cells_from("parsed", grid)


def gi_ctes(grid: GridSpec = DEFAULT_GRID, cells: str = "cells", keys: tuple[str, ...] = (), include_self: bool = True) -> str:
    """CTEs counts, moments and scores over `cells`; neighbourhood by theta join."""
    k = "".join(f"{c}, " for c in keys)
    ka = "".join(f"a.{c}, " for c in keys)
    kjoin = "".join(f" AND a.{c} = b.{c}" for c in keys)
    mjoin = " AND ".join(f"s.{c} = m.{c}" for c in keys) or "TRUE"
    self_cond = "" if include_self else " AND NOT (a.x = b.x AND a.y = b.y AND a.z = b.z)"
    n = grid.n_cells
    w = "CAST(num_neighbors AS DOUBLE)"
    root = f"sqrt((CAST(m.n_cells AS DOUBLE) * {w} - {w} * {w}) / (CAST(m.n_cells AS DOUBLE) - 1.0))"
    return f"""
counts AS (
  SELECT {k}x, y, z, CAST(count(*) AS BIGINT) AS trips_cnt FROM {cells} GROUP BY {k}x, y, z),
moments_raw AS (
  SELECT {k}CAST({n} AS BIGINT) AS n_cells, CAST(coalesce(sum(trips_cnt), 0) AS BIGINT) AS sum_x,
    CAST(coalesce(sum(trips_cnt * trips_cnt), 0) AS BIGINT) AS sum_sq_x
  FROM counts {"GROUP BY " + ", ".join(keys) if keys else ""}),
moments AS (
  SELECT *, CAST(sum_x AS DOUBLE) / CAST(n_cells AS DOUBLE) AS mean,
    sqrt(greatest(CAST(sum_sq_x AS DOUBLE) / CAST(n_cells AS DOUBLE)
      - (CAST(sum_x AS DOUBLE) / CAST(n_cells AS DOUBLE)) * (CAST(sum_x AS DOUBLE) / CAST(n_cells AS DOUBLE)), 0.0)) AS std
  FROM moments_raw),
neigh AS (
  SELECT {ka}a.x, a.y, a.z, a.trips_cnt,
    CAST(coalesce(sum(b.trips_cnt), 0) AS BIGINT) AS sum_neighbour_trips,
    CAST(count(b.trips_cnt) AS BIGINT) AS num_neighbors
  FROM counts a LEFT JOIN counts b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1{kjoin}{self_cond}
  GROUP BY {ka}a.x, a.y, a.z, a.trips_cnt),
scores AS (
  SELECT s.*,
    CASE WHEN m.std * {root} > 0
      THEN (CAST(s.sum_neighbour_trips AS DOUBLE) - m.mean * {w}) / (m.std * {root}) END AS g_score
  FROM neigh s JOIN moments m ON {mjoin})"""


def top_select(k: int = 50, source: str = "scores", ascending: bool = False, keys: tuple[str, ...] = ()) -> str:
    order = "g_score ASC NULLS LAST" if ascending else "g_score DESC NULLS LAST"
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    kc = "".join(f"{c}, " for c in keys)
    return f"""
SELECT {kc}CAST(row_number() OVER ({part}ORDER BY {order}, x, y, z) AS INTEGER) AS rank, x, y, z, g_score
FROM {source}
QUALIFY rank <= {k}"""


def latest_trips_cte(name: str = "latest") -> str:
    """One row per trip_id: the row with the latest received_at."""
    return f"""
{name} AS (
  SELECT * FROM taxi_trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1)"""


def zones_cte(name: str = "zones") -> str:
    """Zone rows with parsed bounds (NULL unless exactly four finite numbers) and valid."""
    parts = [num(f"_zp[{i}]") for i in range(1, 5)]
    return f"""
{name}_s AS (SELECT *, string_split(rectangle, ',') AS _zp FROM zone_rects),
{name}_n AS (
  SELECT *, {parts[0]} AS _x0, {parts[1]} AS _y0, {parts[2]} AS _x1, {parts[3]} AS _y1,
    coalesce(len(_zp) = 4, FALSE) AS _four
  FROM {name}_s),
{name} AS (
  SELECT zone_line, rectangle,
    CASE WHEN _ok THEN _x0 END AS xmin, CASE WHEN _ok THEN _y0 END AS ymin,
    CASE WHEN _ok THEN _x1 END AS xmax, CASE WHEN _ok THEN _y1 END AS ymax,
    coalesce(_ok AND _x0 <= _x1 AND _y0 <= _y1, FALSE) AS valid
  FROM (SELECT *, coalesce(_four AND _x0 IS NOT NULL AND _y0 IS NOT NULL AND _x1 IS NOT NULL AND _y1 IS NOT NULL, FALSE) AS _ok
        FROM {name}_n))"""


def matches_cte(points: str = "parsed", zones: str = "zones", name: str = "matches") -> str:
    """Every (zone row, point row) pair with the point inside, edges included."""
    return f"""
{name} AS (
  SELECT p.*, z.zone_line, z.rectangle, z.xmin, z.ymin, z.xmax, z.ymax
  FROM {points} p JOIN {zones} z
    ON z.xmin <= p.lon AND p.lon <= z.xmax AND z.ymin <= p.lat AND p.lat <= z.ymax)"""
