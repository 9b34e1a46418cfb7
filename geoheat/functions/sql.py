"""Named SQL functions for the analyses, registered as SQL-bodied temporary functions.

`CREATE TEMPORARY FUNCTION ... RETURN <expr>` functions are inlined into the
plan by the analyzer, so they run as built-in expressions in generated code,
not as Python or JVM UDF calls.

    strip_parens(text)                remove every '(' and ')'
    decimal_value(text)               trimmed text as a finite double, else null
    parse_point(text)                 struct<lon, lat> from '(lon,lat)' text, both or neither
    parse_rect(text)                  struct<xmin, ymin, xmax, ymax> from 'xmin,ymin,xmax,ymax'
    rect_contains(xmin, ymin, xmax, ymax, lon, lat)   containment with edges included
    pickup_time(text)                 wall-clock timestamp_ntz, else null
    cell_x(lon), cell_y(lat)          0.01-degree grid column and row, by double division
    cell_z(ts)                        day of month
    gi_star(s, w, n, mean, std)       the Getis-Ord Gi* z-score, null if undefined
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from geoheat.functions.parse import NUMBER_PATTERN, TIME_PATTERN

# The patterns stand in raw literals, in which a backslash is no escape.
SQL_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION strip_parens(s STRING) RETURNS STRING RETURN translate(s, '()', '')",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION decimal_value(s STRING) RETURNS DOUBLE RETURN
        CASE WHEN trim(s) RLIKE r'{NUMBER_PATTERN}'
              AND abs(try_cast(trim(s) AS DOUBLE)) < CAST('Infinity' AS DOUBLE)
             THEN try_cast(trim(s) AS DOUBLE) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION parse_point(p STRING) RETURNS STRUCT<lon: DOUBLE, lat: DOUBLE> RETURN
        CASE WHEN decimal_value(get(split(strip_parens(p), ','), 0)) IS NOT NULL
              AND decimal_value(get(split(strip_parens(p), ','), 1)) IS NOT NULL
             THEN named_struct('lon', decimal_value(get(split(strip_parens(p), ','), 0)),
                               'lat', decimal_value(get(split(strip_parens(p), ','), 1))) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION parse_rect(r STRING)
        RETURNS STRUCT<xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE> RETURN
        CASE WHEN size(split(r, ',')) = 4
              AND decimal_value(get(split(r, ','), 0)) IS NOT NULL AND decimal_value(get(split(r, ','), 1)) IS NOT NULL
              AND decimal_value(get(split(r, ','), 2)) IS NOT NULL AND decimal_value(get(split(r, ','), 3)) IS NOT NULL
             THEN named_struct('xmin', decimal_value(get(split(r, ','), 0)), 'ymin', decimal_value(get(split(r, ','), 1)),
                               'xmax', decimal_value(get(split(r, ','), 2)), 'ymax', decimal_value(get(split(r, ','), 3))) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION rect_contains(xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE,
        lon DOUBLE, lat DOUBLE) RETURNS BOOLEAN RETURN xmin <= lon AND lon <= xmax AND ymin <= lat AND lat <= ymax""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION pickup_time(s STRING) RETURNS TIMESTAMP_NTZ RETURN
        CASE WHEN trim(s) RLIKE r'{TIME_PATTERN}' THEN try_cast(trim(s) AS TIMESTAMP_NTZ) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION cell_x(lon DOUBLE) RETURNS INT RETURN
        CASE WHEN abs(lon / 1e-2) < 2147483647D THEN CAST(floor(lon / 1e-2) AS INT) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION cell_y(lat DOUBLE) RETURNS INT RETURN
        CASE WHEN abs(lat / 1e-2) < 2147483647D THEN CAST(floor(lat / 1e-2) AS INT) END""",
    "CREATE OR REPLACE TEMPORARY FUNCTION cell_z(ts TIMESTAMP_NTZ) RETURNS INT RETURN dayofmonth(ts)",
    """CREATE OR REPLACE TEMPORARY FUNCTION gi_star(s BIGINT, w BIGINT, n BIGINT, mean DOUBLE, std DOUBLE)
        RETURNS DOUBLE RETURN
        CASE WHEN std * sqrt((CAST(n AS DOUBLE) * CAST(w AS DOUBLE) - CAST(w AS DOUBLE) * CAST(w AS DOUBLE))
                             / (CAST(n AS DOUBLE) - 1.0D)) > 0
             THEN (CAST(s AS DOUBLE) - mean * CAST(w AS DOUBLE))
                  / (std * sqrt((CAST(n AS DOUBLE) * CAST(w AS DOUBLE) - CAST(w AS DOUBLE) * CAST(w AS DOUBLE))
                                / (CAST(n AS DOUBLE) - 1.0D))) END""",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Register the analysis functions in the session (idempotent)."""
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
