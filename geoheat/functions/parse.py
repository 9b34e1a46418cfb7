"""Parsing of the text fields a trip feed delivers.

All parsers are built-in Spark expressions (no Python UDF), so they stay in the
JVM and inside generated code. Bad input never raises: a value that cannot be
read becomes null and drops out of later joins and counts.

The DataFrame-level helpers (`with_point`, `with_rectangle`) parse each field
once per row and emit the results from a one-row `inline` generator. Later
filters on the parsed values (a null check inferred from a join condition, a
study-area bound) cannot be pushed below a generator, so Catalyst does not
rewrite them into copies of the whole parse expression at the scan, which
would run the regular expressions several times per row and can overflow the
64 KB limit of generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Words such as NaN or Infinity, a Unicode
# minus sign or an empty string do not match. \z is the very end of the text;
# $ would also match before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date, optionally followed by a space or 'T' and a time of day.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

_INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_parens(c: Column | str) -> Column:
    """Remove every '(' and ')' from the text."""
    return F.replace(F.replace(_col(c), F.lit("("), F.lit("")), F.lit(")"), F.lit(""))


def read_decimal(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null.

    The result may still be infinite when the number overflows; see `finite`.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite(c: Column | str) -> Column:
    """True for a finite double (NaN compares above infinity in Spark, so it fails too)."""
    return F.coalesce(F.abs(_col(c)) < F.lit(_INFINITY), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Read trimmed text as a finite double, or null."""
    v = read_decimal(c)
    return F.when(finite(v), v)


def parse_point(c: Column | str) -> tuple[Column, Column]:
    """Return (lon, lat) from point text such as '(-73.98,40.75)', as column expressions.

    Parentheses are removed, the text is split on ',' and the first two fields
    are read as finite numbers; a third field is ignored. When either value is
    missing, both are null. Prefer `with_point` on DataFrames.
    """
    parts = F.split(strip_parens(c), ",")
    lon = parse_number(F.get(parts, 0))
    lat = parse_number(F.get(parts, 1))
    both = lon.isNotNull() & lat.isNotNull()
    return F.when(both, lon), F.when(both, lat)


def _emit(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add columns computed once per row, as outputs of a one-row generator."""
    kept = [F.col(c) for c in df.columns if c not in values]
    packed = F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()])))
    return df.select(*kept, packed)


def with_point(df: DataFrame, src: str, lon: str = "lon", lat: str = "lat", times: dict[str, str] | None = None) -> DataFrame:
    """Add `lon` and `lat` parsed from point text column `src` (both or neither).

    `times` maps output names to time text columns parsed in the same step
    (see `parse_time`).
    """
    parts = F.split(strip_parens(src), ",")
    df = df.withColumns({"_p0": read_decimal(F.get(parts, 0)), "_p1": read_decimal(F.get(parts, 1))})
    ok = finite("_p0") & finite("_p1")
    values = {lon: F.when(ok, F.col("_p0")), lat: F.when(ok, F.col("_p1"))}
    for name, col in (times or {}).items():
        values[name] = parse_time(col)
    df = _emit(df, values)
    return df.drop("_p0", "_p1")


def parse_time(c: Column | str) -> Column:
    """Read trimmed wall-clock text as timestamp_ntz, or null.

    Accepts 'yyyy-MM-dd' (midnight) and 'yyyy-MM-dd HH:mm:ss' with a space or
    'T' between date and time. The cast rejects impossible dates and hour 24,
    so they become null; no time zone is applied.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_rectangle(c: Column | str) -> tuple[Column, Column, Column, Column]:
    """Return (xmin, ymin, xmax, ymax) from 'xmin,ymin,xmax,ymax' text, as expressions.

    The text must split into exactly four fields that read, trimmed, as finite
    numbers; they are taken in that order and never reordered. Otherwise all
    four are null. Prefer `with_rectangle` on DataFrames.
    """
    parts = F.split(_col(c), ",")
    values = [parse_number(F.get(parts, i)) for i in range(4)]
    ok = F.coalesce(F.size(parts) == 4, F.lit(False))
    for v in values:
        ok = ok & v.isNotNull()
    return tuple(F.when(ok, v) for v in values)


RECT_BOUNDS = ("xmin", "ymin", "xmax", "ymax")


def with_rectangle(df: DataFrame, src: str = "rectangle") -> DataFrame:
    """Add xmin, ymin, xmax, ymax parsed from rectangle text (all four or none)."""
    df = df.withColumn("_rp", F.split(F.col(src), ","))
    df = df.withColumns({f"_r{i}": read_decimal(F.get(F.col("_rp"), i)) for i in range(4)})
    ok = F.coalesce(F.size("_rp") == 4, F.lit(False))
    for i in range(4):
        ok = ok & finite(f"_r{i}")
    df = _emit(df, {name: F.when(ok, F.col(f"_r{i}")) for i, name in enumerate(RECT_BOUNDS)})
    return df.drop("_rp", "_r0", "_r1", "_r2", "_r3")
