"""Grid indices: which cell of a regular grid a coordinate falls in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_LIMIT = 2147483647.0


def cell_index(value: Column, step: float) -> Column:
    """floor(value / step) as int, by binary double division.

    Dividing doubles matters: 40.73 / 0.01 is 4072.999..., so the cell is 4072,
    while decimal arithmetic or value * 100 would give 4073. Values whose index
    does not fit an int give null instead of an overflow error.
    """
    q = value / F.lit(float(step))
    return F.when(F.abs(q) < F.lit(_INT_LIMIT), F.floor(q).cast("int"))
