"""Column expressions: parsing of point, time and rectangle text, grid indices."""

from geoheat.functions.parse import (
    parse_number,
    parse_point,
    parse_rectangle,
    parse_time,
    strip_parens,
    with_point,
    with_rectangle,
)
from geoheat.functions.cells import cell_index

__all__ = [
    "cell_index",
    "parse_number",
    "parse_point",
    "parse_rectangle",
    "parse_time",
    "strip_parens",
    "with_point",
    "with_rectangle",
]
