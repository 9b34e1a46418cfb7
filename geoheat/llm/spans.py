"""Spans found in texts, and how they are written down: `kind:start:end`, comma-joined in order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind:int,end:int>"


def joined(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the order of `kinds`, as one string; `kind` is an index into `kinds`."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
