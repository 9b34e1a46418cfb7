"""geoheat: hot-zone and hot-cell analysis of point events on Spark.

The library turns raw trip records into two kinds of answers:

* hot zones - how many pickups fall inside each rectangle zone, computed with a
  binned range join instead of a nested loop;
* hot cells - which cells of a longitude x latitude x day grid stand out by the
  Getis-Ord Gi* z-score, computed with a scatter aggregation over the 3x3x3
  neighbourhood instead of a self-join.

Everything is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into scans
and keep the work inside whole-stage code generation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
