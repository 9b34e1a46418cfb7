"""The Getis-Ord Gi* z-score and top-k selection of scored cells.

    g = (S - mean * W) / (std * sqrt((N * W - W^2) / (N - 1)))

S is the trips in a cell's block, W the number of cells counted in the block,
N the cells of the cube, and mean and std the moments over all N cells. The
order of operations is fixed so results are reproducible to the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gi_star_expr(s: Column, w: Column, n: Column, mean: Column, std: Column) -> Column:
    """Gi* from block sum, block weight, cell count and moments; null if undefined."""
    w_d = w.cast("double")
    n_d = n.cast("double")
    root = F.sqrt((n_d * w_d - w_d * w_d) / (n_d - F.lit(1.0)))
    denom = std * root
    return F.when(denom > 0, (s.cast("double") - mean * w_d) / denom)


def score_gi_star(neigh: DataFrame, moments: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add g_score to neighbourhood sums, given the moments.

    Without keys the moments are a single row, read once as an uncorrelated
    scalar subquery; with keys (for example a month) they are joined on the
    keys, one broadcast row per key.
    """
    if keys:
        m = moments.select(*keys, "n_cells", "mean", "std")
        joined = neigh.join(F.broadcast(m), list(keys))
        n, mean, std = F.col("n_cells"), F.col("mean"), F.col("std")
    else:
        joined = neigh
        m = moments.select(F.struct("n_cells", "mean", "std").alias("m")).scalar()
        n, mean, std = m["n_cells"], m["mean"], m["std"]
    g = gi_star_expr(F.col("sum_neighbour_trips"), F.col("num_neighbors"), n, mean, std)
    out = joined.withColumn("g_score", g)
    return out.drop("n_cells", "mean", "std") if keys else out


def ordering(score: str = "g_score", ascending: bool = False, ties: tuple[str, ...] = ("x", "y", "z")) -> list[Column]:
    primary = F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()
    return [primary] + [F.col(t).asc() for t in ties]


def top_k(scored: DataFrame, k: int = 50, score: str = "g_score", ascending: bool = False, ties: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """The k best rows by score, ties broken by `ties` ascending, with rank from 1.

    orderBy followed by limit plans as TakeOrderedAndProject: each task keeps
    its own k best and only those reach the final merge; the rank is then
    numbered over at most k rows.
    """
    order = ordering(score, ascending, ties)
    best = scored.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(scored: DataFrame, group: tuple[str, ...], k: int = 50, score: str = "g_score", ascending: bool = False, ties: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """The k best rows of every group, with rank from 1 inside each group."""
    order = ordering(score, ascending, ties)
    w = Window.partitionBy(*group).orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
