"""Estimates and significance for Gi*: sampling for speed, permutations for p-values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators.grid import DEFAULT_GRID, GridSpec, count_by_cell, settle_counts, trip_cells as cells_of
from geoheat.operators.neighbours import block_size
from geoheat.plans.cells import TOP_K, gi_from_counts, ranked_cells
from geoheat.sources import read_trips

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20100101
PERMUTATIONS = 99
PERMUTATION_SEED = 7


def sampled_hot_cells(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED, k: int = TOP_K) -> DataFrame:
    """Top k Gi* cells estimated from a Bernoulli sample of the trips.

    Gi* is unchanged when every count is multiplied by the same factor, so the
    sampled counts need no rescaling; only the sampling noise differs. The
    sample is drawn where the rows are read, before anything is shuffled.
    Columns: rank, x, y, z, g_score, sample_fraction.
    """
    trips = read_trips(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)
    ranked = ranked_cells(gi_from_counts(settle_counts(count_by_cell(cells_of(trips)))), k)
    return ranked.withColumn("sample_fraction", F.lit(float(fraction)))


def _permutation_pvalues(values: np.ndarray, multiplicity: np.ndarray, n_cells: int, mean: float, std: float, permutations: int, seed: int):
    """A mapInPandas function giving each occupied cell its pseudo p-value.

    The occupied cells' counts arrive as a histogram (distinct count and how
    many cells hold it); the other cells of the cube count 0. For a cell, each
    permutation keeps its own count and draws the other members of its block
    from the remaining cells (independently; with about 10^5 cells and at most
    26 draws, repeats are negligible); S and the occupied weight W are
    recomputed from the draw, and the score with them.
    """

    def run(batches):
        order = np.argsort(-values)
        occupied = np.repeat(values[order], multiplicity[order])
        for pdf in batches:
            out = np.empty(len(pdf))
            for i, (cid, c, size, g) in enumerate(zip(pdf["id"], pdf["trips_cnt"], pdf["block"], pdf["g_score"])):
                rng = np.random.default_rng([seed, int(cid)])
                others = size - 1
                # Indexes into the n_cells - 1 other cells: the cell itself is
                # removed from the occupied list, empty cells sit past its end.
                own = int(np.searchsorted(-occupied, -c, side="left"))
                draws = rng.integers(0, n_cells - 1, size=(permutations, others))
                idx = draws + (draws >= own)
                vals = np.where(idx < len(occupied), occupied[np.minimum(idx, len(occupied) - 1)], 0)
                s = c + vals.sum(axis=1)
                w = 1 + (vals > 0).sum(axis=1)
                root = np.sqrt((n_cells * w - w * w) / (n_cells - 1.0))
                with np.errstate(divide="ignore", invalid="ignore"):
                    gp = (s - mean * w) / (std * root)
                out[i] = (1 + np.count_nonzero(gp >= g)) / (permutations + 1.0)
            yield pd.DataFrame({"x": pdf["x"], "y": pdf["y"], "z": pdf["z"], "g_score": pdf["g_score"], "p_value": out})

    return run


def gi_star_permutation_pvalues(spark: SparkSession, folder: str, permutations: int = PERMUTATIONS, seed: int = PERMUTATION_SEED, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Pseudo p-value of every occupied cell's Gi* under random permutation of counts over the cube.

    p = (1 + permutations scoring at least the observed g) / (permutations + 1).
    The pool of occupied counts is bounded by the cube size and is shipped to
    each task once; cells are scored in Arrow batches, and draws are seeded per
    cell, so the result does not depend on partitioning.
    Columns: x, y, z, g_score, p_value.
    """
    counts = settle_counts(count_by_cell(cells_of(read_trips(spark, folder), grid)))
    scored = gi_from_counts(counts, grid).where(F.col("g_score").isNotNull())
    stats = counts.agg(F.sum("trips_cnt").alias("s"), F.sum(F.col("trips_cnt").cast("double") ** 2).alias("q")).first()
    n = grid.n_cells
    total = float(stats["s"] or 0)
    mean = total / n
    std = float(np.sqrt(max((stats["q"] or 0.0) / n - mean * mean, 0.0)))
    # The histogram of occupied counts: at most one row per distinct count.
    hist = counts.groupBy("trips_cnt").agg(F.count(F.lit(1)).alias("cells")).collect()
    values = np.array([r["trips_cnt"] for r in hist], dtype=np.int64)
    multiplicity = np.array([r["cells"] for r in hist], dtype=np.int64)
    cells = scored.select(
        "x", "y", "z", "trips_cnt", "g_score",
        grid.cell_id(F.col("x"), F.col("y"), F.col("z")).alias("id"),
        block_size(grid, F.col("x"), F.col("y"), F.col("z")).alias("block"),
    )
    schema = "x int, y int, z int, g_score double, p_value double"
    return cells.mapInPandas(_permutation_pvalues(values, multiplicity, n, mean, std, permutations, seed), schema)
