"""Gi* on exact vectors: a hand-built cube and scores solved from published answers."""

import math

import pytest
from pyspark.sql import functions as F

from geoheat.operators.gistar import gi_star_expr
from geoheat.operators.grid import DEFAULT_GRID, cell_moments
from geoheat.operators.gistar import score_gi_star
from geoheat.operators.neighbours import dense_neighborhood_sums, neighborhood_sums
from geoheat.plans.cells import gi_from_counts, ranked_cells

COUNTS = [
    (-7399, 4075, 15, 5),
    (-7399, 4076, 16, 2),
    (-7398, 4075, 15, 3),
    (-7450, 4050, 1, 4),
    (-7397, 4075, 15, 1),
    (-7370, 4090, 31, 1),
]
EXPECTED = {
    (-7399, 4075, 15): (10, 3, 247.545055),
    (-7399, 4076, 16): (10, 3, 247.545055),
    (-7398, 4075, 15): (11, 4, 235.817150),
    (-7450, 4050, 1): (4, 1, 171.503912),
    (-7397, 4075, 15): (4, 2, 121.267456),
    (-7370, 4090, 31): (1, 1, 42.870980),
}
DENSE = {
    (-7399, 4075, 15): 82.493856,
    (-7398, 4075, 15): 90.746704,
    (-7450, 4050, 1): 60.621359,
    (-7398, 4076, 15): 90.746704,
}


@pytest.fixture
def counts(spark):
    return spark.createDataFrame(COUNTS, "x int, y int, z int, trips_cnt long")


def test_moments(counts):
    m = cell_moments(counts).first()
    assert (m["n_cells"], m["sum_x"], m["sum_sq_x"]) == (102951, 16, 56)
    assert m["mean"] == pytest.approx(0.000155413741, rel=1e-9)
    assert m["std"] == pytest.approx(0.023322176965, rel=1e-9)


def test_occupied_neighbour_scores(counts):
    got = {(r["x"], r["y"], r["z"]): r for r in gi_from_counts(counts).collect()}
    assert set(got) == set(EXPECTED)
    for cell, (s, w, g) in EXPECTED.items():
        assert (got[cell]["sum_neighbour_trips"], got[cell]["num_neighbors"]) == (s, w)
        assert got[cell]["g_score"] == pytest.approx(g, abs=1e-6)


def test_tie_break_and_rank(counts):
    top = ranked_cells(gi_from_counts(counts), 3).orderBy("rank").collect()
    assert [(r["rank"], r["x"], r["y"], r["z"]) for r in top] == [
        (1, -7399, 4075, 15),
        (2, -7399, 4076, 16),
        (3, -7398, 4075, 15),
    ]


def test_dense_scores_include_empty_cells(spark, counts):
    dense = score_gi_star(dense_neighborhood_sums(spark, counts), cell_moments(counts))
    scored = {(r["x"], r["y"], r["z"]): r["g_score"] for r in dense.where(F.col("x").between(-7450, -7397)).collect()}
    for cell, g in DENSE.items():
        assert scored[cell] == pytest.approx(g, abs=1e-6)


@pytest.mark.parametrize(
    "s, w, g",
    [
        (4115, 27, 79.39845481859541),
        (3762, 26, 73.94444320287084),
        (3762, 27, 72.54367267070168),
        (3656, 26, 71.84686618889124),
        (3437, 27, 66.23261261952474),
    ],
)
def test_recovered_score_vectors(spark, s, w, g):
    n = 102951
    mean = 100000 / n
    std = 9.91183385609
    df = spark.createDataFrame([(s, w)], "s long, w long")
    got = df.select(gi_star_expr(F.col("s"), F.col("w"), F.lit(n), F.lit(mean), F.lit(std))).first()[0]
    assert math.isclose(got, g, rel_tol=1e-9)


def test_days_one_and_31_are_not_neighbours(spark):
    counts = spark.createDataFrame([(-7400, 4070, 1, 3), (-7400, 4070, 31, 4)], "x int, y int, z int, trips_cnt long")
    got = {r["z"]: r["num_neighbors"] for r in neighborhood_sums(counts, DEFAULT_GRID).collect()}
    assert got == {1: 1, 31: 1}
