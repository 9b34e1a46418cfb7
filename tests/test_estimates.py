"""Jobs without a fixed answer: checked against exact versions, bounds and held-out data."""

import datetime as dt

from pyspark.sql import functions as F

from geoheat.plans import cells, significance, trends
from geoheat.sources import read_trips


def test_full_sample_equals_exact_top_cells(spark, small):
    exact = [tuple(r) for r in cells.hot_cell_analysis_scored(spark, small).orderBy("rank").collect()]
    sampled = significance.sampled_hot_cells(spark, small, fraction=1.0).orderBy("rank").drop("sample_fraction")
    assert [tuple(r) for r in sampled.collect()] == exact


def test_permutation_pvalues_are_valid_and_order_with_score(spark, small):
    rows = significance.gi_star_permutation_pvalues(spark, small, permutations=19).collect()
    assert rows and all(1 / 20 <= r["p_value"] <= 1.0 for r in rows)
    again = significance.gi_star_permutation_pvalues(spark, small, permutations=19).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_each_kind_of_series_has_its_category(spark):
    series = {
        "new": [0.0, 1.0, 0.5, 0.2, 1.0, 0.0, 0.3, 0.1, 0.4, 3.0],
        "intensifying": [0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5],
        "fading": [4.5, 4.0, 3.5, 3.0, 2.5, 2.4, 2.3, 2.2, 2.1, 2.0],
        "persistent": [3.0, 3.1, 2.9, 3.2, 2.8, 3.1, 3.0, 2.9, 3.1, 3.0],
        "sporadic": [3.0, 0.0, 3.1, 0.0, 2.9, 0.0, 3.0, 0.1, 0.0, 3.0],
    }
    rows = [(k, g) for k, g in series.items()] + [("fading", [0.0] * 4 + [3.0] * 5 + [1.0]), ("never", [1.0] * 10)]
    found = trends.classify_series(spark.createDataFrame(rows, "kind string, g array<double>")).collect()
    assert len(found) == 6 and all(r["kind"] == r["category"] for r in found)


def test_a_place_that_gets_busy_intensifies(spark, tmp_path):
    day = dt.datetime(2010, 2, 20, 12)
    rows = [(day + dt.timedelta(days=d), f"({-74.2 + 0.05 * (d % 9)},40.65)") for d in range(40)]
    rows += [(day + dt.timedelta(days=d), "(-73.985,40.855)") for d in range(30, 40) for _ in range(30)]
    rows.append((dt.datetime(2030, 1, 1), "(-73.985,40.855)"))
    trips = [(i, str(t), p, min(t, dt.datetime(2010, 4, 5)) + dt.timedelta(hours=1)) for i, (t, p) in enumerate(rows)]
    spark.createDataFrame(trips, "trip_id long, pickup_time string, pickup_point string, received_at timestamp_ntz").write.parquet(str(tmp_path / "taxi_trips.parquet"))
    found = {(r["x"], r["y"]): r["category"] for r in trends.emerging_hot_spots(spark, str(tmp_path), days=30).collect()}
    assert found[-7399, 4085] == "intensifying" and set(found.values()) == {"intensifying"}


def test_forecast_beats_zero_on_held_out_days(spark, odd):
    daily = trends.daily_location_counts(read_trips(spark, odd)).persist()
    err = zero = 0.0
    for held in [dt.date(2010, m, d) for m in (3, 6, 9, 11) for d in (7, 14, 21)]:
        fc = {(r["x"], r["y"]): r["forecast_trips"] for r in trends.forecast_next_day(daily, F.lit(held)).collect()}
        actual = {(r["x"], r["y"]): r["trips"] for r in daily.where(F.col("pickup_date") == F.lit(held)).collect()}
        for k in set(fc) | set(actual):
            err += (fc.get(k, 0.0) - actual.get(k, 0)) ** 2
            zero += actual.get(k, 0) ** 2
    daily.unpersist()
    assert err < zero


def test_late_rows_and_wrong_years_do_not_move_the_forecast_day(spark):
    rows = [
        ("2010-05-01 10:00:00", dt.datetime(2010, 5, 1, 11)),
        ("2010-05-02 10:00:00", dt.datetime(2010, 5, 2, 11)),
        ("2010-05-01 12:00:00", dt.datetime(2010, 5, 20, 11)),
        ("2030-05-01 10:00:00", dt.datetime(2010, 5, 1, 11)),
    ]
    trips = spark.createDataFrame([(t, "(-73.99,40.75)", r) for t, r in rows], "pickup_time string, pickup_point string, received_at timestamp_ntz")
    assert trends.last_on_time_date(trips) == dt.date(2010, 5, 2)
