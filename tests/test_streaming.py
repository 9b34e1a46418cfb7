"""Streaming jobs: results over several batches and after a restart equal the batch answers."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoheat.operators.grid import count_by_cell
from geoheat.plans import feed, lines
from geoheat.sources import read_published
from geoheat.streaming import closing, jobs
from geoheat.streaming.sources import read_stream

from reference import assert_same_rows, duck


def _split(src: str, name: str, order: str, parts: int) -> list[str]:
    """Copy a table into `parts` files in its own order column, as a feed would deliver it."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    out = tempfile.mkdtemp(prefix=f"feed-{name}-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def _feed_dir(paths, upto):
    d = tempfile.mkdtemp(prefix="arrivals-")
    for p in paths[:upto]:
        os.link(p, os.path.join(d, os.path.basename(p)))
    return d


def _arrive(d, paths, upto):
    for p in paths[:upto]:
        target = os.path.join(d, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture(scope="module")
def trip_parts(small):
    return _split(os.path.join(small, "taxi_trips.parquet"), "trips", "received_at", 4)


def test_cell_counts_survive_restart(spark, small, trip_parts):
    base = tempfile.mkdtemp(prefix="stream-cells-")
    feed_dir = _feed_dir(trip_parts, 2)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    jobs._run(jobs.start_cell_counts(read_stream(spark, feed_dir, "taxi_trips", 1), out, ck, True))
    _arrive(feed_dir, trip_parts, 4)
    jobs._run(jobs.start_cell_counts(read_stream(spark, feed_dir, "taxi_trips", 1), out, ck, True))
    assert_same_rows(spark.read.parquet(out), duck(small), jobs.STREAM_CELL_COUNTS_SQL)


def test_daily_top_cells_close_days_across_batches(spark, small, trip_parts):
    base = tempfile.mkdtemp(prefix="stream-daily-")
    feed_dir = _feed_dir(trip_parts, 1)
    state, out, ck = (os.path.join(base, n) for n in ("state", "out", "ck"))
    jobs._run(jobs.start_daily_top_cells(read_stream(spark, feed_dir, "taxi_trips", 1), state, out, ck, True))
    _arrive(feed_dir, trip_parts, 4)
    jobs._run(jobs.start_daily_top_cells(read_stream(spark, feed_dir, "taxi_trips", 1), state, out, ck, True))
    published_before_end = closing.read_published(spark, out, jobs.DAILY_SCHEMA).count()
    assert published_before_end > 0
    closing.finish(spark, state, out, jobs.DAILY_KEYS, jobs._daily_top)
    result = closing.read_published(spark, out, jobs.DAILY_SCHEMA)
    assert_same_rows(result, duck(small), jobs.STREAM_DAILY_TOP_CELLS_SQL)


def test_hourly_counts_keep_rows_of_files_out_of_receipt_order(spark, small, trip_parts):
    base = tempfile.mkdtemp(prefix="stream-hourly-")
    backwards = trip_parts[::-1]
    feed_dir = _feed_dir(backwards, 2)
    state, out, ck = (os.path.join(base, n) for n in ("state", "out", "ck"))
    jobs._run(jobs.start_hourly_cell_counts(read_stream(spark, feed_dir, "taxi_trips", 1), state, out, ck, True))
    closing.finish(spark, state, out, jobs.HOURLY_KEYS, jobs._hourly_rows)
    _arrive(feed_dir, backwards, 4)
    jobs._run(jobs.start_hourly_cell_counts(read_stream(spark, feed_dir, "taxi_trips", 1), state, out, ck, True))
    closing.finish(spark, state, out, jobs.HOURLY_KEYS, jobs._hourly_rows)
    assert_same_rows(closing.read_published(spark, out, jobs.HOURLY_SCHEMA), duck(small), jobs.STREAM_HOURLY_CELL_COUNTS_SQL)


def test_latest_trips_upsert_after_restart(spark, small, trip_parts):
    from geoheat.sources.tables import TAXI_TRIPS_SCHEMA

    base = tempfile.mkdtemp(prefix="stream-latest-")
    feed_dir = _feed_dir(trip_parts, 3)
    target, ck = os.path.join(base, "target"), os.path.join(base, "ck")
    jobs._run(jobs.start_latest_trips(read_stream(spark, feed_dir, "taxi_trips", 2), target, ck, True))
    _arrive(feed_dir, trip_parts, 4)
    jobs._run(jobs.start_latest_trips(read_stream(spark, feed_dir, "taxi_trips", 2), target, ck, True))
    got = jobs.read_latest_trips(spark, target, TAXI_TRIPS_SCHEMA)
    assert_same_rows(got.select(*[f.name for f in TAXI_TRIPS_SCHEMA.fields]), duck(small), feed.DEDUPE_TRIPS_SQL)


def test_a_small_batch_rewrites_only_its_own_buckets(spark):
    from geoheat.sources.tables import TAXI_TRIPS_SCHEMA

    base = tempfile.mkdtemp(prefix="stream-buckets-")
    feed_dir, target, ck = (os.path.join(base, n) for n in ("feed", "target", "ck"))
    time = "timestamp_ntz'2010-01-01' + make_interval(0, 0, 0, {})"
    names = [f.name for f in TAXI_TRIPS_SCHEMA.fields]
    row = lambda ids, day: ids.select(*(F.expr({"trip_id": "id", "received_at": time.format(day)}.get(n, "null")).cast(TAXI_TRIPS_SCHEMA[n].dataType).alias(n) for n in names))
    for ids, day in ((spark.range(500), 1), (spark.range(7, 8), 2), (spark.range(7, 8), 0)):
        row(ids, day).coalesce(1).write.mode("append").parquet(feed_dir)
        jobs._run(jobs.start_latest_trips(read_stream(spark, feed_dir, "taxi_trips"), target, ck, True))
    sizes = [len([d for d in os.listdir(os.path.join(target, "rows", f"v={v}")) if d.startswith("bucket=")]) for v in (0, 1, 2)]
    assert sizes == [jobs.TRIP_BUCKETS, 1, 1]
    found = {r["trip_id"]: r["received_at"].day for r in jobs.read_latest_trips(spark, target, TAXI_TRIPS_SCHEMA).collect()}
    assert found == {i: 3 if i == 7 else 2 for i in range(500)}


def test_line_validation_good_and_quarantine(spark, small):
    parts = _split(os.path.join(small, "trip_lines.parquet"), "lines", "line_no", 3)
    base = tempfile.mkdtemp(prefix="stream-lines-")
    feed_dir = _feed_dir(parts, 3)
    good, bad, ck = (os.path.join(base, n) for n in ("good", "bad", "ck"))
    jobs._run(jobs.start_trip_line_validation(read_stream(spark, feed_dir, "trip_lines", 1), good, bad, ck, True))
    con = duck(small)
    assert_same_rows(spark.read.parquet(good).select(*jobs.GOOD_COLUMNS), con, lines.LOAD_TRIP_LINES_SQL)
    assert_same_rows(spark.read.parquet(bad).select(*jobs.BAD_COLUMNS), con, lines.TRIP_LINE_QUARANTINE_SQL)


def test_hot_cells_rescore_counts_every_row(spark, small, trip_parts):
    from geoheat.plans.cells import HOT_CELL_ANALYSIS_SCORED_SQL

    base = tempfile.mkdtemp(prefix="stream-rescore-")
    feed_dir = _feed_dir(trip_parts, 4)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    jobs._run(jobs.start_hot_cells_rescore(read_stream(spark, feed_dir, "taxi_trips", 1), out, ck, True))
    assert_same_rows(read_published(spark, out).select("rank", "x", "y", "z", "g_score"), duck(small), HOT_CELL_ANALYSIS_SCORED_SQL)


def test_counted_cells_drop_late_rows(spark):
    # Made-up feed rows: one on time, one received three days after pickup.
    rows = [
        (1, "2010-03-01 10:00:00", "(-73.98,40.75)", "2010-03-01 10:30:00"),
        (2, "2010-03-01 10:00:00", "(-73.98,40.75)", "2010-03-04 10:30:00"),
    ]
    df = spark.createDataFrame(rows, "trip_id long, pickup_time string, pickup_point string, received_at string")
    df = df.withColumn("received_at", df.received_at.cast("timestamp_ntz"))
    got = count_by_cell(jobs.counted_cells(df)).collect()
    assert [(r["x"], r["y"], r["z"], r["trips_cnt"]) for r in got] == [(-7398, 4075, 1, 1)]
