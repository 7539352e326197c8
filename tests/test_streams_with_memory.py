"""Streams that look back at earlier batches give one result however the input is split.

All ratings are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from feedlens.jobs import stream_jobs
from feedlens.streaming import deliveries, jobs as streams
from result_rows import assert_same_rows

DAY = 86_400


def _ratings(seed: int) -> list[tuple]:
    """(user, movie, rating, ts, shard, arrival), in the order of arrival, with repeats and late ones."""
    rng = random.Random(seed)
    rows = []
    for _ in range(250):
        ts = rng.choice([None] + [1_600_000_000 + 600 * rng.randint(0, 400)] * 20)
        arrival = (ts or 1_600_000_000) + rng.choice([0, 5, 5, 3 * DAY, 40 * DAY])
        row = (rng.randint(1, 4), rng.randint(1, 6), rng.choice([None, 3.5, 4.0]), ts, rng.randint(1, 3))
        for again in [0, *rng.choice([[], [], [0], [5 * DAY, 10 * DAY, 17 * DAY], [7 * DAY], [7 * DAY + 1, 30 * DAY]])]:
            rows.append((*row, arrival + again))
    return sorted(rows, key=lambda r: r[-1])


def _land(spark, rows, folder):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long, shard int, at long")
    df = df.selectExpr("user_id", "movie_id", "rating", "ts", "shard", "timestamp_seconds(at) AS arrived_at")
    df.coalesce(1).write.mode("append").parquet(f"{folder}/ratings.parquet")


@pytest.mark.parametrize("name", ["rating_stream_without_repeats", "live_user_sessions", "source_switches_stream"])
def test_several_runs_give_the_result_of_one(spark, scratch, name):
    job, sql = getattr(stream_jobs, name), getattr(stream_jobs, f"{name.upper()}_SQL")
    folder = tempfile.mkdtemp(prefix="runs-", dir=scratch)
    rows = _ratings(len(name))
    for part in (rows[:100], rows[100:101], rows[101:300], rows[300:]):
        _land(spark, part, folder)
        got = job(spark, folder)  # goes on where the last run stopped
    assert_same_rows(got, sql.replace("FROM ratings", f"FROM '{folder}/ratings.parquet/*.parquet'"), folder)
    assert got.count() > 10
    before = got.count()
    assert job(spark, folder).count() == before


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    base = tempfile.mkdtemp(prefix="again-", dir=scratch)
    _land(spark, _ratings(1), base)
    stream = streams.table_stream(spark, f"{base}/ratings.parquet", "*.parquet", deliveries.RATING_COLUMNS)
    results = []
    for attempt in ("first", "second"):  # a new checkpoint has forgotten the first attempt
        checkpoint = os.path.join(base, attempt)
        streams.run_to_end(deliveries.start_source_switches(stream, f"{base}/in", f"{base}/out", checkpoint))
        streams.run_to_end(deliveries.start_live_sessions(stream, f"{base}/parts", f"{checkpoint}-sessions"))
        streams.run_to_end(deliveries.start_without_repeats(stream, f"{base}/once", f"{checkpoint}-once"))
        reads = (
            deliveries.read_source_switches(spark, f"{base}/out"),
            deliveries.read_live_sessions(spark, f"{base}/parts"),
            deliveries.read_without_repeats(spark, f"{base}/once"),
        )
        results.append([sorted(map(repr, df.collect())) for df in reads])
    assert results[0] == results[1] and all(results[0])
