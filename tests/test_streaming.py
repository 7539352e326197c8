"""Streaming jobs: restart without loss or duplicates, and the watermark drops late rows."""

from __future__ import annotations

import os
import tempfile

from feedlens.streaming import jobs as streams

LINE_SCHEMA = "shard string, line_no bigint, line string"
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_restarts_without_duplicates(spark, scratch):
    base = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    landing, target, quar, ck = (os.path.join(base, n) for n in ("in", "out", "bad", "ck"))
    # Made-up raw lines landing in two drops.
    _land(spark, [("ratings_1.txt", 1, "1,10,4.0,100"), ("ratings_1.txt", 2, "oops")], LINE_SCHEMA, landing)

    def run():
        stream = streams.table_stream(spark, landing, "*.parquet", LINE_SCHEMA)
        streams.run_to_end(streams.start_rating_ingest(stream, target, quar, ck))
        return sorted((r.shard, r.line_no) for r in streams.read_ingested(spark, target).collect())

    assert run() == [("ratings_1.txt", 1)]
    assert run() == [("ratings_1.txt", 1)]
    _land(spark, [("ratings_2.txt", 1, "2,10,3.0,101")], LINE_SCHEMA, landing)
    assert run() == [("ratings_1.txt", 1), ("ratings_2.txt", 1)]
    assert spark.read.parquet(quar).count() == 1


def test_late_ratings_are_dropped_however_files_are_split(spark, scratch):
    from feedlens.jobs import stream_jobs

    day, t0 = 86400, 1_600_000_000 - 1_600_000_000 % 3600
    # Made-up ratings: time, and seconds until they arrive.
    given = [(t0, 5), (t0 + 10, day + 3589), (t0 + 10, day + 3590), (t0 + day, 9 * day), (t0 + 2 * day, 1), (t0 + 30 * day, 0)]
    rows = sorted(((t + late, t) for t, late in given))
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint, shard int, arrived_at timestamp"
    results = []
    for files in (1, len(rows)):
        folder = tempfile.mkdtemp(prefix="late-", dir=scratch)
        for part in [rows] if files == 1 else [[r] for r in rows]:
            drop = spark.createDataFrame(part, "a long, ts long").selectExpr(
                "1L user_id", "1L movie_id", "4.0D rating", "ts", "1 shard", "timestamp_seconds(a) arrived_at"
            )
            _land(spark, [tuple(r) for r in drop.collect()], schema, f"{folder}/ratings.parquet")
        got = stream_jobs.late_rating_watermark_counts(spark, folder)
        results.append({r.hour_start_ts: r.n for r in got.collect()})
    assert results == [{t0: 2, t0 + 2 * day: 1}] * 2


def test_streams_read_a_table_of_several_files(spark, sf001, scratch):
    from feedlens.jobs import stream_jobs

    folder = tempfile.mkdtemp(prefix="files-", dir=scratch)
    for name in ("ratings", "rating_lines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (stream_jobs.rating_stream_ingest, stream_jobs.streaming_daily_movie_counts):
        rows = job(spark, folder).count()
        assert rows > 0 and rows == job(spark, sf001).count() == job(spark, folder).count()


def test_yearly_stream_equals_batch(spark, sf001):
    from feedlens.jobs import stream_jobs
    from feedlens.plans import ratings as R
    from feedlens.sources import read_table

    streamed = {r.year: (r.n, round(r.avg_rating, 9)) for r in stream_jobs.streaming_yearly_ratings(spark, sf001).collect()}
    batch = R.yearly_ratings(R.counted(read_table(spark, sf001, "ratings")))
    assert streamed == {r.year: (r.n, round(r.avg_rating, 9)) for r in batch.collect()}


def test_daily_counts_upsert_across_deliveries(spark, scratch):
    base = tempfile.mkdtemp(prefix="daily-", dir=scratch)
    landing, target, ck = (os.path.join(base, n) for n in ("in", "out", "ck"))
    day = 86400
    d0 = 1_600_041_600 - 1_600_041_600 % day
    # Made-up deliveries: the second updates (day, movie) groups in two months
    # and adds a new day; the untouched rows of those months must survive.
    first = [(1, 1, 4.0, d0), (2, 1, 2.0, d0 + 10), (3, 2, 5.0, d0 + 40 * day)]
    second = [(4, 1, 3.0, d0 + 20), (5, 2, 1.0, d0 + 40 * day + 5), (6, 3, 4.0, d0 + 41 * day)]

    def run():
        stream = streams.table_stream(spark, landing, "*.parquet", RATING_SCHEMA)
        streams.run_to_end(streams.start_daily_movie_counts(stream, target, ck))
        return {
            (r.day.isoformat(), r.movie_id): (r.n, r.avg_rating)
            for r in streams.read_daily_movie_counts(spark, target).collect()
        }

    _land(spark, first, RATING_SCHEMA, landing)
    assert run()[("2020-09-14", 1)] == (2, 3.0)
    _land(spark, second, RATING_SCHEMA, landing)
    got = run()
    assert got == {
        ("2020-09-14", 1): (3, 3.0),
        ("2020-10-24", 2): (2, 3.0),
        ("2020-10-25", 3): (1, 4.0),
    }
    assert run() == got
