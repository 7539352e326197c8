"""Streaming jobs over a folder of input tables.

Each job watches the folder for its table's Parquet files, consumes what has
landed with an available-now trigger, and returns the result table its sink
maintains. Checkpoints and outputs live under the job's output folder, so a
rerun resumes from the checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs.common import job_dir, shared_root
from feedlens.jobs.rating_reports import YEARLY_RATINGS_SQL
from feedlens.jobs.loading import LOAD_RATING_FILES_SQL
from feedlens.jobs.rating_insights import USER_SESSIONS_SQL
from feedlens.sources import table_path
from feedlens.streaming import deliveries
from feedlens.streaming import jobs as streams


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of files."""
    path = table_path(folder, name)
    # A stream takes a single file only by a pattern, so the last letter becomes one.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")


def rating_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw rating lines as a stream into a typed table plus a quarantine."""
    out = job_dir(spark, "rating_stream_ingest", folder)
    query = streams.start_rating_ingest(
        _stream(spark, folder, "rating_lines"),
        f"{out}/ratings",
        f"{out}/quarantine",
        f"{out}/checkpoint",
    )
    streams.run_to_end(query)
    return streams.read_ingested(spark, f"{out}/ratings")


def streaming_yearly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year mean and count kept up to date from the ratings stream."""
    out = job_dir(spark, "streaming_yearly_ratings", folder)
    query = streams.start_yearly_ratings(
        _stream(spark, folder, "ratings"), f"{out}/yearly", f"{out}/checkpoint"
    )
    streams.run_to_end(query)
    return streams.read_yearly_ratings(spark, f"{out}/yearly")


def streaming_daily_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rating counts and means per movie maintained from the ratings stream."""
    shared_root(spark)
    out = job_dir(spark, "streaming_daily_movie_counts", folder)
    query = streams.start_daily_movie_counts(
        _stream(spark, folder, "ratings"), f"{out}/daily", f"{out}/checkpoint"
    )
    streams.run_to_end(query)
    return streams.read_daily_movie_counts(spark, f"{out}/daily")


def late_rating_watermark_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rating counts without the ratings that arrive a day or more after their hour."""
    out = job_dir(spark, "late_rating_watermark_counts", folder)
    stream = _stream(spark, folder, "ratings")
    query = streams.start_watermarked_hourly_counts(stream, f"{out}/hourly", f"{out}/checkpoint")
    streams.run_to_end(query)
    return streams.read_hourly_counts(spark, f"{out}/hourly")


def rating_stream_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating of the stream once, without deliveries repeated within a week."""
    out = job_dir(spark, "rating_stream_without_repeats", folder)
    stream = _stream(spark, folder, "ratings")
    streams.run_to_end(deliveries.start_without_repeats(stream, f"{out}/deliveries", f"{out}/checkpoint"))
    return deliveries.read_without_repeats(spark, f"{out}/deliveries")


def live_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rating sessions of each user kept up to date from the stream, late ratings included."""
    out = job_dir(spark, "live_user_sessions", folder)
    stream = _stream(spark, folder, "ratings")
    streams.run_to_end(deliveries.start_live_sessions(stream, f"{out}/parts", f"{out}/checkpoint"))
    return deliveries.read_live_sessions(spark, f"{out}/parts")


def source_switches_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings after which the same user goes on in another source file within an hour."""
    out = job_dir(spark, "source_switches_stream", folder)
    stream = _stream(spark, folder, "ratings")
    query = deliveries.start_source_switches(stream, f"{out}/received", f"{out}/switches", f"{out}/checkpoint")
    streams.run_to_end(query)
    return deliveries.read_source_switches(spark, f"{out}/switches")


# ---------------------------------------------------------------- result SQL

RATING_STREAM_INGEST_SQL = LOAD_RATING_FILES_SQL
STREAMING_YEARLY_RATINGS_SQL = YEARLY_RATINGS_SQL
STREAMING_DAILY_MOVIE_COUNTS_SQL = """
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, movie_id, count(*) AS n, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

RATING_STREAM_WITHOUT_REPEATS_SQL = """
WITH d AS (SELECT DISTINCT user_id, movie_id, rating, ts, shard, arrived_at FROM ratings),
l AS (SELECT *, lag(arrived_at) OVER (PARTITION BY user_id, movie_id, rating, ts, shard ORDER BY arrived_at) AS prev FROM d)
SELECT * EXCLUDE (prev) FROM l WHERE prev IS NULL OR arrived_at > prev + INTERVAL 7 DAY
"""
LIVE_USER_SESSIONS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL})
SELECT s.*, (SELECT max(arrived_at) FROM ratings r WHERE r.user_id = s.user_id AND r.ts BETWEEN s.session_start AND s.session_end)
       AS last_arrived_at
FROM s
"""
SOURCE_SWITCHES_STREAM_SQL = """
SELECT user_id, movie_id, rating, ts, shard, arrived_at FROM ratings r
WHERE EXISTS (SELECT 1 FROM ratings o WHERE o.user_id = r.user_id AND o.shard <> r.shard AND o.ts BETWEEN r.ts + 1 AND r.ts + 3600)
"""
