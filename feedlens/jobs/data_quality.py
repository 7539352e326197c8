"""Data-quality jobs over the ratings fact table and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import quality
from feedlens.sources import read_table


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "ratings"),
        read_table(spark, folder, "movies", ["movie_id"]),
        read_table(spark, folder, "users", ["user_id"]),
    )


def rating_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: NULL and bad ratings, NULL times, unknown ids, repeats and late rows."""
    return quality.rating_quality_profile(*_tables(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows whose movie or user is missing from the dimensions."""
    return quality.orphan_ratings(*_tables(spark, folder))


def duplicate_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows delivered more than once, with their number of copies."""
    return quality.duplicate_rating_rows(read_table(spark, folder, "ratings"))


def shard_arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the delay between rating and arrival per shard, to size watermarks."""
    return quality.shard_arrival_latency(read_table(spark, folder, "ratings", ["shard", "ts", "arrived_at"]))


# ---------------------------------------------------------------- result SQL

RATING_QUALITY_PROFILE_SQL = """
SELECT shard, count(*) AS n_rows,
  count(*) FILTER (WHERE rating IS NULL) AS null_rating,
  count(*) FILTER (WHERE rating IS NOT NULL AND (rating < 0.5 OR rating > 5.0 OR rating * 2 <> floor(rating * 2) OR isnan(rating))) AS bad_rating,
  count(*) FILTER (WHERE ts IS NULL) AS null_ts,
  count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown_user,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings r2 WHERE r2.shard IS NOT DISTINCT FROM r.shard)) AS repeated,
  count(*) FILTER (WHERE ts IS NOT NULL AND epoch_us(arrived_at) > (ts + 86400) * 1000000) AS late
FROM ratings r GROUP BY shard
"""

ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, shard,
  CASE WHEN movie_id NOT IN (SELECT movie_id FROM movies) AND user_id NOT IN (SELECT user_id FROM users) THEN 'both'
       WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'movie' ELSE 'user' END AS missing
FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) OR user_id NOT IN (SELECT user_id FROM users)
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, ts, shard, arrived_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) > 1
"""

SHARD_ARRIVAL_LATENCY_SQL = """
WITH delays AS (
  SELECT shard, epoch_us(arrived_at) - ts * 1000000 AS delay FROM ratings WHERE ts IS NOT NULL
)
SELECT shard, count(*) AS n, quantile_disc(delay, 0.5) / 3.6e9 AS p50_hours,
       quantile_disc(delay, 0.9) / 3.6e9 AS p90_hours, quantile_disc(delay, 0.95) / 3.6e9 AS p95_hours,
       quantile_disc(delay, 0.99) / 3.6e9 AS p99_hours, max(delay) / 3.6e9 AS max_hours
FROM delays GROUP BY 1
"""
