"""Jobs built on sketches and locality-sensitive hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs import sql_fragments as q
from feedlens.jobs.common import job_dir, shared_root
from feedlens.plans import approximate, loads, similarity
from feedlens.plans.ratings import counted
from feedlens.sources import read_table
from feedlens.sources.stored import read_stored
from feedlens.streaming.jobs import upsert_partitions


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: exact rating count and an estimate of distinct raters."""
    r = read_table(spark, folder, "ratings", ["user_id", "movie_id", "rating"])
    return approximate.approx_distinct_raters(counted(r))


def active_raters(spark: SparkSession, folder: str) -> DataFrame:
    """About how many users rated in the 1, 7 and 28 days up to each day, from stored daily summaries.

    A later run over new ratings replaces the summaries of their days and keeps the others.
    Summaries lie together by month, so that years of them are few files.
    """
    shared_root(spark)
    ratings = read_table(spark, folder, "ratings", ["user_id", "ts"])
    path = f"{job_dir(spark, 'active_raters', folder)}/days"
    by_month = loads.daily_raters(ratings).withColumn("month", F.trunc("day", "month"))
    upsert_partitions(by_month, path, ["day"], "month")
    return loads.active_raters(read_stored(spark, path, "day date, raters binary"))


def approx_median_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: number of (rating, genre item) pairs and their median rating."""
    r = read_table(spark, folder, "ratings", ["movie_id", "rating"])
    movies = read_table(spark, folder, "movies", ["movie_id", "title", "genres", "line_no"])
    return approximate.median_by_genre(counted(r), movies)


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter words over all review tokens, from bounded per-task counters."""
    shared_root(spark)
    reviews = read_table(spark, folder, "reviews", ["id", "review", "category", "aspect", "sentiment"])
    return approximate.approx_top_words(reviews, read_table(spark, folder, "stopwords"))


def near_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of review ids with nearly the same word sets (Jaccard >= 0.8)."""
    shared_root(spark)
    reviews = read_table(spark, folder, "reviews", ["id", "review"])
    return similarity.near_duplicate_pairs(reviews)


# ---------------------------------------------------------------- exact answers for checks

# Exact distinct raters per movie, to check the estimate's error.
EXACT_DISTINCT_RATERS_SQL = """
SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

# Every (rating, genre item) pair value, to check the median's rank error.
GENRE_RATING_PAIRS_SQL = f"""
WITH {q.COUNTED_RATINGS}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES}
SELECT mg.genre, r.rating FROM counted r JOIN movie_genre mg USING (movie_id)
"""

# Exact token counts, to check the heavy-hitter report.
TOKEN_COUNTS_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS}
SELECT word, count(*) AS freq FROM kept_tokens GROUP BY word
"""

# Every id pair with word-set Jaccard >= 0.8 (brute force), to check recall.
EXACT_NEAR_DUPLICATES_SQL = r"""
WITH t AS (SELECT DISTINCT id, w FROM (
    SELECT id, unnest(string_split_regex(regexp_replace(lower(review), '[^a-z\x{E0}-\x{1EF9}\s\x0B]', '', 'g'), '[\s\x0B]+')) AS w
    FROM reviews WHERE id IS NOT NULL AND review IS NOT NULL) WHERE w <> ''),
s AS (SELECT id, count(*) AS n FROM t GROUP BY id HAVING count(*) >= 5),
ts AS (SELECT t.id, t.w FROM t JOIN s USING (id)),
i AS (SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared
      FROM ts a JOIN ts b ON a.w = b.w AND a.id < b.id GROUP BY 1, 2)
SELECT id_a, id_b, shared / (sa.n + sb.n - shared) AS jaccard
FROM i JOIN s sa ON sa.id = i.id_a JOIN s sb ON sb.id = i.id_b
WHERE shared / (sa.n + sb.n - shared) >= 0.8
"""
