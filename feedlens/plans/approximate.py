"""Approximate and summary statistics that keep memory bounded per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.sketches import heavy_hitters
from feedlens.plans.reviews import tokens
from feedlens.sources.dimensions import movie_genres

# Registers of a movie's sketch of raters, as a power of two: a standard error below 1 %.
RATER_REGISTERS = 14


def approx_distinct_raters(ratings: DataFrame, registers: int = RATER_REGISTERS) -> DataFrame:
    """movie_id, n (exact count), n_users_approx (HyperLogLog estimate of distinct raters).

    A sketch grows with its raters up to a fixed size, and partial sketches merge across
    tasks, so neither a movie with a tenth of all ratings nor a large catalogue of rarely
    rated movies takes much memory.
    """
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", registers)).alias("n_users_approx"),
    )


def median_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, n, approx_median: lower median of (rating, genre item) pairs per genre.

    Ratings are reduced to a histogram per (movie, rating value) before the genre
    lists join, so the work after the first aggregation grows with the number
    of distinct rating values, not with the number of ratings. The histogram
    gives the exact lower median, which lies within any approximation bound.
    """
    per_value = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    hist = per_value.join(movie_genres(movies), "movie_id").groupBy("genre", "rating").agg(
        F.sum("c").alias("c")
    )
    w = Window.partitionBy("genre").orderBy("rating")
    cum = hist.select(
        "genre",
        "rating",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("c").over(Window.partitionBy("genre")).alias("n"),
    )
    return cum.where(F.col("cum") * 2 >= F.col("n")).groupBy("genre").agg(
        F.first("n").cast("bigint").alias("n"), F.min("rating").alias("approx_median")
    )


def approx_top_words(reviews: DataFrame, stopwords: DataFrame, support: float = 0.01) -> DataFrame:
    """word, est_freq: heavy-hitter words over all review tokens (stopwords removed)."""
    return heavy_hitters(tokens(reviews, stopwords), "word", support)
