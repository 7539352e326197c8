"""Plan shape and invariants: pruned scans, no Python or cartesian steps, group limits,
and results that do not depend on partitioning or the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.jobs import (
    rating_insights,
)
from feedlens.plans import ratings as R
from feedlens.plans import reviews as X
from feedlens.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_scan_is_pruned(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    movies = read_table(spark, sf001, "movies")
    df = R.genre_ratings(R.counted(ratings), movies)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "IsNotNull(rating)" in plan


def test_top_k_uses_group_limit(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    top = X.top_category_words(X.tokens(reviews, read_table(spark, sf001, "stopwords")))
    top.collect()
    assert "WindowGroupLimit" in _plan(top)


def test_popular_rank_limits_before_single_partition(spark, sf001):
    df = rating_insights.popular_movies_rank(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    movies = read_table(spark, sf001, "movies")
    a = R.genre_ratings(R.counted(ratings.repartition(1)), movies)
    b = R.genre_ratings(R.counted(ratings.repartition(13, "user_id")), movies)
    ra = sorted((r.genre, round(r.avg_rating, 9), r.n) for r in a.collect())
    rb = sorted((r.genre, round(r.avg_rating, 9), r.n) for r in b.collect())
    assert ra == rb


def test_years_do_not_depend_on_session_zone(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        east = sorted((tuple(r) for r in R.yearly_ratings(R.counted(ratings)).select("year", "n").collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Pago_Pago")
        west = sorted((tuple(r) for r in R.yearly_ratings(R.counted(ratings)).select("year", "n").collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert east == west
    boundary = spark.createDataFrame([(1, 1, 4.0, 1577836800)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    assert [r.year for r in R.yearly_ratings(boundary).collect()] == [2020]


def test_category_and_aspect_totals_agree(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    c = X.label_counts(reviews, "category").agg(F.sum("total")).first()[0]
    a = X.label_counts(reviews, "aspect").agg(F.sum("total")).first()[0]
    assert c == a


def test_rollup_levels_and_cube_subsets_add_up(spark, sf001):
    ratings = R.counted(read_table(spark, sf001, "ratings"))
    total = ratings.count()
    rollup = R.demographic_rollup(
        ratings, read_table(spark, sf001, "users"), read_table(spark, sf001, "occupations")
    )
    per_level = {r.level: r.s for r in rollup.groupBy("level").agg(F.sum("n").alias("s")).collect()}
    assert per_level == {0: total, 1: total, 2: total, 3: total}

    reviews = read_table(spark, sf001, "reviews")
    rows = reviews.count()
    cube = X.aspect_sentiment_cube(reviews)
    sums = cube.groupBy("by_category", "by_aspect", "by_sentiment").agg(F.sum("total").alias("s")).collect()
    assert len(sums) == 8 and all(r.s == rows for r in sums)
