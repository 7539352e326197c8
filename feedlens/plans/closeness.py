"""How close movies are to a genre, by a random walk over the ratings that link users and movies.

The walk's long-run visits are found step by step: every movie passes its share on to its
raters, every rater to the movies they rated, and part of the whole returns to the genre's
movies each time. Shares of one side are added up in the tasks before they are shuffled, so
a movie or user with very many links costs no more than its links do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.dimensions import movie_genres

# Chance at each step to start again at one of the genre's movies.
RESTART = 0.15


def movies_near_genre(
    ratings: DataFrame, movies: DataFrame, genre: str, restart: float = RESTART, precision: float = 0.005
) -> DataFrame:
    """movie_id, score: each movie's share of a walker's visits, starting from movies of `genre`.

    A rating with a value links its user and movie, once however many there are. The walker
    follows a random link, or with the chance `restart` jumps to a random linked movie of
    the genre (case ignored). Scores add up to 1 and lie within `precision` of their exact
    values, as a share of these; movies that the walker can't reach are not listed. Needs
    the session's checkpoint folder.
    """
    links = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id").distinct()
    by_user = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_links"))
    by_movie = links.groupBy("movie_id").agg(F.count(F.lit(1)).alias("movie_links"))
    links = links.join(by_user, "user_id").join(by_movie, "movie_id").checkpoint()
    named = movie_genres(movies).where(F.lower("genre") == genre.lower()).select("movie_id").distinct()
    seeds = links.select("movie_id").distinct().join(named, "movie_id", "left_semi").checkpoint()
    n_seeds = seeds.count()
    start = seeds.select("movie_id", F.lit(1.0 / max(1, n_seeds)).alias("start"))
    # Visits to movies only. Two steps lead from movie to movie, so `follow` of them return
    # by links, and what is left comes from jumps.
    follow = (1 - restart) ** 2
    visits = start.select("movie_id", F.col("start").alias("score")).checkpoint()
    while n_seeds:
        to_users = links.join(visits, "movie_id").groupBy("user_id", "user_links").agg(F.sum(F.col("score") / F.col("movie_links")).alias("passed"))
        back = links.select("user_id", "movie_id").join(to_users, "user_id").groupBy("movie_id").agg(
            F.sum(F.col("passed") / F.col("user_links")).alias("back")
        )
        none = F.lit(0.0)
        score = follow * F.coalesce("back", none) + (1 - follow) * F.coalesce("start", none)
        new = back.join(start, "movie_id", "full").join(visits.withColumnRenamed("score", "old"), "movie_id", "left")
        new = new.select("movie_id", score.alias("score"), F.coalesce("old", none).alias("old")).checkpoint()
        change = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
        visits = new.select("movie_id", "score")
        # Later steps change a score by a smaller part each time.
        if change * follow / (1 - follow) < precision:
            break
    return visits
