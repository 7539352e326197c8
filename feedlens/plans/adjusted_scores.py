"""Movie scores with the general harshness or kindness of their raters taken out.

Every user has an offset u and every movie an offset m. They minimise the squared
error of `mean + u + m` over all ratings plus `shrinkage` times the sum of all
squared offsets. For given movie offsets the best user offsets follow directly, so
only the movie offsets are unknowns of a linear system. Conjugate gradients solve
it to the last digits in a few steps, each of two joins and aggregations over the
ratings summed per user and movie. A user's pairs lie in one row, so a step passes them
on once and packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.relational import sum_count
from feedlens.sources.dimensions import current_movies

SHRINKAGE = 20.0
# The search ends when the error left is this small beside the one at the start.
RELATIVE_ERROR = 1e-10
# So many movies, at about 60 bytes each, travel to the tasks; more are joined by a shuffle.
BROADCAST_MOVIES = 2_000_000


def _pairs(users: DataFrame, *columns: str) -> DataFrame:
    """The given columns, movie_id and n of each pair from rows that hold a user's pairs."""
    return users.select(*columns, F.explode(F.arrays_zip("movie_id", "n")).alias("pair")).select(*columns, "pair.*")


def _explained_by_users(users: DataFrame, sums: DataFrame, shrinkage: float) -> DataFrame:
    """movie_id, shared: what the users' offsets explain of each movie's sum, from user_id, s.

    A user's offset is the mean of their `s` shrunk toward zero; it counts once for
    each of their n ratings of a movie.
    """
    offsets = users.join(sums, "user_id").withColumn("user_offset", F.col("s") / (F.col("rated") + shrinkage))
    return _pairs(offsets, "user_offset").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("user_offset")).alias("shared"))


def movie_offsets(pairs: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """movie_id, n, offset from user_id, movie_id, n, s.

    `s` is the sum of a pair's n ratings, each less the mean of all. Needs the
    session's checkpoint folder.
    """
    pairs = pairs.checkpoint()
    # One row for each user, at most as long as the list of movies.
    users = pairs.groupBy("user_id").agg(F.sum("n").alias("rated"), F.collect_list(F.struct("movie_id", "n")).alias("pairs"))
    users = users.select("user_id", "rated", F.col("pairs.movie_id"), F.col("pairs.n")).checkpoint()
    totals = pairs.groupBy("movie_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    left = F.col("s") - F.col("shared")
    weight = F.col("n") + shrinkage
    sums = pairs.groupBy("user_id").agg(F.sum("s").alias("s"))
    state = totals.join(_explained_by_users(users, sums, shrinkage), "movie_id").select(
        "movie_id", "n", F.lit(0.0).alias("offset"), left.alias("left"), (left / weight).alias("step")
    ).checkpoint()

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0.0))

    error = state.agg(total(F.col("left") * F.col("left") / weight)).first()[0]
    enough = error * RELATIVE_ERROR**2
    few = state.count() <= BROADCAST_MOVIES
    while error > enough:
        steps = state.select("movie_id", "step")
        moved = _pairs(users, "user_id").join(F.broadcast(steps) if few else steps, "movie_id")
        sums = moved.groupBy("user_id").agg(F.sum(F.col("n") * F.col("step")).alias("s"))
        tried = state.join(_explained_by_users(users, sums, shrinkage), "movie_id").withColumn(
            "change", weight * F.col("step") - F.col("shared")
        ).drop("shared").checkpoint()
        length = error / tried.agg(total(F.col("step") * F.col("change"))).first()[0]
        new_left = F.col("left") - length * F.col("change")
        remaining = tried.agg(total(new_left * new_left / weight)).first()[0]
        state = tried.select(
            "movie_id",
            "n",
            (F.col("offset") + length * F.col("step")).alias("offset"),
            new_left.alias("left"),
            (new_left / weight + remaining / error * F.col("step")).alias("step"),
        )
        error = remaining
    return state.select("movie_id", "n", "offset")


def rater_adjusted_movie_scores(ratings: DataFrame, movies: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """movie_id, title, n, avg_rating, adjusted: the plain mean beside the adjusted one.

    NULL ratings are ignored. An unknown movie has a NULL title. Adding a constant to
    all ratings adds it to all scores.
    """
    counted = ratings.where(F.col("rating").isNotNull())
    mean = counted.agg(F.avg("rating")).first()[0]
    if mean is None:
        mean = 0.0
    pairs = sum_count(counted, ["user_id", "movie_id"])
    offsets = movie_offsets(pairs.withColumn("s", F.col("s") - F.col("n") * mean), shrinkage)
    plain = pairs.groupBy("movie_id").agg((F.sum("s") / F.sum("n")).alias("avg_rating"))
    titles = current_movies(movies, ("title",))
    return offsets.join(plain, "movie_id").join(titles, "movie_id", "left").select(
        "movie_id", "title", "n", "avg_rating", (F.col("offset") + mean).alias("adjusted")
    )
