"""Current dimension rows: the last source line of each id wins.

Dimension files can list an id again on a later line. A plain join would then
multiply the facts, so every dimension is first reduced to one row per id with
`max_by(row, line_no)`. That is a hash aggregate with map-side partial
aggregation: no sort and no window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import (
    age_band,
    genre_list,
    normalise_label,
    release_year,
    strip_blanks,
    strip_control,
    tidy_gender,
)


def latest_rows(df: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """One row per `key`: the row with the greatest `order` value.

    Rows sharing a key and an order value must be copies of each other.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def current_movies(movies: DataFrame, columns: tuple[str, ...] = ("title", "genres")) -> DataFrame:
    """movie_id and `columns` as stored, from each id's last line.

    Only the named columns travel through the deduplicating shuffle.
    """
    return latest_rows(movies.select("movie_id", *columns, "line_no"), "movie_id")


def current_users(
    users: DataFrame,
    columns: tuple[str, ...] = ("gender", "age", "occupation_id", "zip"),
) -> DataFrame:
    """user_id and `columns` as stored, from each id's last line."""
    return latest_rows(users.select("user_id", *columns, "line_no"), "user_id")


def current_occupations(occupations: DataFrame) -> DataFrame:
    """occupation_id, occupation name as stored, from each id's last line."""
    return latest_rows(
        occupations.select("occupation_id", "occupation", "line_no"), "occupation_id"
    ).select("occupation_id", "occupation")


def movies_dimension(movies: DataFrame) -> DataFrame:
    """movie_id, title stripped of U+0000-U+0020, genres as a list, release_year."""
    return current_movies(movies).select(
        "movie_id",
        strip_control("title").alias("title"),
        genre_list("genres").alias("genres"),
        release_year("title").alias("release_year"),
    )


def movie_genres(movies: DataFrame, title: bool = False) -> DataFrame:
    """One row per genre item of each current movie (repeats kept): movie_id, genre."""
    cols = ["movie_id"] + (["title"] if title else [])
    return current_movies(movies, tuple(cols[1:]) + ("genres",)).select(
        *cols, F.explode(genre_list("genres")).alias("genre")
    )


def users_dimension(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Current users with tidy gender, age band, occupation name and trimmed zip."""
    u = current_users(users)
    occ = current_occupations(occupations)
    return u.join(occ, "occupation_id", "left").select(
        "user_id",
        tidy_gender("gender").alias("gender"),
        "age",
        age_band("age").alias("age_band"),
        "occupation_id",
        "occupation",
        strip_blanks("zip").alias("zip"),
    )


def stopword_list(stopwords: DataFrame) -> DataFrame:
    """Distinct normalised stopword entries (CR/LF removed, trimmed, lower-cased)."""
    w = normalise_label("word")
    return stopwords.select(w.alias("word")).where(F.col("word") != "").distinct()
