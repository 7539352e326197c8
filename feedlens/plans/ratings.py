"""Rating analyses on the star schema ratings -> movies, ratings -> users -> occupations.

Every function takes the raw tables (dimension rows may repeat an id; the last
line wins) and returns unrounded results. Inputs need only the columns used.

Plan shape: ratings are first reduced to mergeable (sum, count) pairs per the
finest key the analysis needs from the fact alone (movie, user, year...), so
the joins with dimensions see aggregated rows, not facts. Where an attribute of
the user and one of the movie are both needed, the fact joins the user side
first and is then aggregated per (movie, segment) before the movie side joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import (
    age_band,
    release_year,
    strip_blanks,
    strip_control,
    tidy_gender,
    utc_month,
    utc_year,
)
from feedlens.functions.labels import AGE_BOUNDS, AGE_LABELS, WIDE_AGE_LABELS
from feedlens.operators.relational import (
    best_row,
    lookup,
    segment_stats,
    mean_of,
    merge_sum_count,
    sum_count,
    tasks_for,
    top_k_per_group,
)
from feedlens.sources.dimensions import (
    current_movies,
    current_occupations,
    current_users,
    movie_genres,
)

# Least number of ratings for a "best" title or movie.
MIN_SUPPORT = 5


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, s, n: ratings reduced to sums and counts per (user, movie).

    The title, genre, gender and age analyses accept these pairs in place of
    rating rows, so several of them can share one pass over the ratings.
    """
    return sum_count(ratings, ["user_id", "movie_id"])


def _sum_count(ratings: DataFrame, keys: list[str]) -> DataFrame:
    if "s" in ratings.columns and "n" in ratings.columns:
        return merge_sum_count(ratings, keys)
    return sum_count(ratings, keys)


def counted(ratings: DataFrame) -> DataFrame:
    """Rating rows that count: rating not NULL (repeats kept)."""
    return ratings.where(F.col("rating").isNotNull())


def _stats(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, mean_of().alias("avg_rating"), F.col("n").cast("bigint"))


def _titles(movies: DataFrame, stripped: bool) -> DataFrame:
    t = strip_control("title") if stripped else F.col("title")
    return current_movies(movies, ("title",)).select("movie_id", t.alias("title"))


def _user_attribute(users: DataFrame, column: str) -> DataFrame:
    return current_users(users, (column,))


# ---------------------------------------------------------------- per title


def title_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """title, avg_rating, n: mean and count per title; movies sharing a title merge.

    Ratings of unknown movies are dropped; titles are stripped of U+0000-U+0020.
    """
    per_movie = _sum_count(ratings, ["movie_id"])
    joined = per_movie.join(_titles(movies, stripped=True), "movie_id")
    return _stats(merge_sum_count(joined, ["title"]), "title")


def top_title(title_stats: DataFrame, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Best title among those with n >= min_count; a tie goes to the first title."""
    ok = title_stats.where((F.col("n") >= min_count) & ~F.isnan("avg_rating"))
    return best_row(ok, [F.desc("avg_rating"), F.asc("title")])


def title_gender_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """title, male_avg, female_avg: mean per title from M and F raters, 0.0 when empty.

    Only known users with gender M or F and known movies count.
    """
    genders = _user_attribute(users, "gender").select(
        "user_id", tidy_gender("gender").alias("gender")
    ).where(F.col("gender").isNotNull())
    per = _sum_count(ratings.join(genders, "user_id"), ["movie_id", "gender"])
    joined = per.join(_titles(movies, stripped=True), "movie_id")
    out = joined.groupBy("title").agg(
        *[
            F.sum(F.when(F.col("gender") == g, F.col(c))).alias(f"{g}_{c}")
            for g in ("M", "F")
            for c in ("s", "n")
        ]
    )
    return out.select(
        "title",
        F.coalesce(mean_of("M_s", "M_n"), F.lit(0.0)).alias("male_avg"),
        F.coalesce(mean_of("F_s", "F_n"), F.lit(0.0)).alias("female_avg"),
    )


def title_age_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Wide mean per title and age band: avg_0_18, avg_18_35, avg_35_50, avg_50_plus.

    Unknown users and movies are dropped; a known user with no age still makes
    the title appear. An empty band is NULL.
    """
    bands = _user_attribute(users, "age").select(
        "user_id", age_band("age", AGE_BOUNDS, WIDE_AGE_LABELS).alias("band")
    )
    per = _sum_count(ratings.join(bands, "user_id"), ["movie_id", "band"])
    joined = per.join(_titles(movies, stripped=True), "movie_id")
    cols = ["avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus"]
    sums = joined.groupBy("title").agg(
        *[
            F.sum(F.when(F.col("band") == label, F.col(c))).alias(f"{name}_{c}")
            for label, name in zip(WIDE_AGE_LABELS, cols)
            for c in ("s", "n")
        ]
    )
    return sums.select("title", *[mean_of(f"{n}_s", f"{n}_n").alias(n) for n in cols])


# ---------------------------------------------------------------- per movie id


def movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, title, avg_rating, n per rated movie id; unknown movies have a NULL title."""
    per_movie = sum_count(ratings, ["movie_id"])
    joined = per_movie.join(_titles(movies, stripped=False), "movie_id", "left")
    return _stats(joined, "movie_id", "title")


def top_movie(movie_stats: DataFrame, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Best movie with n >= min_count: highest mean, then higher n, title, movie_id."""
    ok = movie_stats.where((F.col("n") >= min_count) & ~F.isnan("avg_rating"))
    return best_row(
        ok,
        [F.desc("avg_rating"), F.desc("n"), F.asc_nulls_first("title"), F.asc("movie_id")],
    )


def movie_gender_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """movie_id, title, male_avg, male_n, female_avg, female_n per known movie.

    Only M and F raters count; an empty side has mean 0.0 and count 0.
    """
    genders = _user_attribute(users, "gender").select(
        "user_id", tidy_gender("gender").alias("gender")
    ).where(F.col("gender").isNotNull())
    per = segment_stats(
        lookup(ratings, genders, "user_id"), ["movie_id"], "gender", ["M", "F"], fill=0.0
    )
    joined = lookup(per, _titles(movies, stripped=False), "movie_id")
    return joined.select(
        "movie_id",
        "title",
        F.col("M_avg").alias("male_avg"),
        F.col("M_n").alias("male_n"),
        F.col("F_avg").alias("female_avg"),
        F.col("F_n").alias("female_n"),
    )


def movie_age_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """movie_id, title, age_band, avg_rating, n for every (movie, band) that occurs.

    Unknown users and NULL ages give a NULL band; unknown movies a NULL title.
    """
    bands = _user_attribute(users, "age").select(
        "user_id", age_band("age", AGE_BOUNDS, AGE_LABELS).alias("age_band")
    )
    per = sum_count(ratings.join(bands, "user_id", "left"), ["movie_id", "age_band"])
    joined = per.join(_titles(movies, stripped=False), "movie_id", "left")
    return _stats(joined, "movie_id", "title", "age_band")


# ---------------------------------------------------------------- other keys


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, avg_rating, n: every rating counts in full for each genre item of its movie."""
    per_movie = _sum_count(ratings, ["movie_id"])
    joined = per_movie.join(movie_genres(movies), "movie_id")
    return _stats(merge_sum_count(joined, ["genre"]), "genre")


def user_occupations(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """user_id, occupation name (NULL for a NULL or unknown id)."""
    occ = current_occupations(occupations)
    return _user_attribute(users, "occupation_id").select("user_id", "occupation_id").join(
        occ, "occupation_id", "left"
    ).select("user_id", "occupation")


def occupation_ratings(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """occupation, avg_rating, n per occupation name; unknowns fall in a NULL row."""
    per_user = sum_count(ratings, ["user_id"])
    joined = per_user.join(user_occupations(users, occupations), "user_id", "left")
    return _stats(merge_sum_count(joined, ["occupation"]), "occupation")


def yearly_ratings(ratings: DataFrame) -> DataFrame:
    """year, avg_rating, n per UTC calendar year of ts; NULL ts gives a NULL year."""
    per = sum_count(ratings.withColumn("year", utc_year("ts")), ["year"])
    return _stats(per, "year")


def genre_year_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, year, avg_rating, n of (rating, genre item) pairs per genre and UTC year."""
    per = sum_count(ratings.withColumn("year", utc_year("ts")), ["movie_id", "year"])
    joined = per.join(movie_genres(movies), "movie_id")
    return _stats(merge_sum_count(joined, ["genre", "year"]), "genre", "year")


def monthly_ratings(ratings: DataFrame) -> DataFrame:
    """month ('YYYY-MM' UTC), n, avg_rating, n_users (distinct raters)."""
    per_user = sum_count(ratings.withColumn("month", utc_month("ts")), ["month", "user_id"])
    out = per_user.groupBy("month").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("n_users")
    )
    return out.select(
        "month", F.col("n").cast("bigint"), mean_of().alias("avg_rating"), "n_users"
    )


def _segment_genre(per_segment: DataFrame, movies: DataFrame, segment: str) -> DataFrame:
    joined = per_segment.join(movie_genres(movies), "movie_id")
    return _stats(merge_sum_count(joined, [segment, "genre"]), segment, "genre")


def gender_genre_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """gender, genre, avg_rating, n over M and F raters of known movies."""
    genders = _user_attribute(users, "gender").select(
        "user_id", tidy_gender("gender").alias("gender")
    ).where(F.col("gender").isNotNull())
    per = sum_count(ratings.join(genders, "user_id"), ["movie_id", "gender"])
    return _segment_genre(per, movies, "gender")


def age_band_genre_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """age_band, genre, avg_rating, n; unknown users and NULL ages form a NULL band."""
    bands = _user_attribute(users, "age").select("user_id", age_band("age").alias("age_band"))
    per = sum_count(ratings.join(bands, "user_id", "left"), ["movie_id", "age_band"])
    return _segment_genre(per, movies, "age_band")


def occupation_genre_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """occupation, genre, avg_rating, n; unknown users or occupations form a NULL group."""
    occ = user_occupations(users, occupations)
    per = sum_count(ratings.join(occ, "user_id", "left"), ["movie_id", "occupation"])
    return _segment_genre(per, movies, "occupation")


# Five leading digits of a US postal code, plain or ZIP+4.
ZIP5_PATTERN = r"^[0-9]{5}"


def zip_prefix_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """zip3, avg_rating, n, n_users per three-digit postal prefix (NULL when none)."""
    z = strip_blanks("zip")
    zips = _user_attribute(users, "zip").select(
        "user_id", F.when(z.rlike(ZIP5_PATTERN), F.substring(z, 1, 3)).alias("zip3")
    )
    per_user = sum_count(ratings, ["user_id"]).join(zips, "user_id", "left")
    out = per_user.groupBy("zip3").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_users")
    )
    return out.select("zip3", mean_of().alias("avg_rating"), F.col("n").cast("bigint"), "n_users")


def rating_histogram_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, rating, n, share: distribution of rating values within each genre."""
    per = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    joined = per.join(movie_genres(movies), "movie_id")
    hist = joined.groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("genre"))
    return hist.select("genre", "rating", F.col("n").cast("bigint"), (F.col("n") / total).alias("share"))


def movie_rating_spread(ratings: DataFrame) -> DataFrame:
    """movie_id, n, avg_rating, stddev, min_rating, max_rating, median per movie.

    The exact median keeps one counter per distinct rating value of a movie,
    so memory stays small even for a movie with a tenth of all ratings.
    """
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.percentile("rating", 0.5).alias("median"),
    )


def release_decade_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """decade, avg_rating, n, n_movies by release decade from a final '(YYYY)' in the title."""
    decades = current_movies(movies, ("title",)).select(
        "movie_id", (F.floor(release_year("title") / 10) * 10).cast("int").alias("decade")
    )
    per_movie = sum_count(ratings, ["movie_id"]).join(decades, "movie_id")
    out = per_movie.groupBy("decade").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_movies")
    )
    return out.select("decade", mean_of().alias("avg_rating"), F.col("n").cast("bigint"), "n_movies")


def genre_pairs(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """genre_a < genre_b listed on one movie: n_movies and the ratings of those movies."""
    from feedlens.functions import genre_list

    g = F.array_sort(F.array_distinct(genre_list("genres")))
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(
                F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    per_movie = current_movies(movies, ("genres",)).select(
        "movie_id", F.explode(pairs).alias("p")
    )
    n = sum_count(ratings, ["movie_id"]).select("movie_id", "n")
    joined = per_movie.join(n, "movie_id", "left")
    return joined.groupBy("p.genre_a", "p.genre_b").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
    )


def user_top_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, genre, n, share, avg_rating: each user's most rated genre (ties by name)."""
    n_tasks = tasks_for(ratings)
    per = sum_count(ratings.repartition(n_tasks, "user_id", "movie_id"), ["user_id", "movie_id"])
    joined = per.join(movie_genres(movies), "movie_id")
    by_genre = merge_sum_count(joined, ["user_id", "genre"]).repartition(n_tasks, "user_id")
    total = F.sum("n").over(Window.partitionBy("user_id"))
    ranked = top_k_per_group(
        by_genre.withColumn("total", total),
        ["user_id"],
        [F.desc("n"), F.asc("genre")],
        1,
    )
    return ranked.select(
        "user_id",
        "genre",
        F.col("n").cast("bigint"),
        (F.col("n") / F.col("total")).alias("share"),
        mean_of().alias("avg_rating"),
    )


def movie_year_over_year(ratings: DataFrame) -> DataFrame:
    """movie_id, year, avg_rating, n, prev_avg (year - 1 only) and change."""
    per = sum_count(
        ratings.where(F.col("ts").isNotNull()).withColumn("year", utc_year("ts")),
        ["movie_id", "year"],
    )
    cur = _stats(per, "movie_id", "year")
    prev = cur.select(
        "movie_id",
        (F.col("year") + 1).alias("year"),
        F.col("avg_rating").alias("prev_avg"),
    )
    out = cur.join(prev, ["movie_id", "year"], "left")
    return out.select(
        "movie_id",
        "year",
        "avg_rating",
        "n",
        "prev_avg",
        (F.col("avg_rating") - F.col("prev_avg")).alias("change"),
    )


def popular_movies_rank(ratings: DataFrame, movies: DataFrame, top: int = 100) -> DataFrame:
    """movie_id, title, n, avg_rating, rank for every movie ranked `top` or better.

    rank is 1 plus the number of movies with more ratings, so ties at the limit
    may add rows. Filtering on `rank()` lets Spark keep at most `top` ranks per
    task before the single ordered window.
    """
    per = _stats(sum_count(ratings, ["movie_id"]), "movie_id")
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n")))).where(
        F.col("rank") <= top
    )
    return ranked.join(_titles(movies, stripped=False), "movie_id", "left").select(
        "movie_id", "title", "n", "avg_rating", F.col("rank").cast("int")
    )


# Weight of the global mean in the damped movie score.
PRIOR_WEIGHT = 20


def damped_mean_top_movies(
    ratings: DataFrame, movies: DataFrame, top: int = 50, prior: int = PRIOR_WEIGHT
) -> DataFrame:
    """rank, movie_id, title, n, avg_rating, score for the `top` known movies by damped mean.

    score = (n * avg + prior * mu) / (n + prior) with mu the mean of all counted
    ratings, a scalar subquery with a global aggregate of the rating column; the
    top rows come from a bounded top-k, not a global sort.
    """
    per = sum_count(ratings, ["movie_id"])
    mu = ratings.agg(F.avg("rating")).scalar()
    known = per.join(_titles(movies, stripped=False), "movie_id")
    scored = known.select(
        "movie_id",
        "title",
        F.col("n").cast("bigint").alias("n"),
        mean_of().alias("avg_rating"),
        ((F.col("s") + prior * mu) / (F.col("n") + prior)).alias("score"),
    )
    best = scored.orderBy(F.desc("score"), F.asc("movie_id")).limit(top)
    w = Window.orderBy(F.desc("score"), F.asc("movie_id"))
    return best.select(F.row_number().over(w).alias("rank"), *best.columns)


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_id, title of current movies with no counted rating."""
    rated = ratings.select("movie_id").distinct()
    return current_movies(movies, ("title",)).join(rated, "movie_id", "left_anti").select(
        "movie_id", "title"
    )


def user_activity(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """user_id, n, avg_rating, n_movies, first_ts, last_ts, known per rating user."""
    per = ratings.groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("s"),
        F.count("rating").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    out = per.groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.count(F.lit(1)).alias("n_movies"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    return out.join(known, "user_id", "left").select(
        "user_id",
        F.col("n").cast("bigint"),
        mean_of().alias("avg_rating"),
        "n_movies",
        "first_ts",
        "last_ts",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, n_rows, n_values, min_rating, max_rating for pairs rated differently."""
    # One shuffle serves both groupings.
    pairs = ratings.repartition(tasks_for(ratings), "user_id", "movie_id")
    per_value = pairs.groupBy("user_id", "movie_id", "rating").agg(
        F.count(F.lit(1)).alias("c")
    )
    out = per_value.groupBy("user_id", "movie_id").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return out.where(F.col("n_values") >= 2)


def hourly_rating_profile(ratings: DataFrame) -> DataFrame:
    """weekday (1 = Monday), hour, n, avg_rating in UTC."""
    from feedlens.functions import utc_hour, utc_weekday

    r = ratings.where(F.col("ts").isNotNull())
    per = sum_count(
        r.select(utc_weekday("ts").alias("weekday"), utc_hour("ts").alias("hour"), "rating"),
        ["weekday", "hour"],
    )
    return per.select("weekday", "hour", F.col("n").cast("bigint"), mean_of().alias("avg_rating"))


def weekly_top_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """week_start (Monday), rank, movie_id, n: the k most rated movies of each UTC week."""
    from feedlens.functions import utc_week_start

    r = ratings.where(F.col("ts").isNotNull())
    per = r.groupBy(utc_week_start("ts").alias("week_start"), "movie_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = top_k_per_group(per, ["week_start"], [F.desc("n"), F.asc("movie_id")], k)
    return ranked.select("week_start", F.col("rank").cast("int"), "movie_id", "n")


def demographic_rollup(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """level, gender, age_band, occupation, avg_rating, n with subtotals (rollup).

    Ratings are summed per user before the user attributes join, so the rollup
    runs over one row per rating user.
    """
    occ = current_occupations(occupations)
    attrs = current_users(users, ("gender", "age", "occupation_id")).join(occ, "occupation_id", "left").select(
        "user_id",
        tidy_gender("gender").alias("gender"),
        age_band("age").alias("age_band"),
        "occupation",
    )
    per_user = sum_count(ratings, ["user_id"]).join(attrs, "user_id", "left")
    rolled = per_user.rollup("gender", "age_band", "occupation").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, 3)
        .when(F.col("gid") == 1, 2)
        .when(F.col("gid") == 3, 1)
        .otherwise(0)
    )
    return rolled.select(
        level.cast("int").alias("level"),
        "gender",
        "age_band",
        "occupation",
        mean_of().alias("avg_rating"),
        F.col("n").cast("bigint"),
    )


def occupation_age_matrix(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """occupation, age_band, avg_rating, n; unknown attributes form NULL groups."""
    attrs = current_users(users, ("age", "occupation_id")).join(
        current_occupations(occupations), "occupation_id", "left"
    ).select("user_id", "occupation", age_band("age").alias("age_band"))
    per_user = sum_count(ratings, ["user_id"]).join(attrs, "user_id", "left")
    return _stats(merge_sum_count(per_user, ["occupation", "age_band"]), "occupation", "age_band")


def genre_share_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """year, genre, n, share: each genre's part of a UTC year's (rating, genre item) pairs."""
    pairs = genre_year_ratings(ratings, movies)
    all_of_year = F.sum("n").over(Window.partitionBy("year"))
    return pairs.select("year", "genre", "n", (F.col("n") / all_of_year).alias("share"))
