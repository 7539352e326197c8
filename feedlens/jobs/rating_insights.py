"""Rating insight jobs: breakdowns by genre, time, demographics, rankings and timelines.

Each job reads the tables it needs from a folder and returns its result
DataFrame; the analyses themselves live in `feedlens.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import sql_fragments as q
from feedlens.jobs.common import shared_root
from feedlens.operators.asof import latest_elsewhere
from feedlens.operators.relational import tasks_for
from feedlens.plans import activity, adjusted_scores, closeness, monthly, movie_similarity
from feedlens.plans import ratings as plans
from feedlens.sources import read_table

_COLUMNS = {
    "ratings": ["user_id", "movie_id", "rating", "ts"],
    "movies": ["movie_id", "title", "genres", "line_no"],
    "users": ["user_id", "gender", "age", "occupation_id", "zip", "line_no"],
    "occupations": ["occupation_id", "occupation", "line_no"],
}


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n, _COLUMNS[n]) for n in names]


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _read(spark, folder, "ratings")
    return plans.counted(r)


def genre_year_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per genre and UTC year."""
    (movies,) = _read(spark, folder, "movies")
    return plans.genre_year_ratings(_counted(spark, folder), movies)


def monthly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume, mean and distinct raters (UTC)."""
    return plans.monthly_ratings(_counted(spark, folder))


def gender_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per rater gender (M, F) and genre."""
    movies, users = _read(spark, folder, "movies", "users")
    return plans.gender_genre_ratings(_counted(spark, folder), movies, users)


def age_band_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per rater age band and genre."""
    movies, users = _read(spark, folder, "movies", "users")
    return plans.age_band_genre_ratings(_counted(spark, folder), movies, users)


def occupation_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per rater occupation and genre."""
    movies, users, occ = _read(spark, folder, "movies", "users", "occupations")
    return plans.occupation_genre_ratings(_counted(spark, folder), movies, users, occ)


def occupation_age_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per rater occupation and age band, to see which groups rate harshly."""
    users, occ = _read(spark, folder, "users", "occupations")
    return plans.occupation_age_matrix(_counted(spark, folder), users, occ)


def genre_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of a year's ratings, to follow shifts in taste."""
    (movies,) = _read(spark, folder, "movies")
    return plans.genre_share_by_year(_counted(spark, folder), movies)


def zip_prefix_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, count and raters per three-digit postal prefix."""
    (users,) = _read(spark, folder, "users")
    return plans.zip_prefix_ratings(_counted(spark, folder), users)


def rating_histogram_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of rating values within each genre."""
    (movies,) = _read(spark, folder, "movies")
    return plans.rating_histogram_by_genre(_counted(spark, folder), movies)


def movie_rating_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: count, mean, standard deviation, extremes and median."""
    return plans.movie_rating_spread(_counted(spark, folder))


def release_decade_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, count and movies per release decade taken from the title."""
    (movies,) = _read(spark, folder, "movies")
    return plans.release_decade_ratings(_counted(spark, folder), movies)


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Genre pairs listed on one movie, with movies and their ratings."""
    (movies,) = _read(spark, folder, "movies")
    return plans.genre_pairs(movies, _counted(spark, folder))


def user_top_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most rated genre."""
    (movies,) = _read(spark, folder, "movies")
    return plans.user_top_genre(_counted(spark, folder), movies)


def movie_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and year, the mean beside the previous year's mean."""
    return plans.movie_year_over_year(_counted(spark, folder))


def popular_movies_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most rated movies, ranked with ties."""
    (movies,) = _read(spark, folder, "movies")
    return plans.popular_movies_rank(_counted(spark, folder), movies)


def damped_mean_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 known movies by mean rating shrunk toward the global mean."""
    (movies,) = _read(spark, folder, "movies")
    return plans.damped_mean_top_movies(_counted(spark, folder), movies)


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Current movies nobody rated."""
    (movies,) = _read(spark, folder, "movies")
    return plans.unrated_movies(movies, _counted(spark, folder))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user count, mean, distinct movies and active period."""
    (users,) = _read(spark, folder, "users")
    return plans.user_activity(_counted(spark, folder), users)


def rerated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """User and movie pairs rated more than once with different values."""
    return plans.rerated_pairs(_counted(spark, folder))


def hourly_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and mean by UTC weekday and hour."""
    return plans.hourly_rating_profile(_counted(spark, folder))


def weekly_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most rated movies of every UTC week."""
    return plans.weekly_top_movies(_counted(spark, folder))


def demographic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count by gender, age band and occupation with subtotals."""
    users, occ = _read(spark, folder, "users", "occupations")
    return plans.demographic_rollup(_counted(spark, folder), users, occ)


def running_movie_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating with its movie's running count and mean up to that time."""
    (r,) = _read(spark, folder, "ratings")
    return activity.running_movie_mean(r)


def user_rating_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since each user's previous rating."""
    (r,) = _read(spark, folder, "ratings")
    return activity.user_rating_gaps(r)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rating sessions of each user split by 30 minutes of inactivity."""
    (r,) = _read(spark, folder, "ratings")
    return activity.user_sessions(r)


def peak_open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The most rating sessions open in one second of each UTC day, to size the service."""
    (r,) = _read(spark, folder, "ratings")
    return activity.peak_open_sessions(activity.user_sessions(r), tasks_for(r))


def latest_rating_elsewhere(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating beside the movie's latest one from another source file, at most a day older.

    Shows whether the sources agree. Ratings without a value or a time are left out.
    """
    r = plans.counted(read_table(spark, folder, "ratings", [*_COLUMNS["ratings"], "shard"]))
    found = latest_elsewhere(r, "movie_id", "ts", "shard", "rating", activity.DAY_SECONDS)
    return found.withColumnRenamed("other_value", "other_rating")


def movies_near_genre(spark: SparkSession, folder: str, genre: str = "Documentary") -> DataFrame:
    """How close each movie is to a genre through shared raters: what its audience also watches."""
    shared_root(spark)
    ratings, movies = _read(spark, folder, "ratings", "movies")
    return closeness.movies_near_genre(ratings, movies, genre)


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar movies of each movie by cosine over common raters."""
    (r,) = _read(spark, folder, "ratings")
    return movie_similarity.similar_movies(r)


def rater_adjusted_movie_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Movie scores after removing how harshly or kindly their raters rate in general."""
    shared_root(spark)
    ratings, movies = _read(spark, folder, "ratings", "movies")
    return adjusted_scores.rater_adjusted_movie_scores(ratings, movies)


def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new raters still rate in later months."""
    (ratings,) = _read(spark, folder, "ratings")
    return monthly.rater_retention(ratings)


def monthly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's figures as published at month end beside the final ones."""
    return monthly.monthly_restatements(read_table(spark, folder, "ratings", ["rating", "ts", "arrived_at"]))


# ---------------------------------------------------------------- result SQL

_C = q.COUNTED_RATINGS
_TS = "make_timestamp(ts * 1000000)"

GENRE_YEAR_RATINGS_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES}
SELECT g.genre, {q.utc_year('r.ts')} AS year, avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r JOIN movie_genre g USING (movie_id) GROUP BY 1, 2
"""

MONTHLY_RATINGS_SQL = f"""
WITH {_C}
SELECT strftime({_TS}, '%Y-%m') AS month, count(*) AS n, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS n_users
FROM counted GROUP BY 1
"""

GENDER_GENRE_RATINGS_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES}, {q.CURRENT_USERS}
SELECT u.g AS gender, mg.genre, avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r JOIN cur_users u USING (user_id) JOIN movie_genre mg USING (movie_id)
WHERE u.g IS NOT NULL GROUP BY 1, 2
"""

AGE_BAND_GENRE_RATINGS_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES}, {q.CURRENT_USERS}
SELECT {q.age_band('u.age')} AS age_band, mg.genre, avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r LEFT JOIN cur_users u USING (user_id) JOIN movie_genre mg USING (movie_id)
GROUP BY 1, 2
"""

OCCUPATION_GENRE_RATINGS_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES}, {q.CURRENT_USERS}, {q.CURRENT_OCCUPATIONS}
SELECT o.occupation, mg.genre, avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r LEFT JOIN cur_users u USING (user_id)
LEFT JOIN cur_occ o ON o.occupation_id = u.occupation_id
JOIN movie_genre mg ON mg.movie_id = r.movie_id
GROUP BY 1, 2
"""

ZIP_PREFIX_RATINGS_SQL = f"""
WITH {_C}, {q.CURRENT_USERS},
z AS (SELECT user_id, {q.strip_blank('zip')} AS zz FROM cur_users)
SELECT CASE WHEN regexp_matches(z.zz, '^[0-9]{{5}}') THEN substr(z.zz, 1, 3) END AS zip3,
       avg(r.rating) AS avg_rating, count(*) AS n, count(DISTINCT r.user_id) AS n_users
FROM counted r LEFT JOIN z USING (user_id) GROUP BY 1
"""

RATING_HISTOGRAM_BY_GENRE_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES},
h AS (SELECT mg.genre, r.rating, count(*) AS n FROM counted r JOIN movie_genre mg USING (movie_id) GROUP BY 1, 2)
SELECT genre, rating, n, n / sum(n) OVER (PARTITION BY genre) AS share FROM h
"""

MOVIE_RATING_SPREAD_SQL = f"""
WITH {_C}
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, stddev_samp(rating) AS stddev,
       min(rating) AS min_rating, max(rating) AS max_rating, median(rating) AS median
FROM counted GROUP BY movie_id
"""

RELEASE_DECADE_RATINGS_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES},
y AS (SELECT movie_id, regexp_extract(stitle, '\\(([0-9]{{4}})\\)$', 1) AS yy FROM cur_movies)
SELECT CASE WHEN yy <> '' THEN CAST(floor(CAST(yy AS INTEGER) / 10) * 10 AS INTEGER) END AS decade,
       avg(r.rating) AS avg_rating, count(*) AS n, count(DISTINCT r.movie_id) AS n_movies
FROM counted r JOIN y USING (movie_id) GROUP BY 1
"""

GENRE_PAIRS_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES},
dg AS (SELECT DISTINCT movie_id, genre FROM movie_genre),
rc AS (SELECT movie_id, count(*) AS c FROM counted GROUP BY movie_id)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies,
       CAST(coalesce(sum(rc.c), 0) AS BIGINT) AS n_ratings
FROM dg a JOIN dg b ON a.movie_id = b.movie_id AND a.genre < b.genre
LEFT JOIN rc ON rc.movie_id = a.movie_id
GROUP BY 1, 2
"""

USER_TOP_GENRE_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES},
ug AS (SELECT r.user_id, mg.genre, count(*) AS n, sum(r.rating) AS s
       FROM counted r JOIN movie_genre mg USING (movie_id) GROUP BY 1, 2),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY user_id) AS total,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS rk FROM ug)
SELECT user_id, genre, n, n / total AS share, s / n AS avg_rating FROM ranked WHERE rk = 1
"""

MOVIE_YEAR_OVER_YEAR_SQL = f"""
WITH {_C},
my AS (SELECT movie_id, {q.utc_year('ts')} AS year, avg(rating) AS avg_rating, count(*) AS n
       FROM counted WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT a.movie_id, a.year, a.avg_rating, a.n, p.avg_rating AS prev_avg, a.avg_rating - p.avg_rating AS change
FROM my a LEFT JOIN my p ON p.movie_id = a.movie_id AND p.year = a.year - 1
"""

POPULAR_MOVIES_RANK_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES},
pm AS (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM counted GROUP BY movie_id),
rk AS (SELECT *, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM pm)
SELECT rk.movie_id, m.title, rk.n, rk.avg_rating, rk.rank
FROM rk LEFT JOIN cur_movies m USING (movie_id) WHERE rk.rank <= 100
"""

DAMPED_MEAN_TOP_MOVIES_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES},
mu AS (SELECT avg(rating) AS mu FROM counted),
pm AS (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM counted GROUP BY movie_id),
sc AS (SELECT pm.movie_id, m.title, pm.n, pm.avg_rating,
              (pm.n * pm.avg_rating + 20 * mu.mu) / (pm.n + 20) AS score
       FROM pm JOIN cur_movies m USING (movie_id), mu),
rk AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank, * FROM sc)
SELECT rank, movie_id, title, n, avg_rating, score FROM rk WHERE rank <= 50
"""

UNRATED_MOVIES_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}
SELECT movie_id, title FROM cur_movies
WHERE movie_id NOT IN (SELECT movie_id FROM counted)
"""

USER_ACTIVITY_SQL = f"""
WITH {_C}
SELECT user_id, count(*) AS n, avg(rating) AS avg_rating, count(DISTINCT movie_id) AS n_movies,
       min(ts) AS first_ts, max(ts) AS last_ts,
       user_id IN (SELECT user_id FROM users) AS known
FROM counted GROUP BY user_id
"""

RERATED_PAIRS_SQL = f"""
WITH {_C}
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM counted GROUP BY 1, 2 HAVING count(DISTINCT rating) >= 2
"""

HOURLY_RATING_PROFILE_SQL = f"""
WITH {_C}
SELECT CAST(isodow({_TS}) AS INTEGER) AS weekday, CAST(hour({_TS}) AS INTEGER) AS hour,
       count(*) AS n, avg(rating) AS avg_rating
FROM counted WHERE ts IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_TOP_MOVIES_SQL = f"""
WITH {_C},
wk AS (SELECT CAST(date_trunc('week', {_TS}) AS DATE) AS week_start, movie_id, count(*) AS n
       FROM counted WHERE ts IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY n DESC, movie_id) AS INTEGER) AS rank FROM wk)
SELECT week_start, rank, movie_id, n FROM rk WHERE rank <= 10
"""

DEMOGRAPHIC_ROLLUP_SQL = f"""
WITH {_C}, {q.CURRENT_USERS}, {q.CURRENT_OCCUPATIONS},
x AS (SELECT u.g AS gender, {q.age_band('u.age')} AS age_band, o.occupation, r.rating
      FROM counted r LEFT JOIN cur_users u USING (user_id)
      LEFT JOIN cur_occ o ON o.occupation_id = u.occupation_id)
SELECT CAST(CASE grouping(gender, age_band, occupation) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       gender, age_band, occupation, avg(rating) AS avg_rating, count(*) AS n
FROM x GROUP BY ROLLUP (gender, age_band, occupation)
"""

RUNNING_MOVIE_MEAN_SQL = """
SELECT user_id, movie_id, ts, rating,
       count(*) OVER w AS running_n, avg(rating) OVER w AS running_avg
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

USER_RATING_GAPS_SQL = """
WITH r AS (SELECT user_id, movie_id, ts FROM ratings WHERE ts IS NOT NULL),
t AS (SELECT user_id, ts, count(*) AS c FROM r GROUP BY 1, 2),
p AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev_ts FROM t)
SELECT r.user_id, r.movie_id, r.ts, CASE WHEN p.c >= 2 THEN 0 ELSE r.ts - p.prev_ts END AS gap_seconds
FROM r JOIN p USING (user_id, ts)
"""

USER_SESSIONS_SQL = """
WITH r AS (SELECT user_id, movie_id, ts FROM ratings WHERE ts IS NOT NULL),
t AS (SELECT DISTINCT user_id, ts FROM r),
l AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM t),
s AS (SELECT user_id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
          OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n,
       count(DISTINCT movie_id) AS n_movies
FROM r JOIN s USING (user_id, ts) GROUP BY user_id, sid
"""

PEAK_OPEN_SESSIONS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
d AS (SELECT user_id, unnest(generate_series(session_start // 86400, session_end // 86400)) AS d, session_start, session_end FROM s),
p AS (SELECT *, greatest(session_start, d * 86400) AS first_second FROM d),
o AS (SELECT t.d, t.first_second AS sec, count(*) AS n
      FROM (SELECT DISTINCT d, first_second FROM p) t
      JOIN p ON p.d = t.d AND t.first_second BETWEEN p.session_start AND p.session_end GROUP BY ALL),
k AS (SELECT d, sec, n, row_number() OVER (PARTITION BY d ORDER BY n DESC, sec) AS place FROM o)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, (SELECT count(*) FROM p WHERE p.d = k.d) AS n_sessions, n AS peak, sec AS peak_at
FROM k WHERE place = 1
"""

LATEST_RATING_ELSEWHERE_SQL = """
WITH c AS (SELECT user_id, movie_id, rating, ts, shard FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT a.movie_id, a.ts, a.shard, max({'ts': b.ts, 'rating': b.rating}) AS best
      FROM (SELECT DISTINCT movie_id, ts, shard FROM c) a
      JOIN c b ON b.movie_id = a.movie_id AND b.shard <> a.shard AND b.ts BETWEEN a.ts - 86400 AND a.ts
      GROUP BY ALL)
SELECT c.*, best.ts AS other_ts, best.rating AS other_rating FROM c LEFT JOIN m USING (movie_id, ts, shard)
"""

SIMILAR_MOVIES_SQL = """
WITH s AS (SELECT user_id, movie_id, avg(rating) AS score FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a.movie_id AS m1, b.movie_id AS m2, sum(a.score * b.score) AS dot, sum(a.score * a.score) AS qa,
             sum(b.score * b.score) AS qb, count(*) AS c
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 20),
r AS (SELECT m1 AS movie_id, m2 AS other_movie_id, dot / (sqrt(qa) * sqrt(qb)) AS similarity, c AS common_users,
             row_number() OVER (PARTITION BY m1 ORDER BY dot / (sqrt(qa) * sqrt(qb)) DESC, m2) AS rank FROM p)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_movie_id, similarity, common_users FROM r WHERE rank <= 10
"""

OCCUPATION_AGE_MATRIX_SQL = f"""
WITH {_C}, {q.CURRENT_USERS}, {q.CURRENT_OCCUPATIONS}
SELECT o.occupation, {q.age_band('u.age')} AS age_band, avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r LEFT JOIN cur_users u USING (user_id)
LEFT JOIN cur_occ o ON o.occupation_id = u.occupation_id
GROUP BY 1, 2
"""

GENRE_SHARE_BY_YEAR_SQL = f"""
WITH {_C}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES},
pairs AS (
  SELECT {q.utc_year('r.ts')} AS year, g.genre, count(*) AS n
  FROM counted r JOIN movie_genre g USING (movie_id) GROUP BY 1, 2
)
SELECT year, genre, n, n / sum(n) OVER (PARTITION BY year) AS share FROM pairs
"""

RATER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp(ts * 1000000)) AS month
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS first FROM active)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       count(*) AS n_active,
       count(*) / (SELECT count(DISTINCT user_id) FROM cohorts c WHERE c.first = cohorts.first) AS share
FROM cohorts GROUP BY cohorts.first, 2
"""

MONTHLY_RESTATEMENTS_SQL = """
WITH r AS (
  SELECT rating, arrived_at, date_trunc('month', make_timestamp(ts * 1000000)) AS month
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
),
p AS (SELECT *, epoch_us(arrived_at) < epoch_us(month + INTERVAL 1 MONTH) AS in_time FROM r)
SELECT strftime(month, '%Y-%m') AS month, count(*) FILTER (WHERE in_time) AS n_first,
       avg(rating) FILTER (WHERE in_time) AS avg_first, count(*) AS n_final, avg(rating) AS avg_final
FROM p GROUP BY p.month
"""
