"""Rating report jobs.

Two report families:

* directory reports scan a raw rating directory leniently (every file, dimension
  files included) and publish tab-labelled reports per title or genre;
* shard reports read the typed ratings table (both shards) and publish
  pipe-separated reports with a header, per movie id, genre, gender, age band,
  occupation or year.

Each `publish_*` function computes its table once, stores it as Parquet under
the output folder, formats the report from the stored rows and returns the
stored table. The `*(spark, folder)` functions run a job over a folder of input
tables and write under the session's shared output folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.common import job_dir, persist_table, shared_root
from feedlens.jobs import sql_fragments as q
from feedlens.jobs.loading import LOAD_RATING_FILES_SQL, load_lines
from feedlens.operators.ordered import numbered
from feedlens.operators.relational import union_all
from feedlens.plans import ratings as plans
from feedlens.sinks import fmt_number, fmt_text, key, ordered_lines
from feedlens.sources import parse_lenient, read_table

# What follows the best title in the title report's trailer.
TOP_TITLE_SENTENCE = (
    "is the highest rated movie with an average rating of {mean} among movies with at least {min_count} ratings."
)
# Headers of the pipe-separated shard reports.
MOVIE_HEADER = "MovieID|Title|AvgRating|Count"
GENRE_HEADER = "Genre|AvgRating|Count"
MOVIE_GENDER_HEADER = "MovieID|Title|MaleAvg|MaleCount|FemaleAvg|FemaleCount"
MOVIE_AGE_HEADER = "MovieID|Title|AgeGroup|AvgRating|Count"
OCCUPATION_HEADER = "Occupation|AvgRating|Count"
YEAR_HEADER = "Year|AvgRating|Count"
# Band order of the long per-movie age report; NULL sorts last.
AGE_BAND_ORDER = ("0-18", "19-35", "36-50", "51+")

DECIMALS = 4
# Least ratings of the best movie in the reports that start from rating files.
FILE_REPORT_SUPPORT = 50


def _pipe(*fields: Column) -> Column:
    return F.concat_ws("|", *fields)


def _band_rank(c: str) -> Column:
    expr = None
    for i, b in enumerate(AGE_BAND_ORDER):
        expr = (F.when(F.col(c) == b, i) if expr is None else expr.when(F.col(c) == b, i))
    return expr


# ---------------------------------------------------------------- directory reports


def _labelled(label: str, template: str, *fields: Column) -> Column:
    """The label, a tab and `template` with the fields, which are texts."""
    return F.concat(F.col(label), F.lit("\t"), F.format_string(template, *fields))


def title_ratings_lines(stats: DataFrame, min_count: int = plans.MIN_SUPPORT) -> DataFrame:
    """Title report: `title<TAB>Average rating: 4.3 (Total ratings: 12)`.

    When a title has `min_count` ratings or more, a blank line and the best title with its
    mean follow.
    """
    before, after = TOP_TITLE_SENTENCE.format(mean="\n", min_count=min_count).split("\n")
    sentence = F.concat(F.col("title"), F.lit(f"\t{before}"), fmt_number("avg_rating", 2), F.lit(after))
    return ordered_lines(
        stats,
        _labelled("title", "Average rating: %s (Total ratings: %s)", fmt_number("avg_rating", 1), fmt_text("n")),
        [key("title")],
        trailer=plans.top_title(stats, min_count),
        trailer_line=[F.lit(""), sentence],
    )


def directory_genre_lines(stats: DataFrame) -> DataFrame:
    """Genre report: `genre<TAB>Avg: 4.25, Count: 12`."""
    line = _labelled("genre", "Avg: %s, Count: %s", fmt_number("avg_rating", 2), fmt_text("n"))
    return ordered_lines(stats, line, [key("genre")])


def title_gender_lines(stats: DataFrame) -> DataFrame:
    """Title report of mean rating by gender: `title<TAB>Male: 4.25, Female: 3.50`."""
    line = _labelled("title", "Male: %s, Female: %s", fmt_number("male_avg", 2), fmt_number("female_avg", 2))
    return ordered_lines(stats, line, [key("title")])


def title_age_lines(stats: DataFrame) -> DataFrame:
    """Wide title report by age band: `title<TAB>0-18: x 18-35: x 35-50: x 50+: x`, NA when empty."""
    cells = [fmt_number(c, 2, "NA") for c in ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")]
    return ordered_lines(stats, _labelled("title", "0-18: %s 18-35: %s 35-50: %s 50+: %s", *cells), [key("title")])


def publish_title_ratings(
    ratings: DataFrame, movies: DataFrame, out: str, min_count: int = plans.MIN_SUPPORT
) -> DataFrame:
    """Store the table and the text of `title_ratings_lines`; return the stored table.

    `ratings` are parsed rating rows or their (user, movie) pairs.
    """
    stats = persist_table(plans.title_ratings(ratings, movies), f"{out}/table")
    title_ratings_lines(stats, min_count).write.mode("overwrite").text(f"{out}/report")
    return stats


def publish_directory_genre_ratings(ratings: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """Store the table and the text of `directory_genre_lines`; return the stored table."""
    stats = persist_table(plans.genre_ratings(ratings, movies), f"{out}/table")
    directory_genre_lines(stats).write.mode("overwrite").text(f"{out}/report")
    return stats


def publish_title_gender(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, out: str
) -> DataFrame:
    """Store the table and the text of `title_gender_lines`; return the stored table."""
    stats = persist_table(plans.title_gender_ratings(ratings, users, movies), f"{out}/table")
    title_gender_lines(stats).write.mode("overwrite").text(f"{out}/report")
    return stats


def publish_title_age(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, out: str
) -> DataFrame:
    """Store the table and the text of `title_age_lines`; return the stored table."""
    stats = persist_table(plans.title_age_ratings(ratings, users, movies), f"{out}/table")
    title_age_lines(stats).write.mode("overwrite").text(f"{out}/report")
    return stats


def publish_directory_reports(
    lines: DataFrame, movies: DataFrame, users: DataFrame, out: str, min_count: int = plans.MIN_SUPPORT
) -> dict[str, DataFrame]:
    """Publish the four directory reports from raw lines, each under `out`; their tables by name.

    Lines that are not ratings are skipped. An error in one report ends the run.
    """
    # The raw lines are parsed once and reduced to (user, movie) sums and counts,
    # which all four reports aggregate further.
    pairs = persist_table(plans.rating_pairs(parse_lenient(lines)), f"{out}/_rating_pairs")
    return {
        "title_ratings": publish_title_ratings(pairs, movies, f"{out}/title_ratings", min_count),
        "genre_ratings": publish_directory_genre_ratings(pairs, movies, f"{out}/genre_ratings"),
        "title_gender": publish_title_gender(pairs, movies, users, f"{out}/title_gender"),
        "title_age": publish_title_age(pairs, movies, users, f"{out}/title_age"),
    }


# ---------------------------------------------------------------- shard reports


def movie_ratings_lines(stats: DataFrame, min_count: int = plans.MIN_SUPPORT) -> DataFrame:
    """Pipe report per movie id, NULL titles first, with a `TOP_MOVIE(...)` last line."""
    best = plans.top_movie(stats, min_count)
    return ordered_lines(
        stats,
        _pipe(fmt_text("movie_id"), fmt_text("title"), fmt_number("avg_rating", DECIMALS), fmt_text("n")),
        [key("title", nulls_first=True), key("movie_id")],
        header=MOVIE_HEADER,
        trailer=best,
        trailer_line=F.concat(F.lit(f"TOP_MOVIE(minRatings={min_count}): "), fmt_text("title")),
    )


def publish_movie_ratings(
    ratings: DataFrame, movies: DataFrame, out: str, min_count: int = plans.MIN_SUPPORT
) -> DataFrame:
    """Store the table and the text of `movie_ratings_lines`; return the stored table."""
    stats = persist_table(plans.movie_ratings(plans.counted(ratings), movies), f"{out}/table")
    movie_ratings_lines(stats, min_count).write.mode("overwrite").text(f"{out}/report")
    return stats


def genre_ratings_lines(stats: DataFrame) -> DataFrame:
    """Pipe report per genre, in genre byte order."""
    return ordered_lines(
        stats,
        _pipe(fmt_text("genre"), fmt_number("avg_rating", DECIMALS), fmt_text("n")),
        [key("genre")],
        header=GENRE_HEADER,
    )


def publish_genre_ratings(ratings: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """Store the table and the text of `genre_ratings_lines`; return the stored table."""
    stats = persist_table(plans.genre_ratings(plans.counted(ratings), movies), f"{out}/table")
    genre_ratings_lines(stats).write.mode("overwrite").text(f"{out}/report")
    return stats


def movie_gender_lines(stats: DataFrame) -> DataFrame:
    """Pipe report per movie id of M and F means and counts, by title then id."""
    return ordered_lines(
        stats,
        _pipe(
            fmt_text("movie_id"),
            fmt_text("title"),
            fmt_number("male_avg", DECIMALS),
            fmt_text("male_n"),
            fmt_number("female_avg", DECIMALS),
            fmt_text("female_n"),
        ),
        [key("title", nulls_first=True), key("movie_id")],
        header=MOVIE_GENDER_HEADER,
    )


def publish_movie_gender(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, out: str
) -> DataFrame:
    """Store the table and the text of `movie_gender_lines`; return the stored table."""
    stats = persist_table(
        plans.movie_gender_ratings(plans.counted(ratings), users, movies), f"{out}/table"
    )
    movie_gender_lines(stats).write.mode("overwrite").text(f"{out}/report")
    return stats


def movie_age_lines(stats: DataFrame) -> DataFrame:
    """Long pipe report per (movie id, age band), by title, band order, id."""
    return ordered_lines(
        stats,
        _pipe(
            fmt_text("movie_id"),
            fmt_text("title"),
            fmt_text("age_band"),
            fmt_number("avg_rating", DECIMALS),
            fmt_text("n"),
        ),
        [key("title", nulls_first=True), key(_band_rank("age_band"), nulls_first=False), key("movie_id")],
        header=MOVIE_AGE_HEADER,
    )


def publish_movie_age(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, out: str
) -> DataFrame:
    """Store the table and the text of `movie_age_lines`; return the stored table."""
    stats = persist_table(
        plans.movie_age_ratings(plans.counted(ratings), users, movies), f"{out}/table"
    )
    movie_age_lines(stats).write.mode("overwrite").text(f"{out}/report")
    return stats


def occupation_ratings_lines(stats: DataFrame) -> DataFrame:
    """Pipe report per occupation name, NULL last."""
    return ordered_lines(
        stats,
        _pipe(fmt_text("occupation"), fmt_number("avg_rating", DECIMALS), fmt_text("n")),
        [key("occupation", nulls_first=False)],
        header=OCCUPATION_HEADER,
    )


def publish_occupation_ratings(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, out: str
) -> DataFrame:
    """Store the table and the text of `occupation_ratings_lines`; return the stored table."""
    stats = persist_table(
        plans.occupation_ratings(plans.counted(ratings), users, occupations), f"{out}/table"
    )
    occupation_ratings_lines(stats).write.mode("overwrite").text(f"{out}/report")
    return stats


def yearly_ratings_lines(stats: DataFrame) -> DataFrame:
    """Pipe report per UTC year, NULL last."""
    return ordered_lines(
        stats,
        _pipe(fmt_text("year"), fmt_number("avg_rating", DECIMALS), fmt_text("n")),
        [key("year", nulls_first=False)],
        header=YEAR_HEADER,
    )


def publish_yearly_ratings(ratings: DataFrame, out: str) -> DataFrame:
    """Store the table and the text of `yearly_ratings_lines`; return the stored table."""
    stats = persist_table(plans.yearly_ratings(plans.counted(ratings)), f"{out}/table")
    yearly_ratings_lines(stats).write.mode("overwrite").text(f"{out}/report")
    return stats


def publish_shard_reports(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    out: str,
    min_count: int = plans.MIN_SUPPORT,
) -> dict[str, DataFrame]:
    """Publish the six shard reports, each in its folder under `out`; their tables by name.

    The best movie needs `min_count` ratings. An error in one report ends the run.
    """
    return {
        "movie_ratings": publish_movie_ratings(ratings, movies, f"{out}/movie_ratings", min_count),
        "genre_ratings": publish_genre_ratings(ratings, movies, f"{out}/genre_ratings"),
        "movie_gender": publish_movie_gender(ratings, movies, users, f"{out}/movie_gender"),
        "movie_age": publish_movie_age(ratings, movies, users, f"{out}/movie_age"),
        "occupation_ratings": publish_occupation_ratings(ratings, users, occupations, f"{out}/occupation_ratings"),
        "yearly_ratings": publish_yearly_ratings(ratings, f"{out}/yearly_ratings"),
    }


def publish_reports_from_lines(
    lines: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    out: str,
    min_count: int = FILE_REPORT_SUPPORT,
) -> DataFrame:
    """Load raw rating lines, publish the six shard reports and return report, line_no, line.

    Invalid lines go to `out`/quarantine, the typed ratings to `out`/ratings.
    """
    shared_root(lines.sparkSession)
    ratings = load_lines(lines, f"{out}/ratings", f"{out}/quarantine")
    tables = publish_shard_reports(ratings, movies, users, occupations, out, min_count)
    published = {
        "movie_ratings": movie_ratings_lines(tables["movie_ratings"], min_count),
        "genre_ratings": genre_ratings_lines(tables["genre_ratings"]),
        "movie_gender": movie_gender_lines(tables["movie_gender"]),
        "movie_age": movie_age_lines(tables["movie_age"]),
        "occupation_ratings": occupation_ratings_lines(tables["occupation_ratings"]),
        "yearly_ratings": yearly_ratings_lines(tables["yearly_ratings"]),
    }
    return _numbered_lines(published)


def _numbered_lines(published: dict[str, DataFrame]) -> DataFrame:
    """report, line_no, line of all reports."""
    return union_all(*[
        numbered(text, "line_no").select(F.lit(name).alias("report"), "line_no", F.col("value").alias("line"))
        for name, text in published.items()
    ])


# ---------------------------------------------------------------- jobs over a folder


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    cols = {
        "ratings": ["user_id", "movie_id", "rating", "ts"],
        "rating_lines": ["shard", "line_no", "line"],
        "movies": ["movie_id", "title", "genres", "line_no"],
        "users": ["user_id", "gender", "age", "occupation_id", "zip", "line_no"],
        "occupations": ["occupation_id", "occupation", "line_no"],
    }
    return [read_table(spark, folder, n, cols[n]) for n in names]


def title_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient scan of the raw rating directory; mean and count per title, with best-title trailer."""
    lines, movies = _read(spark, folder, "rating_lines", "movies")
    return publish_title_ratings(
        parse_lenient(lines), movies, job_dir(spark, "title_ratings_report", folder)
    )


def genre_ratings_directory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient scan of the raw rating directory; mean and count per genre."""
    lines, movies = _read(spark, folder, "rating_lines", "movies")
    return publish_directory_genre_ratings(
        parse_lenient(lines), movies, job_dir(spark, "genre_ratings_directory_report", folder)
    )


def title_gender_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient scan; mean per title from male and from female raters."""
    lines, movies, users = _read(spark, folder, "rating_lines", "movies", "users")
    return publish_title_gender(
        parse_lenient(lines), movies, users, job_dir(spark, "title_gender_report", folder)
    )


def title_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient scan; wide mean per title and rater age band."""
    lines, movies, users = _read(spark, folder, "rating_lines", "movies", "users")
    return publish_title_age(
        parse_lenient(lines), movies, users, job_dir(spark, "title_age_report", folder)
    )


def _report_sizes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        t.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows")
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def directory_reports_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four directory-scan reports under one output root; report, n_rows per output."""
    lines, movies, users = _read(spark, folder, "rating_lines", "movies", "users")
    root = job_dir(spark, "directory_reports_batch", folder)
    return _report_sizes(spark, publish_directory_reports(lines, movies, users, root))


def directory_reports_from_files(
    spark: SparkSession, folder: str, min_count: int = plans.MIN_SUPPORT
) -> DataFrame:
    """Run the four directory reports from the raw text lines; report, line_no, line."""
    lines, movies, users = _read(spark, folder, "rating_lines", "movies", "users")
    shared_root(spark)
    tables = publish_directory_reports(lines, movies, users, job_dir(spark, "directory_reports_from_files", folder), min_count)
    return _numbered_lines({
        "title_ratings": title_ratings_lines(tables["title_ratings"], min_count),
        "genre_ratings": directory_genre_lines(tables["genre_ratings"]),
        "title_gender": title_gender_lines(tables["title_gender"]),
        "title_age": title_age_lines(tables["title_age"]),
    })


def movie_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per movie id over both shards, with the top-movie line."""
    ratings, movies = _read(spark, folder, "ratings", "movies")
    return publish_movie_ratings(ratings, movies, job_dir(spark, "movie_ratings_report", folder))


def genre_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per genre over both shards."""
    ratings, movies = _read(spark, folder, "ratings", "movies")
    return publish_genre_ratings(ratings, movies, job_dir(spark, "genre_ratings_report", folder))


def movie_gender_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie id, mean and count from male and from female raters."""
    ratings, movies, users = _read(spark, folder, "ratings", "movies", "users")
    return publish_movie_gender(ratings, movies, users, job_dir(spark, "movie_gender_report", folder))


def movie_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per movie id and rater age band."""
    ratings, movies, users = _read(spark, folder, "ratings", "movies", "users")
    return publish_movie_age(ratings, movies, users, job_dir(spark, "movie_age_report", folder))


def occupation_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per occupation name of the rater."""
    ratings, users, occupations = _read(spark, folder, "ratings", "users", "occupations")
    return publish_occupation_ratings(
        ratings, users, occupations, job_dir(spark, "occupation_ratings_report", folder)
    )


def yearly_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per UTC year of the rating time."""
    (ratings,) = _read(spark, folder, "ratings")
    return publish_yearly_ratings(ratings, job_dir(spark, "yearly_ratings_report", folder))


def rating_reports_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six shard reports under one output root; report, n_rows per output."""
    ratings, movies, users, occupations = _read(
        spark, folder, "ratings", "movies", "users", "occupations"
    )
    out = job_dir(spark, "rating_reports_batch", folder)
    return _report_sizes(spark, publish_shard_reports(ratings, movies, users, occupations, out))


def rating_reports_from_files(
    spark: SparkSession, folder: str, min_count: int = FILE_REPORT_SUPPORT
) -> DataFrame:
    """Run the six shard reports from the raw rating lines; report, line_no, line."""
    lines, *dimensions = _read(spark, folder, "rating_lines", "movies", "users", "occupations")
    return publish_reports_from_lines(
        lines, *dimensions, job_dir(spark, "rating_reports_from_files", folder), min_count
    )


def top_title(spark: SparkSession, folder: str) -> DataFrame:
    """Best title with at least five ratings from the lenient directory scan (0 or 1 row)."""
    lines, movies = _read(spark, folder, "rating_lines", "movies")
    return plans.top_title(plans.title_ratings(parse_lenient(lines), movies))


def top_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Best movie id with at least five ratings over both shards (0 or 1 row)."""
    ratings, movies = _read(spark, folder, "ratings", "movies")
    return plans.top_movie(plans.movie_ratings(plans.counted(ratings), movies))


# ---------------------------------------------------------------- result SQL

TITLE_RATINGS_SQL = f"""
WITH {q.LENIENT_RATINGS}, {q.CURRENT_MOVIES}
SELECT m.stitle AS title, avg(r.rating) AS avg_rating, count(*) AS n
FROM lenient r JOIN cur_movies m USING (movie_id)
GROUP BY m.stitle
"""

TOP_TITLE_SQL = f"""
SELECT * FROM ({TITLE_RATINGS_SQL}) WHERE n >= 5 AND NOT isnan(avg_rating)
ORDER BY avg_rating DESC, title LIMIT 1
"""

DIRECTORY_GENRE_RATINGS_SQL = f"""
WITH {q.LENIENT_RATINGS}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES}
SELECT g.genre, avg(r.rating) AS avg_rating, count(*) AS n
FROM lenient r JOIN movie_genre g USING (movie_id)
GROUP BY g.genre
"""

TITLE_GENDER_SQL = f"""
WITH {q.LENIENT_RATINGS}, {q.CURRENT_MOVIES}, {q.CURRENT_USERS}
SELECT m.stitle AS title,
       coalesce(avg(r.rating) FILTER (WHERE u.g = 'M'), 0.0) AS male_avg,
       coalesce(avg(r.rating) FILTER (WHERE u.g = 'F'), 0.0) AS female_avg
FROM lenient r JOIN cur_movies m USING (movie_id) JOIN cur_users u USING (user_id)
WHERE u.g IS NOT NULL
GROUP BY m.stitle
"""

TITLE_AGE_SQL = f"""
WITH {q.LENIENT_RATINGS}, {q.CURRENT_MOVIES}, {q.CURRENT_USERS},
banded AS (
  SELECT m.stitle AS title, r.rating, {q.age_band('u.age', ('0-18', '18-35', '35-50', '50+'))} AS band
  FROM lenient r JOIN cur_movies m USING (movie_id) JOIN cur_users u USING (user_id)
)
SELECT title,
       avg(rating) FILTER (WHERE band = '0-18') AS avg_0_18,
       avg(rating) FILTER (WHERE band = '18-35') AS avg_18_35,
       avg(rating) FILTER (WHERE band = '35-50') AS avg_35_50,
       avg(rating) FILTER (WHERE band = '50+') AS avg_50_plus
FROM banded GROUP BY title
"""

MOVIE_RATINGS_SQL = f"""
WITH {q.COUNTED_RATINGS}, {q.CURRENT_MOVIES}
SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r LEFT JOIN cur_movies m USING (movie_id)
GROUP BY r.movie_id, m.title
"""

TOP_MOVIE_SQL = f"""
SELECT * FROM ({MOVIE_RATINGS_SQL}) WHERE n >= 5 AND NOT isnan(avg_rating)
ORDER BY avg_rating DESC, n DESC, title ASC NULLS FIRST, movie_id LIMIT 1
"""

GENRE_RATINGS_SQL = f"""
WITH {q.COUNTED_RATINGS}, {q.CURRENT_MOVIES}, {q.MOVIE_GENRES}
SELECT g.genre, avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r JOIN movie_genre g USING (movie_id)
GROUP BY g.genre
"""

MOVIE_GENDER_SQL = f"""
WITH {q.COUNTED_RATINGS}, {q.CURRENT_MOVIES}, {q.CURRENT_USERS}
SELECT r.movie_id, m.title,
       coalesce(avg(r.rating) FILTER (WHERE u.g = 'M'), 0.0) AS male_avg,
       count(*) FILTER (WHERE u.g = 'M') AS male_n,
       coalesce(avg(r.rating) FILTER (WHERE u.g = 'F'), 0.0) AS female_avg,
       count(*) FILTER (WHERE u.g = 'F') AS female_n
FROM counted r JOIN cur_users u USING (user_id) JOIN cur_movies m USING (movie_id)
WHERE u.g IS NOT NULL
GROUP BY r.movie_id, m.title
"""

MOVIE_AGE_SQL = f"""
WITH {q.COUNTED_RATINGS}, {q.CURRENT_MOVIES}, {q.CURRENT_USERS}
SELECT r.movie_id, m.title, {q.age_band('u.age')} AS age_band,
       avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r LEFT JOIN cur_users u USING (user_id) LEFT JOIN cur_movies m USING (movie_id)
GROUP BY ALL
"""

OCCUPATION_RATINGS_SQL = f"""
WITH {q.COUNTED_RATINGS}, {q.CURRENT_USERS}, {q.CURRENT_OCCUPATIONS}
SELECT o.occupation, avg(r.rating) AS avg_rating, count(*) AS n
FROM counted r LEFT JOIN cur_users u USING (user_id) LEFT JOIN cur_occ o ON o.occupation_id = u.occupation_id
GROUP BY o.occupation
"""

YEARLY_RATINGS_SQL = f"""
WITH {q.COUNTED_RATINGS}
SELECT {q.utc_year('ts')} AS year, avg(rating) AS avg_rating, count(*) AS n
FROM counted GROUP BY 1
"""

DIRECTORY_REPORTS_BATCH_SQL = f"""
SELECT 'title_ratings' AS report, count(*) AS n_rows FROM ({TITLE_RATINGS_SQL})
UNION ALL SELECT 'genre_ratings', count(*) FROM ({DIRECTORY_GENRE_RATINGS_SQL})
UNION ALL SELECT 'title_gender', count(*) FROM ({TITLE_GENDER_SQL})
UNION ALL SELECT 'title_age', count(*) FROM ({TITLE_AGE_SQL})
"""

RATING_REPORTS_BATCH_SQL = f"""
SELECT 'movie_ratings' AS report, count(*) AS n_rows FROM ({MOVIE_RATINGS_SQL})
UNION ALL SELECT 'genre_ratings', count(*) FROM ({GENRE_RATINGS_SQL})
UNION ALL SELECT 'movie_gender', count(*) FROM ({MOVIE_GENDER_SQL})
UNION ALL SELECT 'movie_age', count(*) FROM ({MOVIE_AGE_SQL})
UNION ALL SELECT 'occupation_ratings', count(*) FROM ({OCCUPATION_RATINGS_SQL})
UNION ALL SELECT 'yearly_ratings', count(*) FROM ({YEARLY_RATINGS_SQL})
"""


def _lines_sql(report: str, table: str, line: str, order: str, header: str) -> str:
    return f"""
SELECT '{report}' AS report, 1 AS line_no, '{header}' AS line
UNION ALL SELECT '{report}', 1 + row_number() OVER (ORDER BY {order}), {line} FROM ({table})"""


def _mean_sql(column: str, decimals: int = DECIMALS) -> str:
    return f"CAST(CAST(round(CAST({column} AS DECIMAL(38, 12)), {decimals}) AS DECIMAL(38, {decimals})) AS VARCHAR)"


def _text_sql(column: str) -> str:
    return f"coalesce(CAST({column} AS VARCHAR), 'null')"


_MEAN, _TITLE = _mean_sql("avg_rating"), _text_sql("title")
_FILE_RATINGS = f"WITH ratings AS ({LOAD_RATING_FILES_SQL})"
_BAND = "CASE age_band WHEN '0-18' THEN 0 WHEN '19-35' THEN 1 WHEN '36-50' THEN 2 WHEN '51+' THEN 3 END NULLS LAST"
_ALL_LINES = " UNION ALL ".join(f"({part})" for part in [
    _lines_sql("movie_ratings", MOVIE_RATINGS_SQL, f"concat_ws('|', movie_id, {_TITLE}, {_MEAN}, n)",
               "title NULLS FIRST, movie_id", MOVIE_HEADER),
    _lines_sql("genre_ratings", GENRE_RATINGS_SQL, f"concat_ws('|', genre, {_MEAN}, n)", "genre", GENRE_HEADER),
    _lines_sql("movie_gender", MOVIE_GENDER_SQL,
               f"concat_ws('|', movie_id, {_TITLE}, {_mean_sql('male_avg')}, male_n, {_mean_sql('female_avg')}, female_n)",
               "title NULLS FIRST, movie_id", MOVIE_GENDER_HEADER),
    _lines_sql("movie_age", MOVIE_AGE_SQL,
               f"concat_ws('|', movie_id, {_TITLE}, {_text_sql('age_band')}, {_MEAN}, n)",
               f"title NULLS FIRST, {_BAND}, movie_id", MOVIE_AGE_HEADER),
    _lines_sql("occupation_ratings", OCCUPATION_RATINGS_SQL,
               f"concat_ws('|', {_text_sql('occupation')}, {_MEAN}, n)", "occupation NULLS LAST", OCCUPATION_HEADER),
    _lines_sql("yearly_ratings", YEARLY_RATINGS_SQL, f"concat_ws('|', {_text_sql('year')}, {_MEAN}, n)",
               "year NULLS LAST", YEAR_HEADER),
])
RATING_REPORTS_FROM_FILES_SQL = f"""
{_FILE_RATINGS}
SELECT * FROM ({_ALL_LINES})
UNION ALL
SELECT 'movie_ratings', (SELECT count(*) + 2 FROM ({MOVIE_RATINGS_SQL})),
       'TOP_MOVIE(minRatings={FILE_REPORT_SUPPORT}): ' || {_TITLE}
FROM ({TOP_MOVIE_SQL.replace("n >= 5", f"n >= {FILE_REPORT_SUPPORT}")})
"""

_BANDS = " || ' ' || ".join(
    f"'{label}: ' || coalesce({_mean_sql(column, 2)}, 'NA')"
    for label, column in [("0-18", "avg_0_18"), ("18-35", "avg_18_35"), ("35-50", "avg_35_50"), ("50+", "avg_50_plus")]
)
_BEFORE, _AFTER = TOP_TITLE_SENTENCE.format(mean="|", min_count=plans.MIN_SUPPORT).split("|")
_DIRECTORY_LINES = " UNION ALL ".join(
    f"SELECT '{report}' AS report, row_number() OVER (ORDER BY {label}) AS line_no, {label} || chr(9) || {text} AS line FROM ({table})"
    for report, label, table, text in [
        ("title_ratings", "title", TITLE_RATINGS_SQL, f"'Average rating: ' || {_mean_sql('avg_rating', 1)} || ' (Total ratings: ' || n || ')'"),
        ("genre_ratings", "genre", DIRECTORY_GENRE_RATINGS_SQL, f"'Avg: ' || {_mean_sql('avg_rating', 2)} || ', Count: ' || n"),
        ("title_gender", "title", TITLE_GENDER_SQL, f"'Male: ' || {_mean_sql('male_avg', 2)} || ', Female: ' || {_mean_sql('female_avg', 2)}"),
        ("title_age", "title", TITLE_AGE_SQL, _BANDS),
    ]
)
DIRECTORY_REPORTS_FROM_FILES_SQL = f"""
SELECT * FROM ({_DIRECTORY_LINES})
UNION ALL
SELECT 'title_ratings', (SELECT count(*) FROM ({TITLE_RATINGS_SQL})) + unnest([1, 2]),
       unnest(['', title || chr(9) || '{_BEFORE}' || {_mean_sql('avg_rating', 2)} || '{_AFTER}'])
FROM ({TOP_TITLE_SQL})
"""
