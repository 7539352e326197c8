"""Data-quality checks and table maintenance for the rating star schema.

Checks against the dimensions never join the full fact table with a full
dimension: the distinct ids the facts use are aggregated first, the few ids
missing from a dimension are found with an anti-join, and only that small set
of orphan ids meets the facts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ordered import previous_value, running_sums

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts", "shard", "arrived_at")
# Rating values are half steps within this range.
RATING_MIN, RATING_MAX = 0.5, 5.0
# A row is late when it arrives more than this many seconds after its event time.
LATE_SECONDS = 86400


def orphan_ids(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Distinct `key` values used by `facts` that no `dim` row has, flagged `_orphan_<key>`."""
    used = facts.select(key).distinct()
    known = dim.select(key).distinct()
    return used.join(known, key, "left_anti").withColumn(f"_orphan_{key}", F.lit(True))


def with_orphan_flags(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings with boolean `unknown_movie` and `unknown_user` columns.

    Tasks keep the orphan ids in memory and let the ratings pass, as sorting them would
    take the more memory the more ratings a movie has.
    """
    om = orphan_ids(ratings, movies, "movie_id").hint("shuffle_hash")
    ou = orphan_ids(ratings, users, "user_id").hint("shuffle_hash")
    flagged = ratings.join(om, "movie_id", "left").join(ou, "user_id", "left")
    return flagged.select(
        *ratings.columns,
        F.coalesce("_orphan_movie_id", F.lit(False)).alias("unknown_movie"),
        F.coalesce("_orphan_user_id", F.lit(False)).alias("unknown_user"),
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating row whose movie or user is unknown, with missing = movie, user or both."""
    flagged = with_orphan_flags(
        ratings.select("user_id", "movie_id", "rating", "ts", "shard"), movies, users
    )
    m, u = F.col("unknown_movie"), F.col("unknown_user")
    missing = F.when(m & u, "both").when(m, "movie").when(u, "user")
    return flagged.where(m | u).select(
        "user_id", "movie_id", "rating", "ts", "shard", missing.alias("missing")
    )


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Groups of rating rows equal in all six columns (NULLs equal) with copies > 1."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def bad_rating(c: Column) -> Column:
    """Non-NULL rating outside the range or off the half-step grid."""
    return c.isNotNull() & (
        (c < RATING_MIN) | (c > RATING_MAX) | (c * 2 != F.floor(c * 2)) | F.isnan(c)
    )


def rating_quality_profile(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Per shard: rows, NULL and bad ratings, NULL ts, unknown ids, repeated and late rows.

    Rows are first grouped on all six columns (one shuffle that also yields the
    repeat counts); the orphan flags join that grouped table.
    """
    groups = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    flagged = with_orphan_flags(groups, movies, users)
    c = F.col("c")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("bigint")

    # Exact decimal arithmetic: no overflow whatever the stored ts.
    due = (F.col("ts").cast("decimal(38,0)") + LATE_SECONDS) * 1_000_000
    late = F.col("ts").isNotNull() & (F.unix_micros("arrived_at").cast("decimal(38,0)") > due)
    return flagged.groupBy("shard").agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        total(F.col("rating").isNull()).alias("null_rating"),
        total(bad_rating(F.col("rating"))).alias("bad_rating"),
        total(F.col("ts").isNull()).alias("null_ts"),
        total(F.col("unknown_movie")).alias("unknown_movie"),
        total(F.col("unknown_user")).alias("unknown_user"),
        F.sum(c - 1).cast("bigint").alias("repeated"),
        total(late).alias("late"),
    )


def key_conflicts(df: DataFrame, source: str, key: str, order: str = "line_no") -> DataFrame:
    """source, id, n_lines, differs for ids listed on more than one row of one table."""
    others = [c for c in df.columns if c not in (key, order)]
    variants = df.groupBy(key, F.struct(*others).alias("_v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    per_id = variants.groupBy(key).agg(
        F.sum("c").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_variants")
    )
    return per_id.where(F.col("n_lines") > 1).select(
        F.lit(source).alias("source"),
        F.col(key).cast("bigint").alias("id"),
        "n_lines",
        (F.col("n_variants") > 1).alias("differs"),
    )


def dimension_key_conflicts(
    movies: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Repeated ids of the three dimension tables and whether their lines disagree."""
    return (
        key_conflicts(movies, "movies", "movie_id")
        .unionByName(key_conflicts(users, "users", "user_id"))
        .unionByName(key_conflicts(occupations, "occupations", "occupation_id"))
    )


# Lines per bucket of the version scans over a movie's line numbers.
HISTORY_BUCKET_LINES = 1 << 16


def movie_title_history(movies: DataFrame, width: int = HISTORY_BUCKET_LINES) -> DataFrame:
    """Every movie line as a version: version, title, genres, line_no, valid_to_line, is_current.

    Line numbers of one id are distinct. The version is the number of the id's
    lines up to this one and the next version's line is the previous value in
    descending order, both from bucketed scans, so an id listed on a huge number
    of lines is still spread over many tasks.
    """
    lines = movies.select("movie_id", "title", "genres", "line_no")
    counted = running_sums(lines, "movie_id", "line_no", [], width)
    following = previous_value(
        lines.select("movie_id", (-F.col("line_no")).alias("_neg")), "movie_id", "_neg", width
    ).select("movie_id", (-F.col("_neg")).alias("line_no"), (-F.col("prev_ts")).alias("valid_to_line"))
    return counted.join(following, ["movie_id", "line_no"]).select(
        "movie_id",
        F.col("running_n").cast("int").alias("version"),
        "title",
        "genres",
        "line_no",
        "valid_to_line",
        F.col("valid_to_line").isNull().alias("is_current"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the row with the greatest (ts, arrived_at, rating).

    NULL ts is older than any time; NULL ratings are ignored. The result does not
    depend on row order, so merging batches in any order gives the same table.
    """
    order = F.struct(
        F.col("ts").isNotNull().alias("has_ts"),
        F.col("ts"),
        F.col("arrived_at"),
        F.col("rating"),
    )
    best = F.max_by(F.struct("rating", "ts", "arrived_at"), order)
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(best.alias("_b"))
        .select("user_id", "movie_id", "_b.rating", "_b.ts", "_b.arrived_at")
    )


DELAY_PERCENTILES = (50, 90, 95, 99)


def shard_arrival_latency(ratings: DataFrame) -> DataFrame:
    """shard, n, p50_hours to p99_hours, max_hours of the delay from rating to arrival.

    Percentiles are exact: delays are counted by value, and the counts are summed in
    order by ranges, so a shard with most of the rows is not sorted in one task.
    """
    delay = F.unix_micros("arrived_at") - F.col("ts") * 1_000_000
    counted = ratings.where(F.col("ts").isNotNull()).groupBy("shard", delay.alias("delay")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    totals = counted.groupBy("shard").agg(F.sum("rows").alias("n"), (F.max("delay") / 3.6e9).alias("max_hours"))
    so_far = running_sums(counted.where(F.col("delay").isNotNull()), "shard", "delay", ["rows"], width=60_000_000)
    reached = so_far.join(totals, "shard").groupBy("shard", "n", "max_hours").agg(*[
        (F.min(F.when(100 * F.col("running_rows") >= p * F.col("n"), F.col("delay"))) / 3.6e9).alias(f"p{p}_hours")
        for p in DELAY_PERCENTILES
    ])
    return reached.select("shard", "n", *[f"p{p}_hours" for p in DELAY_PERCENTILES], "max_hours")
