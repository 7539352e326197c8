"""Parsers for raw comma-separated rating files.

The input is a table of raw lines, `shard` (file name), `line_no` and `line`,
as a scan of a rating directory yields them. Two parsers exist:

* the lenient one reads every file of the directory, dimension files included,
  and silently skips anything that is not a rating line;
* the strict one reads only `ratings_*` shard files, types every field and
  gives each rejected line the first reason it fails.

Both are pure column expressions over the line, so a scan of any size parses in
a single pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import is_decimal_text, is_integer_text, strip_control, to_bigint

# Files of the rating directory that hold ratings (the rest are dimension files).
RATING_SHARD_PREFIX = "ratings_"

# Reasons a strict parse rejects a line, in the order they are tested.
REJECT_REASONS = (
    "empty",
    "too_few_fields",
    "bad_user_id",
    "bad_movie_id",
    "bad_rating",
    "bad_ts",
)


def _field(fields: Column, i: int) -> Column:
    return strip_control(F.get(fields, i))


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Ratings from every line that looks like one: shard, line_no, user_id, movie_id, rating.

    A line is split on commas and each field stripped of U+0000-U+0020; it is kept
    when it has at least three fields, the first two integers (leading zeros and
    a sign allowed, so `007` equals `7`) and the third a plain decimal numeral.
    The timestamp is not read, and repeated lines give repeated rows.
    """
    # The first three fields are stripped once per line; an invalid line yields an
    # empty array to `explode`, so no filter re-evaluates the parsing expressions.
    fields = F.split(F.col("line"), ",")
    stripped = lines.select(
        "shard",
        "line_no",
        (F.size(fields) >= 3).alias("_enough"),
        *[_field(fields, i).alias(f"_f{i}") for i in range(3)],
    )
    user, movie, rating = F.col("_f0"), F.col("_f1"), F.col("_f2")
    user_id, movie_id = to_bigint(user), to_bigint(movie)
    valid = (
        F.col("_enough")
        & is_integer_text(user)
        & is_integer_text(movie)
        & is_decimal_text(rating)
        & user_id.isNotNull()
        & movie_id.isNotNull()
    )
    row = F.struct(
        user_id.alias("user_id"), movie_id.alias("movie_id"), rating.cast("double").alias("rating")
    )
    parsed = stripped.select(
        "shard", "line_no", F.explode(F.when(valid, F.array(row)).otherwise(F.array())).alias("r")
    )
    return parsed.select("shard", "line_no", "r.user_id", "r.movie_id", "r.rating")


def classify_strict(lines: DataFrame) -> DataFrame:
    """Strict parse of the `ratings_*` shard lines, keeping every line.

    Columns: shard, line_no, line, user_id, movie_id, rating, ts, reason. `reason`
    is NULL for a valid line, else the first of `REJECT_REASONS` that applies.
    Trailing empty fields are dropped before counting, as Java's `split` does;
    fields after the fourth are ignored.
    """
    shards = lines.where(F.col("shard").startswith(RATING_SHARD_PREFIX))
    line = F.col("line")
    fields = F.split(F.regexp_replace(line, r",+\z", ""), ",")
    user, movie, rating, ts = (_field(fields, i) for i in range(4))
    user_id, movie_id, ts_val = to_bigint(user), to_bigint(movie), to_bigint(ts)
    reason = (
        F.when(strip_control(line) == "", F.lit("empty"))
        .when(F.size(fields) < 4, F.lit("too_few_fields"))
        .when(~is_integer_text(user) | user_id.isNull(), F.lit("bad_user_id"))
        .when(~is_integer_text(movie) | movie_id.isNull(), F.lit("bad_movie_id"))
        .when(~is_decimal_text(rating), F.lit("bad_rating"))
        .when(~is_integer_text(ts) | ts_val.isNull(), F.lit("bad_ts"))
    )
    return shards.select(
        "shard",
        "line_no",
        "line",
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        F.when(is_decimal_text(rating), rating.cast("double")).alias("rating"),
        ts_val.alias("ts"),
        reason.alias("reason"),
    )


def valid_ratings(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid shard lines: shard, line_no, user_id, movie_id, rating, ts."""
    return classified.where(F.col("reason").isNull()).select(
        "shard", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected shard lines: shard, line_no, the raw line and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "shard", "line_no", "line", "reason"
    )


def validate_files(classified: DataFrame) -> DataFrame:
    """Per shard file: n_lines, n_valid, n_invalid and the first invalid line_no."""
    bad = F.col("reason").isNotNull()
    return classified.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~bad, 1)).alias("n_valid"),
        F.count(F.when(bad, 1)).alias("n_invalid"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_invalid_line_no"),
    )


def read_rating_directory(spark, path: str) -> DataFrame:
    """Raw lines of a directory of text files: shard (file name), line_no, line."""
    from feedlens.sources.text_files import read_lines

    return read_lines(spark, path).withColumnRenamed("file", "shard")
