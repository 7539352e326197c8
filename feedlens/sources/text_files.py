"""Readers for the delimited text files the feedback data arrives in.

Inputs are UTF-8 text with no header and no quoting: comma-separated ratings,
movies, users and occupations, semicolon-separated reviews and one stopword per
line. Every line keeps its file name and line number (see `read_lines`); the
dimension readers use them to keep the last line of an id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import strip_control, to_bigint
from feedlens.functions.parsing import is_integer_text
from feedlens.sources.dimensions import latest_rows
from feedlens.sources.rating_lines import classify_strict, parse_lenient, validate_files
from feedlens.sources.review_lines import parse_review_lines


class MalformedInput(ValueError):
    """A strict reader met a line it cannot parse."""


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """file, line_no, line for every line of the text files at `paths` (CR kept).

    Files are read in splits like any text input, so a large file spreads over
    many tasks. Exact line numbers come from two levels: rows of one split have
    consecutive ids (`monotonically_increasing_id` counts rows within a task),
    and a small per-split summary - first id and line count - gives each split
    the number of lines in the earlier splits of its file.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    rows = raw.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("_path", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = rows.join(offsets, ["_path", "_block"])
    line_no = F.col("_pos") - F.col("_first") + F.col("_before") + 1
    return numbered.select("file", line_no.cast("bigint").alias("line_no"), "line")


def _order(df: DataFrame) -> DataFrame:
    # Later files win over earlier ones by name, later lines within a file.
    return df.withColumn("_order", F.struct("file", "line_no"))


def read_ratings_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from every file of a directory, skipping lines that are not ratings.

    Columns: shard, line_no, user_id, movie_id, rating. Dimension files in the
    same directory fall out because their second field is not a number.
    """
    lines = read_lines(spark, path).withColumnRenamed("file", "shard")
    return parse_lenient(lines)


def read_ratings_strict(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed ratings (shard, line_no, user_id, movie_id, rating, ts) of rating shard files.

    Fails with `MalformedInput` giving the number of bad files and the first bad
    line of up to 20 of them.
    """
    lines = read_lines(spark, paths).withColumnRenamed("file", "shard")
    classified = classify_strict(lines)
    bad_files = validate_files(classified).where(F.col("n_invalid") > 0)
    shown = bad_files.orderBy("shard").limit(20).collect()
    if shown:
        detail = ", ".join(f"{r.shard}:{r.first_invalid_line_no}" for r in shown)
        raise MalformedInput(f"malformed rating lines in {bad_files.count()} files, at {detail}")
    return classified.select("shard", "line_no", "user_id", "movie_id", "rating", "ts")


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """movie_id, title, genres from `id,title,genres` lines; the last line of an id wins.

    The title is everything between the first and the last comma, so titles may
    hold commas; a two-field line has a title and no genres.
    """
    lines = read_lines(spark, path)
    first = F.locate(",", F.col("line"))
    rest = F.substring_index(F.col("line"), ",", -1)
    n_commas = F.size(F.split(F.col("line"), ",")) - 1
    body = F.expr("substring(line, locate(',', line) + 1)")
    title = F.when(n_commas >= 2, F.regexp_replace(body, ",[^,]*$", "")).otherwise(body)
    parsed = lines.where(first > 0).select(
        "file",
        "line_no",
        to_bigint(strip_control(F.substring_index("line", ",", 1))).alias("movie_id"),
        strip_control(title).alias("title"),
        F.when(n_commas >= 2, strip_control(rest)).alias("genres"),
    ).where(F.col("movie_id").isNotNull())
    latest = latest_rows(_order(parsed).drop("file", "line_no"), "movie_id", "_order")
    return latest.select("movie_id", "title", "genres")


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """user_id, gender, age, occupation_id, zip from comma lines; the last line of an id wins."""
    lines = read_lines(spark, path)
    f = F.split(F.col("line"), ",")

    def field(i: int):
        return strip_control(F.get(f, i))

    parsed = lines.select(
        "file",
        "line_no",
        to_bigint(field(0)).alias("user_id"),
        field(1).alias("gender"),
        F.when(is_integer_text(field(2)), field(2).try_cast("int")).alias("age"),
        F.when(is_integer_text(field(3)), to_bigint(field(3))).alias("occupation_id"),
        field(4).alias("zip"),
    ).where(F.col("user_id").isNotNull())
    latest = latest_rows(_order(parsed).drop("file", "line_no"), "user_id", "_order")
    return latest.select("user_id", "gender", "age", "occupation_id", "zip")


def read_occupations(spark: SparkSession, path: str) -> DataFrame:
    """occupation_id, occupation from `id,name` lines; the last line of an id wins."""
    lines = read_lines(spark, path)
    parsed = lines.select(
        "file",
        "line_no",
        to_bigint(strip_control(F.substring_index("line", ",", 1))).alias("occupation_id"),
        F.expr("substring(line, locate(',', line) + 1)").alias("occupation"),
    ).where(F.col("occupation_id").isNotNull() & (F.locate(",", F.col("line")) > 0))
    latest = latest_rows(_order(parsed).drop("file", "line_no"), "occupation_id", "_order")
    return latest.select("occupation_id", strip_control("occupation").alias("occupation"))


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """id, review, category, aspect, sentiment from `;`-separated lines without quoting."""
    lines = read_lines(spark, path).select("line_no", "line")
    return parse_review_lines(lines).drop("line_no")


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """The stopword file as stored, one `word` per line (normalise with `stopword_list`)."""
    return read_lines(spark, path).select(F.col("line").alias("word"))
