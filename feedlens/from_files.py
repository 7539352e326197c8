"""Command line: run the report batches straight from delimited text files.

    python -m feedlens.from_files ratings RATINGS --movies F --users F --occupations F --out DIR [--min-ratings N]
    python -m feedlens.from_files directory FOLDER --movies F --users F --out DIR [--min-ratings N]
    python -m feedlens.from_files reviews REVIEWS --stopwords F --out DIR

RATINGS is a folder or pattern of `ratings_*` files; lines that are not ratings go
to DIR/quarantine. FOLDER is read whole, whatever else lies in it; lines that are not
ratings are skipped. Each report is a folder of text files under DIR. The session
comes from spark-submit's settings; set spark.checkpoint.dir to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.rating_reports import FILE_REPORT_SUPPORT, publish_directory_reports, publish_reports_from_lines
from feedlens.jobs.review_jobs import publish_review_reports
from feedlens.plans.ratings import MIN_SUPPORT
from feedlens.sources import read_lines, read_movies, read_occupations, read_reviews, read_stopwords, read_users


def _only_line(dimension: DataFrame) -> DataFrame:
    # The readers already keep one line per id.
    return dimension.withColumn("line_no", F.lit(1))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlens.from_files", description="Publish reports from text files.")
    batches = parser.add_subparsers(dest="batch", required=True)
    ratings = batches.add_parser("ratings", help="the six rating reports")
    ratings.add_argument("files", help="folder or pattern of ratings_* files")
    for name in ("movies", "users", "occupations"):
        ratings.add_argument(f"--{name}", required=True, help=f"the {name} file")
    ratings.add_argument("--min-ratings", type=int, default=FILE_REPORT_SUPPORT, help="least ratings of the best movie")
    directory = batches.add_parser("directory", help="the four reports on titles and genres")
    directory.add_argument("files", help="folder of text files")
    for name in ("movies", "users"):
        directory.add_argument(f"--{name}", required=True, help=f"the {name} file")
    directory.add_argument("--min-ratings", type=int, default=MIN_SUPPORT, help="least ratings of the best title")
    reviews = batches.add_parser("reviews", help="the review analysis")
    reviews.add_argument("files", help="the review file")
    reviews.add_argument("--stopwords", required=True, help="the stopword file")
    for batch in (ratings, directory, reviews):
        batch.add_argument("--out", required=True, help="folder for the reports")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feedlens-{args.batch}-from-files").getOrCreate()
    if args.batch == "reviews":
        publish_review_reports(read_reviews(spark, args.files), read_stopwords(spark, args.stopwords), args.out)
        return 0
    lines = read_lines(spark, args.files).withColumnRenamed("file", "shard")
    movies, users = _only_line(read_movies(spark, args.movies)), _only_line(read_users(spark, args.users))
    if args.batch == "directory":
        publish_directory_reports(lines, movies, users, args.out, args.min_ratings)
        return 0
    publish_reports_from_lines(
        lines,
        movies,
        users,
        _only_line(read_occupations(spark, args.occupations)),
        args.out,
        args.min_ratings,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
