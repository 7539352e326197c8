"""Readers for the Parquet tables the jobs consume.

Each table lives at `<folder>/<name>.parquet`. Readers select only the columns
a job needs, so the Parquet scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Columns of each input table, in stored order.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "ratings": ("user_id", "movie_id", "rating", "ts", "shard", "arrived_at"),
    "rating_lines": ("shard", "line_no", "line"),
    "movies": ("movie_id", "title", "genres", "line_no"),
    "users": ("user_id", "gender", "age", "occupation_id", "zip", "line_no"),
    "occupations": ("occupation_id", "occupation", "line_no"),
    "reviews": ("id", "review", "category", "aspect", "sentiment"),
    "review_lines": ("line_no", "line"),
    "stopwords": ("word",),
}


def table_path(folder: str, name: str) -> str:
    """Location of table `name` under `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one table, optionally keeping only `columns`."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables with all their columns, in the order asked."""
    return [read_table(spark, folder, n) for n in names]
