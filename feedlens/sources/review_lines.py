"""Parser for the raw semicolon-separated review file, and review readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import is_integer_text, to_bigint

REVIEW_FIELDS = ("id", "review", "category", "aspect", "sentiment")


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Typed review rows from raw `id;review;category;aspect;sentiment` lines.

    There is no quoting: quotes stay in the text and an extra semicolon shifts the
    later fields. Missing or empty fields are NULL, fields after the fifth are
    ignored, and a non-numeric id (a header line, say) is NULL instead of an
    error. Empty lines give no row; text is kept exactly, CR included.
    """
    fields = F.split(F.col("line"), ";")

    def field(i: int):
        v = F.get(fields, i)
        return F.when(v != "", v)

    raw_id = field(0)
    return lines.where(F.col("line") != "").select(
        "line_no",
        F.when(is_integer_text(raw_id), to_bigint(raw_id)).alias("id"),
        field(1).alias("review"),
        field(2).alias("category"),
        field(3).alias("aspect"),
        field(4).alias("sentiment"),
    )


def read_review_file(spark, path: str) -> DataFrame:
    """Raw lines of a review text file as (line_no, line), numbered from 1."""
    from feedlens.sources.text_files import read_lines

    return read_lines(spark, path).select("line_no", "line")
