"""Column expressions shared by the operators: parsing, labels, text and time.

All of them build JVM-side Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from feedlens.functions.parsing import (
    is_decimal_text,
    is_integer_text,
    strip_blanks,
    strip_control,
    to_bigint,
)
from feedlens.functions.labels import (
    age_band,
    genre_list,
    normalise_label,
    release_year,
    tidy_gender,
)
from feedlens.functions.text import clean_review, review_tokens, normalise_spacing
from feedlens.functions.time import (
    utc_date,
    utc_hour,
    utc_month,
    utc_week_start,
    utc_weekday,
    utc_year,
)

__all__ = [
    "age_band",
    "clean_review",
    "genre_list",
    "is_decimal_text",
    "is_integer_text",
    "normalise_label",
    "normalise_spacing",
    "release_year",
    "review_tokens",
    "strip_blanks",
    "strip_control",
    "tidy_gender",
    "to_bigint",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_week_start",
    "utc_weekday",
    "utc_year",
]
