"""Sources: Parquet tables, current dimensions and parsers of raw text files."""

from feedlens.sources.dimensions import (
    current_movies,
    current_occupations,
    current_users,
    latest_rows,
    movie_genres,
    movies_dimension,
    stopword_list,
    users_dimension,
)
from feedlens.sources.rating_lines import (
    classify_strict,
    parse_lenient,
    quarantine,
    read_rating_directory,
    valid_ratings,
    validate_files,
)
from feedlens.sources.review_lines import parse_review_lines, read_review_file
from feedlens.sources.tables import TABLE_COLUMNS, read_table, read_tables, table_path
from feedlens.sources.text_files import (
    MalformedInput,
    read_lines,
    read_movies,
    read_occupations,
    read_ratings_lenient,
    read_ratings_strict,
    read_reviews,
    read_stopwords,
    read_users,
)

__all__ = [
    "MalformedInput",
    "TABLE_COLUMNS",
    "read_lines",
    "read_movies",
    "read_occupations",
    "read_ratings_lenient",
    "read_ratings_strict",
    "read_reviews",
    "read_stopwords",
    "read_users",
    "classify_strict",
    "current_movies",
    "current_occupations",
    "current_users",
    "latest_rows",
    "movie_genres",
    "parse_lenient",
    "quarantine",
    "read_rating_directory",
    "read_review_file",
    "read_table",
    "read_tables",
    "table_path",
    "valid_ratings",
    "validate_files",
]
