"""Raw-line parsers, text readers and report writers, checked by exact round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedlens.jobs.rating_reports import publish_movie_ratings, publish_title_ratings
from feedlens.jobs.review_jobs import read_tokens, store_tokens
from feedlens.sources import (
    classify_strict,
    parse_lenient,
    parse_review_lines,
    read_rating_directory,
)

# Made-up raw lines covering the awkward cases of real rating files.
RAW_LINES = [
    ("ratings_1.txt", 1, "1,10,4.0,1609459200"),
    ("ratings_1.txt", 2, "2, 10, 3.5, 1609459201"),
    ("ratings_1.txt", 3, "3,10,4.5,1609459202\r"),
    ("ratings_1.txt", 4, "007,0010,2.0,1609459203"),
    ("ratings_1.txt", 5, "4,10,abc,0"),
    ("ratings_1.txt", 6, "4,10"),
    ("ratings_1.txt", 7, ""),
    ("ratings_1.txt", 8, "5,10,3.0,1609459204,"),
    ("ratings_1.txt", 9, "6,10,3.0"),
    ("ratings_1.txt", 10, "7,10,NaN,1609459205"),
    ("ratings_1.txt", 11, "8,x,3.0,1609459206"),
    ("ratings_1.txt", 12, "9,10,,1609459207"),
    ("ratings_1.txt", 13, "9,10,4.0,17e8"),
    ("movies_1.txt", 1, "10,Alpha (1999),Drama"),
    ("users_1.txt", 1, "1,M,30,2,00501"),
]


def _lines(spark):
    return spark.createDataFrame(RAW_LINES, "shard string, line_no bigint, line string")


def test_lenient_parse_skips_what_is_not_a_rating(spark):
    got = {(r.line_no, r.user_id, r.movie_id, r.rating) for r in parse_lenient(_lines(spark)).collect()}
    assert got == {
        (1, 1, 10, 4.0),
        (2, 2, 10, 3.5),
        (3, 3, 10, 4.5),
        (4, 7, 10, 2.0),
        (8, 5, 10, 3.0),
        (9, 6, 10, 3.0),
        (13, 9, 10, 4.0),
    }


def test_strict_parse_gives_first_reason(spark):
    got = {r.line_no: r.reason for r in classify_strict(_lines(spark)).collect()}
    assert got == {
        1: None, 2: None, 3: None, 4: None,
        5: "bad_rating", 6: "too_few_fields", 7: "empty", 8: None,
        9: "too_few_fields", 10: "bad_rating", 11: "bad_movie_id",
        12: "bad_rating", 13: "bad_ts",
    }


def test_review_lines_parse_without_quoting(spark):
    # Made-up review lines: a header, an extra semicolon, a stray quote, an empty line.
    rows = [
        (1, "id;review;category;aspect;sentiment"),
        (2, "7;Phòng đẹp; còn lại ;GENERAL;ROOMS;positive"),
        (3, '8;Wi-Fi "yếu;GENERAL;HOTEL; Negative\r'),
        (4, ""),
        (5, "x9;ok;VALUE"),
    ]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {r.line_no: tuple(r)[1:] for r in parse_review_lines(lines).collect()}
    assert got == {
        1: (None, "review", "category", "aspect", "sentiment"),
        2: (7, "Phòng đẹp", " còn lại ", "GENERAL", "ROOMS"),
        3: (8, 'Wi-Fi "yếu', "GENERAL", "HOTEL", " Negative\r"),
        5: (None, "ok", "VALUE", None, None),
    }


def test_directory_reader_numbers_lines_per_file(spark, scratch):
    folder = os.path.join(scratch, "raw_dir")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "ratings_1.txt"), "w", newline="") as f:
        f.write("1,10,4.0,1\r\n2,10,3.0,2\r\n\r\n3,10,5.0,3")
    with open(os.path.join(folder, "ratings_2.txt"), "w", newline="") as f:
        f.write("4,10,1.0,4\n")
    got = sorted(tuple(r) for r in read_rating_directory(spark, folder).collect())
    assert got == [
        ("ratings_1.txt", 1, "1,10,4.0,1\r"),
        ("ratings_1.txt", 2, "2,10,3.0,2\r"),
        ("ratings_1.txt", 3, "\r"),
        ("ratings_1.txt", 4, "3,10,5.0,3"),
        ("ratings_2.txt", 1, "4,10,1.0,4"),
    ]


def _read_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                out.extend(f.read().split("\n")[:-1])
    return out


def test_title_report_layout_and_trailer(spark, scratch):
    lines = spark.createDataFrame(
        [("ratings_1.txt", i, f"{u},1,{r},0") for i, (u, r) in enumerate([(1, 4.0), (2, 4.5), (3, 4.5), (4, 4.5), (5, 4.0)], 1)]
        + [("ratings_1.txt", 9, "6,2,3.0,0")],
        "shard string, line_no bigint, line string",
    )
    movies = spark.createDataFrame(
        [(1, "Zeta ", "Drama", 1), (2, "Alpha, The", "War", 2)],
        "movie_id bigint, title string, genres string, line_no bigint",
    )
    out = os.path.join(scratch, "title_report")
    publish_title_ratings(parse_lenient(lines), movies, out)
    assert _read_lines(os.path.join(out, "report")) == [
        "Alpha, The\tAverage rating: 3.0 (Total ratings: 1)",
        "Zeta\tAverage rating: 4.3 (Total ratings: 5)",
        "",
        "Zeta\tis the highest rated movie with an average rating of 4.30 among movies with at least 5 ratings.",
    ]


def test_pipe_report_header_nulls_and_top_line(spark, scratch):
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 0), (2, 1, 4.5, 0), (3, 1, 4.0, 0), (4, 1, 4.5, 0), (5, 1, 4.0, 0), (6, 99, 2.0, 0), (7, 1, None, 0)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    movies = spark.createDataFrame([(1, "Alpha", "Drama", 1)], "movie_id bigint, title string, genres string, line_no bigint")
    out = os.path.join(scratch, "movie_report")
    publish_movie_ratings(ratings, movies, out)
    assert _read_lines(os.path.join(out, "report")) == [
        "MovieID|Title|AvgRating|Count",
        "99|null|2.0000|1",
        "1|Alpha|4.2000|5",
        "TOP_MOVIE(minRatings=5): Alpha",
    ]


def test_token_table_round_trip_keeps_raw_labels(spark, scratch):
    # Made-up review rows whose labels carry a CR and NULLs.
    reviews = spark.createDataFrame(
        [(1, "Phòng sạch", "GENERAL", None, "negative\r"), (None, "tốt", None, "HOTEL", "positive")],
        "id bigint, review string, category string, aspect string, sentiment string",
    )
    stop = spark.createDataFrame([("và",)], "word string")
    stored = store_tokens(reviews, stop, os.path.join(scratch, "tokens"))
    got = sorted((tuple(r) for r in stored.collect()), key=repr)
    assert got == sorted(
        [
            (1, "phòng", "GENERAL", None, "negative\r"),
            (1, "sạch", "GENERAL", None, "negative\r"),
            (None, "tốt", None, "HOTEL", "positive"),
        ],
        key=repr,
    )
    assert read_tokens(spark, os.path.join(scratch, "tokens")).where(F.col("sentiment") == "negative").count() == 0


def test_batch_reports_write_headers_rows_and_trailers(spark, data_root):
    from feedlens.jobs.common import job_dir
    from feedlens.jobs.rating_reports import directory_reports_batch, rating_reports_batch

    folder = os.path.join(data_root, "sf0.001")
    sizes = {r.report: r.n_rows for r in rating_reports_batch(spark, folder).collect()}
    root = job_dir(spark, "rating_reports_batch", folder)
    for name, n in sizes.items():
        lines = _read_lines(os.path.join(root, name, "report"))
        assert "|" in lines[0] and lines[0].split("|")[0] in ("MovieID", "Genre", "Occupation", "Year")
        extra = 1 if name == "movie_ratings" and lines[-1].startswith("TOP_MOVIE(") else 0
        assert len(lines) == n + 1 + extra
    sizes = {r.report: r.n_rows for r in directory_reports_batch(spark, folder).collect()}
    root = job_dir(spark, "directory_reports_batch", folder)
    for name, n in sizes.items():
        lines = _read_lines(os.path.join(root, name, "report"))
        body = [ln for ln in lines if ln and "\tis the highest rated movie" not in ln]
        assert len(body) == n
