"""Text-file readers round-trip small invented files written in the test."""

from __future__ import annotations

import os

import pytest

from feedlens.plans import ratings as R
from feedlens.sources import (
    MalformedInput,
    read_movies,
    read_occupations,
    read_ratings_lenient,
    read_ratings_strict,
    read_reviews,
    read_stopwords,
    read_users,
    stopword_list,
)


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


@pytest.fixture(scope="module")
def text_dir(scratch):
    folder = os.path.join(scratch, "text_inputs")
    # Made-up files in the layout of delimited feedback exports (CRLF, no final newline).
    _write(folder, "ratings_1.txt", "1, 1, 4.0, 1609459199\r\n2,1,4.5,1609459200\r\n1,1,abc,0\r\n1,1")
    _write(folder, "ratings_2.txt", "3,2,4.0,1609459201\r\n007,002,5.0,1609459202\r\n")
    _write(folder, "movies.txt", "1,Alpha,Drama|War\n2,Gamma, The,War\n1,Alpha Redux,Drama\n3,Beta\n")
    _write(folder, "users.txt", "1,M,18,1,00501\n2,f,,9,00502\n2,F,40,2,00502\n")
    _write(folder, "occupation.txt", "1,Baker\n2,Pilot\n2,pilot \n")
    _write(folder, "reviews.csv", '1;Phòng "đẹp;GENERAL;ROOMS;positive\r\nx;ok;VALUE\n\n')
    _write(folder, "stopwords.txt", "và\nVÀ\r\n hôm nay \n")
    return folder


def test_lenient_directory_scan_skips_dimension_lines(spark, text_dir):
    got = sorted((r.user_id, r.movie_id, r.rating) for r in read_ratings_lenient(spark, text_dir).collect())
    # Only rating lines of the whole folder parse: movies and users lines have a
    # non-numeric second field, and "1,1,abc,0" has no decimal rating.
    assert got == [(1, 1, 4.0), (2, 1, 4.5), (3, 2, 4.0), (7, 2, 5.0)]


def test_strict_read_fails_on_a_bad_line(spark, text_dir):
    with pytest.raises(MalformedInput, match="ratings_1.txt:3"):
        read_ratings_strict(spark, [os.path.join(text_dir, "ratings_1.txt"), os.path.join(text_dir, "ratings_2.txt")])
    ok = read_ratings_strict(spark, os.path.join(text_dir, "ratings_2.txt"))
    assert sorted((r.user_id, r.movie_id, r.ts) for r in ok.collect()) == [(3, 2, 1609459201), (7, 2, 1609459202)]


def test_movies_keep_commas_in_titles_and_last_line(spark, text_dir):
    got = {r.movie_id: (r.title, r.genres) for r in read_movies(spark, os.path.join(text_dir, "movies.txt")).collect()}
    assert got == {1: ("Alpha Redux", "Drama"), 2: ("Gamma, The", "War"), 3: ("Beta", None)}


def test_users_and_occupations_last_line_wins(spark, text_dir):
    users = {r.user_id: tuple(r)[1:] for r in read_users(spark, os.path.join(text_dir, "users.txt")).collect()}
    assert users == {1: ("M", 18, 1, "00501"), 2: ("F", 40, 2, "00502")}
    occ = {r.occupation_id: r.occupation for r in read_occupations(spark, os.path.join(text_dir, "occupation.txt")).collect()}
    assert occ == {1: "Baker", 2: "pilot"}


def test_reviews_and_stopwords(spark, text_dir):
    reviews = sorted(tuple(r) for r in read_reviews(spark, os.path.join(text_dir, "reviews.csv")).collect() if r.id)
    assert reviews == [(1, 'Phòng "đẹp', "GENERAL", "ROOMS", "positive\r")]
    words = sorted(r.word for r in stopword_list(read_stopwords(spark, os.path.join(text_dir, "stopwords.txt"))).collect())
    assert words == ["hôm nay", "và"]


def test_text_inputs_feed_the_analyses(spark, text_dir):
    ratings = read_ratings_lenient(spark, text_dir)
    movies = read_movies(spark, os.path.join(text_dir, "movies.txt")).withColumn("line_no", R.F.lit(1))
    got = {r.title: r.n for r in R.title_ratings(ratings, movies).collect()}
    assert got == {"Alpha Redux": 2, "Gamma, The": 2}


def test_line_numbers_are_exact_across_file_splits(spark, scratch):
    from feedlens.sources import read_lines

    folder = os.path.join(scratch, "split_files")
    # Made-up files long enough to be cut into many splits, with CRLF, empty lines
    # and no final newline in one of them.
    texts = {
        "a.txt": "".join(f"{i},{i % 7},{(i % 9) / 2}\r\n" if i % 13 else "\n" for i in range(1, 401)),
        "b.txt": "\n".join(f"line {i}" for i in range(1, 251)),
    }
    for name, text in texts.items():
        _write(folder, name, text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = sorted((r.file, r.line_no, r.line) for r in read_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted(
        (name, i + 1, line)
        for name, text in texts.items()
        for i, line in enumerate(text[:-1].split("\n") if text.endswith("\n") else text.split("\n"))
    )
    assert got == want
