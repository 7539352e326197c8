"""Rating and review analyses on small invented tables with every awkward case.

The movies have a shared title, a trailing genre separator, a comma in a title
and an unrated movie; the users cover every age-band edge, a lower-case and a
third gender and an unknown occupation; the ratings cross a year boundary, tie
on means and include an unknown user and an unknown movie. The reviews repeat
an id, carry an unbalanced quote, an untidy label, a non-numeric id and an
empty text. All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.functions.parsing import is_integer_text
from feedlens.jobs import review_jobs
from feedlens.plans import ratings as R
from feedlens.plans import reviews as X
from feedlens.sinks import fmt_number


@pytest.fixture(scope="module")
def movies(spark):
    rows = [
        (1, "Alpha", "Drama|War", 1),
        (2, "Beta", "Drama", 2),
        (3, "Beta", "Comedy|", 3),
        (4, "Gamma, The", "War", 4),
        (5, "Unrated", "Noir", 5),
    ]
    return spark.createDataFrame(rows, "movie_id bigint, title string, genres string, line_no bigint")


@pytest.fixture(scope="module")
def users(spark):
    rows = [
        (1, "M", 18, 1, "00501", 1),
        (2, "F", 19, 1, "00502", 2),
        (3, "m", 35, 2, "00503", 3),
        (4, "F", 36, 9, "00504", 4),
        (5, "X", 50, 2, "00505", 5),
        (6, "M", 51, 2, "00506", 6),
    ]
    return spark.createDataFrame(
        rows, "user_id bigint, gender string, age int, occupation_id bigint, zip string, line_no bigint"
    )


@pytest.fixture(scope="module")
def occupations(spark):
    rows = [(1, "Baker", 1), (2, "Pilot", 2), (3, "Judge", 3)]
    return spark.createDataFrame(rows, "occupation_id bigint, occupation string, line_no bigint")


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (1, 1, 4.0, 1609459199),
        (2, 1, 4.5, 1609459200),
        (3, 2, 4.0, 1609459201),
        (4, 2, 4.5, 1609459202),
        (5, 2, 4.0, 1609459203),
        (6, 2, 4.5, 1609459204),
        (1, 3, 1.0, 1609459205),
        (99, 4, 3.0, 1609459206),
        (2, 77, 5.0, 1609459207),
    ]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")


def _as_dict(df, key, *vals):
    return {r[key]: tuple(round(r[v], 4) if isinstance(r[v], float) else r[v] for v in vals) for r in df.collect()}


def test_title_ratings_merge_shared_titles(ratings, movies):
    got = _as_dict(R.title_ratings(ratings, movies), "title", "avg_rating", "n")
    assert got == {"Alpha": (4.25, 2), "Beta": (3.6, 5), "Gamma, The": (3.0, 1)}


def test_top_title_threshold_and_ties(ratings, movies):
    stats = R.title_ratings(ratings, movies)
    assert [r.title for r in R.top_title(stats, 5).collect()] == ["Beta"]
    assert [r.title for r in R.top_title(stats, 2).collect()] == ["Alpha"]
    assert R.top_title(stats, 6).count() == 0


def test_movie_ratings_keep_unknown_movies(ratings, movies):
    got = _as_dict(R.movie_ratings(ratings, movies), "movie_id", "title", "avg_rating", "n")
    assert got == {
        77: (None, 5.0, 1),
        1: ("Alpha", 4.25, 2),
        2: ("Beta", 4.25, 4),
        3: ("Beta", 1.0, 1),
        4: ("Gamma, The", 3.0, 1),
    }


def test_top_movie_prefers_higher_count(ratings, movies):
    stats = R.movie_ratings(ratings, movies)
    assert R.top_movie(stats, 5).count() == 0
    assert [r.movie_id for r in R.top_movie(stats, 2).collect()] == [2]


def test_genre_ratings_count_every_genre_item(ratings, movies):
    got = _as_dict(R.genre_ratings(ratings, movies), "genre", "avg_rating", "n")
    assert got == {"Comedy": (1.0, 1), "Drama": (4.25, 6), "War": (3.8333, 3)}


def test_title_gender_only_m_and_f(ratings, users, movies):
    got = _as_dict(R.title_gender_ratings(ratings, users, movies), "title", "male_avg", "female_avg")
    assert got == {"Alpha": (4.0, 4.5), "Beta": (3.1667, 4.5)}


def test_movie_gender_empty_side_is_zero(ratings, users, movies):
    got = _as_dict(
        R.movie_gender_ratings(ratings, users, movies),
        "movie_id", "male_avg", "male_n", "female_avg", "female_n",
    )
    assert got == {1: (4.0, 1, 4.5, 1), 2: (4.25, 2, 4.5, 1), 3: (1.0, 1, 0.0, 0)}


def test_title_age_wide_bands(ratings, users, movies):
    got = _as_dict(
        R.title_age_ratings(ratings, users, movies),
        "title", "avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus",
    )
    assert got == {"Alpha": (4.0, 4.5, None, None), "Beta": (1.0, 4.0, 4.25, 4.5)}


def test_movie_age_long_bands(ratings, users, movies):
    rows = {(r.movie_id, r.age_band): (round(r.avg_rating, 4), r.n) for r in R.movie_age_ratings(ratings, users, movies).collect()}
    assert len(rows) == 8
    assert rows[(2, "36-50")] == (4.25, 2)
    assert rows[(4, None)] == (3.0, 1)
    assert rows[(77, "19-35")] == (5.0, 1)


def test_occupation_ratings_unknown_is_null(ratings, users, occupations):
    got = _as_dict(R.occupation_ratings(ratings, users, occupations), "occupation", "avg_rating", "n")
    assert got == {"Baker": (3.625, 4), "Pilot": (4.1667, 3), None: (3.75, 2)}


def test_yearly_ratings_cross_new_year_in_utc(ratings):
    got = _as_dict(R.yearly_ratings(ratings), "year", "avg_rating", "n")
    assert got == {2020: (4.0, 1), 2021: (3.8125, 8)}


def test_counts_add_up_to_all_ratings(ratings, users, movies, occupations):
    total = ratings.count()
    for df in (
        R.movie_ratings(ratings, movies),
        R.movie_age_ratings(ratings, users, movies),
        R.occupation_ratings(ratings, users, occupations),
        R.yearly_ratings(ratings),
    ):
        assert df.agg(F.sum("n")).first()[0] == total


# ---------------------------------------------------------------- reviews


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [
        (1, "Phòng ĐẸP, và sạch!", "GENERAL", "ROOMS", "positive"),
        (1, "Phòng ĐẸP, và sạch!", "COMFORT", "ROOMS", "positive"),
        (2, 'Wi-Fi "yếu 5*', "GENERAL", "HOTEL", "negative"),
        (3, "hôm nay phòng ồn", "GENERAL", "ROOMS", " Negative"),
        (None, "phòng", "GENERAL", "HOTEL", "positive"),
        (5, None, "PRICES", "HOTEL", "neutral"),
    ]
    return spark.createDataFrame(
        rows, "id bigint, review string, category string, aspect string, sentiment string"
    )


@pytest.fixture(scope="module")
def stopwords(spark):
    return spark.createDataFrame([("và",), ("VÀ",), ("hôm nay",)], "word string")


@pytest.fixture(scope="module")
def toks(reviews, stopwords):
    return X.tokens(reviews, stopwords)


def test_tokens_clean_and_drop_stopwords(toks):
    words = [r.word for r in toks.collect()]
    assert len(words) == 13
    assert "và" not in words
    assert {"wifi", "hôm", "nay"} <= set(words)


def test_frequent_words_skip_null_ids(toks):
    got = _as_dict(X.frequent_words(toks, above=2), "word", "total")
    assert got == {"phòng": (3,)}


def test_label_counts(reviews):
    assert _as_dict(X.label_counts(reviews, "category"), "category", "total") == {
        "GENERAL": (3,), "COMFORT": (1,), "PRICES": (1,)
    }
    assert _as_dict(X.label_counts(reviews, "aspect"), "aspect", "total") == {"ROOMS": (3,), "HOTEL": (2,)}


def test_sentiment_aspects_normalise_labels(reviews):
    assert _as_dict(X.sentiment_aspects(reviews, "negative"), "aspect", "total") == {"HOTEL": (1,), "ROOMS": (1,)}
    assert _as_dict(X.sentiment_aspects(reviews, "positive"), "aspect", "total") == {"ROOMS": (2,), "HOTEL": (0,)}


def test_top_aspect_ties_by_name(reviews):
    got = {r.sentiment: (r.aspect, r.total) for r in X.top_aspect_by_sentiment(reviews).collect()}
    assert got == {"negative": ("HOTEL", 1), "positive": ("ROOMS", 2)}


def test_top_words_per_category(toks):
    pos = X.top_words(toks.where(F.col("sentiment") == "positive"), ["category"], k=1)
    assert _as_dict(pos, "category", "word", "freq") == {"COMFORT": ("phòng", 1), "GENERAL": ("phòng", 1)}
    neg = X.top_words(toks.where(F.col("sentiment") == "negative"), ["category"], k=5)
    assert sorted((r.word, r.freq) for r in neg.collect()) == [("wifi", 1), ("yếu", 1)]
    allw = X.top_category_words(toks, k=1)
    assert _as_dict(allw, "category", "word", "freq") == {"COMFORT": ("phòng", 1), "GENERAL": ("phòng", 2)}


def test_pairs_give_the_same_answers_as_rows(ratings, users, movies):
    pairs = R.rating_pairs(ratings)
    for plan in (
        lambda r: R.title_ratings(r, movies),
        lambda r: R.genre_ratings(r, movies),
        lambda r: R.title_gender_ratings(r, users, movies),
        lambda r: R.title_age_ratings(r, users, movies),
    ):
        a = sorted((tuple(x) for x in plan(ratings).collect()), key=repr)
        b = sorted((tuple(x) for x in plan(pairs).collect()), key=repr)
        assert a == b


def test_dimensions_tidy_dirty_rows(spark):
    from feedlens.sources import movies_dimension, users_dimension

    # Made-up dimension rows with the dirty forms of real catalogue exports.
    movies = spark.createDataFrame(
        [
            (1, "Harbor, The (1999)  ", " Drama| Action|", 1),
            (2, "No Year", None, 2),
            (3, "Twice (2001)", "Drama|drama|Drama", 3),
            (4, "Nothing (1950)", "(no genres listed)", 4),
            (2, "No Year Again", "", 9),
        ],
        "movie_id bigint, title string, genres string, line_no bigint",
    )
    got = {r.movie_id: (r.title, r.genres, r.release_year) for r in movies_dimension(movies).collect()}
    assert got == {
        1: ("Harbor, The (1999)", ["Drama", "Action"], 1999),
        2: ("No Year Again", [], None),
        3: ("Twice (2001)", ["Drama", "drama", "Drama"], 2001),
        4: ("Nothing (1950)", ["(no genres listed)"], 1950),
    }
    users = spark.createDataFrame(
        [(1, " f", 18, 1, " 00501", 1), (2, "X", None, 99, None, 2), (3, "m", 51, None, "12345-6789", 3)],
        "user_id bigint, gender string, age int, occupation_id bigint, zip string, line_no bigint",
    )
    occupations = spark.createDataFrame([(1, "Baker", 1), (1, "Chef", 2)], "occupation_id bigint, occupation string, line_no bigint")
    got = {r.user_id: tuple(r)[1:] for r in users_dimension(users, occupations).collect()}
    assert got == {
        1: ("F", 18, "0-18", 1, "Chef", "00501"),
        2: (None, None, None, 99, None, None),
        3: ("M", 51, "51+", None, None, "12345-6789"),
    }


def test_stored_tokens_keep_every_label(spark, scratch):
    labels = [None, "", "a\tb", "a\nb", "\\t", "\\e", "\\", "plain", "\\s\\n"]  # made up to look like the format
    reviews = spark.createDataFrame([(i, "word", x, x, x) for i, x in enumerate(labels)], "id long, review string, category string, aspect string, sentiment string")
    stored = review_jobs.store_tokens(reviews, spark.createDataFrame([], "word string"), f"{scratch}/labels")
    assert {r.id: r.category for r in stored.collect()} == dict(enumerate(labels))


def test_missing_numbers_and_line_ends(spark):
    row = spark.createDataFrame([(None, "12\r", "12\n")], "x double, cr string, lf string")
    got = row.select(fmt_number("x", 2, "NA"), is_integer_text(F.col("cr")), is_integer_text(F.col("lf"))).first()
    assert tuple(got) == ("NA", False, False)
