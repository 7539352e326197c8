"""Adjusted movie scores against the exact minimum on small made-up ratings."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.plans import adjusted_scores
from feedlens.plans.adjusted_scores import rater_adjusted_movie_scores


def _exact(rows: list[tuple], shrinkage: float) -> dict[int, float]:
    users, movies = (sorted({r[i] for r in rows}) for i in (0, 1))
    mean = np.mean([r[2] for r in rows])
    system = shrinkage * np.eye(len(users) + len(movies))
    right = np.zeros(len(system))
    for user, movie, rating in rows:
        at = [users.index(user), len(users) + movies.index(movie)]
        system[np.ix_(at, at)] += 1
        right[at] += rating - mean
    offsets = np.linalg.solve(system, right)[len(users):]
    return dict(zip(movies, offsets + mean))


@pytest.mark.parametrize("shift", [0.0, 2.5])
def test_scores_are_the_exact_minimum(spark, shift):
    # User 0 rates harshly and holds a third of the rows; one pair repeats.
    rows = [(0, m, 1.0 + m % 2 + shift) for m in range(12)] + [(u, m, 4.0 + (u * m) % 3 / 2 + shift) for u in range(1, 5) for m in range(u, 12, 3)]
    rows += [(1, 1, 5.0 + shift)] * 3
    ratings = spark.createDataFrame(rows + [(9, 99, None)], "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(1, "old", 1), (1, "new", 2)], "movie_id long, title string, line_no long")
    got = {r.movie_id: r for r in rater_adjusted_movie_scores(ratings, movies, 3.0).collect()}
    want = _exact(rows, 3.0)
    assert set(got) == set(want)
    assert all(got[m].adjusted == pytest.approx(want[m], abs=1e-9) for m in want)
    assert got[1].title == "new" and got[2].title is None


def test_no_ratings_give_no_scores(spark):
    ratings = spark.createDataFrame([(1, 1, None)], "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([], "movie_id long, title string, line_no long")
    assert rater_adjusted_movie_scores(ratings, movies).count() == 0


def test_a_users_pairs_are_passed_on_in_one_row(spark):
    users = spark.createDataFrame([(1, 3, [7, 8], [1, 2])], "user_id long, rated long, movie_id array<long>, n array<long>")
    sums = spark.createDataFrame([(1, 6.0)], "user_id long, s double")
    shared = adjusted_scores._explained_by_users(users, sums, 3.0)
    assert {r.movie_id: r.shared for r in shared.collect()} == {7: 1.0, 8: 2.0}
    plan = shared._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")


def test_many_movies_are_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(adjusted_scores, "BROADCAST_MOVIES", 0)
    rows = [(u, m, 1.0 + (u * m) % 5) for u in range(4) for m in range(u, 6)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([], "movie_id long, title string, line_no long")
    got = {r.movie_id: r.adjusted for r in rater_adjusted_movie_scores(ratings, movies, 3.0).collect()}
    assert got == pytest.approx(_exact(rows, 3.0), abs=1e-9)
