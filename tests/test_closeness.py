"""The walk from a genre's movies against a dense solution. All ratings are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from feedlens.plans.closeness import movies_near_genre


def test_scores_equal_the_stationary_visits(spark):
    rng = random.Random(5)
    # User 1 and movie 1 have many links; movies 90 and 91 can't be reached, movie 4 has no genre.
    links = {(1, m) for m in range(1, 30)} | {(u, 1) for u in range(1, 25)} | {(rng.randint(2, 24), rng.randint(1, 40)) for _ in range(60)}
    apart = {(80, 90), (80, 91)}
    rows = [(u, m, 3.0) for u, m in sorted(links | apart)] * 2 + [(80, 5, None), (81, 2, None)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame(
        [(2, "a", "Drama", 1), (2, "a", "War|documentary", 2), (3, "b", "Documentary|Drama", 3), (5, "c", "Drama", 4), (99, "d", "Documentary", 5)],
        "movie_id long, title string, genres string, line_no long",
    )
    got = {r.movie_id: r.score for r in movies_near_genre(ratings, movies, "Documentary").collect()}

    users, films = (sorted({link[i] for link in links}) for i in (0, 1))
    linked = np.array([[(u, m) in links for m in films] for u in users], float)
    to_user, to_film = linked / linked.sum(0), linked.T / linked.sum(1)
    seeds = np.array([m in (2, 3) for m in films], float)
    visits_film, visits_user = seeds / 2, np.zeros(len(users))
    for _ in range(400):
        total = visits_film.sum() + visits_user.sum()
        visits_film, visits_user = 0.15 * total * seeds / 2 + 0.85 * to_film @ visits_user, 0.85 * to_user @ visits_film
    want = dict(zip(films, visits_film / visits_film.sum()))
    assert got.keys() == want.keys()
    assert all(abs(got[m] / want[m] - 1) < 0.01 for m in want) and abs(sum(got.values()) - 1) < 1e-9
    assert movies_near_genre(ratings, movies, "Western").count() == 0
