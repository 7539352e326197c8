"""Large tables are dealt over more tasks, so that the memory of one stays the same."""

from __future__ import annotations

import re

import pytest

from feedlens.operators import relational
from feedlens.operators.asof import latest_elsewhere
from feedlens.plans import activity, approximate, quality, ratings

JOBS = {
    "sessions": lambda r, m: activity.user_sessions(r),
    "peaks": lambda r, m: activity.peak_open_sessions(activity.user_sessions(r)),
    "gaps": lambda r, m: activity.user_rating_gaps(r),
    "elsewhere": lambda r, m: latest_elsewhere(r, "movie_id", "ts", "shard", "rating", 86_400),
    "rerated": lambda r, m: ratings.rerated_pairs(r),
    "top genre": lambda r, m: ratings.user_top_genre(r, m),
}


@pytest.mark.parametrize("job", JOBS)
def test_tasks_grow_with_the_rows(spark, monkeypatch, job):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    rated = spark.range(300).selectExpr(
        "id % 7 AS user_id", "id % 11 AS movie_id", "CAST(id % 5 AS double) AS rating", "id * 100 AS ts", "CAST(id % 2 AS int) AS shard"
    )
    movies = spark.createDataFrame([(1, "t", "War", 1)], "movie_id long, title string, genres string, line_no long")
    plan = JOBS[job](rated, movies)._jdf.queryExecution().optimizedPlan().toString()
    tasks = [int(n) for n in re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan)]
    assert tasks and min(tasks) >= 30


def test_sketches_of_rarely_rated_movies_stay_small(spark):
    # A sketch of fixed size for each movie would take 13 KB, whoever rated it.
    rated = spark.range(3000).selectExpr("id % 1000 AS movie_id", "id AS user_id", "3.0D AS rating")
    got = approximate.approx_distinct_raters(rated)
    assert {(r.n, r.n_users_approx) for r in got.collect()} == {(3, 3)}
    assert "hll_sketch_agg" in got._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", ["sessions", "gaps"])
def test_users_who_fit_into_a_task_are_scanned_with_one_shuffle(spark, job):
    rated = spark.range(300).selectExpr("id % 7 AS user_id", "id % 11 AS movie_id", "id * 100 AS ts")
    plan = JOBS[job](rated, None)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange .*\), (\w+)", plan) == ["REPARTITION_BY_NUM"]


def test_peaks_deal_the_starts_and_ends_of_sessions_by_hour(spark):
    sessions = spark.createDataFrame([(10, 20), (15, 90_000), (3_605, 3_606)], "session_start long, session_end long")
    peaks = activity.peak_open_sessions(sessions, tasks=50)
    assert re.findall(r"RepartitionByExpression \[hour.*\], (\d+)", peaks._jdf.queryExecution().optimizedPlan().toString()) == ["50"]
    assert [(str(r.day), r.n_sessions, r.peak, r.peak_at) for r in peaks.orderBy("day").collect()] == [
        ("1970-01-01", 3, 2, 15),
        ("1970-01-02", 1, 1, 86_400),
    ]


@pytest.mark.parametrize("rows_per_task", [20, 1_000_000])
def test_timelines_of_users_with_few_and_many_ratings(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", rows_per_task)
    # User 0 has 200 ratings, users 1 to 20 have five each; some share their time.
    rows = [(0, i % 9, i // 2 * 1_000 * (1 + i % 5 // 4)) for i in range(200)]
    rows += [(1 + i % 20, i % 4, i // 40 * 1_700 + i % 20) for i in range(100)]
    rated = spark.createDataFrame([(*r, float(r[1])) for r in rows], "user_id long, movie_id long, ts long, rating double")
    gaps, sessions, means = [], [], []
    for user in range(21):
        mine = sorted((ts, movie) for u, movie, ts in rows if u == user)
        for i, (ts, movie) in enumerate(mine):
            others = [t for j, (t, _) in enumerate(mine) if j != i and t <= ts]
            gaps.append((user, movie, ts, ts - max(others) if others else None))
            if i == 0 or ts - mine[i - 1][0] > activity.SESSION_GAP_SECONDS:
                sessions.append([user, ts, ts, 0, set()])
            sessions[-1][2:4] = ts, sessions[-1][3] + 1
            sessions[-1][4].add(movie)
    for user, movie, ts in rows:
        n = sum(m == movie and t <= ts for _, m, t in rows)
        means.append((user, movie, ts, float(movie), n, float(movie)))
    by_text = lambda found: sorted(map(repr, map(tuple, found)))
    assert by_text(activity.user_rating_gaps(rated).collect()) == by_text(gaps)
    assert by_text(activity.user_sessions(rated).collect()) == by_text((*s[:4], len(s[4])) for s in sessions)
    assert by_text(activity.running_movie_mean(rated).collect()) == by_text(means)


def test_ratings_are_not_sorted_to_find_orphans(spark, monkeypatch):
    rated = spark.range(300).selectExpr(
        "id % 7 AS user_id", "id % 11 AS movie_id", "1.0D AS rating", "id AS ts", "CAST(id % 2 AS int) AS shard"
    )
    movies, users = spark.range(10).toDF("movie_id"), spark.range(6).toDF("user_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.orphan_ratings(rated, movies, users)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"(\w+Join) .*LeftOuter", plan) == ["ShuffledHashJoin"] * 2
        expected = sum(i % 11 == 10 or i % 7 == 6 for i in range(300))
        assert found.count() == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
