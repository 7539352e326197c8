"""Table differences, as-of matches, daily summaries and review search. All rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedlens.functions import review_tokens
from feedlens.jobs import approximate_jobs
from feedlens.operators.asof import latest_elsewhere
from feedlens.plans import reviews, search
from feedlens.plans.activity import peak_open_sessions


def test_latest_match_from_another_source(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 2), rng.randint(-40, 120), rng.choice("aab c"), rng.randint(1, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long, t long, s string, v long").repartition(4)
    for same_time in (True, False):
        got = {r.id: (r.other_ts, r.other_value) for r in latest_elsewhere(df, "k", "t", "s", "v", 7, same_time).collect()}
        for i, k, t, s, _ in rows:
            near = [(u, v) for _, k2, u, s2, v in rows if k2 == k and s2 != s and t - 7 <= u <= t - (not same_time)]
            assert got[i] == max(near, default=(None, None)), (i, same_time)


def test_open_sessions_by_second(spark):
    day = 86_400
    rows = [(day - 5, day + 3), (day - 5, day - 1), (day, day), (day + 3, 3 * day), (4 * day - 1, 4 * day)]
    got = peak_open_sessions(spark.createDataFrame(rows, "session_start long, session_end long")).orderBy("day").collect()
    want = []
    for d in range(5):
        seconds = [(sum(a <= s <= b for a, b in rows), -s) for s in range(d * day, (d + 1) * day)] if d != 2 else [(1, -2 * day)]
        if (most := max(seconds))[0]:
            touched = sum(a < (d + 1) * day and b >= d * day for a, b in rows)
            want.append((touched, most[0], -most[1]))
    assert [tuple(r)[1:] for r in got] == want
    assert [r.day.toordinal() - 719_163 for r in got] == [0, 1, 2, 3, 4]


def test_active_raters_from_daily_summaries(spark, sf001):
    got = {r.day: r for r in approximate_jobs.active_raters(spark, sf001).collect()}
    rated = spark.read.parquet(f"{sf001}/ratings.parquet").where("ts IS NOT NULL").selectExpr("user_id", "ts div 86400 AS d").distinct()
    users: dict[int, set] = {}
    for r in rated.collect():
        users.setdefault(r.d, set()).add(r.user_id)
    assert {day.toordinal() - 719_163 for day in got} == set(users)
    for n in (1, 7, 28):
        errors = []
        for day, r in got.items():
            d = day.toordinal() - 719_163
            exact = len(set().union(*(users.get(d - i, ()) for i in range(n))))
            errors.append(abs(r[f"raters_{n}d"] / exact - 1))
        errors.sort()
        assert errors[-1] <= 0.1 and errors[int(0.95 * len(errors))] <= 0.05


def test_search_with_other_terms_and_queries(spark, scratch):
    reviews_ = spark.createDataFrame(
        [(1, "Room 7: clean, clean!"), (1, "Room 7: clean, clean!"), (2, "clean"), (3, "dirty room"), (4, None), (5, "!?"), (None, "clean")],
        "id long, review string",
    )
    search.build_index(reviews_, f"{scratch}/index", "a-z")
    found = search.search(spark, f"{scratch}/index", ["CLEAN room", "7", "room"], 2, "a-z").collect()
    assert {(r["query"], r["rank"], r["id"]) for r in found} == {("CLEAN room", 1, 1), ("CLEAN room", 2, 2), ("room", 1, 3), ("room", 2, 1)}


def test_separator_and_kept_characters_can_be_chosen(spark):
    df = spark.createDataFrame([(1, "Wi-Fi 5G;bad, Bad")], "id long, review string")
    assert df.select(review_tokens("review").alias("t")).first().t == ["wifi", "gbad", "bad"]
    assert df.select(review_tokens("review", "[;,]", r"a-z0-9;,\-").alias("t")).first().t == ["wi-fi5g", "bad", "bad"]
    words = reviews.tokens(df, None, ("id",), separator=" ", kept="a-z ").orderBy(F.col("word")).collect()
    assert [r.word for r in words] == ["bad", "gbad", "wifi"]
