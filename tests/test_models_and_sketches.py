"""Approximate and learned results against brute force, exact answers or held-out accuracy."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from feedlens.jobs import approximate_jobs
from feedlens.operators.sketches import heavy_hitters
from feedlens.plans import similarity
from result_rows import duck_rows


def test_distinct_rater_estimates_within_bounds(spark, sf001):
    est = {r.movie_id: (r.n, r.n_users_approx) for r in approximate_jobs.approx_distinct_raters(spark, sf001).collect()}
    exact, _ = duck_rows(approximate_jobs.EXACT_DISTINCT_RATERS_SQL, sf001)
    assert len(est) == len(exact)
    within = sum(abs(est[m][1] - d) <= max(2, 0.05 * d) for m, _, d in exact)
    assert within >= 0.95 * len(exact)
    assert all(abs(est[m][1] - d) <= max(3, 0.15 * d) and est[m][0] == n for m, n, d in exact)


def test_median_rank_error(spark, sf001):
    med = {r.genre: (r.n, r.approx_median) for r in approximate_jobs.approx_median_by_genre(spark, sf001).collect()}
    pairs, _ = duck_rows(approximate_jobs.GENRE_RATING_PAIRS_SQL, sf001)
    by_genre = collections.defaultdict(list)
    for g, v in pairs:
        by_genre[g].append(v)
    assert set(med) == set(by_genre)
    for g, values in by_genre.items():
        n, m = med[g]
        assert n == len(values)
        assert sum(v < m for v in values) <= 0.51 * n
        assert sum(v > m for v in values) <= 0.51 * n


def test_heavy_hitters_report_exactly_the_frequent_words(spark, sf001):
    got = {r.word: r.est_freq for r in approximate_jobs.approx_top_words(spark, sf001).collect()}
    counts = dict(duck_rows(approximate_jobs.TOKEN_COUNTS_SQL, sf001)[0])
    total = sum(counts.values())
    assert all(w in got for w, c in counts.items() if c >= 0.01 * total)
    assert all(counts.get(w, 0) >= 0.005 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.001 * total for w in got)


def test_heavy_hitters_bound_holds_with_tiny_counters(spark):
    # Made-up skewed stream: one word a third of all tokens, a long tail of rare ones.
    words = ["hot"] * 3000 + ["warm"] * 600 + [f"w{i}" for i in range(5400)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.est_freq for r in heavy_hitters(df, "word", support=0.05, k=100).collect()}
    assert set(got) == {"hot", "warm"}
    assert 3000 - 9000 / 101 <= got["hot"] <= 3000


def test_near_duplicates_recall_against_brute_force(spark, sf001):
    got = {(r.id_a, r.id_b): r.jaccard for r in approximate_jobs.near_duplicate_reviews(spark, sf001).collect()}
    truth, _ = duck_rows(approximate_jobs.EXACT_NEAR_DUPLICATES_SQL, sf001)
    found = sum((a, b) in got for a, b, _ in truth)
    assert found >= 0.9 * len(truth)
    assert all(j >= 0.6 for j in got.values())
    assert all(a < b for a, b in got)


def test_reviews_of_few_words_meet_only_near_duplicates(spark):
    # Made-up word sets from 60 words; most pairs share some, and 50 sets have a near copy.
    rng = random.Random(5)
    sets = [rng.sample(range(60), 20) for _ in range(1500)]
    sets += [s[1:] for s in sets[:50]]
    rows = [(i, sorted(f"w{w}" for w in s)) for i, s in enumerate(sets)]
    got = {(r.ka, r.kb) for r in similarity.candidate_pairs(spark.createDataFrame(rows, "set_key long, words array<string>")).collect()}
    assert {(i, 1500 + i) for i in range(50)} <= got
    assert len(got) < 100
