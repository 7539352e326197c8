"""Exact search and URL rules against brute force, with odd rows. All rows are made up."""

import random
import re

import numpy as np
import pytest

from feedlens.llm import exact_search
from feedlens.llm.exact_search import top_k
from feedlens.llm.url_rules import judge_urls

VECTORS = "vec_id long, embedding array<float>, rank string"


def brute_force(queries, vectors, k):
    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v)

    whole = lambda v: [int(np.floor(256 * float(np.float32(x)))) for x in v]
    rows = [(i, whole(v)) for i, v, *_ in vectors if i is not None and usable(v)]
    out = []
    for q, v in {i: whole(v) for i, v, *_ in queries if usable(v)}.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(exact_search, "VECTOR_GROUP", 40)


def test_search_finds_the_best_of_all_vectors(spark, small_groups):
    random.seed(3)
    rows = [(i, [random.uniform(-1, 1) for _ in range(4)], "x") for i in range(300)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5], "x") for i in range(60)]  # ties
    rows += [(2000, None, "x"), (2001, [0.1, None, 0.2, 0.3], "x"), (2002, [float("nan")] * 4, "x"),
             (2003, [float("inf")] * 4, "x"), (2004, [], "x"), (None, [1.0] * 4, "x"), (5, rows[5][1], "x"),
             (2005, [1.0, 2.0], "x"), (2006, [3.0, 1.0], None)]
    queries = [r for r in rows if r[0] is not None and r[0] % 10 == 0 or r[0] == 2005]
    got = top_k(spark.createDataFrame(queries, VECTORS), spark.createDataFrame(rows, VECTORS), 5, parallelism=4)
    assert sorted(map(tuple, got.collect())) == brute_force(queries, rows, 5)


def test_search_in_few_or_no_vectors(spark):
    rows = [(1, [1.0], ""), (2, [2.0], ""), (3, [1e30], ""), (4, [-3.0], "")]
    df = spark.createDataFrame(rows, VECTORS)
    got = top_k(df.where("vec_id = 1"), df, 5, parallelism=2).collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 3), (2, 2), (3, 4)]
    assert got[0].score == 2**63 - 1
    assert top_k(df, df.limit(0), 5, parallelism=2).count() == 0
    assert top_k(df.limit(0), df, 5, parallelism=2).count() == 0


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/", "block"),
         ("a.example.net", "/", "allow"), ("org", "/fr/", "allow"), ("shop.org", "/fr/x", "block"), (None, "/", "block")]


def expected_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
    fitting = [
        (len(h + p), len(h), h + p, v)
        for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return host, path, *(max(fitting)[2:] if fitting else (None, "allow"))


def test_urls_take_the_longest_rule(spark):
    hosts = ["net", "NET", "example.net", "b.Example.net", "a.example.net", "x.a.example.net", "xexample.net", "org",
             "shop.org", "my.shop.org", "com", "example.net:80", "", "net.com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/1?x=/fr/", "/fr/xy#a", "?q=://net/", "/é")]
    urls += [None, "", "no address", "://net/", "x" * 100_000, urls[1], urls[1]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    found = {r.page_id: tuple(r)[2:] for r in got.collect()}
    assert found == {i: expected_verdict(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
