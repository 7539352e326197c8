"""Parsers against a plain-Python statement of their rules, on generated raw lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.sources import classify_strict, parse_lenient

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _strip(s: str) -> str:
    return s.strip("".join(chr(c) for c in range(0x21)))


def _int(s: str):
    if INT.fullmatch(s):
        v = int(s)
        if -(2**63) <= v < 2**63:
            return v
    return None


def lenient(line: str):
    f = [_strip(x) for x in line.split(",")]
    if len(f) < 3 or not DEC.fullmatch(f[2]):
        return None
    u, m = _int(f[0]), _int(f[1])
    if u is None or m is None:
        return None
    return (u, m, float(f[2]))


def strict_reason(line: str):
    if _strip(line) == "":
        return "empty"
    f = re.sub(",+$", "", line).split(",")
    if len(f) < 4:
        return "too_few_fields"
    u, m, r, t = (_strip(x) for x in f[:4])
    if _int(u) is None:
        return "bad_user_id"
    if _int(m) is None:
        return "bad_movie_id"
    if not DEC.fullmatch(r):
        return "bad_rating"
    if _int(t) is None:
        return "bad_ts"
    return None


# Pieces that real rating files contain or misuse; lines are made up from them.
PIECES = st.sampled_from(
    ["0", "7", "12", "007", "4.5", "3.", ".5", "-1", "+2", "NaN", "abc", "four", " ", "\t", "\r", ",", ",,", "1e5", "99999999999999999999", "x"]
)
LINES = st.lists(PIECES, min_size=0, max_size=9).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINES, min_size=1, max_size=40))
def test_parsers_follow_their_rules(spark, lines):
    rows = [("ratings_1.txt", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "shard string, line_no bigint, line string")
    got = {r.line_no: (r.user_id, r.movie_id, r.rating) for r in parse_lenient(df).collect()}
    want = {i + 1: lenient(line) for i, line in enumerate(lines) if lenient(line) is not None}
    assert got == want
    reasons = {r.line_no: r.reason for r in classify_strict(df).collect()}
    assert reasons == {i + 1: strict_reason(line) for i, line in enumerate(lines)}


def python_tokens(text: str) -> list[str]:
    kept = re.sub(r"[^a-zà-ỹ \t\n\x0b\f\r]", "", text.lower())
    return [w for w in re.split(r"[ \t\n\x0b\f\r]+", kept) if w]


# Made-up review text: mixed-case Vietnamese and ASCII letters, digits, punctuation,
# emoji and ASCII whitespace.
TEXT = st.text(
    alphabet=st.sampled_from(list("aBcĐđẸẹƯưỜờÀàỹ xyz,.!-\"5*\t\n\r") + ["😀", "日", "Ω"]),
    max_size=40,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_review_tokens_follow_their_rules(spark, texts):
    from feedlens.plans.reviews import tokens

    rows = [(i, t, "C", "A", "positive") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, review string, category string, aspect string, sentiment string")
    got = sorted((r.id, r.word) for r in tokens(df, None).collect())
    want = sorted((i, w) for i, t in enumerate(texts) for w in python_tokens(t))
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=0, max_value=60), min_size=50, max_size=600),
    st.integers(min_value=1, max_value=5),
)
def test_heavy_hitter_estimates_stay_within_their_bound(spark, draws, parts):
    from collections import Counter

    from feedlens.operators.sketches import heavy_hitters

    # Made-up skewed word stream: small numbers are frequent, large ones rare.
    words = [f"w{min(d, d % 7)}" if d % 3 else f"w{d}" for d in draws]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(parts)
    k, support = 40, 0.1
    got = {r.word: r.est_freq for r in heavy_hitters(df, "word", support=support, k=k).collect()}
    true = Counter(words)
    n = len(words)
    for w, est in got.items():
        assert true[w] - n / (k + 1) <= est <= true[w]
    assert all(w in got for w, c in true.items() if c >= support * n)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 6), st.text(alphabet="abc", max_size=3)), min_size=1, max_size=40))
def test_latest_rows_keep_each_ids_last_line(spark, rows):
    from feedlens.sources import latest_rows

    # Made-up dimension lines: the list position is the line number.
    data = [(k, v, i + 1) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, v string, line_no long")
    want = {}
    for k, v, line in data:
        want[k] = (v, line)
    got = {r.id: (r.v, r.line_no) for r in latest_rows(df, "id").collect()}
    assert got == want
