"""Run result SQL on DuckDB and compare a DataFrame with it."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "ratings",
    "rating_lines",
    "movies",
    "users",
    "occupations",
    "reviews",
    "review_lines",
    "stopwords",
)


def duck_rows(sql: str, folder: str) -> tuple[list[tuple], list[str]]:
    """Run result SQL on DuckDB with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The DataFrame equals the SQL result as a bag of rows, doubles to 1e-9 relative."""
    got = [tuple(r) for r in df.collect()]
    want, cols = duck_rows(sql, folder)
    assert df.columns == cols
    assert len(got) == len(want)

    def key(r):
        return repr(tuple(_norm(x) for x in r))

    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert _close(g, w), (g, w)
