"""Reusable relational operators: lookups, mergeable statistics and rankings.

Design rules that hold for every operator here:

* aggregate before joining wherever the grouping allows it, so a join sees one
  row per key instead of one per fact; map-side partial aggregation also absorbs
  hot keys (one movie can hold a tenth of all ratings);
* means are carried as mergeable (sum, count) pairs and divided at the end;
* a side is hinted for broadcast only after a bounded row count proves it small;
  otherwise Catalyst's size estimate and adaptive execution choose the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a large table that one task groups, sorts or joins at a time.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """Number of tasks that deals the rows of `df` evenly, about `ROWS_PER_TASK` to each at most.

    Partitions that the session sizes by their compressed bytes, or a fixed number of them,
    hold more rows the larger a table is, and a task's memory grows with its rows.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)


def sum_count(
    df: DataFrame, keys: Sequence[str | Column], value: str = "rating"
) -> DataFrame:
    """Per key: `s`, the sum of `value`, and `n`, its non-NULL count (mergeable)."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias("s"), F.count(value).alias("n")
    )


def merge_sum_count(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Re-aggregate (s, n) pairs to coarser keys."""
    return df.groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))


def mean_of(s: str = "s", n: str = "n") -> Column:
    """Mean from a (sum, count) pair; NULL for an empty group."""
    return F.when(F.col(n) > 0, F.col(s) / F.col(n))


def rating_stats(
    df: DataFrame, keys: Sequence[str | Column], value: str = "rating"
) -> DataFrame:
    """Mean (`avg_rating`) and count (`n`) of `value` per key."""
    return df.groupBy(*keys).agg(
        F.avg(value).alias("avg_rating"), F.count(value).alias("n")
    )


def count_by(df: DataFrame, keys: Sequence[str | Column], counted: str = "id") -> DataFrame:
    """Rows per key counting only non-NULL `counted` values, as `total`."""
    return df.groupBy(*keys).agg(F.count(counted).alias("total"))


def lookup(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Enrich facts with the columns of a dimension that is unique per `key`.

    `how` is "inner" (facts without a dimension row are dropped) or "left" (they
    are kept with NULL attributes). Chaining calls walks a snowflake, such as
    rating -> user -> occupation.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup joins are inner or left")
    return fact.join(dim, key, how)


def segment_stats(
    df: DataFrame,
    keys: Sequence[str],
    segment: str,
    values: Sequence[str],
    value: str = "rating",
    fill: float | None = None,
) -> DataFrame:
    """Wide table: per key, `<v>_avg` and `<v>_n` of `value` for each segment value v.

    One aggregation with conditional aggregates (a single shuffle), instead of a
    pivot that first scans for the segment values. An empty cell has count 0 and
    mean `fill` (NULL by default).
    """
    cols = []
    for v in values:
        hit = F.when(F.col(segment) == v, F.col(value))
        avg = F.avg(hit)
        cols.append((F.coalesce(avg, F.lit(fill)) if fill is not None else avg).alias(f"{v}_avg"))
        cols.append(F.count(hit).alias(f"{v}_n"))
    return df.groupBy(*keys).agg(*cols)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most `k` rows per group by `order`; ties are cut by the order itself.

    Filtering directly on `row_number` lets Spark insert a group limit before the
    shuffle, so each task keeps at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row by `order` (0 or 1 row); planned as a bounded top-1."""
    return df.orderBy(*order).limit(1)


def union_all(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
