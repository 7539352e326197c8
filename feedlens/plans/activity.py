"""Per-key timelines over the rating facts: running means, gaps between ratings, sessions.

A movie or user with few enough ratings for one task is scanned by a plain window. One
that holds a large share of them is spread over many tasks by the bucketed two-level
scans of `feedlens.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ordered import (
    BUCKET_COLUMN,
    BUCKET_SECONDS,
    last_marked,
    previous_value,
    running_sums,
    scan_keys,
    with_bucket,
)
from feedlens.operators.relational import tasks_for

# Inactivity (seconds) that ends a rating session.
SESSION_GAP_SECONDS = 1800


def running_movie_mean(ratings: DataFrame, width: int = BUCKET_SECONDS) -> DataFrame:
    """user_id, movie_id, ts, rating, running_n, running_avg for each rating with rating and ts.

    running_n counts the movie's ratings with ts up to this one (ties included);
    running_avg is their mean.
    """
    r = ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "movie_id", "ts", "rating"
    )
    so_far = Window.partitionBy("movie_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = scan_keys(
        r,
        "movie_id",
        lambda some: some.select(
            "*", F.count(F.lit(1)).over(so_far).alias("running_n"), F.sum("rating").over(so_far).alias("running_rating")
        ),
        lambda some: running_sums(some, "movie_id", "ts", ["rating"], width),
    )
    return out.select(
        "user_id",
        "movie_id",
        "ts",
        "rating",
        F.col("running_n").cast("bigint").alias("running_n"),
        (F.col("running_rating") / F.col("running_n")).alias("running_avg"),
    )


def user_rating_gaps(ratings: DataFrame, width: int = BUCKET_SECONDS) -> DataFrame:
    """user_id, movie_id, ts, gap_seconds since the user's previous rating (0 for equal times)."""
    r = ratings.where(F.col("ts").isNotNull()).select("user_id", "movie_id", "ts")
    return scan_keys(r, "user_id", _gaps, lambda some: _spread_gaps(some, width))


def _gaps(r: DataFrame) -> DataFrame:
    timeline = Window.partitionBy("user_id").orderBy("ts")
    before, after = F.lag("ts").over(timeline), F.lead("ts").over(timeline)
    near = r.select("*", before.alias("before"), after.alias("after"))
    gap = F.when(F.col("after") == F.col("ts"), F.lit(0).cast("bigint")).otherwise(F.col("ts") - F.col("before"))
    return near.select("user_id", "movie_id", "ts", gap.alias("gap_seconds"))


def _spread_gaps(ratings: DataFrame, width: int) -> DataFrame:
    """The gaps of users with very many ratings.

    The gap only depends on the user's distinct times and how many rows share
    a time, so it is computed on (user_id, ts) counts and joined back. The facts
    are shuffled once by (user, time bucket); the counts, the scan and the join
    back all reuse that partitioning.
    """
    r = with_bucket(ratings, "user_id", "ts", width)
    per_time = r.groupBy("user_id", BUCKET_COLUMN, "ts").agg(F.count(F.lit(1)).alias("c"))
    prev = previous_value(per_time, "user_id", "ts", width, keep_bucket=True)
    gaps = prev.select(
        "user_id",
        BUCKET_COLUMN,
        "ts",
        F.when(F.col("c") >= 2, F.lit(0).cast("bigint"))
        .otherwise(F.col("ts") - F.col("prev_ts"))
        .alias("gap_seconds"),
    )
    joined = r.join(gaps, ["user_id", BUCKET_COLUMN, "ts"])
    return joined.select("user_id", "movie_id", "ts", "gap_seconds")


def sessions_with(
    ratings: DataFrame, *more: str, totals: Sequence[Column], gap: int = SESSION_GAP_SECONDS, width: int = BUCKET_SECONDS
) -> DataFrame:
    """user_id, session_start and `totals` over the ratings of each session.

    A session starts at a time more than `gap` seconds after the user's previous
    rating time. Rows with equal times always share a session. `totals` may use
    movie_id, ts and the columns `more`.
    """
    r = ratings.where(F.col("ts").isNotNull()).select("user_id", "movie_id", "ts", *more)

    def spread(some: DataFrame) -> DataFrame:
        rows = _spread_sessions(some, gap, width)
        return rows.repartition(tasks_for(some), "user_id", "session_start").groupBy("user_id", "session_start").agg(*totals)

    return scan_keys(r, "user_id", lambda some: _with_session(some, gap).groupBy("user_id", "session_start").agg(*totals), spread)


def _with_session(r: DataFrame, gap: int) -> DataFrame:
    timeline = Window.partitionBy("user_id").orderBy("ts")
    starts = F.coalesce(F.col("ts") - F.lag("ts").over(timeline) > gap, F.lit(True))
    so_far = timeline.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = r.withColumn("start", F.when(starts, F.col("ts")))
    return marked.withColumn("session_start", F.max("start").over(so_far)).drop("start")


def _spread_sessions(ratings: DataFrame, gap: int, width: int) -> DataFrame:
    """The ratings of users with very many of them, with session_start."""
    r = with_bucket(ratings, "user_id", "ts", width)
    times = r.select("user_id", BUCKET_COLUMN, "ts").distinct()
    prev = previous_value(times, "user_id", "ts", width, keep_bucket=True)
    starts = prev.withColumn(
        "is_start", F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap)
    ).drop("prev_ts")
    sessions = last_marked(starts, "user_id", "ts", "is_start", width, keep_bucket=True).select(
        "user_id", BUCKET_COLUMN, "ts", F.col("marked_ts").alias("session_start")
    )
    return r.join(sessions, ["user_id", BUCKET_COLUMN, "ts"]).drop(BUCKET_COLUMN)


def user_sessions(
    ratings: DataFrame, gap: int = SESSION_GAP_SECONDS, width: int = BUCKET_SECONDS
) -> DataFrame:
    """user_id, session_start, session_end, n, n_movies per session of one user."""
    totals = [
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n"), F.countDistinct("movie_id").alias("n_movies")
    ]
    return sessions_with(ratings, totals=totals, gap=gap, width=width)


DAY_SECONDS = 86_400


def peak_open_sessions(sessions: DataFrame, tasks: int | None = None) -> DataFrame:
    """day (UTC), n_sessions, peak, peak_at of `sessions` (session_start, session_end).

    A session is open in every second from its start to its end. `n_sessions` counts those
    open at some time of the day, `peak` is the most in one second, `peak_at` the first such
    second. A session counts on each day that it touches: it adds one when it starts, or at
    midnight, and takes one away after its end. These changes are dealt over `tasks` by their
    hour and swept within it, and a day is put together from its hours.
    """
    first, last = (F.floor(F.col(c) / DAY_SECONDS) for c in ("session_start", "session_end"))
    by_day = sessions.select("session_start", "session_end", F.explode(F.sequence(first, last)).alias("day"))
    midnight = F.col("day") * DAY_SECONDS
    opened = F.struct(F.greatest("session_start", midnight).alias("at"), F.lit(1).alias("change"))
    closed = F.struct((F.col("session_end") + 1).alias("at"), F.lit(-1).alias("change"))
    # An end at or after the next midnight changes nothing on this day.
    ends_today = F.col("session_end") + 1 < midnight + DAY_SECONDS
    changes = by_day.select(F.inline(F.when(ends_today, F.array(opened, closed)).otherwise(F.array(opened))))
    changes = changes.withColumn("hour", F.floor(F.col("at") / 3600))
    dealt = changes.repartition(tasks, "hour") if tasks else changes.repartition("hour")
    by_second = dealt.groupBy("hour", "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened"))
    until = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_peak = F.min(F.struct((-F.col("open")).alias("negative"), "at"))
    by_hour = by_second.withColumn("open", F.sum("change").over(until)).groupBy("hour").agg(
        F.sum("change").alias("change"), F.sum("opened").alias("opened"), first_peak.alias("top")
    ).withColumn("day", F.floor(F.col("hour") / 24))
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    hours = by_hour.select("day", "opened", (open_before - F.col("top.negative")).alias("open"), F.col("top.at").alias("at"))
    swept = hours.groupBy("day").agg(F.sum("opened").alias("n_sessions"), first_peak.alias("top"))
    return swept.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "n_sessions",
        (-F.col("top.negative")).alias("peak"),
        F.col("top.at").alias("peak_at"),
    )
