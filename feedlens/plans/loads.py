"""Compare deliveries of a table, and keep small daily summaries of one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import utc_date

# Registers of a daily summary, as a power of two: 8 KB at most, and a standard error near 1 %.
SUMMARY_REGISTERS = 13


def load_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row with other numbers of copies in `old` and `new`: the row, old_copies, new_copies.

    Both have the same columns, in any order. NULLs count as equal. A corrected row shows
    twice, once with its old and once with its new values. Each task counts its rows'
    copies before they are shuffled, so many copies of one row cost no more than a few.
    """
    columns = new.columns
    both = new.withColumns({"old": F.lit(0), "new": F.lit(1)}).unionByName(old.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")))
    counted = both.groupBy(*columns).agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies"))
    return counted.where("old_copies != new_copies")


def daily_raters(ratings: DataFrame) -> DataFrame:
    """day (UTC), raters: a summary of fixed size of the users who rated on each day."""
    timed = ratings.where(F.col("ts").isNotNull())
    return timed.groupBy(utc_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", SUMMARY_REGISTERS).alias("raters"))


def active_raters(summaries: DataFrame, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """day and raters_<n>d for each of `periods`: about how many users rated in the n days up to it.

    Reads only `summaries`, as `daily_raters` makes them. One row for each of their days.
    """
    days_later = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("later")
    spread = summaries.select("day", "raters", days_later)
    spread = spread.select(F.date_add("day", F.col("later")).alias("day"), "later", "raters")
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < n, F.col("raters")))).alias(f"raters_{n}d") for n in periods
    ]
    # Only days that have a summary of their own are listed.
    listed = F.max(F.col("later") == 0).alias("listed")
    return spread.groupBy("day").agg(*counts, listed).where("listed").drop("listed")
