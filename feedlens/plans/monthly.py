"""Rating months in UTC: who keeps rating, and how far late arrivals change published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import utc_date, utc_month
from feedlens.functions.time import SECONDS_PER_DAY


def rater_retention(ratings: DataFrame) -> DataFrame:
    """cohort, months_since, n_active, share: how many of a month's new raters still rate later.

    A user belongs to the UTC month of their first rating with a time. A user's months
    are a set of a few hundred values at most, so one pass per user finds both.
    """
    day = utc_date("ts")
    months = ratings.where(F.col("rating").isNotNull() & day.isNotNull()).groupBy("user_id").agg(
        F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months")
    )
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month")).groupBy(
        "first", (F.col("month") - F.col("first")).cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("n_active"))
    # Everyone is active in their first month.
    everyone = F.max("n_active").over(Window.partitionBy("first"))
    return active.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        "months_since",
        "n_active",
        (F.col("n_active") / everyone).alias("share"),
    )


def monthly_restatements(ratings: DataFrame) -> DataFrame:
    """month, n_first, avg_first, n_final, avg_final: figures at month end beside the final ones.

    A rating is in the first publication if it arrived before the UTC month of its time
    was over.
    """
    day = utc_date("ts")
    month_end = F.unix_date(F.add_months(F.trunc(day, "MM"), 1)) * F.lit(SECONDS_PER_DAY).cast("bigint")
    in_time = F.when(F.unix_seconds("arrived_at") < month_end, F.col("rating"))
    return ratings.where(F.col("rating").isNotNull() & day.isNotNull()).groupBy(utc_month("ts").alias("month")).agg(
        F.count(in_time).alias("n_first"),
        F.avg(in_time).alias("avg_first"),
        F.count("rating").alias("n_final"),
        F.avg("rating").alias("avg_final"),
    )
