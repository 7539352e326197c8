"""Streams whose result depends on ratings that arrived in other batches.

Each batch is stored under its batch id, in stretches of time, and a batch reads back only
the stretches that its own rows can touch. So the memory of a stream is an ordinary table:
a stop loses nothing, a batch that runs again sees the same earlier batches and replaces
its own rows, and what no new row can reach is no longer read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.asof import latest_elsewhere
from feedlens.operators.relational import tasks_for
from feedlens.plans.activity import SESSION_GAP_SECONDS, sessions_with
from feedlens.sources.stored import read_if_present, read_stored
from feedlens.streaming.jobs import BATCH_COLUMN

RATING_COLUMNS = "user_id bigint, movie_id bigint, rating double, ts bigint, shard int, arrived_at timestamp"
_NAMES = [field.split()[0] for field in RATING_COLUMNS.split(", ")]
PART_COLUMNS = (
    "user_id bigint, session_start bigint, session_end bigint, n bigint, movies array<bigint>, last_arrived_at timestamp"
)
# Seconds in a stretch of stored rows: four weeks.
STRETCH_SECONDS = 28 * 86_400
WEEK_SECONDS = 7 * 86_400


def _start(rows: DataFrame, sink, checkpoint: str) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def _store(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows by their `stretch`, in place of what an earlier try wrote."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .hint("rebalance", "stretch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, "stretch")
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, batch_id: int, stretches: list[int]) -> DataFrame | None:
    """The rows that earlier batches stored in these stretches."""
    stored = read_if_present(spark, path)
    if stored is None:
        return None
    return stored.where((F.col(BATCH_COLUMN) < batch_id) & F.col("stretch").isin(stretches))


def _stretch(seconds: Column) -> Column:
    return F.floor(seconds / STRETCH_SECONDS).cast("int")


def _touched(rows: DataFrame, before: int, after: int) -> list[int]:
    """The stretches from `before` seconds before to `after` seconds after any of the rows (second)."""
    near = F.sequence(_stretch(F.col("second") - before), _stretch(F.col("second") + after))
    return [r.stretch for r in rows.select(F.explode(near).alias("stretch")).distinct().collect()]


# ---------------------------------------------------------------- repeated deliveries


def start_without_repeats(
    ratings: DataFrame, target: str, checkpoint: str, within: int = WEEK_SECONDS
) -> StreamingQuery:
    """Pass on each rating of the stream once, without deliveries repeated `within` seconds.

    Rows deliver the same rating if all columns but arrived_at are equal, NULLs too. One is
    dropped if another arrived at most `within` seconds before it, whether that was itself
    kept or not; of those that arrived together, one stays. Batches must come in the order
    of arrival; within a batch the order doesn't matter. Ratings that arrived longer ago
    than `within` are not read again.
    """
    same = ["user_id", "movie_id", "rating", "ts", "shard"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*_NAMES).distinct().withColumn("new", F.lit(True))
        new = new.withColumn("stretch", _stretch(F.unix_seconds("arrived_at")))
        seen = _earlier(batch.sparkSession, target, batch_id, _touched(batch.select(F.unix_seconds("arrived_at").alias("second")), within, 0))
        if seen is not None:
            new = new.unionByName(seen.select(*_NAMES, F.lit(False).alias("new"), "stretch"))
        before = F.lag(F.unix_micros("arrived_at")).over(Window.partitionBy(*same).orderBy("arrived_at", "new"))
        first = F.coalesce(F.unix_micros("arrived_at") - before > within * 1_000_000, F.lit(True))
        _store(new.withColumn("passed", first).where("new").drop("new"), target, batch_id)

    return _start(ratings, sink, checkpoint)


def read_without_repeats(spark: SparkSession, target: str) -> DataFrame:
    """The ratings that were passed on, with all columns as delivered."""
    return read_stored(spark, target, f"{RATING_COLUMNS}, passed boolean").where("passed").drop("passed")


# ---------------------------------------------------------------- live sessions


def start_live_sessions(ratings: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Reduce each batch of ratings to parts of sessions, which `read_live_sessions` joins.

    A part is what one batch adds to a session. It is written once and never changed, so a
    rating may come as late as it likes, and no batch rewrites the sessions of others.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals = [
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("n"),
            F.collect_set("movie_id").alias("movies"),
            F.max("arrived_at").alias("last_arrived_at"),
        ]
        parts = sessions_with(batch, "arrived_at", totals=totals)
        _store(parts.withColumn("stretch", _stretch(F.col("session_start"))), target, batch_id)

    return _start(ratings, sink, checkpoint)


def read_live_sessions(spark: SparkSession, target: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """user_id, session_start, session_end, n, n_movies, last_arrived_at of all sessions so far.

    Parts at most `gap` seconds apart are one session, so a late rating extends a session or
    joins two. A user has few parts beside the ratings in them, as parts of one batch lie
    more than `gap` seconds apart.
    """
    parts = read_stored(spark, target, PART_COLUMNS)
    parts = parts.repartition(tasks_for(parts), "user_id")
    timeline = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") - ended > gap, F.lit(True)).cast("int")
    marked = parts.withColumn("begins", begins).withColumn("session", F.sum("begins").over(timeline.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n").alias("n"),
        F.size(F.array_distinct(F.flatten(F.collect_list("movies")))).cast("bigint").alias("n_movies"),
        F.max("last_arrived_at").alias("last_arrived_at"),
    ).drop("session")


# ---------------------------------------------------------------- changes of source


def _followed(points: DataFrame, within: int) -> DataFrame:
    """The points (user_id, ts, shard) after which the user rates in another shard, 1 to `within` seconds later."""
    backwards = points.select("user_id", (-F.col("ts")).alias("back"), "shard", F.lit(0).alias("value"))
    found = latest_elsewhere(backwards, "user_id", "back", "shard", "value", within, same_time=False)
    return found.where("other_ts IS NOT NULL").select("user_id", (-F.col("back")).alias("ts"), "shard").distinct()


def start_source_switches(
    ratings: DataFrame, received: str, target: str, checkpoint: str, within: int = 3600
) -> StreamingQuery:
    """Write each rating after which its user goes on in another shard `within` seconds.

    A rating is written once, in the first batch that shows it: its own, or the one that
    brings the rating after it. All ratings with a time are kept in `received`; a batch
    reads those of its own users from the stretches that its times touch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*_NAMES).where("ts IS NOT NULL").withColumn("stretch", _stretch(F.col("ts")))
        _store(rows, received, batch_id)
        stored = read_if_present(batch.sparkSession, received)
        if stored is None:
            return
        new = stored.where(F.col(BATCH_COLUMN) == batch_id)
        same = ["user_id", "ts", "shard"]
        points = new.select(*same).repartition(tasks_for(new), *same).distinct()
        old = _earlier(batch.sparkSession, received, batch_id, _touched(new.select(F.col("ts").alias("second")), within, within))
        old = old.join(new.select("user_id").distinct(), "user_id", "left_semi").select(*new.columns)
        old_points = old.select("user_id", "ts", "shard").distinct()
        now = _followed(points.union(old_points).distinct(), within)
        shown = old.join(now.join(_followed(old_points, within), same, "left_anti"), same, "left_semi")
        found = new.join(now, same, "left_semi").unionByName(shown.select(*new.columns))
        _store(found.drop(BATCH_COLUMN), target, batch_id)

    return _start(ratings, sink, checkpoint)


def read_source_switches(spark: SparkSession, target: str) -> DataFrame:
    """The ratings found so far, with all columns as delivered."""
    return read_stored(spark, target, RATING_COLUMNS)
