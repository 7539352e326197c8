"""Structured Streaming jobs over landing folders of rating files.

Every query keeps its progress in a checkpoint location, so a stopped job
restarts where it left off. Sinks are written from `foreachBatch` in ways that
make a replayed micro-batch harmless:

* append-style outputs are partitioned by micro-batch id and replaced per
  batch, so replaying batch N rewrites exactly batch N's files;
* aggregate outputs are either rewritten whole (complete mode, small results)
  or upserted into the month partitions a micro-batch touches (update mode),
  with the checkpointed state holding the running totals.

`run_to_end` drives a query with the available-now trigger: it consumes what
has landed, commits, and stops, which is how a scheduled job runs a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.sources.stored import read_if_present, read_stored
from feedlens.functions import utc_date, utc_year
from feedlens.sources.rating_lines import classify_strict, quarantine, valid_ratings

BATCH_COLUMN = "batch_id"
LOADED_COLUMNS = "shard string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"


def table_stream(
    spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of `folder` whose names match `pattern`, in landing order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


# ---------------------------------------------------------------- ingest


def start_rating_ingest(
    lines: DataFrame, target: str, quarantine_path: str, checkpoint: str
) -> StreamingQuery:
    """Start ingesting a stream of raw rating lines into a typed table and a quarantine.

    Each micro-batch is parsed strictly; valid rows of `ratings_*` files go to
    `target`, rejected lines with their reason to `quarantine_path`.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = classify_strict(batch).persist()
        _write_batch(valid_ratings(classified), target, batch_id)
        _write_batch(quarantine(classified), quarantine_path, batch_id)
        classified.unpersist()

    return (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The typed ratings table written by the ingest stream (empty before the first batch)."""
    return read_stored(spark, target, LOADED_COLUMNS)


# ---------------------------------------------------------------- aggregates


def start_yearly_ratings(ratings: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep year, s, n totals of a ratings stream; the small result is rewritten each batch."""
    totals = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy(utc_year("ts").alias("year"))
        .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_yearly_ratings(spark: SparkSession, target: str) -> DataFrame:
    """year, avg_rating, n from the streamed totals."""
    t = read_stored(spark, target, "year int, s double, n bigint")
    return t.select("year", (F.col("s") / F.col("n")).alias("avg_rating"), F.col("n").cast("bigint"))


def upsert_partitions(
    batch: DataFrame, target: str, keys: list[str], partition: str
) -> None:
    """Replace `keys` rows of `batch` in the partitions of `target` it touches.

    Rows of the touched partitions that the batch does not update are kept; the
    merged rows are checkpointed before the write, so the write never reads the
    files it replaces. Untouched partitions are left as they are.
    """
    spark = batch.sparkSession
    merged = batch
    existing = read_if_present(spark, target)
    if existing is not None:
        touched = batch.select(partition).distinct()
        kept = existing.select(*batch.columns).join(touched, partition, "left_semi").join(
            batch.select(*keys), keys, "left_anti"
        )
        merged = kept.unionByName(batch)
    (
        merged.checkpoint()
        .repartition(partition, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(target)
    )


def start_daily_movie_counts(ratings: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep per (UTC day, movie) rating sums and counts, upserted by month partition.

    No watermark: late rows still update their day, as the totals must include
    them; the state grows with the number of (day, movie) groups.
    """
    totals = (
        ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("day"), "movie_id")
        .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        by_month = batch.withColumn("month", F.trunc("day", "month"))
        upsert_partitions(by_month, target, ["day", "movie_id"], "month")

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_movie_counts(spark: SparkSession, target: str) -> DataFrame:
    """day, movie_id, n, avg_rating from the streamed totals."""
    t = read_stored(spark, target, "day date, movie_id bigint, s double, n bigint")
    return t.select(
        F.col("day").cast("date"),
        "movie_id",
        F.col("n").cast("bigint"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
    )


# Watermark delay and window of the late-rating counts.
WATERMARK_DELAY = "1 day"
LATE_SECONDS = 86_400
COUNT_WINDOW = "1 hour"


def start_watermarked_hourly_counts(
    ratings: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Count ratings per hour of event time, without those that arrive too late.

    A rating is too late if its hour had ended a day or more before it arrived. That
    depends on the rating alone, so the counts are the same however the input is
    split into files. The watermark trails the latest event time by the same day; it
    tells when an hour is complete and can be emitted, and drops nothing further as
    long as files land in the order of arrival.
    """
    hour_end = (F.floor(F.col("ts") / 3600) + 1) * 3600
    in_time = F.unix_micros("arrived_at") < (hour_end + LATE_SECONDS) * 1_000_000
    events = ratings.where(F.col("ts").isNotNull() & F.coalesce(in_time, F.lit(True))).select(
        F.timestamp_seconds("ts").alias("event_time")
    )
    counts = (
        events.withWatermark("event_time", WATERMARK_DELAY)
        .groupBy(F.window("event_time", COUNT_WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.unix_seconds(F.col("w.start")).alias("hour_start_ts"),
            F.col("w.start").alias("hour_start"),
            "n",
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, target, batch_id)

    return (
        counts.writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """hour_start_ts (epoch seconds), hour_start, n of the emitted hourly counts."""
    return read_stored(spark, target, "hour_start_ts bigint, hour_start timestamp, n bigint")
