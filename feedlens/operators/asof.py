"""As-of join of one table with itself: the latest earlier row of the same key from another source.

Rows are first reduced to the points of each key's timeline: one for each time, with the
best value of two sources at most, since a row needs one that is not its own. Timelines are
cut into stretches as long as the tolerance. A match lies in a row's own stretch or in the
one before, so each stretch is scanned by itself, with a copy of its predecessor in front.
However many rows a key has, a scan sees no more points than two stretches have times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.relational import tasks_for


def _from_other(best: Column, source: str) -> Column:
    """The best value at a point that is not from `source`: (value, source), or NULL."""
    first, second = F.get(best, F.lit(0)), F.get(best, F.lit(1))
    return F.when(~first["source"].eqNullSafe(F.col(source)), first).otherwise(second)


def latest_elsewhere(
    df: DataFrame, key: str, ts: str, source: str, value: str, tolerance: int, same_time: bool = True
) -> DataFrame:
    """Add other_ts and other_value to each row of `df`: the key's latest row from another source.

    It lies at most `tolerance` before the row's own `ts`, an integer, and with `same_time`
    may have the same one. Of several rows with that time, the highest `value` counts. Both
    are NULL if there is none. Every row of `df` with a `ts` stays once.
    """
    rows = df.where(F.col(ts).isNotNull())
    n_tasks = tasks_for(rows)
    rows = rows.repartition(n_tasks, key, ts)
    per_source = rows.groupBy(key, ts, source).agg(F.max(value).alias("value"))
    best = F.sort_array(F.collect_list(F.struct("value", F.col(source).alias("source"))), asc=False)
    points = per_source.groupBy(key, ts).agg(F.slice(best, 1, 2).alias("_best"))

    stretch = F.floor(F.col(ts) / tolerance)
    copies = points.select("*", F.explode(F.array(stretch, stretch + 1)).alias("_stretch"))
    copies = copies.repartition(2 * n_tasks, key, "_stretch")
    timeline = Window.partitionBy(key, "_stretch").orderBy(ts)
    only = F.when(F.size("_best") == 1, F.struct(F.get("_best", F.lit(0))["source"].alias("s")))
    # A run is a row of points that have the same single source. The latest point with
    # another source is the one before the point's run.
    scanned = copies.withColumns({"_only": only, "_at": F.struct(F.col(ts).alias("ts"), "_best")})
    scanned = scanned.withColumns({"_previous": F.lag("_at").over(timeline), "_was": F.lag("_only").over(timeline)})
    begins = ~F.coalesce(F.col("_only") == F.col("_was"), F.lit(False))
    scanned = scanned.withColumn(
        "_before_run", F.last(F.when(begins, F.col("_previous")), ignorenulls=True).over(timeline.rowsBetween(Window.unboundedPreceding, 0))
    )
    scanned = scanned.withColumn("_earlier", F.lag("_before_run").over(timeline)).where(F.col("_stretch") == stretch)
    scanned = scanned.select(key, ts, "_best", "_previous", "_earlier").repartition(n_tasks, key, ts)
    found = rows.join(scanned, [key, ts])

    def match(at: Column, best: Column) -> Column:
        other = _from_other(best, source)
        near = other.isNotNull() & (F.col(ts) - at <= tolerance)
        return F.when(near, F.struct(at.alias("ts"), other["value"].alias("value")))

    options = [match(F.col(f"{p}.ts"), F.col(f"{p}._best")) for p in ("_previous", "_earlier")]
    if same_time:
        options.insert(0, match(F.col(ts), F.col("_best")))
    found = found.withColumn("_match", F.coalesce(*options))
    return found.select(*df.columns, F.col("_match.ts").alias("other_ts"), F.col("_match.value").alias("other_value"))
