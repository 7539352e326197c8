"""Bounded-memory summaries: heavy hitters with Misra-Gries counters.

Each task keeps at most `k` counters while it streams its partition in Arrow
batches; every batch is counted exactly and merged into the counters, and when
more than `k` words are held, the (k+1)-th largest count is subtracted from all
and non-positive counters are dropped. A counter then under-counts its word by
at most n_p / (k + 1), where n_p is the task's token count. Summing the
per-task counters with a group-by gives estimates that under-count by at most
N / (k + 1) over all N tokens; the merged table has at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters kept per task by the heavy-hitter summary.
HEAVY_HITTER_COUNTERS = 2000
_TOTAL_MARK = "\x00total"


def _misra_gries(k: int, column: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch[column].dropna()
            total += len(words)
            counters = counters.add(words.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"word": counters.index.astype(str), "c": counters.values})
        yield pd.concat(
            [out, pd.DataFrame({"word": [_TOTAL_MARK], "c": [total]})], ignore_index=True
        )

    return summarise


def heavy_hitters(
    tokens: DataFrame,
    column: str = "word",
    support: float = 0.01,
    k: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """word, est_freq for the words whose estimated count is at least 0.75 * support * N.

    With the error bound e = 1 / (k + 1) <= support / 4, every word with a true
    count of at least support * N has an estimate of at least (support - e) * N
    and is reported; a word below support / 2 * N is never reported, since
    estimates never exceed true counts. The merged counters are checkpointed,
    so the session's checkpoint directory must be set.
    """
    if 1.0 / (k + 1) >= support / 4:
        raise ValueError("k too small for the requested support")
    summaries = tokens.select(column).mapInPandas(
        _misra_gries(k, column), schema="word string, c long"
    )
    # The merged counters (at most k rows per task) are checkpointed, so reading
    # the token total does not stream every token through the counters again.
    merged = summaries.groupBy("word").agg(F.sum("c").alias("est_freq")).checkpoint()
    n_total = merged.where(F.col("word") == _TOTAL_MARK).select("est_freq").scalar()
    return merged.where(
        (F.col("word") != _TOTAL_MARK) & (F.col("est_freq") >= 0.75 * support * n_total)
    ).select("word", F.col("est_freq").cast("bigint"))
