"""Samples and folds that follow from a document's id, so a rerun draws the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, from 0: the CRC-32 of its id as text, modulo `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def bounded_sample(ids: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    """About `rows` rows of `ids`, or all if there are fewer, chosen by a hash of doc_id."""
    share = min(1.0, rows / max(1, ids.count()))
    return ids.where(_place(seed) < int(share * (1 << 30)))


def bounded_sample_by(group: str, ids: DataFrame, rows: int, least: int = 100, seed: int = 0) -> DataFrame:
    """About `rows` rows of `ids`, dealt evenly over the values of the column `group`.

    Small groups are taken whole and leave their part to the others. Each group gives
    about `least` rows or all it has, even if many groups then exceed `rows` together.
    Rows without a group are left out.
    """
    sizes = sorted((n, name) for name, n in ids.where(F.col(group).isNotNull()).groupBy(group).count().collect())
    shares, left = [], rows
    for i, (n, name) in enumerate(sizes):
        taken = min(n, max(least, left / (len(sizes) - i)))
        shares.append((name, int(taken / n * (1 << 30))))
        left -= taken
    below = ids.sparkSession.createDataFrame(shares, f"`{group}` string, _below long")
    return ids.join(F.broadcast(below), group).where(_place(seed) < F.col("_below")).select(ids.columns)


def _place(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30))
