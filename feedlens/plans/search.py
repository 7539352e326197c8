"""Keyword search over review texts, from an inverted index that is stored once.

The index lists, for each term, the reviews that hold it with all that a score needs. It is
stored by groups of terms, so a search reads only the groups of its own terms. Scores are
BM25: rare terms count more, repeats count less each time, long reviews need more of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.relational import top_k_per_group
from feedlens.sources.stored import read_stored

# What a term is made of, as the inside of a character class: ASCII letters and digits, and
# the block that holds the Vietnamese letters.
TERM_CHARACTERS = r"a-z0-9\x{E0}-\x{1EF9}"
# Groups of terms in a stored index.
TERM_GROUPS = 64
# How soon repeats of a term stop to count, and how much a review's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_POSTINGS = "term string, id bigint, document bigint, tf bigint, length bigint, term_group int"


def _terms(text: Column, characters: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"([{characters}]+)"))


def _group(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_GROUPS)).cast("int")


def build_index(reviews: DataFrame, path: str, characters: str = TERM_CHARACTERS) -> None:
    """Store the index of all distinct (id, review) at `path`, replacing an earlier one.

    Rows without id or text, and reviews without a term, are left out.
    """
    texts = reviews.select("id", "review").where("id IS NOT NULL AND review IS NOT NULL").distinct()
    split = texts.select("id", F.xxhash64("id", "review").alias("document"), _terms(F.col("review"), characters).alias("terms"))
    words = split.select("id", "document", F.size("terms").cast("bigint").alias("length"), F.explode("terms").alias("term"))
    postings = words.groupBy("term", "id", "document", "length").agg(F.count(F.lit(1)).alias("tf"))
    grouped = postings.withColumn("term_group", _group(F.col("term"))).hint("rebalance", "term_group")
    grouped.write.mode("overwrite").partitionBy("term_group").parquet(f"{path}/postings")
    lengths = split.where(F.size("terms") > 0).agg(F.count(F.lit(1)).alias("documents"), F.avg(F.size("terms")).alias("mean_length"))
    lengths.write.mode("overwrite").parquet(f"{path}/totals")


def search(
    spark: SparkSession, path: str, queries: Sequence[str], k: int = 10, characters: str = TERM_CHARACTERS
) -> DataFrame:
    """query, rank, id, score: the `k` best reviews of the index at `path` for each query.

    A review needs one term of the query at least. Equal scores are ranked by id.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(_terms(F.col("query"), characters))).alias("term"))
    groups = [r.g for r in asked.select(_group(F.col("term")).alias("g")).distinct().collect()]
    postings = read_stored(spark, f"{path}/postings", _POSTINGS).where(F.col("term_group").isin(groups))
    # The queries are a list in the call, so their terms are few.
    found = postings.join(F.broadcast(asked.select("term").distinct()), "term", "left_semi")
    holding = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    totals = read_stored(spark, f"{path}/totals", "documents bigint, mean_length double")
    documents, mean_length = (F.lit(totals.select(c).scalar()) for c in ("documents", "mean_length"))
    rarity = F.log(1 + (documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    longer = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    weight = rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + longer)
    scored = found.join(F.broadcast(asked.join(holding, "term")), "term").groupBy("query", "document", "id").agg(
        F.round(F.sum(weight), 6).alias("score")
    )
    ranked = top_k_per_group(scored, ["query"], [F.desc("score"), F.asc("id"), F.asc("document")], k)
    return ranked.select("query", F.col("rank").cast("int"), "id", "score")
