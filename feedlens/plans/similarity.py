"""Near-duplicate reviews by MinHash and locality-sensitive hashing.

Steps, all DataFrame operations:

1. each id's distinct word set (all its texts combined, stopwords kept);
2. ids with identical word sets collapse to one representative (their pairs all
   have Jaccard 1), so repeated texts do not crowd the hash buckets;
3. each representative's words are put in `ORDERS` random orders by their hashes, and
   the first words of two neighbouring orders, or the last ones, make a key;
4. representatives sharing any key meet in an equi-join, which only passes on those
   that can still be similar enough by their sizes and parity bits; the exact Jaccard
   similarity decides;
5. verified pairs, and pairs within each identical-set group, expand back to ids.

A pair with Jaccard 0.8 shares one of the 80 keys with probability above 0.999. A key
stands for eight words, as reviews draw on few words: most pairs have a Jaccard similarity
of 0.2 to 0.4, and shorter keys would bring each review together with a share of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import review_tokens

ORDERS = 40
WORDS_PER_END = 4
MIN_WORDS = 5
MIN_JACCARD = 0.8


def word_sets(reviews: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """id, words: sorted distinct tokens of all texts of an id, for ids with enough words."""
    toks = reviews.where(F.col("id").isNotNull() & F.col("review").isNotNull()).select(
        "id", F.explode(review_tokens("review")).alias("w")
    )
    sets = toks.groupBy("id").agg(F.array_sort(F.collect_set("w")).alias("words"))
    return sets.where(F.size("words") >= min_words)


def candidate_pairs(sets: DataFrame, threshold: float = MIN_JACCARD, orders: int = ORDERS) -> DataFrame:
    """ka < kb of the `sets` (set_key, words) that share a key and may have Jaccard >= threshold.

    Each word flips one of 64 parity bits of its set, so two sets differ in at least as many
    words as bits. Sets of m and n words with Jaccard >= t differ in at most
    (m + n) * (1 - t) / (1 + t) words; pairs with more different bits than that are left out.
    """
    numbers = F.sequence(F.lit(0), F.lit(orders - 1))
    ordered = F.transform(numbers, lambda i: F.sort_array(F.transform("words", lambda w: F.xxhash64(w, i))))
    ends = F.transform(ordered, lambda o: F.struct(
        F.xxhash64(F.slice(o, 1, WORDS_PER_END)).alias("first"),
        F.xxhash64(F.slice(o, -WORDS_PER_END, WORDS_PER_END)).alias("last"),
    ))

    def keys(end: str) -> Column:
        return F.transform(numbers, lambda i: F.xxhash64(
            i, F.lit(end), F.col("ends")[i][end], F.col("ends")[(i + 1) % orders][end]
        ))

    parity = F.expr("aggregate(words, 0L, (p, w) -> p ^ shiftleft(1L, CAST(pmod(xxhash64(w), 64) AS int)))")
    # The outer lists are spread here only to be computed once for each set; what is stored
    # is one row a set, which both sides of the join read.
    keyed = sets.select(
        "set_key", F.size("words").alias("n"), parity.alias("parity"), F.explode(F.array(ends)).alias("ends")
    ).select("set_key", "n", "parity", F.concat(keys("first"), keys("last")).alias("keys")).checkpoint()
    buckets = keyed.select("set_key", "n", "parity", F.explode("keys").alias("h"))
    # Spark takes exploded rows for few and would send them all to every task.
    a, b = buckets.alias("a"), buckets.hint("merge").alias("b")
    differing = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    # The small addition keeps pairs at the very threshold from being lost to rounding.
    allowed = (F.col("a.n") + F.col("b.n")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return (
        a.join(b, (F.col("a.h") == F.col("b.h")) & (F.col("a.set_key") < F.col("b.set_key")) & (differing <= allowed))
        .select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb"))
        .distinct()
    )


def near_duplicate_pairs(
    reviews: DataFrame,
    threshold: float = MIN_JACCARD,
    orders: int = ORDERS,
) -> DataFrame:
    """id_a < id_b, jaccard for id pairs whose word-set Jaccard similarity is >= threshold."""
    # The word sets feed four branches below; checkpointing computes them once.
    sets = word_sets(reviews).checkpoint()
    groups = sets.groupBy("words").agg(F.min("id").alias("set_key")).checkpoint()
    members = sets.join(groups, "words").select("set_key", "id")

    candidates = candidate_pairs(groups, threshold, orders)
    words_a = groups.select(F.col("set_key").alias("ka"), F.col("words").alias("wa"))
    words_b = groups.select(F.col("set_key").alias("kb"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    verified = (
        candidates.join(words_a, "ka")
        .join(words_b, "kb")
        .select("ka", "kb", (inter / union).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (
        verified.join(ma, F.col("ka") == F.col("ma.set_key"))
        .join(mb, F.col("kb") == F.col("mb.set_key"))
        .select(
            F.least("ma.id", "mb.id").alias("id_a"),
            F.greatest("ma.id", "mb.id").alias("id_b"),
            "jaccard",
        )
    )
    within = (
        ma.join(mb, F.col("ma.set_key") == F.col("mb.set_key"))
        .where(F.col("ma.id") < F.col("mb.id"))
        .select(F.col("ma.id").alias("id_a"), F.col("mb.id").alias("id_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)
