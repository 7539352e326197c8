"""Mix sources to target shares of words by weighted sampling without replacement.

Every source has a budget of words. Whole passes over the source come first; what
the budget leaves after them is filled with documents drawn by weight: each gets an
exponential key divided by its quality weight, the source is ordered by key, and
documents are taken up to the budget (Efraimidis and Spirakis' method). Keys follow
from the document id and a seed, so a rerun draws the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

# Key ranges in each source. Only documents in the range where a budget ends are
# ordered one by one; the others are summed by range.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words, parted by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most_epochs: float) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    `sizes` has source and source_size. Sources in order of their names (null last)
    weigh `weights`, repeating, and share the sum of all sizes by weight. A target
    above `most_epochs` times its source's size stops there, and the excess is shared
    among the others, again by weight, until none is above.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    shares = sizes.withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
    # The sources that stop are those with the smallest cap for their weight. Going
    # up in that order, the first that is not above its cap ends the list.
    up = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing))
    shares = shares.withColumn("level", left / left_weight)
    # The common level of words for each unit of weight, once all capped ones are out.
    free = F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct(cap / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)
    target = F.least(cap, F.coalesce(free["level"] * F.col("weight"), cap))
    return shares.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: list[float], most_epochs: float = 3.0, seed: int = 0
) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken.

    `docs` has doc_id, source, size in words (see `word_count`) and quality, the
    weight of a document in the draw (null or not above 0: 1); other columns are
    ignored. `taken` counts repeats:
    the size times the whole passes over the source, plus the size again if the
    document is drawn. The document at a budget's end gives only the words that are
    still missing, so a source's sum differs from its target by less than a word.

    Documents without words have size 0 and are taken 0 times. Null sources form one
    source. Repeated rows are drawn one by one. An empty table gives an empty result.
    """
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    # 53 bits of the hash make a number between 0 and 1, both excluded.
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(2.0**53)
    sized = docs.select("doc_id", "source", "size", (-F.log(chance) / quality).alias("key"))
    sized = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    sized = stored(sized, "sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn(
        "budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
    plan = ranges.withColumnRenamed("source", "from").join(targets, F.col("from").eqNullSafe(F.col("source")))
    plan = stored(plan.drop("from"), "mix-plan").withColumnsRenamed({"source": "of", "range": "in"})
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    # Inside the range where the budget ends, documents come one by one.
    ends_here = (F.col("before") < F.col("budget")) & (F.col("before") + F.col("words") > F.col("budget"))
    one_by_one = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.where(ends_here)
    edge = edge.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(one_by_one), F.lit(0)))
    drawn = F.greatest(F.lit(0), F.least("size", F.col("budget") - F.col("before")))
    whole = F.when(F.col("before") < F.col("budget"), F.col("size")).otherwise(0)
    out = lambda df, extra: df.select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + extra).cast("long").alias("taken"), "source",
    )
    return out(placed.where(~ends_here), whole).unionAll(out(edge, drawn))
