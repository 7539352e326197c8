"""A probabilistic suffix tree over words, and the log-probability it gives to texts.

The next word depends on as many of the words before it as the corpus has evidence
for. Contexts are grown one word at a time; one is kept if the words that follow it
differ enough from those that follow its own suffix, and growth ends when no context
is kept. At each word of a text, the longest kept suffix of what comes before counts.

The tree is a stored table with a weight for each run of words. The weights are such
that the log-probability of a text is the sum over all its runs that the table has.
Weights of common runs travel to the tasks, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import Words, sliced, with_columns, words
from feedlens.llm.storage import Workspace, stored, workspace

# How often a context must occur to be tested, and a word after it to count on its own.
LEAST_CONTEXT = 10
LEAST_PAIR = 2
# Taken off each count and given to what has not been seen.
DISCOUNT = 0.5
# Runs that make up more than this share of all tokens travel to the tasks: at most 2
# million of each length. The others give the same weights by a join.
COMMON_SHARE = 5e-7

# Stand for the beginning and the end of a text among the hashes of words.
_BEGIN, _END = 0x5851F42D4C957F2D, 0x14057B7EF767814F
# A filter tells tasks which runs may be in a table. It has at least so many bits for each
# run, up to 2 to the power of `_FILTER_BITS` in all. It lets some others pass, and more of
# them beyond that size; the join with the table drops these.
_BITS_EACH = 16
_FILTER_BITS = 28
# Rare runs of the texts are looked up for one such part of the texts at a time.
_PARTS = 4
# Distinct runs that a task gathers before it sends their counts on.
_GATHERED = 1 << 21


class SuffixTree(NamedTuple):
    tokens: int  # in the training texts, ends included
    distinct: int
    common: np.ndarray  # common runs of words, sorted
    counts: np.ndarray  # how often each occurs if it is one word, else 0
    weights: np.ndarray
    longer: np.ndarray  # filter for runs of two and more words
    longest: int  # words in the longest run
    unseen: float  # log10 probability of a word that the training texts don't have


def _shifted(run):
    """What a run adds to the hash of the run that is one word longer at its end.

    A run's hash is its last word's XOR the shifted hash of the words before. As the
    shift is linear, a table can take the first word off without knowing the others.
    """
    if isinstance(run, Column):
        run = run.bitwiseXOR(F.shiftleft(run, 13))
        run = run.bitwiseXOR(F.shiftrightunsigned(run, 7))
        return run.bitwiseXOR(F.shiftleft(run, 17))
    run = run ^ (run << np.uint64(13))
    run = run ^ (run >> np.uint64(7))
    return run ^ (run << np.uint64(17))


def _tokens(of: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with each text's beginning and end, and their places in their texts."""
    size = np.diff(of.first) + 2
    begin = np.cumsum(size) - size
    row = np.empty(size.sum(), np.uint64)
    place = np.arange(len(row)) - np.repeat(begin, size)
    inner = np.ones(len(row), bool)
    inner[begin] = inner[begin + size - 1] = False
    row[inner] = of.ids
    row[begin], row[begin + size - 1] = _BEGIN, _END
    return row, place


def _longer(row: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Runs that end at each token, from those of one word less."""
    return row ^ _shifted(np.concatenate([runs[:1], runs[:-1]]))


def _counts(docs: DataFrame, runs) -> DataFrame:
    """How often each run occurs: key, context (the run without its last word), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            key, context, n = (np.concatenate(part) for part in zip(*gathered))
            found, at, place = np.unique(key, return_index=True, return_inverse=True)
            n = np.bincount(place, n, len(found)).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(context[at].view(np.int64)), pa.array(n)], ["key", "context", "n"]
            )

        for batch in batches:
            for piece in sliced(batch, "text"):
                key, context = runs(*_tokens(words(piece.column("text"))))
                found, at, n = np.unique(key, return_index=True, return_counts=True)
                gathered.append((found, context[at], n))
                if sum(len(k) for k, _, _ in gathered) > _GATHERED:
                    yield merged()
                    gathered.clear()
        if gathered:
            yield merged()

    counted = docs.select("text").mapInArrow(count, "key long, context long, n long")
    return counted.groupBy("key", "context").agg(F.sum("n").alias("n"))


def _filter(keys: DataFrame) -> np.ndarray:
    size = min(max(10, (_BITS_EACH * keys.count()).bit_length()), _FILTER_BITS)
    slot = F.shiftrightunsigned("key", 64 - size)
    bits = keys.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    found = bits.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    made = np.zeros(1 << (size - 6), np.uint64)
    made[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return made


def _may_have(made: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(65 - (64 * len(made)).bit_length())
    return (made[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _find(sought: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted array `among`, or -1."""
    if not len(among):
        return np.full(len(sought), -1)
    at = np.minimum(np.searchsorted(among, sought), len(among) - 1)
    return np.where(among[at] == sought, at, -1)


def learn_suffix_tree(docs: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """Learn from the texts of `docs` (null: empty).

    Also returns the whole tree as a table: key, n (how often it occurs if it is one
    word, else 0), weight, often (how often it occurs).
    """
    with workspace(docs.sparkSession) as space:
        learned = _learn(docs, space)
        space.drop_all()
    return learned


def _learn(docs: DataFrame, space: Workspace) -> tuple[SuffixTree, DataFrame]:
    spark = docs.sparkSession

    def single(row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return row, np.zeros(len(row), np.uint64)

    counted = space.stored(_counts(docs, single), "word-counts")
    begin = F.col("key") == _BEGIN
    total = counted.where(~begin).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    )
    tokens, distinct, once, twice = total.first()
    # Words that the texts don't have share what was taken off the others. There are about
    # as many of them as words seen once and twice suggest (the estimate of Chao).
    missing = once * (once - 1) / (2 * (twice + 1)) + 1
    unseen = float(np.log10((DISCOUNT * distinct + 1) / (tokens + 1) / missing))
    # `suffix` is a run without its first word.
    level = counted.select("key", "n", F.lit(0).cast("long").alias("suffix"), ((F.col("n") - DISCOUNT) / (tokens + 1)).alias("chance"))
    entry = lambda df, key, n, weight, often: df.select(
        F.col(key).alias("key"), n.cast("long").alias("n"), weight.alias("weight"), F.col(often).alias("often")
    )
    none = F.lit(0)
    entries = [entry(level.where(~begin), "key", F.col("n"), F.log10("chance"), "n")]
    grown = level.where(F.col("n") >= LEAST_CONTEXT)
    length = 1
    while True:
        grown = space.stored(grown.select(F.col("key").alias("context"), F.col("n").alias("total"), F.col("suffix").alias("shorter")), "grown")
        if grown.isEmpty():
            break
        known = spark.sparkContext.broadcast(_filter(grown.select(F.col("context").alias("key"))))

        def runs(row: np.ndarray, place: np.ndarray, length: int = length, known=known) -> tuple[np.ndarray, np.ndarray]:
            before = row
            for _ in range(length - 1):
                before = _longer(row, before)
            at = np.flatnonzero(place >= length)
            context = before[at - 1]
            has = _may_have(known.value, context)
            return row[at[has]] ^ _shifted(context[has]), context[has]

        pairs = _counts(docs, runs).where(F.col("n") >= LEAST_PAIR)
        level, contexts = _level(pairs, grown, level, space)
        if contexts.isEmpty():
            break
        entries += [entry(level, "key", none, F.col("weight"), "n"), entry(contexts, "context", none, F.log10("rest"), "total")]
        kept = contexts.select(F.col("context").alias("suffix"))
        grown = level.where(F.col("n") >= LEAST_CONTEXT).join(kept, "suffix", "left_semi")
        length += 1
    table = entries[0]
    for more in entries[1:]:
        table = table.unionAll(more)
    table = table.groupBy("key").agg(F.max("n").alias("n"), F.sum("weight").alias("weight"), F.max("often").alias("often"))
    table = stored(table, "suffix-tree")
    common = table.where(F.col("often") > tokens * COMMON_SHARE).toArrow()
    key = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    n, weight = (common[c].to_numpy()[order] for c in ("n", "weight"))
    return SuffixTree(tokens, distinct, key[order], n, weight, _filter(table.where("n = 0")), length, unseen), table


def _level(pairs: DataFrame, grown: DataFrame, shorter: DataFrame, space: Workspace) -> tuple[DataFrame, DataFrame]:
    """Keep the contexts whose next words differ from what their suffix predicts.

    Returns their runs with a next word, and the contexts: what one leaves to its suffix is `rest`.
    """
    word = F.col("key").bitwiseXOR(_shifted(F.col("context")))
    pairs = pairs.join(grown, "context").withColumn("suffix", word.bitwiseXOR(_shifted(F.col("shorter")))).drop("shorter")
    expected = shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("expected"))
    pairs = space.stored(pairs.join(expected, "suffix"), "runs")
    share = (F.col("n") - DISCOUNT) / F.col("total")
    contexts = pairs.groupBy("context", "total").agg(
        (1 - F.sum(share)).alias("rest"), F.count("*").alias("size"),
        F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected"))).alias("divergence"),
    )
    # A context costs a parameter for each next word, which its fit must outweigh.
    contexts = contexts.where(F.col("divergence") > 0.5 * F.col("size") * F.log("total"))
    contexts = space.stored(contexts.select("context", "total", "rest"), "contexts")
    level = pairs.join(contexts.select("context", "rest"), "context").withColumn("chance", share + F.col("rest") * F.col("expected"))
    weight = F.log10(F.col("chance") / F.col("expected") / F.col("rest"))
    level = space.stored(level.select("key", "n", "suffix", "chance", weight.alias("weight")), "level")
    space.drop(pairs)
    return level, contexts


def _base(n, tree: SuffixTree):
    """Probability of a word by its count alone, with 0.1 added to all."""
    return (n + 0.1) / (tree.tokens + 0.1 * (tree.distinct + 1))


def _rare_runs(scored: DataFrame, tree: SuffixTree, table: DataFrame) -> DataFrame:
    """What the runs that texts ask for add to them: _row, more (known words), more_base, more_score."""
    asked = scored.select("_row", F.explode("_asked").alias("key")).join(table, "key")
    return asked.groupBy("_row").agg(
        F.count_if(F.col("n") > 0).alias("more"),
        F.sum(F.when(F.col("n") > 0, F.log10(_base(F.col("n"), tree))).otherwise(0.0)).alias("more_base"),
        F.sum("weight").alias("more_score"),
    )


def score_texts(docs: DataFrame, tree: SuffixTree, table: DataFrame) -> DataFrame:
    """The log10 probability of each text: the columns of `docs` but text, and what follows.

    n_tokens counts the words and the end of the text, n_known those that occur in the
    training texts, train_tokens all tokens of these. `base_score` comes from word
    counts alone, `score` from the suffix tree. A null text is empty and has only its
    end. Existing columns with these names are replaced, repeated rows are kept.
    """
    known = docs.sparkSession.sparkContext.broadcast(tree)

    def compute(column: pa.Array) -> list[pa.Array]:
        tree = known.value
        of = words(column)
        row, place = _tokens(of)
        text = np.repeat(np.arange(len(column)), np.diff(of.first) + 2)
        score, base = np.zeros(len(row)), np.zeros(len(row))
        at, runs, length = np.arange(len(row)), row, 1
        asked = []
        while len(at):
            found = _find(runs[at], tree.common)
            has = found >= 0
            score[at[has]] += tree.weights[found[has]]
            if length == 1:
                seen = has & (place > 0)
                base[seen] = np.log10(_base(tree.counts[found[seen]], tree))
                rare = ~has & (place > 0)
            asked.append((text[at[~has]], runs[at[~has]]))
            # A run is in the tree only if the same without its first word is.
            runs = _longer(row, runs)
            at = at[place[at] >= length] if length < tree.longest else at[:0]
            at = at[_may_have(tree.longer, runs[at])]
            length += 1
        of_text, keys = (np.concatenate(part) for part in zip(*asked)) if asked else (np.zeros(0, int), np.zeros(0, np.uint64))
        order = np.argsort(of_text, kind="stable")
        first = np.searchsorted(of_text[order], np.arange(len(column) + 1)).astype(np.int32)
        add = lambda x: np.bincount(text, x, len(column))
        whole = lambda x: pa.array(add(x).astype(np.int64))
        lists = pa.ListArray.from_arrays(first, pa.array(keys[order].view(np.int64)))
        return [whole(place > 0), whole(seen), pa.array(add(base)), pa.array(add(score)), whole(rare), lists]

    added = "n_tokens long, n_known long, base_score double, score double, _rare long, _asked array<long>"
    scored = with_columns(docs, "text", StructType.fromDDL(added), compute).drop("text", "train_tokens")
    with workspace(docs.sparkSession):
        scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scores")
        parts = [scored.where(F.pmod(F.xxhash64("_row"), F.lit(_PARTS)) == part) for part in range(_PARTS)]
        looked_up = [stored(_rare_runs(part, tree, table), "rare-runs") for part in parts]
    more = reduce(DataFrame.unionAll, looked_up)
    or_none = lambda c: F.coalesce(c, F.lit(0))
    new = F.col("_rare") - or_none("more")
    own = [f"`{c}`" for c in scored.columns if c not in {"n_tokens", "n_known", "base_score", "score", "_rare", "_asked", "_row"}]
    return scored.join(more, "_row", "left").select(
        *own, "n_tokens", (F.col("n_known") + or_none("more")).alias("n_known"), F.lit(tree.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + or_none("more_base") + new * float(np.log10(_base(0, tree)))).alias("base_score"),
        (F.col("score") + or_none("more_score") + new * tree.unseen).alias("score"),
    )
