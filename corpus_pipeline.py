"""From raw documents to a training mix.

`STAGES` lists the steps in order. Each takes the session, the documents that the
step before has kept, and the folder with the other input tables, and returns the
documents that it keeps, with their columns unchanged, whatever these are called. The
last one adds how many words the mix takes of each as `taken`, which replaces an older
column of that name. Rows may repeat, any column may be null and any table empty; what
becomes of such documents is said at each stage. `run` applies all steps to the table `documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import find_matches
from feedlens.llm.language_id import UNDETERMINED, has_letters, identify_languages, learn_languages
from feedlens.llm.near_duplicates import near_duplicates
from feedlens.llm.queries import SOURCE_WEIGHTS, with_quality
from feedlens.llm.source_mixing import mix_sources, word_count
from feedlens.llm.storage import stored
from feedlens.llm.toxicity import learn_toxicity, score_toxicity
from feedlens.sources.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Rename all columns but `used`, so that no operator replaces them; also return the way back."""
    names = {c: c if c in used else f"_own_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    return renamed, [F.col(name).alias(c) for c, name in names.items()]


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null, empty or without any letter. Mixed ones stay.

    If no document has a label to learn languages from, all with letters stay. Repeated
    rows stay repeated.
    """
    docs, own = _set_aside(docs, "doc_id", "text", "lang")
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(has_letters(F.col("text"))).select(own)
    return identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(own)


def civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents. Without any label of a toxic one, all stay; repeated rows stay repeated.

    The labels must be a fair sample: their share of toxic documents is taken for that of all.
    """
    docs, own = _set_aside(docs, "doc_id", "text")
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    learned = learn_toxicity(docs, labels.where("toxic = 1"), prior)
    return score_toxicity(docs, learned).where("toxicity < 0.5").select(own)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose runs of five words agree to 80 % or more.

    Of rows that repeat both id and text one stays. Documents without words are like no
    other. Those without an id give way to one with an id; among themselves only equal
    texts are dropped.
    """
    docs, own = _set_aside(docs, "doc_id", "text")
    kept = near_duplicates(docs, percent=80).where("kept").select(F.col("doc_id").alias("kept_id"), "text_id").distinct()
    named = docs.withColumn("text_id", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (named["text_id"] == kept["text_id"])
    return named.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_id"]).select(own)


def unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten or more words of a benchmark item, or a whole shorter one.

    Documents without words stay, and repeated rows stay repeated.
    """
    docs, own = _set_aside(docs, "doc_id", "text")
    found = find_matches(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]), width=10)
    return found.where(F.size("matches") == 0).select(own)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the mix takes words of, and add their number as `taken`.

    Documents without words are never taken. Those without a source form one of their own.
    Documents that share an id stay together, with the greatest number of any of them.
    """
    docs, own = _set_aside(docs.drop("taken"), "doc_id", "text", "source")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = with_quality(sized, read_table(spark, folder, "labels", ["doc_id", "quality"]))
    mix = mix_sources(sized, SOURCE_WEIGHTS, most_epochs=3).groupBy(F.col("doc_id").alias("mixed_id"))
    mix = mix.agg(F.max("taken").alias("taken")).where("taken > 0")
    return docs.join(mix, F.col("doc_id").eqNullSafe(F.col("mixed_id"))).select(*own, "taken")


STAGES = [
    ("language ID", identified),
    ("toxicity", civil),
    ("near duplicates", distinct),
    ("benchmark decontamination", unseen),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`, each to what the one before has stored."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
