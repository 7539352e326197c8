"""Runs of the operators over whole tables, with production parameters.

Each function takes the session and the folder that holds the input tables as
`<name>.parquet`, and returns one row for each document, vector or page asked about.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.collocations import collocations
from feedlens.llm.decontamination import find_matches, words_hit
from feedlens.llm.exact_search import top_k
from feedlens.llm.fill_in_middle import fill_in_middle, restore_texts
from feedlens.llm.language_id import identify_languages, learn_languages
from feedlens.llm.language_model import learn_suffix_tree, score_texts
from feedlens.llm.near_duplicates import near_duplicates
from feedlens.llm.sampling import fold
from feedlens.llm.source_mixing import mix_sources, word_count
from feedlens.llm.storage import new_folder
from feedlens.llm.token_attribution import count_tokens, section_rows
from feedlens.llm.token_shards import read_documents, write_token_shards
from feedlens.llm.toxicity import learn_toxicity, score_toxicity
from feedlens.llm.url_rules import judge_urls
from feedlens.sources.tables import read_table

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Shares of sources in order of their names, repeating.
SOURCE_WEIGHTS = [5, 2, 1]
# Chances in the draw of a document that was judged good and one that was judged bad,
# against 1 for one that nobody has judged.
GOOD, BAD = 2.0, 0.5


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches by inner product of every 50th vector, among all vectors."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = fold(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out))
    judged = identify_languages(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = fold(F.col("doc_id"), 10) == 0
    tree, counts = learn_suffix_tree(docs.where(~held_out))
    scored = score_texts(docs, tree, counts)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each document's weight in the draw, `quality`, from the labels for it (null: none)."""
    judged = labels.groupBy("doc_id").agg(F.avg("quality").alias("share")).where("share is not null")
    joined = docs.join(judged, "doc_id", "left")
    return joined.withColumn("quality", BAD + (GOOD - BAD) * F.col("share")).drop("share")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix with a set share for each source."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    return mix_sources(with_quality(sized, labels), SOURCE_WEIGHTS, most_epochs=3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the toxic ones in four fifths of the labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    learned = learn_toxicity(docs.where(~held_out), labels.where("toxic = 1"), prior)
    score = F.col("toxicity")
    return score_toxicity(docs, learned).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        vocabulary = ranks.read()
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return section_rows(count_tokens(docs, vocabulary))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of five words."""
    found = near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]), percent=85)
    return found.drop("text_id")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that holds for every page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages", ["page_id", "url"]), rules).drop("url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten or more words of a benchmark item."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = find_matches(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]), width=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    n_hit = words_hit(F.col("matches"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "matches",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together most, over all documents."""
    return collocations(read_table(spark, folder, "documents", ["text", "lang"]), least=100, longest=5, top=2000)


def filled_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the output and of the text read back."""
    made = restore_texts(fill_in_middle(read_table(spark, folder, "documents", ["doc_id", "text"])).drop("text"))
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in new shard files of token ids.

    The tokenizer lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as definition:
        tokenizer = definition.read()
    shards = new_folder(spark, "tokens")
    write_token_shards(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer, shards)
    ids = read_documents(spark, shards)
    return ids.select("doc_id", "start", F.size("tokens").cast("long").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))
