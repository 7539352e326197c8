"""Review-text analyses over labelled review rows (id, review, category, aspect, sentiment).

A review has one row per (category, aspect) label, so its text repeats on each of
its rows; counts are of rows (or of token occurrences), not of distinct reviews,
unless a function says otherwise. Counts follow the rule that a row with a NULL
id is not counted (`count(id)`), so a group can show 0.

Tokenising is a per-row array expression and `explode`; the stopword list is a
small table joined by broadcast after a bounded size check, so removing
stopwords needs no shuffle of the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import normalise_label, normalise_spacing, review_tokens
from feedlens.functions.text import KEPT_CHARACTERS, WHITESPACE_RUN
from feedlens.operators.relational import count_by, top_k_per_group
from feedlens.sources.dimensions import stopword_list

SENTIMENTS = ("positive", "negative", "neutral")
# Words kept per group by the top-word reports.
TOP_WORDS = 5
# Least occurrences of a word in the frequent-word report (strictly more).
FREQUENT_ABOVE = 500


LABEL_COLUMNS = ("id", "category", "aspect", "sentiment")


def tokens(
    reviews: DataFrame,
    stopwords: DataFrame | None,
    carry: tuple[str, ...] = LABEL_COLUMNS,
    separator: str = WHITESPACE_RUN,
    kept: str = KEPT_CHARACTERS,
) -> DataFrame:
    """id, word, category, aspect, sentiment: one row per surviving token occurrence.

    Reviews are lower-cased, characters outside the class `kept` deleted, and split at
    the pattern `separator`. With `stopwords`, tokens equal to a
    normalised entry are dropped (whole-token match). `carry` names the row
    columns kept beside the word (id first, then the word, then the rest).
    """
    cols = [carry[0], "word", *carry[1:]]
    t = reviews.select(*carry, F.explode(review_tokens("review", separator, kept)).alias("word")).select(*cols)
    if stopwords is None:
        return t
    stop = stopword_list(stopwords)
    return t.join(stop, "word", "left_anti").select(*cols)


def frequent_words(toks: DataFrame, above: int = FREQUENT_ABOVE) -> DataFrame:
    """word, total for words with more than `above` counted occurrences."""
    return count_by(toks, ["word"]).where(F.col("total") > above)


def label_counts(reviews: DataFrame, label: str) -> DataFrame:
    """label value, total: counted rows per category or aspect (NULL is a group)."""
    return count_by(reviews, [label])


def sentiment_aspects(reviews: DataFrame, sentiment: str) -> DataFrame:
    """aspect, total: counted rows per aspect whose normalised sentiment matches."""
    rows = reviews.where(normalise_label("sentiment") == sentiment)
    return count_by(rows, ["aspect"])


def aspect_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """sentiment, aspect, total for normalised 'negative' and 'positive' rows."""
    s = normalise_label("sentiment")
    rows = reviews.select(s.alias("sentiment"), "aspect", "id").where(
        F.col("sentiment").isin("negative", "positive")
    )
    return count_by(rows, ["sentiment", "aspect"])


def top_aspect_by_sentiment(reviews: DataFrame) -> DataFrame:
    """sentiment, aspect, total: the most counted aspect for positive and for negative."""
    ranked = top_k_per_group(
        aspect_sentiment_counts(reviews),
        ["sentiment"],
        [F.desc("total"), F.asc_nulls_last("aspect")],
        1,
    )
    return ranked.select("sentiment", "aspect", "total")


def top_words(
    toks: DataFrame, group: list[str], k: int = TOP_WORDS
) -> DataFrame:
    """*group, rank, word, freq: the k most counted words per group (ties by word)."""
    counts = toks.groupBy(*group, "word").agg(F.count("id").alias("freq"))
    ranked = top_k_per_group(counts, group, [F.desc("freq"), F.asc("word")], k)
    return ranked.select(*group, F.col("rank").cast("int"), "word", "freq")


def top_sentiment_words(toks: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """sentiment, category, rank, word, freq among raw 'positive' and 'negative' rows.

    The label is compared raw, so untidy spellings do not match.
    """
    rows = toks.where(F.col("sentiment").isin("positive", "negative"))
    return top_words(rows, ["sentiment", "category"], k)


def top_category_words(toks: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """category, rank, word, freq over all sentiments."""
    return top_words(toks, ["category"], k)


def sentiment_label_audit(reviews: DataFrame) -> DataFrame:
    """raw, normalised, n, valid per distinct raw sentiment (NULL included)."""
    per = reviews.groupBy(F.col("sentiment").alias("raw")).agg(
        F.count(F.lit(1)).alias("n")
    )
    norm = normalise_label("raw")
    return per.select(
        "raw",
        norm.alias("normalised"),
        "n",
        F.coalesce(norm.isin(*SENTIMENTS), F.lit(False)).alias("valid"),
    )


def label_conflicts(reviews: DataFrame) -> DataFrame:
    """id, category, aspect, sentiments: labels with two or more normalised sentiments."""
    rows = reviews.where(F.col("id").isNotNull() & F.col("sentiment").isNotNull())
    per = rows.select(
        "id", "category", "aspect", normalise_label("sentiment").alias("s")
    ).distinct()
    out = per.groupBy("id", "category", "aspect").agg(
        F.array_sort(F.collect_list("s")).alias("sentiments")
    )
    return out.where(F.size("sentiments") >= 2)


def aspect_sentiment_cube(reviews: DataFrame) -> DataFrame:
    """Row counts for every subset of (category, aspect, sentiment), with grouping flags."""
    rows = reviews.select("category", "aspect", normalise_label("sentiment").alias("sentiment"))
    cube = rows.cube("category", "aspect", "sentiment").agg(
        F.count(F.lit(1)).alias("total"),
        F.grouping("category").alias("gc"),
        F.grouping("aspect").alias("ga"),
        F.grouping("sentiment").alias("gs"),
    )
    return cube.select(
        (F.col("gc") == 0).alias("by_category"),
        (F.col("ga") == 0).alias("by_aspect"),
        (F.col("gs") == 0).alias("by_sentiment"),
        "category",
        "aspect",
        "sentiment",
        "total",
    )


def exact_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """norm_text, n_ids, ids: texts equal up to case and spacing held by several ids.

    Rows are first reduced to distinct (text, id) pairs, so a popular text costs
    one row per id in the final group, never a pair per two ids.
    """
    norm = normalise_spacing("review")
    pairs = reviews.where(F.col("id").isNotNull() & F.col("review").isNotNull()).select(
        norm.alias("norm_text"), "id"
    ).where(F.col("norm_text") != "").distinct()
    grouped = pairs.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("n_ids") >= 2)


def word_polarity(toks: DataFrame, min_total: int = 20) -> DataFrame:
    """word, pos, neg, neu, total, polarity = (pos - neg) / (pos + neg)."""
    s = normalise_label("sentiment")
    counts = toks.groupBy("word").agg(
        F.count(F.when(s == "positive", 1)).alias("pos"),
        F.count(F.when(s == "negative", 1)).alias("neg"),
        F.count(F.when(s == "neutral", 1)).alias("neu"),
        F.count(F.lit(1)).alias("total"),
    )
    pn = F.col("pos") + F.col("neg")
    return counts.where(F.col("total") >= min_total).select(
        "word", "pos", "neg", "neu", "total",
        F.when(pn > 0, (F.col("pos") - F.col("neg")) / pn).alias("polarity"),
    )


def category_keywords_tfidf(toks: DataFrame, k: int = 10) -> DataFrame:
    """category, rank, word, tf, df, score = tf * ln(C / df); the k best per category."""
    # tf is computed once and checkpointed: the category count below would
    # otherwise tokenise every review a second time.
    tf = (
        toks.where(F.col("category").isNotNull())
        .groupBy("category", "word")
        .agg(F.count(F.lit(1)).alias("tf"))
        .checkpoint()
    )
    n_categories = tf.agg(F.countDistinct("category")).scalar()
    df = F.count(F.lit(1)).over(Window.partitionBy("word"))
    scored = tf.withColumn("df", df).withColumn(
        "score", F.col("tf") * F.log(n_categories / F.col("df"))
    ).where(F.col("score") > 0)
    ranked = top_k_per_group(scored, ["category"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("category", F.col("rank").cast("int"), "word", "tf", "df", "score")


def word_bigrams(reviews: DataFrame, min_freq: int = 20) -> DataFrame:
    """first, second, freq for adjacent token pairs over distinct (id, review) texts."""
    texts = reviews.where(F.col("id").isNotNull() & F.col("review").isNotNull()).select(
        "id", "review"
    ).distinct()
    t = review_tokens("review")
    pairs = F.zip_with(
        F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))),
        F.slice(t, 2, F.size(t)),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
    bigrams = texts.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    counts = bigrams.groupBy("first", "second").agg(F.count(F.lit(1)).alias("freq"))
    return counts.where(F.col("freq") >= min_freq)


def review_length_by_category(reviews: DataFrame) -> DataFrame:
    """category, n_rows, n_empty, avg_tokens, max_tokens, avg_chars."""
    present = F.col("review").isNotNull()
    n_tok = F.size(review_tokens("review"))
    return reviews.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~present | ~F.col("review").rlike(r"\S"), 1)).alias("n_empty"),
        F.avg(F.when(present, n_tok)).alias("avg_tokens"),
        F.max(F.when(present, n_tok)).cast("bigint").alias("max_tokens"),
        F.avg(F.when(present, F.char_length("review"))).alias("avg_chars"),
    )


def vocabulary_by_category(toks: DataFrame) -> DataFrame:
    """category, n_tokens, n_words, n_hapax per category with tokens."""
    per_word = toks.groupBy("category", "word").agg(F.count(F.lit(1)).alias("c"))
    return per_word.groupBy("category").agg(
        F.sum("c").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.count(F.when(F.col("c") == 1, 1)).alias("n_hapax"),
    )


def stopword_share(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """category, n_tokens, n_stop, share of tokens that are stopwords."""
    all_tokens = tokens(reviews, None)
    stop = stopword_list(stopwords).withColumn("is_stop", F.lit(True))
    flagged = all_tokens.join(stop, "word", "left")
    out = flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count("is_stop").alias("n_stop")
    )
    return out.select("category", "n_tokens", "n_stop", (F.col("n_stop") / F.col("n_tokens")).alias("share"))


def aspect_pair_cooccurrence(reviews: DataFrame) -> DataFrame:
    """aspect_a, aspect_b, n_reviews, n_compared, n_agree, agreement of aspects on one review.

    Two aspects agree on a review if all their sentiments there are the same.
    """
    labelled = reviews.where(F.col("id").isNotNull() & F.col("aspect").isNotNull())
    each = labelled.groupBy("id", "aspect").agg(F.collect_set(normalise_label("sentiment")).alias("s"))
    first = each.select("id", F.col("aspect").alias("aspect_a"), F.col("s").alias("a"))
    second = each.select("id", F.col("aspect").alias("aspect_b"), F.col("s").alias("b"))
    both = first.join(second, "id").where("aspect_a < aspect_b")
    compared = (F.size("a") > 0) & (F.size("b") > 0)
    agree = compared & (F.size(F.array_union("a", "b")) == 1)
    counts = both.groupBy("aspect_a", "aspect_b").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(compared).alias("n_compared"), F.count_if(agree).alias("n_agree")
    )
    return counts.withColumn("agreement", F.try_divide("n_agree", "n_compared"))
