"""Review-text jobs: token table, counts, top words and the publishing batch.

The token table is computed once and stored as headerless tab-separated text;
the counting and top-word jobs read the stored tokens back instead of
re-tokenising the reviews. Stored text uses LF line ends only, and the reader
splits on LF only, so a CR kept inside a raw label survives the round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs import sql_fragments as q
from feedlens.jobs.common import job_dir, persist_table, shared_root
from feedlens.jobs.loading import PARSE_REVIEW_LINES_SQL
from feedlens.operators.relational import union_all
from feedlens.plans import reviews as plans
from feedlens.plans import search
from feedlens.sinks import key, write_lines, write_tsv
from feedlens.sources import parse_review_lines, read_table

# What one run of the review analysis stores.
REVIEW_OUTPUTS = (
    "tokens", "word_freq", "category", "aspect", "negative_aspects", "positive_aspects",
    "top_positive_words", "top_negative_words", "top_category_words",
)
# What guests look for most: clean rooms, keen staff, a dirty pool, the sea at a low price, weak wifi.
SEARCHES = ("phòng sạch đẹp", "nhân viên nhiệt tình", "hồ bơi bẩn", "gần biển giá rẻ", "wifi yếu")
TOKEN_COLUMNS = ["id", "word", "category", "aspect", "sentiment"]


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews", ["id", "review", "category", "aspect", "sentiment"])


def _stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopwords", ["word"])


# How stored labels write the characters that part fields and rows, and the backslash
# itself, which is read back last. An empty label is `\\e`, an empty field NULL.
STORED_CHARACTERS = [("\t", "\\t"), ("\n", "\\n"), ("\\", "\\s")]
EMPTY_LABEL = "\\e"


def _stored_label(c: str) -> Column:
    text = F.col(c)
    for character, code in reversed(STORED_CHARACTERS):
        text = F.replace(text, F.lit(character), F.lit(code))
    return F.when(F.col(c) == "", EMPTY_LABEL).otherwise(text).alias(c)


def _read_label(stored: Column) -> Column:
    text = stored
    for character, code in STORED_CHARACTERS:
        text = F.replace(text, F.lit(code), F.lit(character))
    return F.when(stored == EMPTY_LABEL, "").when(stored != "", text)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored token table back: id, word, category, aspect, sentiment, as they were."""
    lines = spark.read.option("lineSep", "\n").text(path)
    f = F.split(F.col("value"), "\t", -1)

    def field(i: int):
        return _read_label(F.get(f, i))

    return lines.select(
        field(0).try_cast("bigint").alias("id"),
        field(1).alias("word"),
        field(2).alias("category"),
        field(3).alias("aspect"),
        field(4).alias("sentiment"),
    )


def store_tokens(reviews: DataFrame, stopwords: DataFrame, path: str) -> DataFrame:
    """Tokenise, drop stopwords, store the tokens as TSV at `path` and return the stored table."""
    labels = [_stored_label(c) for c in TOKEN_COLUMNS[1:]]
    write_tsv(plans.tokens(reviews, stopwords).select("id", *labels), path, columns=TOKEN_COLUMNS)
    return read_tokens(reviews.sparkSession, path)


def _by_total(df: DataFrame, label: str) -> list:
    return [key("total", descending=True), key(label)]


def _top_word_line(df: DataFrame) -> F.Column:
    # The stored top-word files repeat the group label before each ranked row.
    return F.concat_ws(
        "\t",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("category", "category", "word", "freq")],
    )


def write_top_words(df: DataFrame, path: str) -> None:
    """`category<TAB>category<TAB>word<TAB>freq` per ranked row, by category then rank."""
    write_lines(df, path, _top_word_line(df), [key("category"), key("rank")])


def _review_tables(reviews: DataFrame, toks: DataFrame) -> dict[str, DataFrame]:
    """The result tables of the review analysis, each as category, rank, label, total."""

    def counts(df: DataFrame, label: str) -> DataFrame:
        return df.select(
            F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("rank"),
            F.col(label).alias("label"), "total",
        )

    def ranked(df: DataFrame) -> DataFrame:
        return df.select("category", "rank", F.col("word").alias("label"), F.col("freq").alias("total"))

    return {
        "word_freq": counts(plans.frequent_words(toks), "word"),
        "category": counts(plans.label_counts(reviews, "category"), "category"),
        "aspect": counts(plans.label_counts(reviews, "aspect"), "aspect"),
        "negative_aspects": counts(plans.sentiment_aspects(reviews, "negative"), "aspect"),
        "positive_aspects": counts(plans.sentiment_aspects(reviews, "positive"), "aspect"),
        "top_positive_words": ranked(plans.top_words(toks.where(F.col("sentiment") == "positive"), ["category"])),
        "top_negative_words": ranked(plans.top_words(toks.where(F.col("sentiment") == "negative"), ["category"])),
        "top_category_words": ranked(plans.top_category_words(toks)),
    }


def publish_review_reports(reviews: DataFrame, stopwords: DataFrame, out: str) -> DataFrame:
    """Store tokens once, write every review result table; report, category, rank, label, total.

    Each table is computed once from the stored tokens and kept under `out`/tables; its
    text is a folder of ordered tab-separated part files under `out`. Any write error
    fails the run.
    """
    toks = store_tokens(reviews, stopwords, f"{out}/tokens")
    stored = []
    for name, table in _review_tables(reviews, toks).items():
        rows = persist_table(table, f"{out}/tables/{name}")
        if name.startswith("top_"):
            write_top_words(rows.withColumnsRenamed({"label": "word", "total": "freq"}), f"{out}/{name}")
        else:
            write_tsv(rows, f"{out}/{name}", _by_total(rows, "label"), ["label", "total"])
        stored.append(rows.select(F.lit(name).alias("report"), "*"))
    return union_all(*stored)


# ---------------------------------------------------------------- jobs over a folder


def review_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, tokenise and drop stopwords; store the token table and return it."""
    out = job_dir(spark, "review_tokens_job", folder)
    return store_tokens(_reviews(spark, folder), _stopwords(spark, folder), f"{out}/tokens")


def word_label_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words (over 500) from stored tokens plus row counts per category and aspect."""
    reviews = _reviews(spark, folder)
    out = job_dir(spark, "word_label_counts_job", folder)
    toks = store_tokens(reviews, _stopwords(spark, folder), f"{out}/tokens")
    parts = {
        "word": plans.frequent_words(toks).withColumnRenamed("word", "label"),
        "category": plans.label_counts(reviews, "category").withColumnRenamed("category", "label"),
        "aspect": plans.label_counts(reviews, "aspect").withColumnRenamed("aspect", "label"),
    }
    result = None
    for name, df in parts.items():
        write_tsv(df, f"{out}/{name}", _by_total(df, "label"), ["label", "total"])
        stored = spark.read.schema("label string, total bigint").option("sep", "\t").option(
            "quote", ""
        ).option("lineSep", "\n").csv(f"{out}/{name}")
        part = stored.select(F.lit(name).alias("report"), "label", "total")
        result = part if result is None else result.unionByName(part)
    return result


def aspect_sentiment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Aspects ranked by normalised negative and positive rows; writes one output per sentiment."""
    reviews = _reviews(spark, folder)
    out = job_dir(spark, "aspect_sentiment_counts_job", folder)
    for s in ("negative", "positive"):
        counts = plans.sentiment_aspects(reviews, s)
        write_tsv(counts, f"{out}/{s}", _by_total(counts, "aspect"), ["aspect", "total"])
    return plans.aspect_sentiment_counts(reviews)


def top_sentiment_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent words per category among raw positive and negative rows."""
    out = job_dir(spark, "top_sentiment_words_job", folder)
    toks = store_tokens(_reviews(spark, folder), _stopwords(spark, folder), f"{out}/tokens")
    top = plans.top_sentiment_words(toks)
    for s in ("positive", "negative"):
        write_top_words(top.where(F.col("sentiment") == s), f"{out}/{s}")
    return top


def top_category_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent words per category over all sentiments."""
    out = job_dir(spark, "top_category_words_job", folder)
    toks = store_tokens(_reviews(spark, folder), _stopwords(spark, folder), f"{out}/tokens")
    top = plans.top_category_words(toks)
    write_top_words(top, f"{out}/top_category_words")
    return top


def publish_review_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole review analysis once and report each output's size."""
    out = job_dir(spark, "publish_review_reports", folder)
    tables = publish_review_reports(_reviews(spark, folder), _stopwords(spark, folder), out)
    outputs = union_all(tables.select("report"), read_tokens(spark, f"{out}/tokens").select(F.lit("tokens").alias("report")))
    # A report without rows counts 0.
    names = spark.createDataFrame([(name,) for name in REVIEW_OUTPUTS], "report string")
    sizes = outputs.groupBy("report").agg(F.count(F.lit(1)).alias("n_rows"))
    return names.join(sizes, "report", "left").select("report", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def review_reports_from_file(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole review analysis from the raw review lines; every row of its result tables."""
    lines = read_table(spark, folder, "review_lines", ["line_no", "line"])
    out = job_dir(spark, "review_reports_from_file", folder)
    return publish_review_reports(parse_review_lines(lines), _stopwords(spark, folder), out)


def review_search(
    spark: SparkSession, folder: str, queries: Sequence[str] = SEARCHES, characters: str = search.TERM_CHARACTERS
) -> DataFrame:
    """The ten best reviews for each of `queries`, from an index that is stored first."""
    index = job_dir(spark, "review_search", folder)
    search.build_index(read_table(spark, folder, "reviews", ["id", "review"]), index, characters)
    return search.search(spark, index, queries, characters=characters)


def top_aspect_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The most praised and the most criticised aspect."""
    return plans.top_aspect_by_sentiment(_reviews(spark, folder))


def sentiment_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw sentiment spelling normalises and whether it is valid."""
    return plans.sentiment_label_audit(_reviews(spark, folder))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews labelled with contradicting sentiments for one category and aspect."""
    return plans.label_conflicts(_reviews(spark, folder))


def aspect_sentiment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts for every combination of category, aspect and sentiment, with subtotals."""
    return plans.aspect_sentiment_cube(_reviews(spark, folder))


def exact_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ids sharing one text up to case and spacing."""
    return plans.exact_duplicate_reviews(_reviews(spark, folder))


def aspect_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often two aspects are labelled on the same review, and how often their sentiments agree."""
    return plans.aspect_pair_cooccurrence(_reviews(spark, folder))


def word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, negative and neutral counts and polarity of frequent words."""
    toks = plans.tokens(_reviews(spark, folder), _stopwords(spark, folder))
    return plans.word_polarity(toks)


def category_keywords_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most distinctive words per category by tf times log inverse category frequency."""
    shared_root(spark)
    toks = plans.tokens(_reviews(spark, folder), _stopwords(spark, folder))
    return plans.category_keywords_tfidf(toks)


def word_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent word pairs occurring at least 20 times over distinct reviews."""
    return plans.word_bigrams(_reviews(spark, folder))


def review_length_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Empty reviews, tokens and characters per category."""
    return plans.review_length_by_category(_reviews(spark, folder))


def vocabulary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, distinct words and words seen once per category."""
    toks = plans.tokens(_reviews(spark, folder), _stopwords(spark, folder))
    return plans.vocabulary_by_category(toks)


def stopword_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of tokens that are stopwords per category."""
    return plans.stopword_share(_reviews(spark, folder), _stopwords(spark, folder))


# ---------------------------------------------------------------- result SQL

REVIEW_TOKENS_JOB_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS}
SELECT id, word, category, aspect, sentiment FROM kept_tokens
"""

WORD_LABEL_COUNTS_JOB_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS}
SELECT 'word' AS report, word AS label, count(id) AS total FROM kept_tokens GROUP BY word HAVING count(id) > 500
UNION ALL SELECT 'category', category, count(id) FROM reviews GROUP BY category
UNION ALL SELECT 'aspect', aspect, count(id) FROM reviews GROUP BY aspect
"""

_NORM_SENT = q.norm_label("sentiment")

ASPECT_SENTIMENT_COUNTS_JOB_SQL = f"""
SELECT {_NORM_SENT} AS sentiment, aspect, count(id) AS total FROM reviews
WHERE {_NORM_SENT} IN ('negative', 'positive') GROUP BY 1, 2
"""

TOP_SENTIMENT_WORDS_JOB_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS},
c AS (SELECT sentiment, category, word, count(id) AS freq FROM kept_tokens
      WHERE sentiment IN ('positive', 'negative') GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sentiment, category ORDER BY freq DESC, word) AS INTEGER) AS rank FROM c)
SELECT sentiment, category, rank, word, freq FROM r WHERE rank <= 5
"""

TOP_CATEGORY_WORDS_JOB_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS},
c AS (SELECT category, word, count(id) AS freq FROM kept_tokens GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY freq DESC, word) AS INTEGER) AS rank FROM c)
SELECT category, rank, word, freq FROM r WHERE rank <= 5
"""

PUBLISH_REVIEW_REPORTS_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS}
SELECT 'tokens' AS report, count(*) AS n_rows FROM kept_tokens
UNION ALL SELECT 'word_freq', count(*) FROM (SELECT word FROM kept_tokens GROUP BY word HAVING count(id) > 500)
UNION ALL SELECT 'category', count(DISTINCT coalesce(category, chr(0))) FROM reviews
UNION ALL SELECT 'aspect', count(DISTINCT coalesce(aspect, chr(0))) FROM reviews
UNION ALL SELECT 'negative_aspects', count(DISTINCT coalesce(aspect, chr(0))) FROM reviews WHERE {_NORM_SENT} = 'negative'
UNION ALL SELECT 'positive_aspects', count(DISTINCT coalesce(aspect, chr(0))) FROM reviews WHERE {_NORM_SENT} = 'positive'
UNION ALL SELECT 'top_positive_words', CAST(sum(least(k, 5)) AS BIGINT) FROM (SELECT category, count(DISTINCT word) AS k FROM kept_tokens WHERE sentiment = 'positive' GROUP BY category)
UNION ALL SELECT 'top_negative_words', CAST(sum(least(k, 5)) AS BIGINT) FROM (SELECT category, count(DISTINCT word) AS k FROM kept_tokens WHERE sentiment = 'negative' GROUP BY category)
UNION ALL SELECT 'top_category_words', CAST(sum(least(k, 5)) AS BIGINT) FROM (SELECT category, count(DISTINCT word) AS k FROM kept_tokens GROUP BY category)
"""

TOP_ASPECT_BY_SENTIMENT_SQL = f"""
WITH c AS (SELECT {_NORM_SENT} AS sentiment, aspect, count(id) AS total FROM reviews
           WHERE {_NORM_SENT} IN ('negative', 'positive') GROUP BY 1, 2)
SELECT sentiment, aspect, total FROM c
QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY total DESC, aspect ASC NULLS LAST) = 1
"""

SENTIMENT_LABEL_AUDIT_SQL = f"""
SELECT sentiment AS raw, {_NORM_SENT} AS normalised, count(*) AS n,
       coalesce({_NORM_SENT} IN ('positive', 'negative', 'neutral'), false) AS valid
FROM reviews GROUP BY sentiment
"""

LABEL_CONFLICTS_SQL = f"""
SELECT id, category, aspect, list_sort(list(DISTINCT {_NORM_SENT})) AS sentiments
FROM reviews WHERE id IS NOT NULL AND sentiment IS NOT NULL
GROUP BY id, category, aspect HAVING count(DISTINCT {_NORM_SENT}) >= 2
"""

ASPECT_SENTIMENT_CUBE_SQL = f"""
WITH x AS (SELECT category, aspect, {_NORM_SENT} AS sentiment FROM reviews)
SELECT grouping(category) = 0 AS by_category, grouping(aspect) = 0 AS by_aspect,
       grouping(sentiment) = 0 AS by_sentiment, category, aspect, sentiment, count(*) AS total
FROM x GROUP BY CUBE (category, aspect, sentiment)
"""

EXACT_DUPLICATE_REVIEWS_SQL = r"""
WITH n AS (SELECT id, regexp_replace(regexp_replace(lower(review), '[\s\x0B]+', ' ', 'g'), '^ | $', '', 'g') AS norm_text
           FROM reviews WHERE id IS NOT NULL AND review IS NOT NULL)
SELECT norm_text, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM n WHERE norm_text <> '' GROUP BY norm_text HAVING count(DISTINCT id) >= 2
"""

WORD_POLARITY_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS},
c AS (SELECT word,
        count(*) FILTER (WHERE {_NORM_SENT} = 'positive') AS pos,
        count(*) FILTER (WHERE {_NORM_SENT} = 'negative') AS neg,
        count(*) FILTER (WHERE {_NORM_SENT} = 'neutral') AS neu,
        count(*) AS total
      FROM kept_tokens GROUP BY word)
SELECT word, pos, neg, neu, total,
       CASE WHEN pos + neg > 0 THEN (pos - neg) / (pos + neg) END AS polarity
FROM c WHERE total >= 20
"""

CATEGORY_KEYWORDS_TFIDF_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS},
tf AS (SELECT category, word, count(*) AS tf FROM kept_tokens WHERE category IS NOT NULL GROUP BY 1, 2),
cc AS (SELECT count(DISTINCT category) AS c FROM tf),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
s AS (SELECT tf.category, tf.word, tf.tf, df.df, tf.tf * ln(cc.c / df.df) AS score
      FROM tf JOIN df USING (word), cc),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS INTEGER) AS rank
      FROM s WHERE score > 0)
SELECT category, rank, word, tf, df, score FROM r WHERE rank <= 10
"""

WORD_BIGRAMS_SQL = r"""
WITH t AS (SELECT DISTINCT id, review FROM reviews WHERE id IS NOT NULL AND review IS NOT NULL),
p AS (SELECT list_filter(string_split_regex(regexp_replace(lower(review), '[^a-z\x{E0}-\x{1EF9}\s\x0B]', '', 'g'), '[\s\x0B]+'), lambda w: w <> '') AS toks FROM t),
b AS (SELECT toks[i] AS first, toks[i + 1] AS second FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM p))
SELECT first, second, count(*) AS freq FROM b GROUP BY 1, 2 HAVING count(*) >= 20
"""

REVIEW_LENGTH_BY_CATEGORY_SQL = r"""
WITH x AS (SELECT category, review,
             len(list_filter(string_split_regex(regexp_replace(lower(review), '[^a-z\x{E0}-\x{1EF9}\s\x0B]', '', 'g'), '[\s\x0B]+'), lambda w: w <> '')) AS nt
           FROM reviews)
SELECT category, count(*) AS n_rows,
       count(*) FILTER (WHERE review IS NULL OR NOT regexp_matches(review, '[^\s\x0B]')) AS n_empty,
       avg(nt) FILTER (WHERE review IS NOT NULL) AS avg_tokens,
       max(nt) FILTER (WHERE review IS NOT NULL) AS max_tokens,
       avg(length(review)) FILTER (WHERE review IS NOT NULL) AS avg_chars
FROM x GROUP BY category
"""

VOCABULARY_BY_CATEGORY_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS},
c AS (SELECT category, word, count(*) AS c FROM kept_tokens GROUP BY 1, 2)
SELECT category, sum(c) AS n_tokens, count(*) AS n_words, count(*) FILTER (WHERE c = 1) AS n_hapax
FROM c GROUP BY category
"""

STOPWORD_SHARE_SQL = f"""
WITH {q.REVIEW_TOKENS}, {q.STOPWORDS}
SELECT category, count(*) AS n_tokens,
       count(*) FILTER (WHERE word IN (SELECT word FROM stop_list)) AS n_stop,
       count(*) FILTER (WHERE word IN (SELECT word FROM stop_list)) / count(*) AS share
FROM all_tokens GROUP BY category
"""

ASPECT_PAIR_COOCCURRENCE_SQL = f"""
WITH each AS (
  SELECT id, aspect, list_distinct(list({q.norm_label('sentiment')}) FILTER (WHERE sentiment IS NOT NULL)) AS s
  FROM reviews WHERE id IS NOT NULL AND aspect IS NOT NULL GROUP BY 1, 2
),
pairs AS (
  SELECT a.aspect AS aspect_a, b.aspect AS aspect_b,
         coalesce(len(a.s), 0) > 0 AND coalesce(len(b.s), 0) > 0 AS compared,
         len(list_distinct(list_concat(a.s, b.s))) = 1 AS same
  FROM each a JOIN each b ON a.id = b.id AND a.aspect < b.aspect
)
SELECT aspect_a, aspect_b, count(*) AS n_reviews, count(*) FILTER (WHERE compared) AS n_compared,
       count(*) FILTER (WHERE compared AND same) AS n_agree,
       count(*) FILTER (WHERE compared AND same) / nullif(count(*) FILTER (WHERE compared), 0) AS agreement
FROM pairs GROUP BY 1, 2
"""

_TOP_WORDS_OF = """
SELECT '{report}', category, CAST(row_number() OVER (PARTITION BY category ORDER BY count(id) DESC, word) AS INTEGER) AS rank,
       word, count(id) FROM kept_tokens WHERE {rows} GROUP BY category, word QUALIFY rank <= 5"""

REVIEW_REPORTS_FROM_FILE_SQL = f"""
WITH reviews AS ({PARSE_REVIEW_LINES_SQL}), {q.REVIEW_TOKENS}, {q.STOPWORDS}
SELECT 'word_freq' AS report, NULL AS category, CAST(NULL AS INTEGER) AS rank, word AS label, count(id) AS total
FROM kept_tokens GROUP BY word HAVING count(id) > 500
UNION ALL SELECT 'category', NULL, NULL, category, count(id) FROM reviews GROUP BY category
UNION ALL SELECT 'aspect', NULL, NULL, aspect, count(id) FROM reviews GROUP BY aspect
UNION ALL SELECT 'negative_aspects', NULL, NULL, aspect, count(id) FROM reviews WHERE {_NORM_SENT} = 'negative' GROUP BY aspect
UNION ALL SELECT 'positive_aspects', NULL, NULL, aspect, count(id) FROM reviews WHERE {_NORM_SENT} = 'positive' GROUP BY aspect
UNION ALL ({_TOP_WORDS_OF.format(report='top_positive_words', rows="sentiment = 'positive'")})
UNION ALL ({_TOP_WORDS_OF.format(report='top_negative_words', rows="sentiment = 'negative'")})
UNION ALL ({_TOP_WORDS_OF.format(report='top_category_words', rows='true')})
"""

REVIEW_SEARCH_SQL = f"""
WITH d AS (SELECT *, regexp_extract_all(lower(review), '[a-z0-9\\x{{00E0}}-\\x{{1EF9}}]+') AS terms
           FROM (SELECT DISTINCT id, review FROM reviews WHERE id IS NOT NULL AND review IS NOT NULL)),
p AS (SELECT id, review, len(terms) AS len, unnest(terms) AS term FROM d),
t AS (SELECT id, review, len, term, count(*) AS tf FROM p GROUP BY ALL),
n AS (SELECT count(*) AS n, avg(len(terms)) AS avg_len FROM d WHERE len(terms) > 0),
f AS (SELECT term, count(*) AS df FROM t GROUP BY term),
q AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS term FROM (SELECT unnest({list(SEARCHES)}) AS query)),
s AS (SELECT query, id, review, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / avg_len)), 6) AS score
      FROM q JOIN t USING (term) JOIN f USING (term), n GROUP BY ALL),
r AS (SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, id) AS rank, id, score FROM s)
SELECT query, CAST(rank AS INTEGER) AS rank, id, score FROM r WHERE rank <= 10
"""
