"""Shared pieces of the result SQL that states what the rating and review jobs return.

The result SQL runs on DuckDB over the input tables registered as views under
their own names; tests compare each job's DataFrame with it. The pieces below are
composed into the per-job constants that sit beside each job.
"""

# Strip U+0000-U+0020 from both ends of a string expression.
def strip_ctl(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def strip_blank(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[ \t]+|[ \t]+$', '', 'g')"


def norm_label(expr: str) -> str:
    return f"lower({strip_blank(rf'''regexp_replace({expr}, '[\r\n]', '', 'g')''')})"


INT_RE = r"'[+-]?[0-9]+'"
DEC_RE = r"'[+-]?[0-9]+(\.[0-9]+)?'"

# Ratings parsed leniently from every raw line (shard, line_no, user_id, movie_id, rating).
LENIENT_RATINGS = f"""
lenient_fields AS (
  SELECT shard, line_no, string_split(line, ',') AS a FROM rating_lines
),
lenient_stripped AS (
  SELECT shard, line_no, len(a) AS nf,
         {strip_ctl('a[1]')} AS u, {strip_ctl('a[2]')} AS m, {strip_ctl('a[3]')} AS r
  FROM lenient_fields
),
lenient AS (
  SELECT shard, line_no, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(m AS BIGINT) AS movie_id,
         CAST(r AS DOUBLE) AS rating
  FROM lenient_stripped
  WHERE nf >= 3 AND regexp_full_match(u, {INT_RE}) AND regexp_full_match(m, {INT_RE})
    AND regexp_full_match(r, {DEC_RE})
    AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(m AS BIGINT) IS NOT NULL
)"""

# Current movies (last line wins) with the stored title and a stripped one.
CURRENT_MOVIES = f"""
cur_movies AS (
  SELECT movie_id, title, {strip_ctl('title')} AS stitle, genres
  FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)"""

CURRENT_USERS = f"""
cur_users AS (
  SELECT user_id, gender, age, occupation_id, zip,
         CASE WHEN upper({strip_blank('gender')}) IN ('M', 'F') THEN upper({strip_blank('gender')}) END AS g
  FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
)"""

CURRENT_OCCUPATIONS = """
cur_occ AS (
  SELECT occupation_id, occupation
  FROM occupations QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1
)"""

# One row per genre item of each current movie.
MOVIE_GENRES = f"""
movie_genre AS (
  SELECT movie_id, g AS genre FROM (
    SELECT movie_id, {strip_blank('unnest(string_split(genres, chr(124)))')} AS g FROM cur_movies
    WHERE genres IS NOT NULL
  ) WHERE g <> ''
)"""

COUNTED_RATINGS = """
counted AS (SELECT * FROM ratings WHERE rating IS NOT NULL)"""


def utc_year(ts: str) -> str:
    return f"CAST(year(make_timestamp({ts} * 1000000)) AS INTEGER)"


def age_band(age: str, labels=("0-18", "19-35", "36-50", "51+")) -> str:
    a, b, c, d = labels
    return (
        f"CASE WHEN {age} <= 18 THEN '{a}' WHEN {age} <= 35 THEN '{b}' "
        f"WHEN {age} <= 50 THEN '{c}' WHEN {age} > 50 THEN '{d}' END"
    )


# Review tokens: lower-case, delete characters outside the kept class, split on whitespace.
REVIEW_TOKENS = r"""
tok_rows AS (
  SELECT id, category, aspect, sentiment,
         string_split_regex(regexp_replace(lower(review), '[^a-z\x{E0}-\x{1EF9}\s\x0B]', '', 'g'), '[\s\x0B]+') AS parts
  FROM reviews WHERE review IS NOT NULL
),
all_tokens AS (
  SELECT id, w AS word, category, aspect, sentiment
  FROM (SELECT id, category, aspect, sentiment, unnest(parts) AS w FROM tok_rows) WHERE w <> ''
)"""

STOPWORDS = f"""
stop AS (
  SELECT DISTINCT {norm_label('word')} AS word FROM stopwords
),
stop_list AS (SELECT word FROM stop WHERE word <> ''),
kept_tokens AS (
  SELECT * FROM all_tokens t WHERE NOT EXISTS (SELECT 1 FROM stop_list s WHERE s.word = t.word)
)"""
