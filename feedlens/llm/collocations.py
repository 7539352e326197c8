"""Phrases whose words occur together far more often than their parts would by chance.

Phrases are counted level by level: frequent words first, then pairs of them, then pairs
of frequent pairs that overlap in all but one word, and so on. A phrase can only be frequent
if both of its shorter phrases are, so each level counts few new ones, and exactly.

The frequent phrases of a level are numbered by frequency. A pair of numbers is a cell of a
square grid, which is cut into tiles. Most occurrences fall into the tiles of the frequent
numbers, and those are counted by direct address, one cell for each possible pair; the
pairs in thinly filled tiles are sorted instead. Only so many phrases get a number that
every task can hold them. A filter of bounded size stands for the rest, and pairs that
involve one of those are counted by hash; it lets some rare ones through, which the
summed counts then remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import mix, sliced, text_bytes, words
from feedlens.llm.storage import stored
from feedlens.operators.relational import top_k_per_group

# Bytes that end a piece of text, over whose border no phrase runs, and those between words.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, 0x09]] = True

# Frequent phrases that have a number, and the numbers along the side of a tile. There are
# 2**16 tiles, so 16 bits name one.
NUMBERED = 1 << 18
TILE = 1 << 10
# With this many pairs in a tile, counting all its cells costs less than sorting the pairs.
DENSE_PAIRS = 1 << 14
# Pairs that a task gathers before it counts them.
BUFFER_PAIRS = 1 << 21
# The filter has 16 bits for each phrase without a number, and at most 2**28 (32 MB).
FILTER_BITS = 28

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of the phrase that two overlapping phrases (or two words) make."""
    return mix(left * _FACTOR + right)


class Occurrences(NamedTuple):
    """The words of a column in order."""

    ids: np.ndarray  # one for each word of a language
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray  # row of the column
    linked: np.ndarray  # whether the next word follows in the same piece


def occurrences(texts: pa.Array, language: np.ndarray) -> Occurrences:
    """Find all words; `language` has a number for each text's language."""
    found = words(texts, PIECE_ENDS | BLANKS)
    data, _ = text_bytes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[data], dtype=np.int32)])
    piece = ends[found.start]
    linked = np.zeros(len(text), bool)
    linked[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return Occurrences(_joined(found.ids, language.view(np.uint64)[text]), found.start, found.end, text, linked)


class Frequent(NamedTuple):
    """The frequent phrases of one length, as tasks look them up.

    A phrase goes by its number or, if it has none, by its id. Numbers are small, so pairs of
    them take little room in a shuffle.
    """

    ids: np.ndarray  # of the numbered ones, ascending
    number: np.ndarray  # of each, from 0 for the most frequent
    bits: np.ndarray  # filter of the others, in 64-bit words; empty if all are numbered

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        """The number of each phrase, or -1."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, self.number[at], -1)

    def maybe(self, ids: np.ndarray) -> np.ndarray:
        """Whether each phrase may be one of those without a number."""
        if not len(self.bits):
            return np.zeros(len(ids), bool)
        place = ids & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent(phrases: DataFrame, numbered: int = NUMBERED) -> tuple[Frequent, DataFrame]:
    """Number the `numbered` most frequent of `phrases` (id, n) and make a filter of the others.

    Also returns `phrases` with what each goes by, `name`.
    """
    first = phrases.select("id", "n").orderBy(F.desc("n"), "id").limit(numbered).select("id").toArrow()
    ids = first.column("id").to_numpy().view(np.uint64)
    numbers = phrases.sparkSession.createDataFrame(first.append_column("number", pa.array(np.arange(len(ids)))))
    named = phrases.join(numbers, "id", "left").withColumn("name", F.coalesce("number", "id")).drop("number")
    order = np.argsort(ids)
    rest = phrases.count() - len(ids)
    bits = np.zeros(0, np.uint64)
    if rest > 0:
        size = min(FILTER_BITS, max(6, (16 * rest).bit_length()))
        place = F.col("id").bitwiseAND((1 << size) - 1)
        word = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int")))
        # At most 2**22 rows come back, 64 bits of the filter each.
        set_bits = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(word.alias("word")).toArrow()
        bits = np.zeros(1 << (size - 6), np.uint64)
        bits[set_bits.column("at").to_numpy()] = set_bits.column("word").to_numpy().view(np.uint64)
    return Frequent(ids[order], order.astype(np.int64), bits), named


def count_cells(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of numbers and how often each occurs."""
    side = NUMBERED // TILE
    tile = (left // TILE * side + right // TILE).astype(np.uint16)
    order = np.argsort(tile, kind="stable")  # in linear time for 16 bits
    left, right = left[order], right[order]
    sizes = np.bincount(tile, minlength=side * side)
    begins = np.cumsum(sizes) - sizes
    sparse = np.ones(len(left), bool)
    cells, counts = [], []
    for t in np.flatnonzero(sizes >= DENSE_PAIRS):
        inside = slice(begins[t], begins[t] + sizes[t])
        table = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
        taken = np.flatnonzero(table)
        cells.append((t // side * TILE + taken // TILE) * NUMBERED + t % side * TILE + taken % TILE)
        counts.append(table[taken])
        sparse[inside] = False
    others = np.unique(left[sparse] * NUMBERED + right[sparse], return_counts=True)
    cell = np.concatenate([*cells, others[0]])
    return cell // NUMBERED, cell % NUMBERED, np.concatenate([*counts, others[1]])


def _count_words(docs: DataFrame) -> DataFrame:
    """id, lang, phrase, n of every word (text, lang, language)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "text"):
                texts, lang = piece.column("text"), piece.column("lang")
                of = occurrences(texts, piece.column("language").to_numpy())
                ids, at, n = np.unique(of.ids, return_index=True, return_counts=True)
                data = text_bytes(texts)[0].tobytes().lower()  # ASCII letters only, as these are bytes
                names = [data[start:end].decode() for start, end in zip(of.start[at].tolist(), of.end[at].tolist())]
                columns = [pa.array(ids.view(np.int64)), lang.take(pa.array(of.text[at])), pa.array(names, pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "lang", "phrase", "n"])

    schema = StructType.fromDDL("id long, lang string, phrase string, n long")
    return docs.mapInArrow(run, schema).groupBy("id", "lang", "phrase").agg(F.sum("n").alias("n"))


def _count_pairs(docs: DataFrame, length: int, known: Frequent) -> DataFrame:
    """left, right, n of the phrases whose two shorter phrases, of `length` words, may be frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        gathered: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0

        def rows(*columns: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["left", "right", "n"])

        for batch in batches:
            for piece in sliced(batch, "text"):
                of = occurrences(piece.column("text"), piece.column("language").to_numpy())
                unit, whole = of.ids, np.ones(len(of.ids), bool)
                for _ in range(length - 1):
                    whole = whole[:-1] & whole[1:] & of.linked[: max(0, len(whole) - 1)]
                    unit = _joined(unit[:-1], unit[1:])
                number = np.where(whole, known.numbers(unit), -1)
                linked = of.linked[: max(0, len(unit) - 1)]
                both = linked & (number[:-1] >= 0) & (number[1:] >= 0)
                gathered.append((number[:-1][both], number[1:][both]))
                waiting += len(gathered[-1][0])
                if len(known.bits):
                    some = whole & known.maybe(unit)
                    other = linked & some[:-1] & some[1:] & ~both
                    name = np.where(number >= 0, number, unit.view(np.int64))
                    left, right = name[:-1][other], name[1:][other]
                    pair = _joined(unit[:-1][other], unit[1:][other])
                    _, at, n = np.unique(pair, return_index=True, return_counts=True)
                    yield rows(left[at], right[at], n)
                if waiting >= BUFFER_PAIRS:
                    yield rows(*count_cells(*map(np.concatenate, zip(*gathered))))
                    gathered, waiting = [], 0
        if waiting:
            yield rows(*count_cells(*map(np.concatenate, zip(*gathered))))

    pairs = docs.mapInArrow(run, StructType.fromDDL("left long, right long, n long"))
    return pairs.groupBy("left", "right").agg(F.sum("n").alias("n"))


def _with_ids(phrases: DataFrame) -> DataFrame:
    """Replace left_id and right_id by the id of the phrase that they make."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            columns = [pa.array(_joined(left, right).view(np.int64)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *batch.schema.names[2:]])

    others = phrases.columns[2:]
    schema = StructType([*StructType.fromDDL("id long"), *phrases.select(*others).schema])
    return phrases.select("left_id", "right_id", *others).mapInArrow(run, schema)


def frequent_phrases(docs: DataFrame, least: int, longest: int, numbered: int = NUMBERED) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to `longest` words that occur `least` times or more, and each language's size.

    Returns (lang, phrase, size in words, n) and (lang, total, the occurrences of all words).
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    counted = stored(_count_words(docs), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    level = counted.where(F.col("n") >= least).withColumn("size", F.lit(1))
    levels = [level]
    docs = docs.select("text", "language")
    for length in range(1, longest):
        known, named = frequent(level, numbered)
        if not len(known.ids):
            break
        pairs = _count_pairs(docs, length, known).where(F.col("n") >= least)
        left = named.select(F.col("name").alias("left"), F.col("id").alias("left_id"), "lang", "phrase")
        word = F.substring_index("phrase", " ", -1).alias("word")
        right = named.select(F.col("name").alias("right"), F.col("id").alias("right_id"), word)
        phrase = F.concat_ws(" ", "phrase", "word").alias("phrase")
        joined = pairs.join(left, "left").join(right, "right")
        longer = _with_ids(joined.select("left_id", "right_id", "lang", phrase, "n"))
        level = stored(longer.withColumn("size", F.lit(length + 1)), "phrases")
        levels.append(level)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases.select("lang", "phrase", "size", "n"), totals


def _weakest_cuts(candidates: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add l, r, n and score of the cut at which each candidate holds together least."""
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
    # Decimals of 38 digits keep the products exact.
    score = F.expr("CAST(1000 AS DECIMAL(38, 0)) * a * total div (CAST(l AS DECIMAL(38, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    found = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(weakest)
    return found.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, percent: int = 100, numbered: int = NUMBERED
) -> DataFrame:
    """The `top` phrases of each language in `docs` (text, lang) whose words belong together.

    Words are parted by blanks and tabs, ASCII letters lower-cased, and no phrase runs over
    a punctuation mark `.,;:!?` or a line break. Phrases of 2 to `longest` words that occur
    `least` times or more count. Cut in two, a phrase occurs `score` / 1000 times as often
    as its parts would meet by chance; its weakest cut counts, of equal ones the first. A
    phrase is left out if `percent` of its occurrences or more lie in one longer phrase.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two parts), n (all
    words of the language) and score, by score, a and phrase. Texts without a language share
    `und`; null and empty texts have no words, repeated rows count each time, other columns
    are not read. Without frequent phrases the result is empty.
    """
    phrases, totals = frequent_phrases(docs, least, longest, numbered)
    candidates = phrases.where("size >= 2").withColumnRenamed("n", "a")
    # Whatever longer phrase holds most of its occurrences, one with a single further word
    # holds at least as many.
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = candidates.where("size >= 3").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("within") * 100 < F.col("a") * percent, F.lit(True))
    )
    scored = _weakest_cuts(kept.drop("within"), phrases, totals)
    ranked = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
