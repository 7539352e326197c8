"""Language identification of texts that may mix languages.

Each word is scored for each language by its letter sequences. The script of a word
narrows the languages it can be in to those that use the script. A Viterbi search
over the words, with a penalty for every change of language, then labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import WHITE_SPACE, Words, sliced, text_bytes, with_columns, words
from feedlens.llm.sampling import bounded_sample_by

# Where scripts begin, as code points in ascending order, and the script's number (0:
# no script in particular). Scripts only narrow the choice of languages.
SCRIPT_RANGES = [
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00C0, 1),
    (0x0250, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6),
    (0x0700, 0), (0x0900, 7), (0x0980, 8), (0x0E00, 9), (0x0E80, 0), (0x10A0, 10),
    (0x1100, 11), (0x1200, 12), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 13),
    (0x3100, 0), (0x3400, 14), (0xA000, 0), (0xAC00, 11), (0xD7B0, 0), (0xF900, 14),
    (0xFB00, 0), (0x20000, 14), (0x30000, 0),
]
SCRIPTS = 15

# Labelled documents that a model learns from.
TRAINING_DOCUMENTS = 20_000
# Letter sequences are counted in so many classes.
_CLASSES = 1 << 16
# Natural logarithm of how much likelier another language must make a stretch of words.
SWITCH_PENALTY = 15.0
# A language uses a script if it writes more than this share of its words in it.
_SCRIPT_SHARE = 0.001

UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # log-probability of each class of sequences, one column a language
    uses: np.ndarray  # whether a script (row) is used by a language


def _sequences(column: pa.Array) -> np.ndarray:
    """The class of the three bytes around each byte, letters in lower case; 0 between words."""
    data, _ = text_bytes(column)
    folded = np.where((data >= 65) & (data <= 90), data + 32, data)
    gap = WHITE_SPACE[data]
    folded[gap] = 32
    around = np.full(len(data) + 2, 32, np.uint32)
    around[1:-1] = folded
    three = around[:-2] << 16 | around[1:-1] << 8 | around[2:]
    classes = (three * np.uint32(0x9E3779B1)) >> np.uint32(16)
    classes[gap] = 0
    return np.maximum(classes, ~gap)


def _scripts(column: pa.Array, of: Words) -> np.ndarray:
    """The script of each word's first character."""
    data, _ = text_bytes(column)
    b = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    lead = b[of.start]
    second, third, fourth = (b[of.start + k] & 63 for k in (1, 2, 3))
    point = np.select(
        [lead < 0x80, lead < 0xE0, lead < 0xF0],
        [lead, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third],
        (lead & 7) << 18 | second << 12 | third << 6 | fourth,
    )
    begins, numbers = np.array(SCRIPT_RANGES).T
    return numbers[np.searchsorted(begins, point, "right") - 1]


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from about `documents` rows of `labelled` (doc_id, text, lang) how languages look.

    Every language that occurs is learned: the rows are dealt evenly over the languages,
    and all those of a rare one are taken. Rows without a text or a language are passed over.
    """
    sample = bounded_sample_by("lang", labelled.where("lang is not null and text is not null"), documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in sliced(batch, "text"):
                text, of = piece.column("text"), words(piece.column("text"))
                classes, (_, at) = _sequences(text), text_bytes(text)
                scripts = _scripts(text, of)
                for i, lang in enumerate(piece.column("lang").to_pylist()):
                    own = total.setdefault(lang, np.zeros(_CLASSES + SCRIPTS, np.int64))
                    own[:_CLASSES] += np.bincount(classes[at[i] : at[i + 1]], minlength=_CLASSES)
                    own[_CLASSES:] += np.bincount(scripts[of.first[i] : of.first[i + 1]], minlength=SCRIPTS)
        for lang, n in total.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "class": used, "n": n[used]})

    counted = sample.select("text", "lang").mapInArrow(count, "lang string, class long, n long")
    found = counted.groupBy("lang", "class").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    n = np.zeros((_CLASSES + SCRIPTS, len(languages)))
    n[found["class"].to_numpy(), np.searchsorted(languages, found["lang"].to_pylist())] = found["n"].to_numpy()
    by_class, by_script = n[:_CLASSES] + 0.5, n[_CLASSES:]
    weights = np.log(by_class / by_class.sum(0)).astype(np.float32)
    weights[0] = 0  # between words
    uses = by_script > _SCRIPT_SHARE * by_script.sum(0)
    uses[0] = True
    uses[~uses.any(1)] = True  # a script that no language uses rules none out
    return LanguageModel(languages, weights, uses)


def best_languages(score: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi search: the language of each word, for the words first[i]:first[i + 1] of each text.

    All texts take each step together, the longest ones first.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    active = np.searchsorted(-count, -np.arange(count.max(initial=0)), "left")
    total = np.zeros((len(count), score.shape[1]), np.float32)
    leader = np.zeros(len(score), np.int32)
    changed = np.zeros(score.shape, bool)
    rows = np.arange(len(count))
    for step, n in enumerate(active):
        own, word = total[:n], begin[:n] + step
        top = own.argmax(1)
        after_change = (own[rows[:n], top] - np.float32(penalty))[:, None]
        leader[word], changed[word] = top, own < after_change
        np.maximum(own, after_change, out=own)
        own += score[word]
        own -= own.max(1, keepdims=True)  # keeps long sums exact
    state = total.argmax(1)
    best = np.zeros(len(score), np.int32)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        word, now = begin[:n] + step, state[:n]
        best[word] = now
        state[:n] = np.where(changed[word, now], leader[word], now)
    return best


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; a null one has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add lang_pred, score and spans to `docs`, from the column text alone.

    `spans` lists stretches of one language: start and end in words, lang. `lang_pred`
    is the language with the most letters, the first by name of equals, and `score`
    (0 to 1) its share of the text. A text that is null or has no letter gets `und`,
    0 and no spans, and so does every text if the model knows no language. Existing
    columns with the added names are replaced, other columns and repeated rows kept.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    added = "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    fields = [pa.field("start", pa.int32()), pa.field("end", pa.int32()), pa.field("lang", pa.string())]

    def compute(column: pa.Array) -> list[pa.Array]:
        languages, weights, uses = known.value
        of, n, kinds = words(column), len(column), len(languages)
        if not kinds or not len(of.ids):
            nothing = pa.array([[]] * n, pa.list_(pa.struct(fields)))
            return [pa.array([UNDETERMINED] * n), pa.array(np.zeros(n)), nothing]
        score = np.add.reduceat(weights[_sequences(column)], of.start, axis=0)
        score[~uses[_scripts(column, of)]] -= 100
        best = best_languages(score, of.first, penalty)
        text = np.repeat(np.arange(n), np.diff(of.first))
        size = np.bincount(text * kinds + best, of.end - of.start, n * kinds).reshape(n, kinds)
        share = size.max(1) / np.maximum(size.sum(1), 1)
        new = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.diff(best, prepend=-1).astype(bool))
        names = pa.array(languages, pa.string())
        start, end = new - of.first[text[new]], np.append(new[1:], len(text)) - of.first[text[new]]
        spans = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), names.take(pa.array(best[new]))], fields=fields)
        first = np.searchsorted(text[new], np.arange(n + 1)).astype(np.int32)
        return [names.take(pa.array(size.argmax(1))), pa.array(share), pa.ListArray.from_arrays(first, spans)]

    judged = with_columns(docs, "text", StructType.fromDDL(added), compute)
    written = has_letters(F.col("text"))
    return judged.withColumns({
        "lang_pred": F.when(written, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(written, F.col("score")).otherwise(0.0),
        "spans": F.when(written, F.col("spans")).otherwise(F.array()),
    })
