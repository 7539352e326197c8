"""Toxicity scores learned from confirmed toxic documents and unlabelled ones.

Only toxic examples are confirmed; the unlabelled documents hold an unknown mix. The
classifiers minimise the non-negative positive-unlabelled risk: with p the share of
toxic documents in general,

    p * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - p * loss(toxic as clean))

where the second part estimates the loss on clean documents without having any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import NOT_ALPHANUMERIC, sliced, with_columns, words
from feedlens.llm.sampling import bounded_sample

# Documents that each classifier learns from, and the number of classifiers.
TOXIC_EXAMPLES = 4_000
UNLABELLED_EXAMPLES = 12_000
CLASSIFIERS = 3

# Words are told apart in so many classes, whole and by their first bytes.
_CLASSES = 1 << 20
_STEM = 8
_STEPS = 300
_RATE = 0.1
# Evidence that a word is commoner in toxic documents: least log-likelihood ratio.
_EVIDENCE = 12.0


class Classifiers(NamedTuple):
    place: np.ndarray  # row of each class in `weights`; 0: without weight
    weights: np.ndarray  # one column for each classifier
    bias: np.ndarray


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the words in a text and of their beginnings: text, class."""
    text, found = [], []
    for stem in (0, _STEM):
        of = words(column, NOT_ALPHANUMERIC, stem)
        text.append(np.repeat(np.arange(len(column)), np.diff(of.first)))
        found.append((of.ids >> np.uint64(44)).astype(np.int64))
    return np.concatenate(text), np.concatenate(found)


def _train(text: np.ndarray, found: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit one linear classifier: the classes with a weight, the weights, the bias.

    `text` and `found` pair each document with the classes of words that it has.
    """
    positive, n_p, n_u = toxic[text], max(1, toxic.sum()), max(1, (~toxic).sum())
    p = np.bincount(found[positive], minlength=_CLASSES)
    u = np.bincount(found[~positive], minlength=_CLASSES)
    common = (p + u) / (n_p + n_u)
    evidence = p * np.log(np.maximum(p, 1) / np.maximum(n_p * common, 1e-9))
    evidence += u * np.log(np.maximum(u, 1) / np.maximum(n_u * common, 1e-9))
    # Of the unlabelled documents with the word, the share that is toxic.
    share = prior * p / n_p / np.maximum(u / n_u, 1e-9)
    chosen = np.flatnonzero((p > 2) & (evidence > _EVIDENCE) & (share > 0.5))
    place = np.full(_CLASSES, -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[found] >= 0
    row, column = text[kept], place[found[kept]]
    sign = np.where(toxic, prior / n_p, 0.0), np.where(toxic, -prior / n_p, 1.0 / n_u)
    weights, bias = np.zeros(len(chosen)), 0.0
    moment, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, _STEPS + 1):
        chance = 1 / (1 + np.exp(-(np.bincount(row, weights[column], len(toxic)) + bias)))
        slope = chance * (1 - chance)
        clean_risk = (sign[1] * chance).sum()
        # Below zero the estimate has been fitted too closely, so it is let rise again.
        by_text = slope * (sign[1] - sign[0]) if clean_risk >= 0 else -slope * sign[1]
        gradient = np.append(np.bincount(column, by_text[row], len(chosen)) + 1e-6 * weights, by_text.sum())
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = _RATE * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return chosen, weights, bias


def learn_toxicity(
    docs: DataFrame, toxic: DataFrame, prior: float, toxic_examples: int = TOXIC_EXAMPLES,
    unlabelled_examples: int = UNLABELLED_EXAMPLES, classifiers: int = CLASSIFIERS,
) -> Classifiers:
    """Train classifiers, each in a task of its own and on its own sample.

    `docs` has doc_id and text and holds all documents to learn from, `toxic` the
    doc_id of those confirmed. The other documents count as unlabelled. `prior` is
    the share of toxic documents in general. Without confirmed documents there is
    nothing to learn, and no text counts as toxic.
    """
    confirmed = toxic.select("doc_id").where("doc_id is not null").distinct()
    others = docs.select("doc_id").join(confirmed, "doc_id", "left_anti")
    samples = None
    for k in range(classifiers):
        for ids, rows, flag in ((confirmed, toxic_examples, True), (others, unlabelled_examples, False)):
            one = bounded_sample(ids, rows, k).select("doc_id", F.lit(k).alias("member"), F.lit(flag).alias("toxic"))
            samples = one if samples is None else samples.unionAll(one)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "text"):
                text, found = _features(piece.column("text"))
                pairs = np.unique(text * _CLASSES + found)
                edges = np.searchsorted(pairs, np.arange(len(piece) + 1) * _CLASSES)
                classes = (pairs % _CLASSES).astype(np.int32)
                has = [classes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("member"), piece.column("toxic"), pa.array(has, pa.binary())], ["member", "toxic", "has"]
                )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.select(["toxic", "has"]).group_by(["toxic", "has"]).aggregate([])  # copies count once
        has = [np.frombuffer(b, np.int32) for b in sample["has"].to_pylist()]
        text = np.repeat(np.arange(len(has)), [len(h) for h in has])
        found = np.concatenate([*has, np.zeros(0, np.int32)]).astype(np.int64)
        chosen, weights, bias = _train(text, found, sample["toxic"].to_numpy(), prior)
        lists = pa.array([chosen.tolist()], pa.list_(pa.int64())), pa.array([weights.tolist()], pa.list_(pa.float64()))
        return pa.table([*lists, pa.array([bias])], ["classes", "weights", "bias"])

    # The samples have a fixed greatest size, so every task can hold them.
    drawn = docs.select("doc_id", "text").join(F.broadcast(samples), "doc_id").select("text", "member", "toxic")
    ready = drawn.mapInArrow(extract, "member int, toxic boolean, has binary")
    made = ready.groupBy("member").applyInArrow(fit, "classes array<long>, weights array<double>, bias double").collect()
    every = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.array(m.classes, np.int64) for m in made)]))
    place = np.zeros(_CLASSES, np.int32)
    place[every] = np.arange(1, len(every) + 1)
    table = np.zeros((len(every) + 1, len(made)))
    for k, m in enumerate(made):
        table[place[np.array(m.classes, np.int64)], k] = m.weights
    return Classifiers(place, table, np.array([m.bias for m in made]))


def score_toxicity(docs: DataFrame, learned: Classifiers) -> DataFrame:
    """Add toxicity (0 to 1) to `docs`, from the column text alone; from 0.5 a text counts as toxic.

    It is the classifiers' mean. A null or empty text scores like one without any
    telling word. An existing column toxicity is replaced, other columns and repeated
    rows are kept.
    """
    known = docs.sparkSession.sparkContext.broadcast(learned)

    def compute(column: pa.Array) -> list[pa.Array]:
        place, weights, bias = known.value
        if not len(bias):
            return [pa.array(np.zeros(len(column)))]
        text, found = _features(column)
        row = place[found]
        pairs = np.unique(text[row > 0] * np.int64(len(weights)) + row[row > 0])
        text, row = np.divmod(pairs, len(weights))
        total = np.stack([np.bincount(text, w, len(column)) for w in weights[row].T], 1) + bias
        return [pa.array((1 / (1 + np.exp(-total))).mean(1))]

    return with_columns(docs, "text", StructType.fromDDL("toxicity double"), compute)
