"""Each stage of the corpus pipeline, and all in a row. All documents are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

# Columns named like those that the stages add on their way.
CLASHING = ["lang_pred", "score", "spans", "toxicity", "text_id", "n_words", "matches", "taken_before", "mixed_id", "_own_0"]
DOCS = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
TABLES = {"labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}


def prose(seed, words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def documents(spark, texts):
    """Rows of (doc_id, text, lang, source), each column beyond them filled with its own name."""
    return spark.createDataFrame([(*row, *CLASHING) for row in texts], DOCS)


@pytest.fixture
def folder(spark, scratch, request):
    def write(**rows):
        path = os.path.join(scratch, request.node.name.replace("[", "-").replace("]", ""))
        for name, schema in TABLES.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")
        return path

    return write


def ids(before, after):
    """The ids that are left, once it is sure that the rows themselves are as before."""
    rows = after.select(before.columns).collect()
    assert {tuple(r) for r in rows} <= {tuple(r) for r in before.collect()}
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i))


def test_documents_without_a_language_go(spark, folder):
    docs = documents(spark, [
        (1, prose(1), "en", "a"), (2, None, "en", "a"), (3, "", None, "a"), (4, "12 !", None, None), (5, prose(5), None, None),
        (5, prose(5), None, None), (None, prose(6), "en", "a"),
    ])
    after = pipeline.identified(spark, docs, folder())
    assert after.columns == docs.columns and ids(docs, after) == [1, 5, 5, None]


def test_toxic_documents_go(spark, folder):
    rows = [(i, prose(i) + (" vile slur" if i % 4 == 0 else ""), "en", "a") for i in range(400)]
    docs = documents(spark, [*rows, (400, None, None, None), (401, "", "en", "a"), (1, rows[1][1], "en", "a")])
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400) if i // 4 % 2] + [(None, None, None)]
    after = pipeline.civil(spark, docs, folder(labels=labels))
    assert after.columns == docs.columns
    assert ids(docs, after) == sorted([i for i in range(402) if i % 4 or i == 400] + [1])


def test_one_document_of_each_group_stays(spark, folder):
    near = prose(1, 200)
    docs = documents(spark, [
        (3, near, "en", "a"), (1, near + " end", "en", "b"), (2, near, None, None), (4, prose(4), "en", "a"),
        (4, prose(4), "en", "a"), (5, None, "en", "a"), (6, "", "en", "a"), (7, "", "en", "a"), (None, near, "en", "a"),
        (None, prose(8), "en", "a"), (None, prose(8), "en", "a"),
    ])
    after = pipeline.distinct(spark, docs, folder())
    assert after.columns == docs.columns and ids(docs, after) == [1, 4, 5, 6, 7, None]


def test_documents_with_benchmark_passages_go(spark, folder):
    item = prose(9, 30)
    docs = documents(spark, [
        (1, prose(1) + " " + item.upper() + " " + prose(2), "en", "a"), (2, prose(3), "en", "a"), (3, None, None, None),
        (4, " ".join(item.split()[:9]), "en", "a"), (5, "so: Short. item!", "en", "a"), (2, prose(3), "en", "a"),
    ])
    after = pipeline.unseen(spark, docs, folder(benchmark=[(1, item), (2, "short item"), (3, None), (None, "so"), (4, "")]))
    assert after.columns == docs.columns and ids(docs, after) == [2, 2, 3, 4]


def test_mix_says_how_many_words_it_takes(spark, folder):
    rows = [(i, prose(i), "en", "abc"[i % 3]) for i in range(300)] + [(300, None, None, None), (301, "", "en", None)]
    docs = documents(spark, rows).withColumn("taken", F.lit("replaced"))
    after = pipeline.mixed(spark, docs, folder(labels=[(1, 1, 0), (1, 0, 0), (2, None, None)]))
    assert after.columns == [*docs.columns[:-1], "taken"] and dict(after.dtypes)["taken"] == "bigint"
    kept = ids(docs.drop("taken"), after.drop("taken"))
    assert len(kept) == len(set(kept)) and not {300, 301} & set(kept)
    taken = {r.source: r.n for r in after.groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert taken["a"] > taken["b"] > taken["c"] > 0 and abs(sum(taken.values()) / 12_000 - 1) < 0.02


@pytest.mark.parametrize("rows", [0, 60])
def test_all_stages_in_a_row(spark, folder, rows):
    item = prose(-1, 12)
    texts = [(i, prose(i // 2), "en", "ab"[i // 2 % 2]) for i in range(rows)]
    texts += [(rows, item, "en", "a"), (None, None, None, None)] if rows else []
    path = folder(benchmark=[(1, item)] if rows else [])
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    after = pipeline.run(spark, path)
    assert after.columns == [*documents(spark, texts).columns, "taken"]
    left = [r.doc_id for r in after.collect()]
    assert len(left) == len(set(left)) and set(left) <= set(range(0, rows, 2)) and bool(left) == bool(rows)
