"""Operators on whole texts against plain versions. All documents are made up for the tests."""

import base64
import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identified
from feedlens.llm import decontamination, near_duplicates as nd, token_attribution
from feedlens.llm.arrow_text import words
from feedlens.llm.components import connected_components
from feedlens.llm.decontamination import find_matches, words_hit
from feedlens.llm.language_id import identify_languages, learn_languages
from feedlens.llm.language_model import learn_suffix_tree, score_texts
from feedlens.llm.sampling import fold
from feedlens.llm.source_mixing import mix_sources, word_count
from feedlens.llm.token_attribution import count_tokens, section_rows
from feedlens.llm.toxicity import learn_toxicity, score_toxicity

DOCS = "doc_id long, text string, score string"
ODD = [None, "", " \t\n", "one", "\u00a0\u2028", "x" * 300_000, "a\x1fb A", "é É"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def texts(n, seed=0, vocabulary=60, length=80):
    rng = random.Random(seed)
    return [" ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(rng.randint(1, length))) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(rows)], DOCS)


def test_words_of_a_column():
    of = words(pa.array(ODD))
    assert list(of.first[1:] - of.first[:-1]) == [len(split(t)) for t in ODD]
    named = {}
    for word, number in zip([w for t in ODD for w in split(t)], of.ids):
        assert named.setdefault(word, number) == number
    assert len(set(named.values())) == len(named)
    sliced = words(pa.array(["drop", "Ab cd"]).slice(1))
    assert list(sliced.ids) == list(words(pa.array(["ab CD"])).ids)


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 52), (51, 52), (60, 60), (70, 71), (71, 70), (70, 71)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50, 52: 50, 70: 70, 71: 70}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 10)
    rng = random.Random(1)
    base = texts(30, length=150)
    rows = base + base[:10] + ODD + ["one"]
    for t in base[:5]:  # near copies, most of them not linked with each other
        for _ in range(25):
            w = t.split(" ")
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = f"new{rng.random()}"
            rows.append(" ".join(w))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split(t)) else set() for t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = {r.doc_id: r for r in nd.near_duplicates(frame(spark, rows), percent).collect()}
    assert [got[i].component_id for i in range(len(rows))] == group
    assert [got[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert nd.near_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_benchmark_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK", 900)  # several blocks
    items = texts(20, 5, length=30) + ["w1 w2 w3", "w5", "", None, "--", "É x9"]
    docs = texts(60, 6) + ODD + [f"z {items[0]} z {items[0]}", items[1].upper().replace(" ", "-"), "É, x9!", "é x9"]
    parts = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    sought = {}
    for item, text in enumerate(items):
        w = parts(text)
        k = min(10, len(w))
        for i in range(len(w) - k + 1 if k else 0):
            sought.setdefault(tuple(w[i : i + k]), set()).add(item)
    bench = spark.createDataFrame([*enumerate(items), (None, "w1")], "item_id long, text string")
    found = find_matches(frame(spark, docs), bench).select("*", words_hit(F.col("matches")).alias("hit"))
    assert found.columns == ["doc_id", "text", "score", "n_words", "matches", "hit"]
    for r in found.collect():
        w, hit, which = parts(r.text), set(), set()
        for i in range(len(w)):
            for k in range(1, 11):
                if i + k <= len(w) and (own := sought.get(tuple(w[i : i + k]))):
                    hit |= set(range(i, i + k))
                    which |= own
        assert (r.n_words, r.hit, {m.item_id for m in r.matches}) == (len(w), len(hit), which), r.text
    assert all(not r.matches for r in find_matches(frame(spark, docs), bench.limit(0)).collect())


def test_language_model_is_a_distribution_that_beats_word_counts(spark):
    # Words alternate by a rule, which word counts cannot see.
    rng = random.Random(2)
    rows = [" ".join(f"{'ab'[i % 2]}{rng.randint(0, 3)}" for i in range(rng.randint(2, 40))) for _ in range(300)] + ODD
    docs = frame(spark, rows)
    held_out = fold(F.col("doc_id"), 10) == 0
    tree, counts = learn_suffix_tree(docs.where(~held_out))
    got = score_texts(docs, tree, counts).withColumn("held_out", held_out).collect()
    assert len(got) == len(rows)
    known = Counter(w for r in got if not r.held_out for w in split(rows[r.doc_id]))
    ends = sum(not r.held_out for r in got)
    total, distinct = sum(known.values()) + ends, len(known) + 1
    chance = lambda n: math.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
    for r in got:
        w = split(rows[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w) + 1, sum(known[x] > 0 for x in w) + 1, total)
        assert math.isclose(r.base_score, sum(chance(known[x]) for x in w) + chance(ends), rel_tol=1e-9)
        assert r.score < 0
    later = [r for r in got if r.held_out]
    assert sum(r.score for r in later) > 0.8 * sum(r.base_score for r in later)
    nothing, none = learn_suffix_tree(docs.limit(0))
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in score_texts(docs, nothing, none).collect())


def test_contexts_need_no_share_of_the_corpus(spark):
    rng = random.Random(9)
    rows = [" ".join(f"w{rng.randrange(500)}" for _ in range(2000)) for _ in range(300)]
    rows += ["kappa lambda", "omega sigma"] * 30
    tree, table = learn_suffix_tree(frame(spark, rows))
    asked = frame(spark, ["kappa lambda", "kappa sigma"])
    usual, odd = (r.score for r in score_texts(asked, tree, table).orderBy("doc_id").collect())
    assert usual > odd + 1


def test_contexts_are_as_long_as_the_evidence_for_them(spark):
    rng = random.Random(10)
    before = [" ".join(rng.choices(["kappa", "omega"], k=3)) for _ in range(800)]
    rows = [f"{b} {'lambda' if b == 'kappa kappa kappa' else 'sigma'}" for b in before]
    tree, table = learn_suffix_tree(frame(spark, rows))
    asked = frame(spark, ["kappa kappa kappa lambda", "kappa kappa kappa sigma"])
    usual, odd = (r.score for r in score_texts(asked, tree, table).orderBy("doc_id").collect())
    assert usual > odd + 1


def test_languages_and_spans(spark):
    sample = {
        "aa": "ostra velka mindo tarsil", "bb": "quuxi zzepo wwaku jjixo", "cc": "жадно весна моряк",
    }
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(sample[k].split(), k=30)), k) for i, k in enumerate([*sample] * 20)]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "ostra", None)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    asked = [*ODD[:3], "12 !? 7", "ostra mindo", "Zzepo jjixo!", " ".join([sample["aa"]] * 5 + [sample["bb"]] * 3), "весна"]
    got = {r.doc_id: r for r in identify_languages(frame(spark, asked), model).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["und"] * 4 + ["aa", "bb", "aa", "cc"]
    assert [(s.start, s.end, s.lang) for s in got[6].spans] == [(0, 20, "aa"), (20, 32, "bb")]
    assert 0.5 < got[6].score < 0.8 and got[4].score == 1 and got[0].score == 0
    nothing = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(frame(spark, ODD), nothing).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_large_corpus(spark):
    rows = [(i, "quuxi zzepo wwaku" if i % 2 else "ostra velka mindo", "bb" if i % 2 else "aa") for i in range(6000)]
    rows += [(7000 + i, "hyrrn fjolt gnaesk", "cc") for i in range(5)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents=60)
    assert model.languages == ["aa", "bb", "cc"]
    asked = frame(spark, ["gnaesk hyrrn", "velka ostra", "zzepo wwaku"])
    assert {r.doc_id: r.lang_pred for r in identify_languages(asked, model).collect()} == {0: "cc", 1: "aa", 2: "bb"}


@pytest.mark.parametrize("lang", [None, "aa"])
def test_documents_with_letters_stay_with_and_without_labels(spark, lang):
    rows = [(i, t, lang) for i, t in enumerate(["ostra velka", "жадно", None, "", "12 !? 7"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(identified(spark, docs, "").collect()) == rows[:2]


def test_toxic_words_are_learned_from_few_labels(spark):
    rng = random.Random(5)
    clean = texts(1200, 7, vocabulary=300)
    toxic = {i for i in range(1200) if rng.random() < 0.15}
    rows = [t + " " + rng.choice(["nastyword", "vileword"]) if i in toxic else t for i, t in enumerate(clean)]
    labelled = [(i,) for i in sorted(toxic) if i % 2]  # half of them are confirmed
    docs = frame(spark, rows).where("doc_id < 1000")
    confirmed = spark.createDataFrame(labelled, "doc_id long").where("doc_id < 1000")
    learned = learn_toxicity(docs, confirmed, 0.15)
    got = {r.doc_id: r.toxicity for r in score_toxicity(frame(spark, rows + ODD), learned).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    right = sum((got[i] >= 0.5) == (i in toxic) for i in range(1000, 1200))
    assert right >= 195
    assert all(got[1200 + k] < 0.5 for k in range(len(ODD)))
    untaught = learn_toxicity(docs, confirmed.limit(0), 0.15)
    assert {r.toxicity >= 0.5 for r in score_toxicity(docs, untaught).collect()} == {False}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), t, rng.choice([None, 0.5, 2.0])) for i, t in enumerate(texts(500, 8))]
    rows += [(900, "tiny", "one two", None), (901, "none", None, None), (902, "none", " ", 0.0), (5, "a", "x y", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, quality double")
    sized = docs.withColumn("size", word_count(F.col("text")))
    got = mix_sources(sized, [5, 2, 1]).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(sized.repartition(7), [5, 2, 1]).collect())
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    # Sources by name weigh 5, 2, 1 and again; those above three times their size give way.
    weight = dict(zip(["a", "b", "c", "d", "none", "tiny", None], [5, 2, 1, 5, 2, 1, 5]))
    full, want = set(), {}
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = left / sum(w for s, w in weight.items() if s not in full)
        want = {s: 3 * sizes[s] if s in full else share * w for s, w in weight.items()}
        above = {s for s in weight if s not in full and want[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    assert all(math.isclose(target[s], want[s], rel_tol=1e-9) and abs(taken[s] - want[s]) < 1 for s in weight)
    assert mix_sources(sized.limit(0), [5, 2, 1]).count() == 0


def test_long_texts_have_the_tokens_of_one_encoding(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        encoder, _ = token_attribution._encoder(ranks.read())
    unbroken = "".join(random.Random(4).choices("abcdeéäxyz", k=300_000))
    for text in (unbroken, "中" * 250_000, "a1!" * 100_000, unbroken + " and words" * 20_000):
        assert token_attribution._encode(encoder, text) == encoder.encode_ordinary(text)
    # The library alone cannot encode this one.
    assert encoder.decode(token_attribution._encode(encoder, "a" + " " * 2_000_000 + "b")) == "a" + " " * 2_000_000 + "b"
    monkeypatch.setattr(token_attribution, "PIECE", 40)
    rng = random.Random(5)
    parts = ["a", "Z", "é", "中", "1", " ", "\n", "\t", "'s", "'", "!", "\x1c", "\u00a0", "'ll"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) * rng.choice([1, 1, 2, 60]) for _ in range(rng.randint(1, 40)))
        assert token_attribution._encode(encoder, text) == encoder.encode_ordinary(text)


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_tokens_add_up_over_lines(spark, crossing):
    merges = [bytes([b]) for b in range(256)] + [b"ab", b"\n\n", "é".encode(), b" ab"]
    ranks = b"\n".join(base64.b64encode(m) + b" %d" % i for i, m in enumerate(merges))
    rows = ["ab ab\nab", "é\n\n\nab", "no break", *ODD]
    counted = count_tokens(frame(spark, rows), ranks, crossing)
    got = {r.doc_id: r for r in counted.collect()}
    assert [(s.start, s.end, s.tokens) for s in got[0].sections] == [(0, 6, 3), (6, 8, 1)]
    assert [s.tokens for s in got[1].sections] == ([2, 0, 1, 1] if crossing == "first" else [1, 1, 1, 1])
    for i, text in enumerate(rows):
        assert got[i].n_tokens == sum(s.tokens for s in got[i].sections)
        assert "".join(text[s.start : s.end] for s in got[i].sections) == (text or "")
    assert section_rows(counted).where("doc_id = 3").collect()[0].tokens == 0
    with pytest.raises(ValueError):
        count_tokens(frame(spark, rows), ranks, "half")
