"""Phrases, rearranged texts and token shards against plain versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.llm.collocations import NUMBERED, TILE, collocations, count_cells
from feedlens.llm.fill_in_middle import fill_in_middle, rearrange, restore, restore_texts
from feedlens.llm.token_shards import count_tokens_in_shards, find_tokens, read_documents, shard_files, write_token_shards
from feedlens.llm.wavelet_matrix import WaveletMatrix

ODD = [None, "", " \t\n", "one", "a<S>b c", "é€\U0001f600 ÀB", "x" * 300_000, "A b. a;b\tc", "\x00 \x1f"]


# ---------------------------------------------------------------- collocations


def plain_collocations(rows, least, longest, top, percent):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if n >= least}
        inner = set()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                parts = (p[i : i + size] for i in range(len(p) - size + 1))
                inner |= {part for part in parts if 100 * n >= percent * frequent[part]}
        scored = []
        for p in frequent.keys() - inner:
            if len(p) > 1:
                a, n = frequent[p], total[lang]
                score, k = min((1000 * a * n // (frequent[p[:k]] * frequent[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), frequent[p[:k]], frequent[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def phrase_rows(n, seed):
    rng = random.Random(seed)
    words = ["the", "The", "old", "river", "bank", "é", "of", "x1", "ño"]
    fixed = ["new york city", "once upon a time", "of the old"]
    rows = []
    for _ in range(n):
        some = [rng.choice(words) if rng.random() < 0.6 else rng.choice(fixed) for _ in range(rng.randint(0, 30))]
        rows.append(("".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for w in some), rng.choice(["en", "en", "de", None, "und"])))
    return rows + [(t, "odd") for t in ODD] + rows[:5]


@pytest.mark.parametrize("least, longest, top, percent, numbered", [(5, 5, 2000, 100, NUMBERED), (3, 4, 7, 70, 4)])
def test_collocations_equal_a_plain_count(spark, least, longest, top, percent, numbered):
    rows = phrase_rows(120, seed=least)
    docs = spark.createDataFrame([(t, lang, "old") for t, lang in rows], "text string, lang string, phrase string")
    got = collocations(docs.repartition(5), least, longest, top, percent, numbered).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, least, longest, top, percent) != []


def test_no_collocations_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert collocations(docs).collect() == collocations(docs.limit(0)).collect() == []


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    left = np.concatenate([rng.integers(0, 40, 40_000), rng.integers(0, NUMBERED, 3000), [NUMBERED - 1, TILE]])
    right = np.concatenate([rng.integers(TILE, TILE + 40, 40_000), rng.integers(0, NUMBERED, 3000), [NUMBERED - 1, 0]])
    got = {(a, b): n for a, b, n in zip(*(column.tolist() for column in count_cells(left, right)))}
    assert got == Counter(zip(left.tolist(), right.tolist()))


# ---------------------------------------------------------------- fill in the middle


def test_every_cut_is_rearranged_and_restored():
    text = "aé€\U0001f600>S"
    for form in ("plain", "psm", "spm"):
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                p, m, s = text[:a], text[a:b], text[b:]
                want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
                assert rearrange(text, form, a, b) == want and restore(want, form) == text


def test_documents_are_rearranged_as_their_hash_says(spark):
    texts = ODD + [f"word{i} " * (i % 40) for i in range(300)]
    rows = [(i, t, "old", 1) for i, t in enumerate(texts)] + [(None, "no id", "old", 1), (3, "same id", "old", 1), (3, "same id", "old", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, Form int")
    made = restore_texts(fill_in_middle(docs)).collect()
    assert len(made) == len(rows)
    forms = Counter()
    for r in made:
        text = r.text or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        plain = not text or "<S>" in text or three % 100 >= 90
        form = "plain" if plain else "spm" if four % 100 < 20 else "psm"
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(text), form, None if plain else a, None if plain else b - a)
        assert r.output == rearrange(text, form, a, b) and r.restored == text
        forms[form] += 1
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 10
    assert restore_texts(fill_in_middle(docs.limit(0))).count() == 0


# ---------------------------------------------------------------- token shards


@pytest.mark.parametrize("size, highest", [(0, 5), (1, 1), (64, 2), (65, 50_000), (2000, 9)])
def test_wavelet_matrix_answers_like_the_sequence(size, highest):
    ids = np.random.default_rng(size).integers(0, highest, size)
    matrix, more = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes(extra=np.arange(3)))
    assert list(more["extra"]) == [0, 1, 2]
    assert np.array_equal(matrix.ids(), ids) and np.array_equal(matrix.access(np.arange(size)), ids)
    for token in {0, 1, highest, 10**6, *ids[:9].tolist()}:
        assert np.array_equal(matrix.find(token), np.flatnonzero(ids == token))
        assert matrix.count(token, size // 3, size // 2) == np.count_nonzero(ids[size // 3 : size // 2] == token)


def test_shards_hold_every_document_in_order(spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as definition:
        tokenizer = definition.read()
    rows = [(7 * i % 101 - 5, f"Text number {i}, " * (i % 9)) for i in range(101)]
    rows += [(200 + i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, "twice"), (3, "twice"), (3, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = os.path.join(scratch, "token shards")
    files = write_token_shards(docs, tokenizer, folder, shard_tokens=300)
    encode = Tokenizer.from_file(file).encode
    want = {(i, t): [*encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    got = read_documents(spark, folder).orderBy("start").collect()
    assert files.count() > 3 and files.agg({"n_documents": "sum"}).first()[0] == len(rows) == len(got)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    start = 0
    for r in got:
        assert r.start == start and r.tokens in [ids for (i, _), ids in want.items() if i == r.doc_id]
        assert r.crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        start += len(r.tokens)
    assert sorted(r.tokens for r in got) == sorted(want[row] for row in rows)

    token = want[(3, "twice")][0]
    places = [(r.doc_id, i) for r in got for i, t in enumerate(r.tokens) if t == token]
    found = find_tokens(spark, folder, [token, 50_255]).collect()
    assert sorted((r.doc_id, r.place) for r in found if r.token == token) == sorted(places) != []
    counts = {r.token: r.n for r in count_tokens_in_shards(spark, folder, [0, token, 10**6]).collect()}
    assert counts == {0: sum(r.tokens.count(0) for r in got), token: len(places), 10**6: 0}
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(docs, tokenizer, folder)


def test_no_documents_make_no_shards(spark, scratch):
    folder = os.path.join(scratch, "no shards")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as definition:
        write_token_shards(spark.createDataFrame([], "doc_id long, text string"), definition.read(), folder)
    assert shard_files(spark, folder).count() == read_documents(spark, folder).count() == 0
    assert find_tokens(spark, folder, [1]).count() == 0
