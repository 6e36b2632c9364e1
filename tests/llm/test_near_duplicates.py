"""Groups against brute force over all pairs, and the signature's estimate against true similarity."""

from __future__ import annotations

import random
import re

import numpy as np

import corpus_pipeline
from exposurekit.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component long"


def plain_groups(rows: list[tuple]) -> dict:
    """Components over every pair of documents, by their full sets."""
    sets = {}
    for i, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [None, "", "  \n", "One two", "one TWO", "one two three", "x" * 70_000, "x" * 70_000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "l", None, 1, 7) for i, t in rows], SCHEMA)
    got = nd.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got) and len(got) == len(rows)
    return docs


def test_groups_equal_brute_force(spark):
    docs = check(spark, made_up_rows())
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, c) in plain_groups(made_up_rows()).items() if i == c}


def test_large_families_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "GROUP_SHINGLES", 400)
    check(spark, made_up_rows())


def test_corpus_stage_drops_copies_from_80_percent_on(spark):
    words = [f"w{n}" for n in range(104)]
    changed = lambda n: " ".join(words[: 104 - n] + [f"x{n}.{k}" for k in range(n)])
    # Of 100 shingles, 90 (82 %) and 85 (74 %) are shared with the first.
    docs = spark.createDataFrame([(1, changed(0)), (2, changed(10)), (3, changed(15))], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]
    assert nd.keep_one_of_each(docs).count() == 3


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", "", "", 0, 0)] * 2, SCHEMA)
    assert nd.near_duplicates(docs.limit(0)).count() == 0
    assert [tuple(r) for r in nd.near_duplicates(docs).collect()] == [(None, 2, None, True)] * 2


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    for n in (3, 40, 900):
        values = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
        a, b = values[: n + n // 2], values[n // 2 :]
        s = nd.superminhash(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), 2)
        assert np.isfinite(s).all()
        true = len(set(a) & set(b)) / (2 * n)
        assert abs((s[0] == s[1]).mean() - true) < 0.15
        assert len({*s[0]}) >= min(len(a), 100) * 0.5
