"""Removed byte strings and sentence runs against brute force over all documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from exposurekit.llm import repeated_bytes, repeated_sentences
from exposurekit.llm.repeated_bytes import LENGTH, remove_repeated_bytes
from exposurekit.llm.text import TextBlock

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int"


def plain(rows: list[tuple]) -> dict:
    """Every 50-byte string by its first document, then every document by its strings."""
    texts = {i: (t or "").encode() for i, t in rows}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - LENGTH + 1):
            first.setdefault(texts[i][k : k + LENGTH], i)
    out = {}
    for i, data in texts.items():
        gone = [False] * len(data)
        for k in range(len(data) - LENGTH + 1):
            if first[data[k : k + LENGTH]] < i:
                gone[k : k + LENGTH] = [True] * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abé \n") for _ in range(n))
    pool = [letters(n) for n in (20, 48, 49, 50, 51, 60, 90, 400)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 5000, "ab" * 300, "a" * 50]
    for _ in range(120):
        texts.append("".join(rng.choice(pool) if rng.random() < 0.5 else letters(rng.randrange(80)) for _ in range(6)))
    texts += texts[-3:]
    rng.shuffle(texts)
    return [(7 * i - 50, t) for i, t in enumerate(texts)]


def test_removed_bytes_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "l", None, 1, 2) for i, t in rows], SCHEMA).repartition(5)
    got = remove_repeated_bytes(docs).collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in got} == plain(rows) and len(got) == len(rows)


def test_copies_in_one_piece_and_in_several(spark):
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choice("aeiounrst") for _ in range(6)) for _ in range(n))
    passage, page = words(30), words(200)
    rows = [(i, " ".join([words(rng.randrange(9)), passage, words(3), passage[:90], page if i % 3 else words(5)])) for i in range(400)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 6):
        got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_bytes(docs.repartition(parts)).collect()}
        assert got == plain(rows)


def test_dictionary_in_slices_gives_the_same_ranges(monkeypatch):
    rng = random.Random(3)
    pool = ["".join(rng.choice("ab") for _ in range(70)) for _ in range(40)]
    texts, phrases = [], np.zeros(600, repeated_bytes.PHRASE)
    for n in range(len(phrases)):
        group = rng.randrange(len(pool))
        begin = rng.randrange(20)
        texts.append(pool[group][begin : rng.randrange(begin + LENGTH, 71)])
        phrases[n] = (rng.randrange(90), n, begin, len(texts[-1]), group * 6)
    found = []
    for size in (1 << 20, 500):
        monkeypatch.setattr(repeated_bytes, "SLICE_BYTES", size)
        ranges = repeated_bytes._repeated_ranges(phrases, "".join(texts).encode())
        found.append(sorted(zip(*[c.tolist() for c in ranges])))
    assert found[0] == found[1] and len(found[0]) > 300


def test_latest_notes_belong_to_their_keys():
    rng = np.random.default_rng(4)
    lately, noted = repeated_bytes._Lately(-1, power=6), {}
    for _ in range(50):
        keys = rng.integers(1, 200, 40).astype(np.uint64)
        got = lately.get(keys)
        assert all(g in (-1, noted.get(k)) for k, g in zip(keys.tolist(), got.tolist()))
        keys = np.unique(keys)
        notes = rng.integers(0, 1000, len(keys))
        lately.put(keys, notes)
        noted.update(zip(keys.tolist(), notes.tolist()))
    assert (lately.get(np.arange(1, 200, dtype=np.uint64)) >= 0).any()


def test_rows_without_id_or_sharing_one_stay_whole(spark):
    text = "the same words in every one of these rows, over and over again"
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (3, "x" + text[5:])], "doc_id int, text string")
    assert {r["n_removed"] for r in remove_repeated_bytes(docs).collect()} == {0}
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def plain_sentences(text: str) -> list[str]:
    return re.findall(r"\S+(?:[^\S\n]+\S+)*?(?:(?<=[.!?])(?=\s|$)|(?=\s*\n)|(?=\s*$))", text)


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(2)
    sentence = lambda: " ".join(rng.choice("ab cd efg hé ij".split()) for _ in range(rng.randrange(1, 14))) + rng.choice([".", "!", "\n"])
    pool = [" ".join(sentence() for _ in range(k)) for k in (2, 3, 4, 6, 9)]
    texts = [None, "", " \n ", *("\n".join(rng.choice(pool) if rng.random() < 0.4 else sentence() for _ in range(7)) for _ in range(80))]
    texts += texts[-2:]
    seen: dict[tuple, tuple] = {}
    expected = {}
    for i, text in enumerate(texts):
        parts = [s.split() for s in plain_sentences(text or "")]
        gone = set()
        for k in range(len(parts)):
            end = next((e for e in range(k + 3, len(parts) + 1) if sum(map(len, parts[k:e])) >= 16), None)
            run = end and tuple(w for p in parts[k:end] for w in p)
            if run and seen.setdefault(run, (i, k)) != (i, k):
                gone |= set(range(k, end))
        expected[i] = (len(parts), len(gone), [w for k, p in enumerate(parts) if k not in gone for w in p])
    docs = spark.createDataFrame([(i, t, "l", None, 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = repeated_sentences.remove_repeated_sentences(docs, breath_words=2**62).collect()
    assert {r[0]: (r[1], r[2], (r[3] or "").split()) for r in got} == expected
    assert [r[3] for r in got if r[0] < 3] != [] and {r[3] for r in got if r[0] == 0} == {None}
    assert repeated_sentences.remove_repeated_sentences(docs.limit(0)).count() == 0


def test_every_passage_of_over_50_words_has_a_shared_run():
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("aeiounrst") for _ in range(6)) for _ in range(n))
    for _ in range(3000):
        passage = words(51)
        texts = [f"{words(20)} {passage} {words(20)}" for _ in range(2)]
        runs = repeated_sentences.sentence_runs(TextBlock.of(pa.array(texts)))
        first, second = (set(runs["hash"][(runs["doc"] == n) & (runs["last"] >= 0)].tolist()) for n in (0, 1))
        assert first & second, passage


def test_long_shared_passages_go_and_own_text_stays(spark):
    rng = random.Random(6)
    words = lambda n: [("".join(rng.choice("aeiounrst") for _ in range(6))) for _ in range(n)]
    passage, own = words(70), [words(100) for _ in range(6)]
    texts = [" ".join(o[:50] + passage + o[50:]) for o in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"].split() for r in repeated_sentences.remove_repeated_sentences(docs).collect()}
    assert left[0] == texts[0].split()
    for i in range(1, 6):
        assert set(own[i]) <= set(left[i]) and len(set(passage) & set(left[i])) < 45
