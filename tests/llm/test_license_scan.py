"""License phrases against a word-by-word search, and notices with changed words."""

from __future__ import annotations

import random
import re

from exposurekit.llm.license_scan import NOTICES, PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def places(text):
    own, found = words(text), []
    for label, phrase in PHRASES:
        want = phrase.split()
        found += [(i, label) for i in range(len(own)) if own[i : i + len(want)] == want]
    return sorted(found)


def spans(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r for r in find_licenses(docs, **options).collect()}


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["cc", "CC", "by", "BY-", "all", "rights", "reserved.", "General", "public", "license", "É", "7", "#", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(0, 60))) for _ in range(300)]
    texts += [None, "", "...", "cc", "cc by " * 5000, "all  rights\tRESERVED", "all rights reservedx", "\u212a cc by"]
    found = spans(spark, texts)
    for i, text in enumerate(texts):
        got = [(s["start"], s["label"]) for s in found[i]["spans"] if s["phrase"]]
        assert sorted(got) == places(text), text
        assert found[i]["n_words"] == len(words(text))


def test_notices_are_found_whole_moved_and_changed_but_not_in_pieces(spark):
    mit = next(text for label, text in NOTICES if label == "mit" and len(text) > 60)
    changed = mit.replace("free of charge,", "entirely free of charge,")
    texts = ["x y " + mit + " z", "x " + changed, " ".join(mit.split()[:8]), " ".join(sorted(mit.split())), "plain text"]
    found = spans(spark, texts)
    whole, moved = ([s for s in found[i]["spans"] if s["label"] == "mit"] for i in (0, 1))
    assert [(s["start"], s["end"], s["share"]) for s in whole] == [(2, 2 + len(words(mit)), 1.0)]
    assert len(moved) == 1 and moved[0]["start"] == 1 and 0.75 <= moved[0]["share"] < 1
    assert not any(found[i]["spans"] for i in (2, 3, 4))


def test_a_kelvin_sign_is_no_letter_k(spark):
    found = spans(spark, ["ask me", "as\u212a me"], notices=[], phrases=[("q", "ask me")])
    assert [len(found[i]["spans"]) for i in (0, 1)] == [1, 0]


def test_repeated_rows_null_ids_and_extra_columns(spark):
    rows = [(1, "cc by", 0, "a"), (1, "cc by", 0, "a"), (1, "no license", 0, "a"), (None, "all rights reserved", 0, None), (None, None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, label string")
    got = [(r["doc_id"], r["n_words"], [(s["start"], s["end"], s["label"]) for s in r["spans"]]) for r in find_licenses(docs).collect()]
    want = [(1, 2, [(0, 2, "cc-by")])] * 2 + [(1, 2, []), (None, 3, [(0, 3, "reserved")]), (None, 0, [])]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert find_licenses(docs.limit(0)).count() == 0
