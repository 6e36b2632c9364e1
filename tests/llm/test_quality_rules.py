"""Rule measures against a plain word-by-word count, and the cascade's verdicts."""

from __future__ import annotations

import re

from exposurekit.llm.quality_rules import RULES, document_quality_rules, keep_good, score_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
# Made-up texts, some of them damaged on purpose.
TEXTS = [
    None,
    "",
    " \t\n",
    "one two three four five six seven eight nine ten",
    "the same five words here " * 12,
    "alpha beta\nalpha beta\n\nalpha beta \ngamma delta epsilon zeta eta theta iota kappa\nalpha beta",
    "Straße für Élan à été ça où naïve crème brûlée señor niño 猫 犬 鳥",
    "some### words### with### marks### after### every### single### one### of### them### here###",
    "ALL OF THIS IS SHOUTED AT THE READER WITHOUT ANY NEED FOR IT",
    "a plain line of text that says something new in each of its many words " + "x" * 50_000,
]


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    n, repeated = len(words), len(covered)
    failed = n < 10 or 100 * repeated > 20 * n
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed


def rows(spark):
    return spark.createDataFrame([(i, t, None, "s", 0, "clash") for i, t in enumerate(TEXTS + TEXTS[3:5])], SCHEMA)


def test_measures_equal_a_plain_count(spark):
    got = {r["doc_id"]: tuple(r)[1:7] for r in score_rules(rows(spark)).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS + TEXTS[3:5])}


def test_rule_order_never_changes_a_verdict(spark):
    docs = rows(spark)
    a = sorted(map(tuple, score_rules(docs, RULES).collect()))
    assert a == sorted(map(tuple, score_rules(docs, RULES[::-1]).collect())) == sorted(map(tuple, score_rules(docs).collect()))
    assert {r[0] for r in a if r[-1]} == {3, 5, 6, 10}


def test_keeping_leaves_columns_alone(spark):
    docs = rows(spark)
    kept = keep_good(docs)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {3, 5, 6, 10}
    assert keep_good(docs.limit(0)).count() == 0


def test_verdicts_follow_quality_labels(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    verdicts = document_quality_rules(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    good = verdicts.where("quality = 1 and not base_failed")
    assert good.where("not kept").count() <= 0.002 * good.count()
    bad = verdicts.where("quality = 0")
    assert bad.where("kept").count() <= 0.01 * bad.count()
