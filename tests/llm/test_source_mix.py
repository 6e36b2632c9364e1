"""Budgets against step-by-step filling, and the picked prefixes against a plain sort."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from exposurekit.llm.source_mix import by_number, keep_mixed, leaf_budgets, mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, domain int, epoch string, budget int"


def fill(children: dict, budget: float) -> dict:
    """Shares by weight; children that are full drop out and the rest is split again."""
    given, open_ = dict.fromkeys(children, 0.0), {k for k, (w, c) in children.items() if w > 0}
    while open_ and budget > 1e-9:
        weight = sum(children[k][0] for k in open_)
        step = min(budget / weight, min((children[k][1] - given[k]) / children[k][0] for k in open_))
        for k in open_:
            given[k] += step * children[k][0]
        budget -= step * weight
        open_ = {k for k in open_ if children[k][1] - given[k] > 1e-9}
    return given


def test_budgets_equal_step_by_step_filling(spark):
    rng = random.Random(3)
    leaves = [(f"d{d}", f"l{x}", f"s{s}", float(rng.choice([0, 1, 2, 5])), float(rng.randrange(1, 900))) for d in range(3) for x in range(3) for s in range(4)]
    rows = spark.createDataFrame(leaves, "domain string, lang string, source string, weight double, capacity double")
    for total in (0.0, 500.0, 4000.0, 1e6):
        expected = {(): total}
        for depth in (1, 2, 3):
            groups = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
            for *path, weight, capacity in leaves:
                own = groups[tuple(path[: depth - 1])][tuple(path[:depth])]
                own[0] += weight
                own[1] += capacity
            expected = {k: v for above, c in groups.items() for k, v in fill(c, expected[above]).items()}
        got = {tuple(r)[:3]: r["given"] for r in leaf_budgets(rows, total).collect()}
        assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-6 * (1 + total) for k in got)


def rows(spark):
    rng = random.Random(1)
    data = [(i, "w " * rng.randrange(0, 40), rng.choice("ab"), rng.choice(["src1"] * 6 + ["src2", "src15", "x"]), 1, 0, "", 1) for i in range(3000)]
    data += [(3000, None, None, None, None, None, None, None), (3001, "v " * 9000, "a", "src2", 1, 0, "", 1), *data[:2]]
    return spark.createDataFrame(data, SCHEMA)


def test_each_source_gives_a_prefix_of_the_seeded_order(spark):
    docs = rows(spark)
    picked = mix_sources(docs, by_number(), {"src15": 3.0}, total_share=0.6, max_epochs=3, seed=4)
    uses = {r["doc_id"]: r["n"] for r in picked.groupBy("row.doc_id").agg(F.countDistinct("epoch").alias("n")).collect()}
    order = docs.select("doc_id", "lang", "source", F.xxhash64(F.lit(4), "doc_id").alias("o"), F.pmod(F.shiftright("o", 32), F.lit(4096)).alias("b"))
    leaves = defaultdict(list)
    for r in order.distinct().orderBy("b", "o").collect():
        leaves[r["lang"], r["source"]].append(uses.get(r["doc_id"], 0))
    assert all(u == sorted(u, reverse=True) and u[0] - u[-1] <= 1 and u[0] <= 3 for u in leaves.values())
    tokens = docs.agg(F.sum(F.regexp_count("text", F.lit("[^ ]+")))).first()[0]
    assert 0.6 * tokens <= picked.agg(F.sum("n_tokens")).first()[0] <= 0.6 * tokens + 40 * len(leaves) + 9000


def test_trimming_keeps_columns_and_never_repeats(spark):
    docs = rows(spark)
    kept = keep_mixed(docs)
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
    assert keep_mixed(docs.limit(0)).count() == 0
