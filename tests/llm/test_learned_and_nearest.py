"""Quality scores on held-out documents, and found neighbours against a full search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from exposurekit.llm import nearest_neighbours as neighbours
from exposurekit.llm.nearest_neighbours import nearest_embeddings, nearest_neighbours
from exposurekit.llm.quality_classifier import document_quality, document_vectors, fold, score_quality
from exposurekit.llm.text import TextBlock


def test_scores_tell_held_out_labels_apart(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    scored = document_quality(spark, path)
    rows = scored.join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert ((rows.score >= 0.3) == (rows.predicted == 1)).all() and rows.score.between(0, 1).all()
    for label in (0, 1):
        assert (rows[rows.quality == label].predicted == label).mean() > 0.95
    assert ((rows.score - rows.quality) ** 2).mean() < 0.02


def test_held_out_labels_are_never_used(spark):
    docs = spark.createDataFrame([(i, "w%% " * (i % 7) if i % 2 else "plain words " * i, 1) for i in range(60)], "doc_id int, text string, score int")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), F.lit(0).alias("toxic"))
    turned = labels.withColumn("quality", F.when(fold() == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    result = lambda known: sorted(map(tuple, score_quality(docs, known).collect()))
    assert result(labels) == result(turned)
    odd = spark.createDataFrame([(None, None), (1, None), (1, ""), (2, "x" * 90_000)], "doc_id int, text string")
    assert [r["score"] for r in score_quality(odd, labels.limit(0)).collect()] == [0.5] * 4
    assert score_quality(odd, labels).count() == 4 and score_quality(odd.limit(0), labels).count() == 0


def test_words_of_one_form_have_different_vectors():
    texts = ["good food", "gold fund", "good food", "food good", ""]
    x = document_vectors(TextBlock.of(pa.array(texts)))
    assert (x[0] == x[2]).all() and not np.allclose(x[0], x[1]) and not np.allclose(x[0], x[3]) and not x[4].any()


def full_search(ids: np.ndarray, x: np.ndarray, query: int, k: int) -> list[int]:
    score = x @ x[list(ids).index(query)]
    order = sorted((-s, i) for s, i in zip(score, ids) if i != query)
    return [i for _, i in order[:k]]


def test_recall_and_exact_scores(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{path}/embeddings.parquet").toPandas()
    ids, x = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    found = nearest_embeddings(spark, path).toPandas()
    at = {i: n for n, i in enumerate(ids)}
    exact = np.einsum("ij,ij->i", x[found.query_id.map(at)], x[found.vec_id.map(at)])
    assert np.abs(exact - found.score).max() < 1e-12
    hits = [len(set(g.vec_id) & set(full_search(ids, x, q, 20))) for q, g in found.groupby("query_id")]
    assert len(hits) == (ids % 20 == 0).sum() and np.mean(hits) >= 18


def test_recall_holds_with_very_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 20)
    x = np.random.default_rng(3).normal(size=(20_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x))}))
    found = nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, 20).toPandas()
    hits = [len(set(g.vec_id) & set(full_search(range(len(x)), x, q, 20))) for q, g in found.groupby("query_id")]
    assert len(hits) == 200 and np.mean(hits) >= 18


def test_odd_vectors_ties_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    data = [(0, [1.0, 0.0], 9), (1, [2.0, 0.0], 9), (2, [2.0, 0.0], 9), (2, [2.0, 0.0], 9), (3, [-1.0, 5.0], 9), (4, None, 9)]
    data += [(5, [0.0, 0.0], 9), (6, [nan, 1.0], 9), (7, [None, 1.0], 9), (8, [inf, 1.0], 9), (9, [1.0], 9), (None, [1.0, 1.0], 9)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>, rank int")
    got = [tuple(r) for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 3).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_very_many_equal_vectors(spark):
    same = spark.range(9000).select(F.col("id").alias("vec_id"), F.array(F.lit(0.6), F.lit(0.8)).alias("embedding"))
    got = nearest_neighbours(same, F.col("vec_id") == 40, 20).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == list(range(20))


def test_best_scores_are_those_of_a_full_sort():
    scores = np.random.default_rng(5).integers(0, 12, size=(200, 50)).astype(float)
    scores[scores == 0] = -np.inf
    scores[0], scores[1], scores[2] = 1.0, -np.inf, np.arange(50)
    for k in (1, 7, 50, 60):
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        expected = {(r, c) for r, columns in enumerate(order) for c in columns if scores[r, c] > -np.inf}
        row, column = neighbours._best(scores, k)
        assert len(row) == len(expected) and set(zip(row, column)) == expected


def test_every_vector_is_kept_once_with_its_lists(spark, monkeypatch):
    tables, keep = [], neighbours.kept
    monkeypatch.setattr(neighbours, "LIST_ROWS", 40)
    monkeypatch.setattr(neighbours, "kept", lambda df, job: tables.append(keep(df, job)) or tables[-1])
    x = np.random.default_rng(7).normal(size=(600, 8))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x))}))
    once = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    assert [t.count() for t in tables[:2]] == [600, 12]
    assert [r.vec_id for r in once] == [v for q in range(0, 600, 50) for v in full_search(range(600), x, q, 5)]
    twice = nearest_neighbours(vectors.union(vectors), F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    assert [r[:3] for r in twice] == [r[:3] for r in once]


def test_graph_search_measures_a_centroid_once(monkeypatch):
    x = np.random.default_rng(9).normal(size=(4000, 6))
    x[:900] = x[0]
    graph = neighbours.CentroidGraph(neighbours.balanced_centroids(x, 1024))
    asked, measured, root = x[850:950], [], np.sqrt
    monkeypatch.setattr(np, "sqrt", lambda v: measured.append(np.size(v)) or root(v))
    found, far = graph._nearest(asked, neighbours.WIDTH)
    assert sum(measured) <= len(asked) * len(graph.centroids)
    exact = root(((graph.centroids - asked[:, None]) ** 2).sum(axis=2))
    for row, ids in zip(exact, found):
        near, last = graph.start[np.argsort(row[graph.start], kind="stable")][: neighbours.WIDTH], None
        while last is None or set(near) != set(last):
            last, near = near, np.union1d(near, graph.links[near])
            near = near[np.argsort(row[near], kind="stable")][: neighbours.WIDTH]
        assert list(ids) == list(near)
    assert np.array_equal(far, np.take_along_axis(exact, found, 1))
