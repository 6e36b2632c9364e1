"""A learned quality score: random-indexing word vectors pooled by document, and a small network on top.

Random indexing gives every context a fixed sparse random vector; a word's vector is the sum over its contexts. The
contexts here are the word and the pair it makes with the word before it. A second vector does the same with words' forms
(first and last character, length, repetition), so that words never seen in training say something too. Contexts are
hashed, and no vocabulary has to be kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.llm.tables import documents, id_type, record_batch
from exposurekit.llm.text import TextBlock, mix, text_blocks
from exposurekit.sources.tables import read_dataset

CONTEXTS = 4096
DIMENSIONS = 64
NONZERO = 8
HIDDEN = 32
MAX_LABELLED = 20_000
MIN_SCORE = 0.3


def _index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each context."""
    rng = np.random.default_rng(17)
    out = np.zeros((CONTEXTS, DIMENSIONS), np.float32)
    places = rng.random((CONTEXTS, DIMENSIONS)).argsort(axis=1)[:, :NONZERO]
    np.put_along_axis(out, places, rng.choice([-1.0, 1.0], (CONTEXTS, NONZERO)).astype(np.float32), 1)
    return out


INDEX = _index_vectors()


def document_vectors(block: TextBlock) -> np.ndarray:
    """The mean word and form vectors of each document, and its number of words on a log scale; zero without words."""
    words = block.words()
    if not len(words.doc):
        return np.zeros((block.n, 2 * DIMENSIONS + 1), np.float32)
    first, last = block.data[words.starts], block.data[words.ends - 1]
    same = np.zeros(len(first), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    length = np.minimum(np.log2(words.ends - words.starts).astype(np.uint64), 7)
    shape = lambda c: np.where(c >= 128, 1, np.where((c | 32) - 97 < 26, 2 + (c < 97), c)).astype(np.uint64)
    form = shape(first) * np.uint64(256) + shape(last)
    form = (form * np.uint64(8) + length) * np.uint64(2) + same
    opening = np.append(True, words.doc[1:] != words.doc[:-1])
    means = []
    for kind in (words.hash, form):
        before = np.where(opening, np.uint64(0), np.roll(kind, 1) + np.uint64(1))
        total = np.zeros((block.n, CONTEXTS), np.float32)
        for context in (mix(kind), mix(kind + before * np.uint64(0x9E3779B97F4A7C15))):
            code = words.doc * CONTEXTS + (context % np.uint64(CONTEXTS)).astype(np.int64)
            total += np.bincount(code, minlength=block.n * CONTEXTS).reshape(block.n, CONTEXTS)
        means.append(total @ INDEX / np.maximum(words.count, 1)[:, None])
    return np.column_stack([*means, np.log1p(words.count)]).astype(np.float32)


@dataclass
class Network:
    """Two layers on scaled inputs; dividing by the temperature turns the output into a calibrated probability."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((x - self.center) / self.scale @ w + b) @ v + c

    def score(self, x: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * self.output(x.astype(np.float64)) / self.temperature)


def _loss(z: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, z) - y * z))


def fit_network(x: np.ndarray, y: np.ndarray, check: np.ndarray, steps: int = 1500) -> Network:
    """Trains on the rows outside ``check`` and picks the temperature on those inside."""
    rng = np.random.default_rng(3)
    x, y = x.astype(np.float64), y.astype(np.float64)
    layers = [rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN)]
    layers += [rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3, layers)
    own = np.flatnonzero(~check) if (~check).any() else np.arange(len(y))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, steps + 1):
        rows = own[rng.integers(0, len(own), 256)]
        scaled = (x[rows] - net.center) / net.scale
        hidden = np.tanh(scaled @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[rows]) / len(rows)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        grads = [scaled.T @ back + 5e-3 * layers[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for p, g, (m, s) in zip(layers, grads, moments):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.01 * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    if check.any():
        z = net.output(x[check])
        net.temperature = float(min(np.geomspace(0.25, 16, 49), key=lambda t: _loss(z / t, y[check])))
    return net


def fold(doc_id: str = "doc_id") -> Column:
    """A document's fold from 0 to 4, by its id; fold 0 is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Network | None:
    """A network fitted to at most ``max_labelled`` labelled documents outside fold 0, picked by hash.

    Fold 1 only sets the temperature. None if the labels don't hold both kinds.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").where(fold() != 0)
    known = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, block in text_blocks(batch):
                x = document_vectors(block)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([own.column(2), own.column(3), flat], names=["label", "fold", "x"])

    found = rows.select("doc_id", "text", "label", fold().alias("fold"))
    found = found.mapInArrow(vectors, "label double, fold long, x array<float>").toArrow().combine_chunks()
    y = found["label"].to_numpy()
    if not len(np.unique(y)) == 2:
        return None
    x = np.stack(found["x"].to_numpy())
    order = np.lexsort((*x.T[:8], y))  # rows arrive in any order
    return fit_network(x[order], y[order], found["fold"].to_numpy()[order] == 1)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality: doc_id, held_out, score (0 to 1, higher is better) and predicted.

    ``predicted`` is 1 from a score of 0.3 on. Only texts and the labels outside fold 0 are used. Null and empty texts are
    scored as texts without words; repeated rows are scored alike; without labels of both kinds every score is 0.5.
    """
    net = train(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                value = net.score(document_vectors(block)) if net else np.full(block.n, 0.5)
                schema = pa.schema([rows.schema.field(0), pa.field("score", pa.float64())])
                yield record_batch(schema, [rows.column(0), value])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type(docs, 'doc_id')}, score double")
    held_out = F.coalesce(fold() == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(documents(spark, source_dir), read_dataset(spark, source_dir, "labels"))
