"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are dealt to lists around centroids; those near a border go to several. The centroids are few enough to
hold in memory and are searched over a neighbour graph. A query reads the lists whose centroids are not much farther
than its nearest one; how much follows from what a full search finds for a sample of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exposurekit.llm.tables import id_type, kept
from exposurekit.sources.tables import read_dataset

SAMPLE = 20_000
LIST_ROWS = 500
MAX_LISTS = 2048
COPIES = 4
BORDER = 1.05
#: Centroids that the search over the graph follows at once, to begin with, and the fewest lists that a query reads.
WIDTH = 48
#: The share of their true neighbours that the sampled queries must find, and how many are sampled.
RECALL = 0.95
PROBES = 256
DEGREE = 16
PART_ROWS = 4096


def balanced_centroids(x: np.ndarray, lists: int) -> np.ndarray:
    """Means of about ``lists`` equal parts, halving each part across its widest direction."""
    parts = [x]
    while len(parts) < lists:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            shifted = part - part.mean(axis=0)
            way = shifted[np.argmax((shifted**2).sum(axis=1))]
            for _ in range(8):
                way = shifted.T @ (shifted @ way)
                way = way / max(np.linalg.norm(way), 1e-30)
            order = np.argsort(shifted @ way, kind="stable")
            halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        if len(halves) == len(parts):
            break
        parts = halves
    return np.stack([p.mean(axis=0) for p in parts])


class CentroidGraph:
    """Centroids joined to their nearest ones, searched by following the best links."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        square = (centroids**2).sum(axis=1)
        near = square[:, None] + square - 2 * centroids @ centroids.T
        self.links = np.argsort(near, axis=1, kind="stable")[:, : DEGREE + 1]
        entries = np.unique(np.linspace(0, len(centroids) - 1, WIDTH).astype(int))
        #: Where every search begins: some centroids all over the graph and those linked to them.
        self.start = np.union1d(entries, self.links[entries])

    def distances(self, x: np.ndarray) -> np.ndarray:
        """From every row to every centroid."""
        square = (x**2).sum(axis=1)[:, None] + (self.centroids**2).sum(axis=1) - 2 * x @ self.centroids.T
        return np.sqrt(np.maximum(square, 0))

    def _nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids that following links finds, and their distances."""
        if len(self.centroids) <= width * (DEGREE + 1) or len(self.start) < width:
            # One step along the links would compare as many, or it reaches too few because many centroids are equal.
            far = self.distances(x)
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            return order, np.take_along_axis(far, order, 1)
        # A centroid's distance is worked out once, when a link first leads there.
        far = np.full((len(x), len(self.centroids)), np.inf)
        far[:, self.start] = np.sqrt(((self.centroids[self.start] - x[:, None]) ** 2).sum(axis=2))
        while True:
            found = _best(-far, width)[1].reshape(len(x), width)
            linked = np.zeros(far.shape, dtype=bool)
            np.put_along_axis(linked, self.links[found].reshape(len(x), -1), True, axis=1)
            row, new = np.nonzero(linked & np.isinf(far))
            if not len(row):
                break
            far[row, new] = np.sqrt(((self.centroids[new] - x[row]) ** 2).sum(axis=1))
        far = np.take_along_axis(far, found, 1)
        order = np.argsort(far, axis=1, kind="stable")
        return np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)

    def search(self, x: np.ndarray, ratio: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Row and list for the lists within ``ratio`` of each row's nearest centroid.

        Of these the nearest ``most`` count; without it all do, and so do the first ones found, however far.
        Rows for which all that was found lies within the ratio are searched again, twice as wide.
        """
        rest, width, found = np.arange(len(x)), min(WIDTH, len(self.centroids)), []
        while len(rest):
            wider = []
            step = max(1, 256 * WIDTH // width)
            for start in range(0, len(rest), step):
                rows = rest[start : start + step]
                ids, far = self._nearest(x[rows], width)
                near = (far <= ratio * far[:, :1] + 1e-12) & np.isfinite(far)
                if most is not None:
                    near[:, most:] = False
                open_ = near[:, -1] & (width < len(self.centroids))
                if most is None:
                    near[:, :WIDTH] = np.isfinite(far[:, :WIDTH])
                row, place = np.nonzero(near & ~open_[:, None])
                found.append((rows[row], ids[row, place]))
                wider.append(rows[open_])
            rest, width = np.concatenate(wider), min(2 * width, len(self.centroids))
        row, lists = (np.concatenate(c) for c in zip(*found))
        return row, lists


def _usable(vector: str) -> Column:
    """Vectors with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lifted(x: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so that the largest product is the nearest."""
    return np.column_stack([x, np.sqrt(np.maximum(norm - (x**2).sum(axis=1), 0))])


def _asking(x: np.ndarray, norm: float) -> np.ndarray:
    """Queries beside lifted vectors; nothing is added to them, as their own length doesn't change the order."""
    return np.column_stack([x * np.sqrt(norm / (x**2).sum(axis=1))[:, None], np.zeros(len(x))])


def _best(score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest scores above minus infinity; of equal ones the first columns count."""
    most = min(k, score.shape[1])
    edge = -np.partition(-score, most - 1, axis=1)[:, most - 1, None]
    best = (score >= edge) & (score > -np.inf)
    for row in np.flatnonzero(np.count_nonzero(best, axis=1) > most):
        equal = np.flatnonzero(score[row] == edge[row])
        best[row, equal[most - np.count_nonzero(score[row] > edge[row]) :]] = False
    return np.nonzero(best)


def _ratio_to_read(base: DataFrame, probes: pa.Table, far: np.ndarray, k: int) -> float:
    """How much farther than the nearest centroid lists may lie, to hold the wanted share of the probes' ``k`` true neighbours.

    ``base`` has every vector with its lists, and all of it is compared with the probes.
    """
    ratio = far / np.maximum(far.min(axis=1), 1e-30)[:, None]
    shared = base.sparkSession.sparkContext.broadcast((probes["id"].to_numpy(), _matrix(probes["x"]), ratio))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asked, ratio = shared.value
        for batch in batches:
            if not len(batch):
                continue
            ids, first = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_index=True)
            batch = batch.take(pa.array(first))
            score = asked @ _matrix(batch.column(1)).T
            score[names[:, None] == ids] = -np.inf
            row, at = _best(score, k)
            # One row for each list of a vector found.
            lists = batch.column(2).take(pa.array(at))
            pair = pc.list_parent_indices(lists).to_numpy()
            row, at = row[pair], at[pair]
            columns = [row, batch.column(0).take(pa.array(at)), score[row, at], ratio[row, lists.flatten().to_numpy()]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["probe", "id", "score", "ratio"])

    kind = base.schema["id"].dataType.simpleString()
    found = base.select("id", "x", "lists").mapInArrow(search, f"probe long, id {kind}, score double, ratio double")
    found = found.groupBy("probe", "id").agg(F.max("score").alias("score"), F.min("ratio").alias("ratio"))
    order = Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    needed = np.sort(found.select("ratio").toArrow()["ratio"].to_numpy())
    # A little more than the ratio itself, for the last bits of distances that are worked out in another way.
    return float(needed[int(np.ceil(RECALL * len(needed))) - 1]) * (1 + 1e-9) if len(needed) else 1.0


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors found nearest to each query: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition that picks the rows to search for. The score is
    the inner product in double precision; equal ones are ranked by smaller vec_id, and a query never finds its own id.
    Vectors that are null, all zero or hold a null or non-finite component take no part, nor do those without an id or
    with another dimension than most; a repeated id counts once. Only the centroids are fitted to a sample, of
    20,000 vectors; every vector is indexed. A query reads all lists within a ratio of the distance to its nearest centroid,
    and 48 at least. A full search for 256 of the queries sets the ratio so that it takes in 95 % of the true neighbours.
    """
    spark, kind = vectors.sparkSession, id_type(vectors, "vec_id")
    # Single precision stays as it is until it is compared, to move half as much.
    width = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    usable = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast(width).alias("x"), F.coalesce(queries, F.lit(False)).alias("asks"))
    usable = usable.where(F.col("id").isNotNull() & _usable("x"))
    square = F.aggregate(F.col("x").cast("array<double>"), F.lit(0.0), lambda total, v: total + v * v)
    sizes = usable.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("count"), F.max(square).alias("norm"))
    sizes = sizes.orderBy(F.desc("count"), "size").first()
    schema = f"query_id {kind}, rank int, vec_id {kind}, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("x") == sizes["size"])
    norm = sizes["norm"]
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("x").toArrow()
    lists = min(MAX_LISTS, max(1, sizes["count"] // LIST_ROWS))
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(_lifted(_matrix(sample["x"]), norm), lists)))

    def deal(batches: Iterator[pa.RecordBatch], ratio: float | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                x = _matrix(rows.column(1))
                if ratio is None:
                    row, place = graph.value.search(_lifted(x, norm), BORDER, COPIES)
                else:
                    row, place = graph.value.search(_asking(x, norm), ratio)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(x) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place[order]))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "lists"])

    base = kept(usable.mapInArrow(deal, f"id {kind}, x {width}, asks boolean, lists array<long>"), "nearest-neighbours")
    asking = base.where("asks").select("id", "x")
    probes = asking.orderBy(F.xxhash64("id"), "id").limit(PROBES).toArrow()
    ratio = _ratio_to_read(base, probes, graph.value.distances(_asking(_matrix(probes["x"]), norm)), k) if len(probes) else 1.0
    asked = asking.mapInArrow(lambda b: deal(b, ratio), f"id {kind}, x {width}, lists array<long>")
    asked = kept(asked, "nearest-neighbours")
    # Long lists and lists that many queries read are cut into parts, and every pair of parts meets in a group of its own.
    parts = lambda rows, name: rows.select(F.explode("lists").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias(name))
    counts = kept(parts(base, "rows").join(parts(asked, "asks"), "list"), "nearest-neighbours")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    in_lists = lambda rows: rows.select("id", "x", F.explode("lists").alias("list")).join(counts, "list")
    base = in_lists(base).select("list", part("rows").alias("i"), every("asks").alias("j"), "id", "x")
    asked = in_lists(asked).select("list", every("rows").alias("i"), part("asks").alias("j"), "id", "x")

    def compare(asked: pa.Table, base: pa.Table) -> pa.Table:
        if not len(asked) or not len(base):
            return pa.table({"query_id": asked["id"][:0], "vec_id": base["id"][:0], "score": pa.array([], pa.float64())})
        base = base.take(np.unique(base["id"].to_numpy(), return_index=True)[1])
        x, ids, asking = _matrix(base["x"]), base["id"].to_numpy(), asked["id"].to_numpy()
        out = []
        for start in range(0, len(asked), 256):
            names = asking[start : start + 256]
            score = _matrix(asked["x"].slice(start, 256)) @ x.T
            score[names[:, None] == ids] = -np.inf
            row, place = _best(score, k)
            out.append((names[row], ids[place], score[row, place]))
        query, vec, score = map(np.concatenate, zip(*out))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    keys = ["list", "i", "j"]
    found = asked.groupBy(*keys).cogroup(base.groupBy(*keys))
    found = found.applyInArrow(compare, f"query_id {kind}, vec_id {kind}, score double")
    # A vector in several lists has one score, up to the last bits.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of the whole ``embeddings`` table to each of its rows with an id divisible by 20."""
    return nearest_neighbours(read_dataset(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
