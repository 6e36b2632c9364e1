"""A prefix trie of conversations, whose nodes are the distinct sequences of first turns.

Tasks insert conversations in batches into compacted (z-fast) tries. There an edge stands for a chain of turns without
branches and is found through a hash table under its handle, the prefix whose length in the edge's range has the most
trailing zero bits. So a binary search over such lengths leads a conversation to the node where it leaves the trie,
in a number of look-ups that grows with the logarithm of its length. The batches' edges are then expanded to one row a
turn, and equal prefixes of different batches are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exposurekit.llm.tables import kept
from exposurekit.llm.text import RangeHash, release_memory

PREFIX = ["high", "low"]


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class BatchTrie:
    """A compacted trie of some sequences, of which only the hashes of their prefixes are known.

    ``prefixes`` holds the hash of each sequence's first one, two, … items, one sequence after another; sequence j has ``lengths[j]``
    items, at least one. An edge has the lengths from ``top`` (exclusive) to ``bottom`` and belongs to ``owner``, the first
    sequence that was inserted through it; edge 0 is the empty start.
    """

    def __init__(self, prefixes: list, lengths: np.ndarray) -> None:
        self.prefixes, self.lengths = prefixes, lengths.tolist()
        self.first = (np.cumsum(lengths) - lengths).tolist()
        self.top, self.bottom, self.owner, self.parent = [0], [0], [0], [0]
        self.handles: dict = {}
        self.names: dict = {}
        self.ends = [self._insert(j) for j in range(len(self.lengths))]

    def _prefix(self, sequence: int, length: int):
        return self.prefixes[self.first[sequence] + length - 1]

    def _exit(self, sequence: int) -> tuple[int, int | None]:
        """The deepest edge that the sequence passes whole, and the one in which it then leaves the trie, if any."""
        edge, low, high = 0, 0, self.lengths[sequence]
        while low < high:
            length = fattest(low, high)
            found = self.handles.get(self._prefix(sequence, length))
            if found is None:
                high = length - 1
                continue
            bottom = self.bottom[found]
            if bottom > self.lengths[sequence] or self._prefix(self.owner[found], bottom) != self._prefix(sequence, bottom):
                return self.parent[found], found
            edge, low = found, bottom
        if low == self.lengths[sequence]:
            return edge, None
        return edge, self.names.get(self._prefix(sequence, low + 1))

    def _add(self, top: int, bottom: int, owner: int, parent: int) -> int:
        for values, value in ((self.top, top), (self.bottom, bottom), (self.owner, owner), (self.parent, parent)):
            values.append(value)
        return self._register(len(self.top) - 1)

    def _register(self, edge: int) -> int:
        top, owner = self.top[edge], self.owner[edge]
        self.handles[self._prefix(owner, fattest(top, self.bottom[edge]))] = edge
        self.names[self._prefix(owner, top + 1)] = edge
        return edge

    def _insert(self, sequence: int) -> int:
        """Adds a sequence, splitting an edge if it leaves there; returns the edge at whose bottom it ends."""
        length = self.lengths[sequence]
        edge, split = self._exit(sequence)
        if split is not None:
            low, high = self.top[split] + 1, min(length, self.bottom[split])
            while low < high:
                middle = (low + high + 1) // 2
                if self._prefix(self.owner[split], middle) == self._prefix(sequence, middle):
                    low = middle
                else:
                    high = middle - 1
            edge = self._add(self.top[split], low, self.owner[split], edge)
            self.top[split], self.parent[split] = low, edge
            self._register(split)
        return edge if self.bottom[edge] == length else self._add(self.bottom[edge], length, sequence, edge)

    def expanded(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct prefix its place in ``prefixes``, and the weights of all items that are its last or come after it.

        ``weights`` has a row for each item of the sequences.
        """
        top, bottom, owner = (np.array(x[1:], np.int64) for x in (self.top, self.bottom, self.owner))
        sizes = bottom - top
        slots = np.cumsum(sizes) - sizes
        places = np.repeat(np.array(self.first)[owner] + top - slots, sizes) + np.arange(sizes.sum())
        sums = np.zeros((len(places), weights.shape[1]), np.int64)
        for first, edge in zip(self.first, self.ends):
            while edge:
                slot, low, high = slots[edge - 1], self.top[edge], self.bottom[edge]
                sums[slot : slot + high - low] += weights[first + low : first + high]
                edge = self.parent[edge]
        for edge in (np.argsort(-bottom, kind="stable") + 1).tolist():
            own = sums[slots[edge - 1] : slots[edge - 1] + sizes[edge - 1]]
            own[:] = own[::-1].cumsum(axis=0)[::-1]
            above = self.parent[edge]
            if above:
                sums[slots[above - 1] + sizes[above - 1] - 1] += own[0]
        return places, sums


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in batches that split no conversation."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column(0).to_numpy()
        cut = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
        if held and (cut or held[-1].column(0)[0].as_py() != ids[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        if len(ids):
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _subtree_sums(turns: DataFrame, weights: list[str], with_ends: bool = False) -> DataFrame:
    """Partial sums by prefix, one row for each prefix of each batch: high, low, the weights, and what describes the node.

    With ``with_ends`` each conversation also has a row with its whole prefix and, as ``ending``, its conv_id.
    """

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_conversations(batches):
            ids, high, low, size, *values = (c.to_numpy() for c in rows.columns)
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            lengths = np.diff(np.append(first, len(ids)))
            start, end = np.repeat(first, lengths), np.arange(1, len(ids) + 1)
            hashes = [RangeHash(half.view(np.uint64))(start, end).view(np.int64) for half in (high, low)]
            trie = BatchTrie(list(zip(*(half.tolist() for half in hashes))), lengths)
            at, sums = trie.expanded(np.column_stack(values))
            depth = at - start[at]
            above = np.where(depth > 0, at - 1, at)
            columns = [*(half[at] for half in hashes), *sums.T, ids[at], depth, size[at], *(half[above] for half in hashes)]
            arrays = [pa.array(c) for c in columns] + [pa.nulls(len(at), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names)
            if with_ends:
                last = first + lengths - 1
                ends = [pa.array(half[last]) for half in hashes]
                arrays = ends + [pa.nulls(len(last), pa.int64())] * (len(names) - 3) + [pa.array(ids[last])]
                yield pa.RecordBatch.from_arrays(arrays, names)
            release_memory()

    names = [*PREFIX, *weights, "conv_id", "depth", "size", "above_high", "above_low", "ending"]
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return ordered.select("conv_id", *PREFIX, "size", *weights).mapInArrow(insert, ", ".join(f"{c} long" for c in names))


class Trie(NamedTuple):
    """``nodes`` has a row for each distinct prefix, ``ends`` one for each conversation, with its node's high and low."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations' first turns.

    ``turns`` has conv_id (an integer), turn, role and text. Turns are taken by number, nulls first, in a fixed order where they
    share one; null roles and texts count as empty, and rows with a null conv_id are left out. ``conversations``
    may name, as conv_id, further conversations that have no turns. Other columns are ignored.

    A node has high and low (128 bits that stand for its turns), conv_id (the smallest conversation that begins with
    them), depth (their number), parent_conv_id (null for the root), n_convs (conversations that begin with them), n_children, n_leaves (nodes
    without children from here on) and saved_bytes (text bytes from here on that a cache of prefixes saves: those of
    each node's last turn, for every conversation but one). ``ends`` has high, low and conv_id.
    Without any conversation both are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))

    def half(start: int):
        return F.conv(F.substring(digest, start, 16), 16, -10).cast("long")

    own = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"),
        half(1).alias("high"), half(17).alias("low"), F.octet_length(text).cast("long").alias("size"),
    )
    ids = own.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    # Every conversation starts with the same item without text, which makes the root a node like the others.
    starts = ids.distinct().selectExpr("conv_id", "0 kind", "cast(null as long) turn", "1L high", "1L low", "0L size")
    in_order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), *PREFIX)
    items = own.unionByName(starts).withColumn("depth", F.row_number().over(in_order) - 1)
    after = F.lead("kind").over(in_order)
    items = kept(items.select("conv_id", "depth", *PREFIX, "size", after.isNull().cast("long").alias("n_convs")), "conversation-trie")

    parts = kept(_subtree_sums(items, ["n_convs"], with_ends=True), "conversation-trie")
    nodes = parts.where("ending is null").groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", "size", "above_high", "above_low")],
    )
    nodes = kept(nodes, "conversation-trie")
    below = nodes.where("depth > 0").groupBy(F.col("above_high").alias("high"), F.col("above_low").alias("low"))
    nodes = kept(nodes.join(below.agg(F.count("*").alias("n_children")), PREFIX, "left").na.fill(0, ["n_children"]), "conversation-trie")

    # A node is the only one with its depth and smallest conversation, so what it adds to the sums above it can stand there.
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("size")
    adds = nodes.select("conv_id", "depth", leaf.alias("n_leaves"), saved.alias("saved_bytes"))
    weights = ["n_leaves", "saved_bytes"]
    weighted = items.join(adds, ["conv_id", "depth"], "left").na.fill(0, weights)
    sums = _subtree_sums(weighted, weights).groupBy(*PREFIX).agg(*[F.sum(c).alias(c) for c in weights])

    parents = nodes.select(F.col("high").alias("above_high"), F.col("low").alias("above_low"), F.col("conv_id").alias("parent_id"))
    nodes = nodes.join(parents, ["above_high", "above_low"]).join(sums, PREFIX)
    parent = F.when(F.col("depth") > 0, F.col("parent_id"))
    counts = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    nodes = nodes.select(*PREFIX, "conv_id", F.col("depth").cast("long"), parent.alias("parent_conv_id"), *counts)
    return Trie(nodes, parts.where("ending is not null").select(*PREFIX, F.col("ending").alias("conv_id")))
