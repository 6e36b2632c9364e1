"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and grouping.

SuperMinHash gives each element one rank in every slot of the signature, drawn
from a random permutation instead of independently, which lowers the variance of
the similarity estimate. Ranks come in rising levels, so an element stops as soon
as no slot of its document can still be lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.llm.components import connected_components
from exposurekit.llm.tables import documents, id_type, kept, record_batch
from exposurekit.llm.text import RangeHash, TextBlock, mix, text_blocks

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BANDS = 32
ROWS = 6
GROUP_SHINGLES = 500_000
SPARSE_LEVELS = 8


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a block's documents, as document and 64-bit hash, documents in order.

    A text of fewer than five words has its whole word sequence as one shingle;
    one without words has none.
    """
    words = block.words(lower=True)
    starts, value = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE_WORDS))
    whole = RangeHash(words.hash)(words.first[short], words.first[short] + words.count[short])
    doc = np.concatenate([words.doc[starts], short])
    value = np.concatenate([value, whole])
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]


def _draw(value: np.ndarray, level: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """For each element its rank within a level and the position it swaps in."""
    x = mix(value + np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64))
    place = level + ((x & np.uint64(0xFFFFFFFF)) * np.uint64(slots - level) >> np.uint64(32)).astype(np.int64)
    return (x >> np.uint64(32)) / 2.0**32, place


def superminhash(doc: np.ndarray, value: np.ndarray, n: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of ``n`` documents from their elements; infinite for documents without any.

    Element permutations are shuffled one position a level. The first levels
    look swaps up in the element's short history; the few elements that go on
    after them (those of small sets) get a full permutation each.
    """
    signature = np.full(n * slots, np.inf)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    table = None
    for level in range(slots):
        rank, place = _draw(value, level, slots)
        if table is None:
            slot, moved = place.copy(), np.full(len(value), level)
            for was, held in past:
                np.copyto(slot, held, where=was == place)
                np.copyto(moved, held, where=was == level)
            past.append((place, moved))
        else:
            row = np.arange(len(value))
            slot = table[row, place].astype(np.int64)
            table[row, place] = table[:, level]
        np.minimum.at(signature, doc * slots + slot, level + rank)
        open_docs = signature.reshape(n, slots).max(axis=1) >= level + 1
        going = open_docs[doc]
        if not going.any():
            break
        if not going.all():
            doc, value = doc[going], value[going]
            past = [(was[going], held[going]) for was, held in past]
            table = table if table is None else table[going]
        if table is None and level + 1 >= SPARSE_LEVELS:
            table = np.tile(np.arange(slots, dtype=np.uint16), (len(value), 1))
            for was, held in past:
                table[np.arange(len(value)), was] = held
    return signature.reshape(n, slots)


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set (f1, f2) and the bands' hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                doc, value = shingle_sets(block)
                first = np.searchsorted(doc, np.arange(block.n + 1))
                prints = [
                    np.concatenate([[np.uint64(0)], np.cumsum(mix(value ^ np.uint64(seed)))]) for seed in (11, 23)
                ]
                prints = [(x[first[1:]] - x[first[:-1]]).view(np.int64) for x in prints]
                bits = superminhash(doc, value, block.n).view(np.uint64).reshape(-1, ROWS)
                salt = np.tile(np.arange(BANDS, dtype=np.uint64), block.n)
                bands = mix(salt + np.uint64(1))
                for k in range(ROWS):
                    bands = mix(bands ^ bits[:, k])
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(block.n + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64))
                )
                yield record_batch(
                    pa.schema(
                        [
                            rows.schema.field(0),
                            pa.field("n_shingles", pa.int64()),
                            pa.field("f1", pa.int64()),
                            pa.field("f2", pa.int64()),
                            pa.field("bands", bands.type),
                        ]
                    ),
                    [rows.column(0), np.diff(first), *prints, bands],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {id_type(docs, 'doc_id')}, n_shingles long, f1 long, f2 long, bands array<long>"
    )


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Each document of a group that is linked to others, with the smallest document it reaches.

    Searches breadth-first over an inverted index of the shared shingles, so a
    document is compared once with those not reached before.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    postings, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(code))])
    begin = np.concatenate([[0], np.cumsum(sizes)])
    waiting = np.ones(len(sets), bool)
    for seed in np.argsort(ids, kind="stable"):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue = [seed]
        while queue:
            x = queue.pop()
            codes = code[begin[x] : begin[x + 1]]
            codes = codes[first[codes + 1] - first[codes] > 1]
            length = first[codes + 1] - first[codes]
            spread = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            common = np.bincount(postings[np.repeat(first[codes], length) + spread], minlength=len(sets))
            near = waiting & (100 * common >= percent * (sizes + sizes[x] - common)) & (common > 0)
            waiting[near] = False
            for y in np.flatnonzero(near):
                yield int(ids[y]), int(ids[seed])
                queue.append(y)


def _verified(docs: DataFrame, families: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links confirmed on full shingle sets, within families of documents that share a band.

    A family of more than ``GROUP_SHINGLES`` shingles is cut into blocks, and
    every pair of blocks is a group of its own, so that no task holds it whole.
    """
    members = families.join(sizes, families["node"] == sizes["doc_id"]).select("doc_id", "component", "n_shingles")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks"))
    members = kept(members.join(kept(blocks, "near-duplicates"), "component"), "near-duplicates")
    kind = id_type(docs, "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                doc, value = shingle_sets(block)
                first = np.searchsorted(doc, np.arange(block.n + 1)).astype(np.int32) * 8
                packed = pa.Array.from_buffers(
                    pa.binary(), block.n, [None, pa.py_buffer(first.tobytes()), pa.py_buffer(value.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], packed], names=["doc_id", "component", "blocks", "shingles"]
                )

    texts = docs.select("doc_id", "text").join(members.select("doc_id", "component", "blocks"), "doc_id")
    texts = texts.select("doc_id", "component", "blocks", "text").mapInArrow(
        sets, f"doc_id {kind}, component {kind}, blocks long, shingles binary"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    texts = texts.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    texts = texts.select(
        "doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "shingles"
    )

    def link(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        found = list(_linked(ids, [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]], percent))
        a, b = zip(*found) if found else ((), ())
        id_of = group.schema.field("doc_id").type
        return pa.table({"a": pa.array(a, id_of), "b": pa.array(b, id_of)})

    return texts.groupBy("component", "i", "j").applyInArrow(link, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Every document with its group: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles, A-Z lower-cased,
    have a Jaccard similarity of at least ``percent`` %. ``component_id`` is the
    smallest doc_id that a document reaches over links, and ``kept`` marks the
    document that has it. Equal sets are grouped first, so only one document of
    each takes part in the search; a pair at 85 % shares a band with a
    probability above 0.9999997, one at 80 % above 0.9999. Null and empty texts are linked with nothing; a
    null doc_id takes no part and gets a null group. Rows that repeat a doc_id count
    as one document. Other columns are ignored.
    """
    signed = kept(_signed(docs), "near-duplicates")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("f1", "f2").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("r"))
    classes = kept(classes.select("f1", "f2", "r.*"), "near-duplicates")
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("center"), F.count("*").alias("n")).where("n > 1")
    shared = kept(shared.select("band", "center"), "near-duplicates")
    families = connected_components(banded.join(shared, "band").select("doc_id", "center"))
    links = _verified(docs, kept(families, "near-duplicates"), classes.select("doc_id", "n_shingles"), percent)
    groups = connected_components(links)
    same = classes.select("f1", "f2", F.col("doc_id").alias("node")).join(groups, "node", "left")
    same = kept(same.select("f1", "f2", F.coalesce("component", "node").alias("component")), "near-duplicates")
    found = signed.drop("bands").join(same, ["f1", "f2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def keep_one_of_each(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The documents without those that are near copies of one with a smaller doc_id, columns unchanged."""
    copies = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(kept(copies, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(documents(spark, source_dir))
