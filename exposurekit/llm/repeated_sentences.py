"""Removing passages that other documents repeat, by hashing every run of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.llm.tables import documents, id_type, kept, record_batch
from exposurekit.llm.text import RangeHash, TextBlock, mix, text_blocks

RUN_SENTENCES = 3
RUN_WORDS = 16
#: Of so many words in a row, the one with the smallest hash ends a sentence, alike everywhere. With nine, any shared
#: passage of over 50 words holds a whole run between ends that the words around it can't move.
BREATH_WORDS = 9

_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def sentence_runs(block: TextBlock, breath_words: int = BREATH_WORDS) -> dict[str, np.ndarray]:
    """The sentences of a block, and for each the run that begins with it.

    A sentence ends with a word ending in ``.``, ``!`` or ``?``, at a line break, at the text's end or, so that
    none gets longer than ``breath_words``, at the smallest word hash of every so many words in a row. A run has at least three sentences and 16 words; near a
    text's end there may be none. Its hash is of its words, so white space doesn't matter.
    """
    words = block.words()
    n = len(words.doc)
    if not n:
        none = np.zeros(0, np.int64)
        return {"doc": none, "start": none, "end": none, "last": none, "hash": none.astype(np.uint64)}
    lines = np.concatenate([[0], np.cumsum(block.data == 10)])
    ends = _STOP[block.data[words.ends - 1]]
    if breath_words <= n:
        least = np.lib.stride_tricks.sliding_window_view(mix(words.hash), breath_words).argmin(axis=1)
        within = words.doc[: len(least)] == words.doc[breath_words - 1 :]
        ends[(np.arange(len(least)) + least)[within]] = True
    ends[:-1] |= (lines[words.starts[1:]] > lines[words.ends[:-1]]) | (words.doc[1:] != words.doc[:-1])
    ends[-1] = True
    final = np.flatnonzero(ends)
    first = np.concatenate([[0], final[:-1] + 1])
    doc = words.doc[first]
    last = np.maximum(np.arange(len(first)) + RUN_SENTENCES - 1, np.searchsorted(final, first + RUN_WORDS - 1))
    whole = last < len(first)
    whole[whole] = doc[last[whole]] == doc[whole]
    last = np.where(whole, last, -1)
    value = np.zeros(len(first), np.uint64)
    value[whole] = RangeHash(words.hash)(first[whole], final[last[whole]] + 1)
    return {"doc": doc, "start": words.starts[first], "end": words.ends[final], "last": last, "hash": value}


def _first_in_document(runs: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The runs not seen before in their document, and those that were."""
    at = np.flatnonzero(runs["last"] >= 0)
    order = at[np.lexsort((at, runs["hash"][at], runs["doc"][at]))]
    new = np.ones(len(order), bool)
    new[1:] = (runs["hash"][order][1:] != runs["hash"][order][:-1]) | (runs["doc"][order][1:] != runs["doc"][order][:-1])
    return np.sort(order[new]), np.sort(order[~new])


def remove_repeated_sentences(docs: DataFrame, breath_words: int = BREATH_WORDS) -> DataFrame:
    """Every document without the sentences that lie in a repeated run, but for the run's first occurrence.

    Returns doc_id, n_sentences, n_removed and ``text`` without the removed sentences. The first occurrence of a run is
    the one in the document with the smallest doc_id, and there the earliest. Null texts stay null and
    short ones whole. Rows with a null doc_id, or sharing one, are compared with other documents' rows not at
    all, or not with each other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = id_type(docs, "doc_id")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                runs = sentence_runs(block, breath_words)
                once, _ = _first_in_document(runs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs["hash"][once].view(np.int64)), rows.column(0).take(pa.array(runs["doc"][once]))],
                    names=["run", "doc_id"],
                )

    runs = docs.where("doc_id is not null").mapInArrow(send, f"run long, doc_id {kind}")
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that both sides of the join are plain shuffles and a passage in very many documents can be split.
    shared = kept(shared.select("run", "first"), "repeated-sentences")
    found = runs.join(shared, "run").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                runs = sentence_runs(block, breath_words)
                _, again = _first_in_document(runs)
                drop = [again]
                lists = rows.column(2)
                edges = np.searchsorted(runs["doc"], np.arange(block.n + 1))
                for n in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
                    own = np.arange(edges[n], edges[n + 1])
                    bad = np.isin(runs["hash"][own].view(np.int64), lists[int(n)].values.to_numpy())
                    drop.append(own[bad & (runs["last"][own] >= 0)])
                drop = np.concatenate(drop)
                change = np.zeros(len(runs["doc"]) + 1, np.int64)
                np.add.at(change, drop, 1)
                np.add.at(change, runs["last"][drop] + 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                # A sentence goes together with the white space up to the next one.
                until = np.append(runs["start"][1:], len(block.data))[: len(gone)]
                until = np.minimum(until, block.offsets[runs["doc"] + 1])
                change = np.zeros(len(block.data) + 1, np.int64)
                np.add.at(change, runs["start"][gone], 1)
                np.add.at(change, until[gone], -1)
                keep = np.cumsum(change)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(block.sums(keep))]).astype(np.int32)
                text = pa.StringArray.from_buffers(
                    block.n, pa.py_buffer(left.tobytes()), pa.py_buffer(block.data[keep].tobytes())
                )
                empty = rows.column(1).is_null()
                text = pc.if_else(empty, pa.scalar(None, pa.string()), text)
                removed = np.bincount(runs["doc"][gone], minlength=block.n)
                fields = [rows.schema.field(0), pa.field("n_sentences", pa.int64()), pa.field("n_removed", pa.int64())]
                yield record_batch(
                    pa.schema([*fields, pa.field("text", pa.string())]), [rows.column(0), np.diff(edges), removed, text]
                )

    schema = f"doc_id {kind}, n_sentences long, n_removed long, text string"
    return docs.join(found, "doc_id", "left").mapInArrow(cut, schema)


def documents_without_repeated_sentences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table without sentences of passages that an earlier document holds."""
    return remove_repeated_sentences(documents(spark, source_dir))
