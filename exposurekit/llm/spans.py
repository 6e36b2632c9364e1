"""Finding and replacing marked stretches of text, shared by the personal-data and secret scans."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exposurekit.llm.tables import id_type, record_batch
from exposurekit.llm.text import TextBlock, text_blocks

#: A kind with its start and end in characters, end exclusive.
Span = tuple[str, int, int]
#: Gives, for some texts, each one's pattern spans and the further spans that the method adds.
Finder = Callable[[list[str]], list[tuple[list[Span], list[Span]]]]


def uncovered(found: list[Span], taken: list[Span]) -> list[Span]:
    """The found spans that reach beyond what the taken ones cover together."""
    covered: list[tuple[int, int]] = []
    for start, end in sorted((s, e) for _, s, e in taken):
        if covered and start <= covered[-1][1]:
            start, end = covered[-1][0], max(end, covered.pop()[1])
        covered.append((start, end))
    out = []
    for kind, start, end in found:
        before = bisect_right(covered, start, key=lambda c: c[0])
        if not before or covered[before - 1][1] < end:
            out.append((kind, start, end))
    return out


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], kinds.index(x[0]), x[2])))


def _found(block: TextBlock, rows: pa.RecordBatch, column: int, marks: Callable, finder: Finder) -> dict:
    """By row of a block, the spans of the texts that hold any of the marks; other texts can have none."""
    at = np.flatnonzero(marks(block))
    texts = rows.column(column).take(pa.array(at)).to_pylist()
    return dict(zip(at.tolist(), finder([t or "" for t in texts])))


def scan(
    docs: DataFrame, kinds: tuple[str, ...], counted: int, marks: Callable[[TextBlock], np.ndarray], finder: Finder
) -> DataFrame:
    """Every document's pattern counts by kind (the first ``counted`` kinds), their digest and all spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            for rows, block in text_blocks(batch):
                counts = np.zeros((counted, block.n), np.int64)
                digests, spans = [nothing] * block.n, [""] * block.n
                for row, (base, added) in _found(block, rows, 1, marks, finder).items():
                    for kind, _, _ in base:
                        counts[kinds.index(kind), row] += 1
                    digests[row] = hashlib.sha256(listed(base, kinds).encode()).hexdigest()
                    spans[row] = listed(base + added, kinds)
                fields = [rows.schema.field(0), *(pa.field(f"n_{k}", pa.int64()) for k in kinds[:counted])]
                fields += [pa.field("base_sha256", pa.string()), pa.field("spans", pa.string())]
                yield record_batch(pa.schema(fields), [rows.column(0), *counts, digests, spans])

    counts = "".join(f"n_{k} long, " for k in kinds[:counted])
    schema = f"doc_id {id_type(docs, 'doc_id')}, {counts}base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def replaced(text: str, spans: list[Span]) -> str:
    """The text with each span, or each group of overlapping ones, replaced by the first one's kind in brackets."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask(docs: DataFrame, marks: Callable[[TextBlock], np.ndarray], finder: Finder) -> DataFrame:
    """The documents with all spans replaced in ``text``; other columns and null texts stay as they are."""
    column = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                found = {r: b + a for r, (b, a) in _found(block, rows, column, marks, finder).items() if b or a}
                if found:
                    texts = rows.column(column).to_pylist()
                    for row, spans in found.items():
                        texts[row] = replaced(texts[row], spans)
                    rows = rows.set_column(column, rows.schema.field(column), pa.array(texts, rows.column(column).type))
                yield rows

    return docs.mapInArrow(clean, docs.schema)
