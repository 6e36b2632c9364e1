"""Whole-batch text measures: many documents as one UTF-8 byte array, worked on with numpy.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return. These separators are ASCII, so working on bytes
gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            inverse = pow(_BASE, -1, 2**64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


class RangeHash:
    """64-bit hashes of any ranges of a sequence of codes, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        _POWERS.grow(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _POWERS.up[: len(codes)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * _POWERS.down[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class TextBlock:
    """Some documents' texts as one byte array; a null text counts as empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        self.n = len(offsets) - 1

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0])

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per document, the number of set byte flags."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def runs(self, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of set flags within documents, and the runs' documents."""
        before = np.zeros(len(flags), bool)
        before[1:] = flags[:-1]
        inner = self.offsets[:-1][self.offsets[:-1] < len(flags)]
        before[inner] = False
        after = np.zeros(len(flags), bool)
        after[:-1] = flags[1:]
        last = self.offsets[1:][self.offsets[1:] > 0] - 1
        after[last] = False
        starts = np.flatnonzero(flags & ~before)
        ends = np.flatnonzero(flags & ~after) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def words(self, lower: bool = False) -> Words:
        return Words(self, lower)


class Words:
    """The words of a block in order: byte ranges, documents and hashes."""

    def __init__(self, block: TextBlock, lower: bool) -> None:
        self.block = block
        self.in_word = ~SEPARATOR[block.data]
        self.starts, self.ends, self.doc = block.runs(self.in_word)
        data = _LOWER[block.data] if lower else block.data
        self.hash = RangeHash(BYTE_CODES[data])(self.starts, self.ends)
        self.first = np.searchsorted(self.doc, np.arange(block.n + 1))
        self.count = np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one document."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return starts, RangeHash(self.hash)(starts, starts + size)


def text_blocks(
    batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """A batch in pieces of about ``size`` bytes of text each; one longer text makes a piece of its own."""
    whole = TextBlock.of(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < whole.n:
        bound = whole.offsets[start] + size
        end = max(start + 1, int(np.searchsorted(whole.offsets, bound, "right")) - 1)
        low, high = whole.offsets[start], whole.offsets[end]
        yield batch.slice(start, end - start), TextBlock(whole.data[low:high], whole.offsets[start : end + 1] - low)
        start = end
    release_memory()


def release_memory() -> None:
    """Hands Arrow's free memory back, since a worker process outlives its task and serves later stages too."""
    pa.default_memory_pool().release_unused()
