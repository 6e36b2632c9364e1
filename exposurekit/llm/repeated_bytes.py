"""Removing long byte strings that an earlier document holds too, by prefix-free parsing.

A rolling hash picks triggers in the text: of every 50-byte string, the 16 bytes with the
smallest hash. Equal strings therefore have equal triggers, wherever they stand. The 50-byte
strings that share a trigger form a phrase, and neighbouring phrases overlap, so the phrases
parse the text without losing a string. Only phrases whose trigger occurs in several documents
can hold repeats. A task sends a phrase once, since its copies in later documents are repeats for certain.
The rest is dealt out by trigger, to more buckets the more text there is; each distinct phrase enters its dictionary
once, with its first document, and the dictionary's suffixes are put in order to find equal 50-byte beginnings.
The order among different beginnings doesn't matter here, so they are ordered by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.llm.tables import documents, id_type, record_batch
from exposurekit.llm.text import BYTE_CODES, RangeHash, TextBlock, mix, text_blocks

LENGTH = 50
TRIGGER = 16
#: The trigger filter has two to this power bits (16 MB), whatever the input's size.
FILTER_POWER = 27
#: Phrases travel in compressed pieces, one for each bucket and piece of text: these rows, then the phrases' bytes.
#: ``part`` divides a bucket further by trigger.
PHRASE = np.dtype([("doc_id", "i8"), ("text_hash", "i4"), ("start", "i4"), ("size", "i4"), ("part", "u1")])
#: Repeats that a task finds by itself, in bytes of the documents; they travel the same way.
RANGE = np.dtype([("doc_id", "i8"), ("text_hash", "i4"), ("begin", "i4"), ("end", "i4")])
#: Text for each bucket, and bytes of phrases that are worked on at once.
BUCKET_BYTES = 32 << 20
SLICE_BYTES = 4 << 20
PIECE_BYTES = 2 << 20


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def phrases(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigger, document, and first and last start of the 50-byte strings of each phrase of a block."""
    if len(block.data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    starts = np.arange(len(block.data) - TRIGGER + 1)
    trigger = _least(RangeHash(BYTE_CODES[block.data])(starts, starts + TRIGGER), LENGTH - TRIGGER + 1)
    doc = np.repeat(np.arange(block.n), np.diff(block.offsets))[: len(trigger)]
    at = np.flatnonzero(np.arange(len(trigger)) + LENGTH <= block.offsets[doc + 1])
    trigger, doc = trigger[at], doc[at]
    new = np.ones(len(at), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    # The smallest hashes crowd near zero; mixed again, they spread over buckets and filter.
    return mix(trigger[first]), doc[first], at[first], at[last]


def _bucket_power(docs: DataFrame) -> int:
    """Buckets, as a power of two: enough for the text's size, and at least one for each shuffle partition."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(22, max(7, (partitions - 1).bit_length(), (size // BUCKET_BYTES).bit_length()))


class _Lately:
    """What a task noted for its latest keys, in a table of fixed size where a new key takes the place of an old one."""

    def __init__(self, nothing: int, power: int = 21) -> None:
        self.nothing, self.mask = nothing, np.uint64(2**power - 1)
        self.keys, self.notes = np.zeros(2**power, np.uint64), np.full(2**power, nothing, np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = (keys & self.mask).astype(np.int64)
        return np.where(self.keys[at] == keys, self.notes[at], self.nothing)

    def put(self, keys: np.ndarray, notes: np.ndarray) -> None:
        # Of several keys for one place, the last one keeps both entries.
        last = len(keys) - 1 - np.unique((keys & self.mask)[::-1], return_index=True)[1]
        at = (keys[last] & self.mask).astype(np.int64)
        self.keys[at], self.notes[at] = keys[last], notes[last]


def _shared_triggers(docs: DataFrame, power: int) -> np.ndarray:
    """A bit for every range of trigger hashes, set where a trigger occurs in two documents or more.

    A task sends a trigger when it first meets it and once more when it meets it again. The filter has a fixed size;
    the larger the corpus, the more phrases pass it in vain, but none that matters is lost.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = _Lately(0)
        for batch in batches:
            for _, block in text_blocks(batch):
                trigger, doc, _, _ = phrases(block)
                order = np.lexsort((doc, trigger))
                trigger, doc = trigger[order], doc[order]
                first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]])[: len(trigger)])
                last = np.append(first[1:], len(trigger))[: len(first)] - 1
                several, trigger = doc[first] != doc[last], trigger[first]
                before = times.get(trigger)
                several, trigger = (several | (before == 1))[before < 2], trigger[before < 2]
                times.put(trigger, 1 + several)
                bucket = (trigger >> np.uint64(64 - power)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                cut = [(trigger[a:b], several[a:b]) for a, b in zip(cuts, np.append(cuts[1:], len(bucket)))]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(bucket[cuts], pa.int32()),
                        "triggers": pa.array([t[~s].tobytes() for t, s in cut], pa.binary()),
                        "several": pa.array([t[s].tobytes() for t, s in cut], pa.binary()),
                    }
                )

    def meet(group: pa.Table) -> pa.Table:
        read = lambda name: np.frombuffer(b"".join(group[name].to_pylist()), np.uint64)
        found = np.sort(read("triggers"))
        found = np.concatenate([found[1:][found[1:] == found[:-1]], read("several")])
        bits = np.zeros(2 ** (FILTER_POWER - power), np.uint8)
        bits[(found >> np.uint64(64 - FILTER_POWER)) & np.uint64(len(bits) - 1)] = 1
        return pa.table({"bucket": group["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    sent = docs.select("text").mapInArrow(send, "bucket int, triggers binary, several binary")
    parts = sent.groupBy("bucket").applyInArrow(meet, "bucket int, bits binary")
    filter_ = np.zeros((2**power, 2 ** (FILTER_POWER - power - 3)), np.uint8)
    for row in parts.toLocalIterator():
        filter_[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return filter_.reshape(-1)


def _runs(flags: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of the runs of set flags that stay within a group."""
    same = np.concatenate([[False], (group[1:] == group[:-1]) & flags[1:] & flags[:-1], [False]])[: len(flags) + 1]
    return np.flatnonzero(flags & ~same[:-1]), np.flatnonzero(flags & ~same[1:])


def _earliest(ids: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each row the smallest id of all rows with its value."""
    order = np.lexsort((ids, value))
    new = np.ones(len(ids), bool)
    new[1:] = value[order][1:] != value[order][:-1]
    least = np.empty(len(ids), ids.dtype)
    least[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return least


def _unpacked(group: pa.Table, rows: np.dtype) -> tuple[np.ndarray, bytes]:
    """The rows of all pieces, and the bytes that follow them."""
    heads, tails = [np.zeros(0, rows)], []
    for n, size, content in zip(group["rows"].to_pylist(), group["size"].to_pylist(), group["content"]):
        piece = pa.decompress(content.as_buffer(), size, "zstd", asbytes=True)
        heads.append(np.frombuffer(piece, rows, n))
        tails.append(piece[n * rows.itemsize :])
    return np.concatenate(heads), b"".join(tails)


def _whole_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of every phrase, worked out slice by slice."""
    cuts = np.searchsorted(offsets, np.arange(0, offsets[-1], SLICE_BYTES))
    hashes = [np.zeros(0, np.uint64)]
    for a, b in zip(cuts, np.append(cuts[1:], len(offsets) - 1)):
        own = offsets[a : b + 1] - offsets[a]
        hashes.append(RangeHash(BYTE_CODES[data[offsets[a] : offsets[b]]])(own[:-1], own[1:]))
    return np.concatenate(hashes)


def _repeated_ranges(phrases: np.ndarray, text: bytes) -> list[np.ndarray]:
    """Document, text, begin and end of the ranges of phrases' 50-byte strings that an earlier document holds."""
    data, offsets = np.frombuffer(text, np.uint8), np.concatenate([[0], np.cumsum(phrases["size"], dtype=np.int64)])
    earliest = _earliest(phrases["doc_id"], _whole_hashes(data, offsets))
    repeated = phrases["doc_id"] > earliest
    whole, entries = phrases[repeated], np.flatnonzero(~repeated)
    found = [(whole, whole["start"], whole["start"] + whole["size"])]
    # Equal strings have equal triggers, so parts of the dictionary can be put in order one after the other.
    slices = min(256, int(phrases["size"][entries].sum(dtype=np.int64)) // SLICE_BYTES + 1)
    part = phrases["part"][entries].astype(np.int64) * slices // 256
    for n in range(slices):
        own = entries[part == n]
        strings = phrases["size"][own] - LENGTH + 1
        row = np.repeat(np.arange(len(own)), strings)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        texts = TextBlock.of(pa.array([text[a:b] for a, b in zip(offsets[own].tolist(), offsets[own + 1].tolist())], pa.binary()))
        at = texts.offsets[row] + inner
        ids = phrases["doc_id"][own][row]
        seen = ids > _earliest(ids, RangeHash(BYTE_CODES[texts.data])(at, at + LENGTH))
        first, last = _runs(seen, row)
        rows = phrases[own[row[first]]]
        found.append((rows, rows["start"] + inner[first], rows["start"] + inner[last] + LENGTH))
    rows, begin, end = (np.concatenate(c) for c in zip(*found))
    return [rows["doc_id"], rows["text_hash"], begin, end]


def _repeats(group: pa.Table) -> pa.Table:
    """All repeated ranges of a bucket by document: those found among its phrases, and those that came with it."""
    known, _ = _unpacked(group.filter(group["known"]), RANGE)
    found = _repeated_ranges(*_unpacked(group.filter(pc.invert(group["known"])), PHRASE))
    ids, text, begin, end = (np.concatenate([known[name], f]) for name, f in zip(RANGE.names, found))
    order = np.lexsort((text, ids))
    ids, text, ranges = ids[order], text[order], np.stack([begin, end], 1)[order].astype(np.int32)
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (text[1:] != text[:-1])
    cuts = np.flatnonzero(new)
    packed = [r.tobytes() for r in np.split(ranges, cuts[1:])] if len(cuts) else []
    return pa.table({"doc_id": ids[cuts], "text_hash": text[cuts].astype(np.int32), "ranges": pa.array(packed, pa.binary())})


def _table(rows: np.dtype, *columns: np.ndarray) -> np.ndarray:
    table = np.empty(len(columns[0]), rows)
    for name, column in zip(rows.names, columns):
        table[name] = column
    return table


def _text_hashes(block: TextBlock) -> np.ndarray:
    return RangeHash(BYTE_CODES[block.data])(block.offsets[:-1], block.offsets[1:]).astype(np.uint32).view(np.int32)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of 50-byte strings that also start in one with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the remaining bytes of the
    UTF-8 text; a cut may split a character. Strings are judged on the input, not on what is left. Null texts
    count as empty; short texts and rows with a null doc_id stay whole; rows that share a doc_id don't count
    as each other's repeats. ``doc_id`` is an integer; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind, power = id_type(docs, "doc_id"), _bucket_power(docs)
    named = docs.where("doc_id is not null")
    shared = docs.sparkSession.sparkContext.broadcast(_shared_triggers(named, power))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest_id = _Lately(2**63 - 1)
        for batch in batches:
            for rows, block in text_blocks(batch, size=PIECE_BYTES):
                trigger, doc, first, last = phrases(block)
                bit = trigger >> np.uint64(64 - FILTER_POWER)
                octet = shared.value[(bit >> np.uint64(3)).astype(np.int64)]
                hit = np.flatnonzero(octet >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1)
                trigger, doc, first, last = trigger[hit], doc[hit], first[hit], last[hit]
                bucket = (trigger >> np.uint64(64 - power)).astype(np.int32)
                ids = rows.column(0).take(pa.array(doc)).cast(pa.int64()).to_numpy()
                text_hash, start = _text_hashes(block)[doc], first - block.offsets[doc]
                phrase = RangeHash(BYTE_CODES[block.data])(first, last + LENGTH)
                repeated = ids > np.minimum(_earliest(ids, phrase), smallest_id.get(phrase))
                smallest_id.put(phrase[~repeated], ids[~repeated])
                # Neighbouring phrases whose strings follow each other make one range.
                apart = np.ones(len(doc), bool)
                apart[1:] = (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1)
                low, high = _runs(repeated, np.cumsum(apart))
                end = last[high] + LENGTH - block.offsets[doc[high]]
                known = _table(RANGE, ids[low], text_hash[low], start[low], end)
                order = np.flatnonzero(~repeated)
                order = order[np.argsort(bucket[order], kind="stable")]
                bucket, data = bucket[order], block.data.tobytes()
                part = trigger[order] >> np.uint64(56 - power) & np.uint64(255)
                heads = _table(PHRASE, ids[order], text_hash[order], start[order], (last - first)[order] + LENGTH, part)
                text = [data[a:b] for a, b in zip(first[order].tolist(), (last[order] + LENGTH).tolist())]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                ends = np.append(cuts[1:], len(bucket))[: len(cuts)]
                parts = [heads[a:b].tobytes() + b"".join(text[a:b]) for a, b in zip(cuts, ends)]
                to, counts = bucket[cuts].tolist(), (ends - cuts).tolist()
                if len(low):
                    # Any bucket will do; one that follows from the text spreads them.
                    parts.append(known.tobytes())
                    to.append(int(text_hash[0]) & (2**power - 1))
                    counts.append(len(known))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(to, pa.int32()),
                        pa.array([i >= len(cuts) for i in range(len(parts))], pa.bool_()),
                        pa.array(counts, pa.int32()),
                        pa.array([len(p) for p in parts], pa.int32()),
                        pa.array([pa.compress(p, "zstd", asbytes=True) for p in parts], pa.binary()),
                    ],
                    names=["bucket", "known", "rows", "size", "content"],
                )

    sent = named.mapInArrow(send, "bucket int, known boolean, rows int, size int, content binary")
    found = sent.groupBy("bucket").applyInArrow(_repeats, "doc_id long, text_hash int, ranges binary")
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("text_hash", "ranges")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                hashes, change = _text_hashes(block), np.zeros(len(block.data) + 1, np.int64)
                for n, cuts in enumerate(rows.column(2).to_pylist()):
                    for part in cuts or ():
                        if part["text_hash"] == hashes[n]:
                            ranges = np.frombuffer(part["ranges"], np.int32).reshape(-1, 2) + block.offsets[n]
                            np.add.at(change, ranges[:, 0], 1)
                            np.add.at(change, ranges[:, 1], -1)
                gone = np.cumsum(change)[:-1] > 0
                removed = block.sums(gone)
                left = np.concatenate([[0], np.cumsum(np.diff(block.offsets) - removed)]).astype(np.int32)
                kept = pa.py_buffer(block.data[~gone].tobytes())
                fields = [rows.schema.field(0), *(pa.field(n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans"))]
                yield record_batch(
                    pa.schema([*fields, pa.field("kept", pa.binary())]),
                    [
                        rows.column(0),
                        np.diff(block.offsets),
                        removed,
                        np.bincount(block.runs(gone)[2], minlength=block.n),
                        pa.Array.from_buffers(pa.binary(), block.n, [None, pa.py_buffer(left.tobytes()), kept]),
                    ],
                )

    return docs.join(found, "doc_id", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removal counts and the digest of what is left, for the whole ``documents`` table."""
    cut = remove_repeated_bytes(documents(spark, source_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
