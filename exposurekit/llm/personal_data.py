"""Personal data in text: strict patterns, and a learned character tagger for written variants.

The tagger is trained on windows whose labelled spans come from the patterns, some of
them rewritten the way people write the same data less strictly. It reads every stretch
of text around digits and @ signs, without which none of the four kinds can occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.llm.spans import Finder, Span, uncovered, mask, scan
from exposurekit.llm.tables import documents
from exposurekit.llm.tagger import Tagger, encode
from exposurekit.llm.text import TextBlock, text_blocks

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
CONTEXT = 16
TRAINING_WINDOWS = 3000

_MARKED = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _luhn(text: str) -> bool:
    digits = _digits(text)[::-1]
    return 12 <= len(digits) <= 19 and sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _address(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


VALID = {
    "email": lambda text: bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]*[A-Za-z0-9]", text)),
    "ip": lambda text: text.count(".") == 3 and bool(re.fullmatch(r"[0-9.]*[0-9]", text)) and _address(text),
    "card": _luhn,
    "phone": lambda text: 9 <= len(_digits(text)) <= 15 and bool(re.fullmatch(r"[+(]?[0-9][ ().0-9/-]*[0-9]", text)),
}


def pattern_spans(text: str) -> list[Span]:
    """The leftmost non-overlapping matches of each kind that pass its check."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _address(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if _luhn(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def has_marks(block: TextBlock) -> np.ndarray:
    """The documents with a digit or an @ sign."""
    return block.sums(((block.data >= 48) & (block.data <= 57)) | (block.data == 64)) > 0


def _stretches(text: str) -> list[tuple[int, int]]:
    """Stretches around marks, with context on both sides; close ones are joined."""
    out: list[tuple[int, int]] = []
    for m in _MARKED.finditer(text):
        start, end = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _windows(start: int, end: int) -> range:
    """Starts of half-overlapping windows over a stretch."""
    return range(start, max(start + 1, end - WINDOW // 2), WINDOW // 2)


def _tags(spans: list[Span], start: int) -> np.ndarray:
    """Tags of one window: 0 outside, then for each kind one for its first character and one for the others."""
    tags = np.zeros(WINDOW, np.int64)
    for kind, s, e in spans:
        k = 2 * KINDS.index(kind) + 1
        s, e = s - start, e - start
        tags[max(s, 0) : max(e, 0)] = k + 1
        if 0 <= s < WINDOW:
            tags[s] = k
    return tags


def _codes(text: str, start: int) -> np.ndarray:
    codes = encode(text[start : start + WINDOW])
    return np.pad(codes, (0, WINDOW - len(codes)))


def _rewritten(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """A window's text with some international phone numbers written without their country code."""
    for n, (kind, start, end) in enumerate(spans):
        short = re.sub(r"^\+[0-9]+[ .-]*", "", text[start:end])
        if kind == "phone" and VALID["phone"](short) and rng.random() < 0.5:
            gone = end - start - len(short)
            text = text[:start] + short + text[end:]
            after = [(k, s - gone * (s > start), e - gone * (s > start)) for k, s, e in spans[n + 1 :]]
            return text, [*spans[:n], (kind, start, end - gone), *after]
    return text, spans


def train_tagger(docs: DataFrame, windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger fitted to at most ``windows`` labelled windows, picked by hash from the whole table.

    None when no document has a digit or an @ sign.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                texts = rows.column(0).take(pa.array(np.flatnonzero(has_marks(block)))).to_pylist()
                out: dict[str, list] = {"text": [], "spans": []}
                for text in texts:
                    spans = pattern_spans(text)
                    starts = np.array([s for _, s, _ in spans])
                    for low, high in _stretches(text)[:: 1 + len(text) // 100_000]:
                        inside = np.flatnonzero((starts >= low) & (starts < low + WINDOW)) if spans else ()
                        out["text"].append(text[low : low + WINDOW + CONTEXT])
                        out["spans"].append(";".join(f"{k}:{s - low}:{e - low}" for k, s, e in (spans[i] for i in inside)))
                yield pa.RecordBatch.from_pydict(out, pa.schema([("text", pa.string()), ("spans", pa.string())]))

    found = docs.select("text").mapInArrow(label, "text string, spans string").distinct()
    rows = found.orderBy(F.xxhash64("text"), "text", "spans").limit(windows).collect()
    if not rows:
        return None
    rng, codes, tags = np.random.default_rng(5), [], []
    for r in rows:
        parts = [x.split(":") for x in r["spans"].split(";") if x]
        text, spans = _rewritten(r["text"], [(k, int(s), int(e)) for k, s, e in parts], rng)
        at = int(rng.integers(0, CONTEXT))
        codes.append(_codes(text, at))
        tags.append(_tags(spans, at))
    model = Tagger(1 + 2 * len(KINDS))
    model.fit(np.stack(codes), np.stack(tags))
    return model


def tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Overlapping windows are decoded on their own; then every character takes the tag of the
    window in whose middle it lies best, and spans are read off the joined tags.
    """
    where = [(n, s, e) for n, text in enumerate(texts) for s, e in _stretches(text)]
    starts = [(n, at) for n, s, e in where for at in _windows(s, e)]
    tags: list[np.ndarray] = []
    for k in range(0, len(starts), 2048):
        tags.extend(model.decode(np.stack([_codes(texts[n], at) for n, at in starts[k : k + 2048]])))
    out: list[list[Span]] = [[] for _ in texts]
    window = iter(tags)
    for n, start, end in where:
        merged = np.zeros(end - start + WINDOW, np.int64)
        for at in _windows(start, end):
            skip = 0 if at == start else WINDOW // 4
            merged[at - start + skip : at - start + WINDOW] = next(window)[skip:]
        merged = merged[: end - start]
        kind = (merged + 1) // 2
        new = np.ones(len(merged), bool)
        new[1:] = (kind[1:] != kind[:-1]) | (merged[1:] % 2 == 1)
        cuts = [*np.flatnonzero(new).tolist(), len(merged)]
        for s, e in zip(cuts, cuts[1:]):
            if kind[s] and VALID[KINDS[kind[s] - 1]](texts[n][start + s : start + e]):
                out[n].append((KINDS[kind[s] - 1], start + s, start + e))
    return out


def finder(model: Tagger | None) -> Finder:
    """Pattern spans, and what the tagger adds beside them."""

    def find(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        base = [pattern_spans(t) for t in texts]
        more = tagged_spans(texts, model) if model else [[] for _ in texts]
        return [(b, uncovered(m, b)) for b, m in zip(base, more)]

    return find


def find_personal_data(docs: DataFrame, model: Tagger | None = None) -> DataFrame:
    """Personal data of every document: counts by kind of pattern matches, their digest, and all spans.

    Spans are ``kind:start:end`` in characters, comma-joined by start. ``spans`` also holds what
    the tagger adds; without a given model one is trained on these documents first. Null and empty
    texts have no spans; repeated rows get equal ones; other columns are ignored.
    """
    return scan(docs, KINDS, len(KINDS), has_marks, finder(model or train_tagger(docs)))


def mask_personal_data(docs: DataFrame, model: Tagger | None = None) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets, such as [EMAIL].

    ``n_chars``, if there, follows the new text. Null and empty texts stay as they are.
    """
    masked = mask(docs, has_marks, finder(model or train_tagger(docs)))
    if "n_chars" in docs.columns:
        length = F.coalesce(F.char_length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", length)
    return masked


def documents_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(documents(spark, source_dir))
