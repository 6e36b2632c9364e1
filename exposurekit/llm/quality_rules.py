"""Rule-based document quality: a cascade that runs each rule only on what earlier rules let pass.

The order of the rules is found on a sample: rules that reject much for little
time run first. A document is kept when every rule passes it, so the order
changes the cost of the cascade and never its verdicts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from exposurekit.llm.tables import documents, record_batch
from exposurekit.llm.text import BYTE_CODES, SEPARATOR, RangeHash, TextBlock, mix, text_blocks

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


@dataclass(frozen=True)
class Rule:
    """A named test: ``rejects`` gives a flag for each document of a block."""

    name: str
    rejects: Callable[[TextBlock], np.ndarray]


def _characters(block: TextBlock) -> np.ndarray:
    return (block.data & 0xC0) != 0x80


def _many_symbols(block: TextBlock) -> np.ndarray:
    words = block.runs(block.data > 32)[2]
    return 10 * block.sums(_SYMBOL[block.data]) > np.bincount(words, minlength=block.n)


def _mostly_capitals(block: TextBlock) -> np.ndarray:
    return 2 * block.sums(_UPPER[block.data]) > block.sums(_LETTER[block.data] & _characters(block))


def _few_lettered_words(block: TextBlock) -> np.ndarray:
    words = block.words()
    letters = np.concatenate([[0], np.cumsum(_LETTER[block.data])])
    lettered = letters[words.ends] > letters[words.starts]
    return 2 * np.bincount(words.doc[lettered], minlength=block.n) < words.count


def _odd_word_length(block: TextBlock) -> np.ndarray:
    words = block.words()
    length = block.sums(words.in_word & _characters(block))
    return (length < 2 * words.count) | (length > 25 * words.count)


def _repeated_lines(block: TextBlock) -> np.ndarray:
    lines, repeated = line_counts(block)
    return (repeated >= 3) & (10 * repeated > 3 * lines)


RULES = (
    Rule("repeated_lines", _repeated_lines),
    Rule("odd_word_length", _odd_word_length),
    Rule("few_lettered_words", _few_lettered_words),
    Rule("mostly_capitals", _mostly_capitals),
    Rule("many_symbols", _many_symbols),
)


def _repeats(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by document and value, and flags in it: equal to the one before, equal to the next."""
    key = mix(value + doc.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    return order, np.concatenate([[False], same]), np.concatenate([same, [False]])


def line_counts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Per document, its lines that hold a word, and those among them equal to an earlier line."""
    starts, ends, doc = block.runs(block.data != 10)
    words = np.concatenate([[0], np.cumsum(~SEPARATOR[block.data])])
    filled = words[ends] > words[starts]
    starts, ends, doc = starts[filled], ends[filled], doc[filled]
    if not len(doc):
        return np.zeros(block.n, np.int64), np.zeros(block.n, np.int64)
    order, again, _ = _repeats(doc, RangeHash(BYTE_CODES[block.data])(starts, ends))
    return np.bincount(doc, minlength=block.n), np.bincount(doc[order[again]], minlength=block.n)


def base_measures(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts of every document: words, their characters, symbols, repeated lines, words in repeated windows."""
    words = block.words()
    cover = np.zeros(len(words.doc) + 1, np.int64)
    starts, value = words.windows(WINDOW)
    if len(starts):
        order, again, next_same = _repeats(words.doc[starts], value)
        repeated = starts[order[again | next_same]]
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + WINDOW, -1)
    repeated_words = np.cumsum(cover)[:-1] > 0
    return {
        "n_words": words.count,
        "word_chars": block.sums(words.in_word & _characters(block)),
        "n_symbols": block.sums(_SYMBOL[block.data]),
        "n_dup_lines": line_counts(block)[1],
        "n_repeat_words": np.bincount(words.doc[repeated_words], minlength=block.n),
    }


def _subset(block: TextBlock, rows: np.ndarray) -> TextBlock:
    if len(rows) == block.n:
        return block
    sizes = np.diff(block.offsets)
    keep = np.zeros(block.n, bool)
    keep[rows] = True
    return TextBlock(block.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[rows])]))


def cascade(block: TextBlock, rules: tuple[Rule, ...], alive: np.ndarray) -> np.ndarray:
    """``alive`` without the documents that a rule rejects; each rule sees only what is still alive."""
    alive = alive.copy()
    for rule in rules:
        rows = np.flatnonzero(alive)
        if not len(rows):
            break
        alive[rows[rule.rejects(_subset(block, rows))]] = False
    return alive


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> tuple[Rule, ...]:
    """The rules by rejections per second, most first, measured on at most ``sample_rows`` documents.

    The sample only sets the order in which rules run. Without documents the
    given order stays.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch):
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule.rejects(block).sum())
                    yield pa.RecordBatch.from_pydict(
                        {"rule": [k], "rejected": [rejected], "seconds": [time.perf_counter() - began]}
                    )

    sample = docs.select("text").limit(sample_rows)
    costs = sample.mapInArrow(measure, "rule long, rejected long, seconds double").groupBy("rule").sum()
    rate = {r["rule"]: r["sum(rejected)"] / max(r["sum(seconds)"], 1e-9) for r in costs.collect()}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: (-rate.get(k, 0.0), k)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score_rules(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Every document's measures and verdict: doc_id, the five counts, base_failed and kept.

    ``base_failed`` marks texts with fewer than 10 words or with more than 20 %
    of their words in repeated five-word windows. The other rules run, in the
    order found by ``order_rules``, on the texts that pass. A null or empty text
    has no words and so fails; repeated rows are judged alike, each on its own;
    other columns are ignored.
    """
    rules = order_rules(docs) if rules is None else rules
    narrow = docs.select("doc_id", "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                m = base_measures(block)
                failed = (m["n_words"] < MIN_WORDS) | (
                    100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]
                )
                fields = [rows.schema.field(rows.schema.get_field_index("doc_id"))]
                fields += [pa.field(k, pa.int64()) for k in MEASURES]
                fields += [pa.field("base_failed", pa.bool_()), pa.field("kept", pa.bool_())]
                yield record_batch(
                    pa.schema(fields),
                    [rows.column(0), *(m[k] for k in MEASURES), failed, cascade(block, rules, ~failed)],
                )

    id_type = narrow.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{k} long" for k in MEASURES)
    return narrow.mapInArrow(judge, f"doc_id {id_type}, {counts}, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """The documents that pass every rule, with all their columns as they were.

    Null and empty texts are dropped, as ``score_rules`` judges them.
    """
    rules = order_rules(docs) if rules is None else rules

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                m = base_measures(block)
                passed = (m["n_words"] >= MIN_WORDS) & (
                    100 * m["n_repeat_words"] <= MAX_REPEATED_PERCENT * m["n_words"]
                )
                yield rows.filter(pa.array(cascade(block, rules, passed)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures and verdicts of the whole ``documents`` table."""
    return score_rules(documents(spark, source_dir))
