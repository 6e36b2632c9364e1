"""Secrets in text: strict patterns, and literals assigned to sensitive names.

Source code and configuration are read as pairs of a name and a value. Values may be quoted
or bare, joined with ``+``, or refer to names assigned before, so a secret that is put
together from harmless-looking constants is traced to its parts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from exposurekit.llm.spans import Span, scan, uncovered
from exposurekit.llm.tables import documents
from exposurekit.llm.text import TextBlock

KINDS = ("assign", "access", "hex", "literal")
MIN_SCORE = 1.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_PAIR = re.compile(r"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|[:=])(?![=:/])[ \t]*+""")
_VALUE = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([A-Za-z_]\w*+)(?![\w+/=.-])|([^\s"',;(){}\[\]]++)""")
_JOIN = re.compile(r"[ \t]*+\+[ \t]*+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_HOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|<|\$\{|x{4}|\*{3}")
_NOTHING = re.compile(r"(?i)(?:true|false|none|null)$")
#: Characters kept of a value's ends: one less than the longest placeholder, which may lie across a join.
EDGE = 10

#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "private": 0.6, "access": 0.4, "api": 0.4, "key": 0.5,
    "signing": 0.5, "session": 0.4, "cookie": 0.5, "salt": 0.5,
}


class Value(NamedTuple):
    """What tells a secret from other values; that of a joined value follows from its parts, however long it gets."""

    counts: dict[str, float]
    head: str
    tail: str
    holder: bool

    @classmethod
    def of(cls, text: str) -> Value:
        return cls(Counter(text), text[:EDGE], text[-EDGE:], bool(_HOLDER.search(text)))

    def __add__(self, other: Value) -> Value:
        counts = {c: self.counts.get(c, 0) + other.counts.get(c, 0) for c in {**self.counts, **other.counts}}
        if sum(counts.values()) > 2**60:  # a constant joined to itself again and again; only the shares matter
            counts = {c: max(n / 2**30, 1e-200) for c, n in counts.items()}
        holder = self.holder or other.holder or bool(_HOLDER.search(self.tail + other.head))
        return Value(counts, (self.head + other.head)[:EDGE], (self.tail + other.tail)[-EDGE:], holder)


class Assignment(NamedTuple):
    """A name with its value, the literals written there and the places of the earlier assignments it refers to."""

    name: str
    value: Value
    literals: list[tuple[int, int]]
    earlier: list[int]


def _assigned(text: str) -> list[Span]:
    """Assignments as the pattern matches them; a value of under 12 characters doesn't count."""
    return [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]


def pattern_spans(text: str) -> list[Span]:
    """The leftmost non-overlapping matches of each kind that are long enough."""
    found = _assigned(text)
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def has_marks(block: TextBlock) -> np.ndarray:
    """The documents with an assignment sign, an access key's start or a long hexadecimal run."""
    data = block.data
    marks = (data == 61) | (data == 58)
    key = np.flatnonzero(data[:-3] == 65) if len(data) > 3 else np.zeros(0, int)
    marks[key[(data[key + 1] == 75) & (data[key + 2] == 73) & (data[key + 3] == 65)]] = True
    starts, ends, _ = block.runs(((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 102)))
    marks[starts[ends - starts >= 16]] = True
    return block.sums(marks) > 0


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1, by its parts in snake, kebab or camel case."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def literal_score(value: Value) -> float:
    """How much a value looks like a secret, from 0 to 1, by its length and the variety of its characters."""
    total = sum(value.counts.values())
    if total < 8 or value.holder or _NOTHING.search(value.tail) or " " in value.counts:
        return 0.0
    bits = -sum(n / total * math.log2(n / total) for n in value.counts.values())
    used = "".join(value.counts)
    classes = sum(bool(re.search(c, used)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, bits / 4) * (0.5 if classes == 1 else 1.0)


def assignments(text: str) -> list[Assignment]:
    """Every assignment of a literal, or of names that stand for some, in order."""
    constants: dict[str, int] = {}
    out: list[Assignment] = []
    for m in _PAIR.finditer(text):
        value, literals, earlier, at = None, [], [], m.end()
        while v := _VALUE.match(text, at):
            group, part = v.lastindex, None
            if group == 3 and v[3] in constants:
                earlier.append(constants[v[3]])
                part = out[earlier[-1]].value
            elif v[group]:
                literals.append(v.span(group))
                part = Value.of(v[group])
            if part:
                value = value + part if value else part
            joined = _JOIN.match(text, v.end())
            if not joined:
                break
            at = joined.end()
        if value:
            constants[m[1]] = len(out)
            out.append(Assignment(m[1], value, literals, earlier))
    return out


def literal_spans(text: str) -> list[Span]:
    """Literals whose name and value together score as a secret."""
    known = assignments(text)
    secret = np.zeros(len(known), bool)
    for n, (name, value, _, _) in enumerate(known):
        sensitive = name_score(name)
        if sensitive:
            score = literal_score(value)
            secret[n] = sensitive + score > MIN_SCORE and score >= 0.5
    found = set()
    for n in range(len(known) - 1, -1, -1):  # what a secret refers to stands before it
        if secret[n]:
            found |= {("literal", s, e) for s, e in known[n].literals}
            secret[known[n].earlier] = True
    return sorted(found)


def find_spans(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans and the literals added beside them, for each text."""
    out = []
    for text in texts:
        base = pattern_spans(text)
        out.append((base, uncovered(literal_spans(text), base)))
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts by kind of pattern matches, their digest, and all spans.

    Spans are ``kind:start:end`` in characters, comma-joined by start; those of kind ``literal``
    are found by their assignment and hold more than the others cover. Null and empty texts have no
    spans; repeated rows get equal ones; other columns are ignored.
    """
    return scan(docs, KINDS, 3, has_marks, find_spans)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return find_secrets(documents(spark, source_dir))
