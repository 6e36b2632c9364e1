"""Byte-pair encoding by speculation: greedy longest-match tokens, kept wherever every neighbouring pair agrees.

Merging a word pair by pair is slow. A sequence of tokens is what merging would give
exactly if each token is what its own text merges to, and no two neighbours would have
merged across their border instead. So words are first cut greedily by longest match,
all borders are tested at once, and only words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from exposurekit.llm.tables import documents, id_type, record_batch
from exposurekit.llm.text import release_memory

NEVER = 2**31
CACHE_WORDS = 200_000
LONG_WORD = 64
TOKENIZER = "word_bpe_49k.json"


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes normalized words with the merges of a tokenizer file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind in "LN":  # only Latin-1 texts are split here
            latin = "".join(chr(i) for i in range(256) if unicodedata.category(chr(i))[0] == kind)
            split = split.replace(f"\\p{{{kind}}}", latin)
        self.split = re.compile(split.replace("\\s", "\\t-\\r \\x85\\xa0")).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.letters = dict(enumerate(_byte_letters()))
        self.text = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        size = max(self.text) + 1
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = []
        for k, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            made = self.vocab[a + b]
            pairs.append((self.vocab[a] * size + self.vocab[b], k, made))
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = k, self.vocab[a], self.vocab[b]
        self.merges = {key: k for key, k, _ in pairs}
        self.made = [made for _, _, made in pairs]
        pairs.sort()
        self.pair_keys = np.array([p[0] for p in pairs])
        self.pair_ranks = np.array([p[1] for p in pairs])
        self.size = size
        made = np.flatnonzero(self.rank >= 0)
        sound = np.ones(size, bool)
        sound[made] = self.agree(self.left[made], self.right[made], self.rank[made])
        for t in made[np.argsort(self.rank[made])]:
            sound[t] &= sound[self.left[t]] & sound[self.right[t]]
        self.greedy = {t: i for t, i in self.vocab.items() if sound[i]}
        # By the first three letters, how far the longest token that starts with them goes.
        self.reach: dict[str, int] = {}
        for token in self.greedy:
            length = len(token) - len(self.end) if token.endswith(self.end) else len(token)
            self.reach[token[:3]] = max(length, self.reach.get(token[:3], 3))
        self.ids_of: dict[str, str] = {}
        self.text_of: dict[str, str] = {}

    def agree(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging keeps the border between tokens ``a`` and ``b``, up to a merge rank if given.

        Walks back through the merges that built both tokens, latest first. At
        each point two smaller tokens meet at the border; had their own merge
        come before the next one that absorbed either, the border would be gone.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), NEVER) if until is None else until.copy()
        # At equal rank the leftmost merge goes first: the border's own, if the next one lies to its right.
        right_next = np.zeros(len(a), bool)
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            bad = (across < limit[open_]) | ((across == limit[open_]) & right_next[open_])
            good[open_[bad]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            go = ~bad & ((rank_x >= 0) | (rank_y >= 0))
            open_, x, y, rank_x, rank_y = open_[go], x[go], y[go], rank_x[go], rank_y[go]
            # Of two equal merges the left one happened first, so the right one is undone first.
            undo_right = rank_y >= rank_x
            limit[open_] = np.where(undo_right, rank_y, rank_x)
            right_next[open_] = undo_right
            a[open_] = np.where(undo_right, x, self.right[x])
            b[open_] = np.where(undo_right, self.left[y], y)
        return good

    def _units(self, word: str) -> list[str]:
        units = [self.letters[b] for b in word.encode()]
        units[-1] += self.end
        return units

    def propose(self, word: str) -> list[int]:
        """The word's tokens by longest match from the left; only the last token ends the word."""
        units = self._units(word)
        text, n, at, out = "".join(units), len(units), 0, []
        while at < n:
            reach = at + self.reach.get(text[at : at + 3], 3)
            token = self.greedy.get(text[at:]) if reach >= n else None
            stop = n
            if token is None:
                for stop in range(min(n - 1, reach), at, -1):
                    token = self.greedy.get(text[at:stop])
                    if token is not None:
                        break
            out.append(token)
            at = stop
        return out

    def merge(self, word: str) -> list[int]:
        """The word's tokens by merging the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.vocab[u] for u in self._units(word)]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        size, rank_of = self.size, self.merges.get
        ranks = [rank_of(x * size + y, NEVER) for x, y in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < NEVER:
            k = ranks.index(rank)
            ids[k] = self.made[rank]
            del ids[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank_of(ids[k - 1] * size + ids[k], NEVER)
            if k < len(ranks):
                ranks[k] = rank_of(ids[k] * size + ids[k + 1], NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a heap of pairs, for words of any length."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap: list[tuple[int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] >= 0:
                pair = ids[k] * self.size + ids[after[k]]
                if pair in self.merges:
                    heapq.heappush(heap, (self.merges[pair], k, pair))

        for k in range(len(ids)):
            offer(k)
        while heap:
            rank, k, pair = heapq.heappop(heap)
            other = after[k]
            if ids[k] < 0 or other < 0 or ids[k] * self.size + ids[other] != pair:
                continue
            ids[k], ids[other] = self.made[rank], -1
            after[k] = after[other]
            if after[k] >= 0:
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of many words: proposed, tested in one go, and merged exactly where a border fails."""
        proposed = [self.propose(w) for w in words]
        ids = np.array([i for p in proposed for i in p], np.int64)
        word = np.repeat(np.arange(len(words)), [len(p) for p in proposed])
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(ids[inner] * self.size + ids[inner + 1], return_inverse=True)
        good = self.agree(pairs // self.size, pairs % self.size)
        for k in np.unique(word[inner[~good[back]]]):
            proposed[k] = self.merge(words[k])
        return proposed

    def pieces(self, text: str) -> list[str]:
        """The normalized words of a text without special tokens.

        Latin-1 texts are split here. For any other character the tokenizer library
        normalizes and splits, since its tables of letters and cases decide.
        """
        try:
            text.encode("latin-1")
            return self.split(text.lower())
        except UnicodeEncodeError:
            pass
        text = self.library.normalizer.normalize_str(text)
        back = {c: b for b, c in self.letters.items()}
        parts = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(back[c] for c in part).decode() for part, _ in parts]

    def learn(self, words: set[str]) -> None:
        """Makes sure that the tables of ids and decoded text hold these words."""
        fresh = words - self.ids_of.keys()
        if not self.ids_of or len(self.ids_of) + len(fresh) > CACHE_WORDS:
            self.ids_of = {t: str(i) for t, i in self.special.items()}
            self.text_of = {t: t for t in self.special}
            fresh = words - self.special.keys()
        fresh = list(fresh)
        for word, ids in zip(fresh, self.encode_words(fresh)):
            self.ids_of[word] = " ".join(map(str, ids))
            self.text_of[word] = " ".join([self.text[i] for i in ids])

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text its number of tokens, the ids and the decoded text, both joined by blanks."""
        split = []
        for text in texts:
            if "<|" in text:
                parts = enumerate(self.find_special(text))
                split.append([w for k, part in parts for w in ([part] if k % 2 else self.pieces(part))])
            else:
                split.append(self.pieces(text))
        self.learn(set().union(*split))
        for words in split:
            ids = " ".join(map(self.ids_of.__getitem__, words))
            yield ids.count(" ") + bool(ids), ids, " ".join(map(self.text_of.__getitem__, words))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, read once per process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _groups(texts: pa.Array, limit: int = 1 << 21) -> Iterator[list[str]]:
    """A column's texts, null as empty, in lists of about ``limit`` characters."""
    group, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, tokenizer: str | None = None, with_tokens: bool = False) -> DataFrame:
    """Every text encoded and decoded again: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ``tokenizer`` is a tokenizer file that executors can read, by default the word vocabulary
    in the folder named by TOKENIZER_DIR. The digests are of the decimal ids joined
    by one blank and of the decoded text. With ``with_tokens`` the ids follow as
    ``tokens``. Null and empty texts have no tokens; repeated rows are
    encoded alike; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(path)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            start = 0
            for texts in _groups(batch.column(1)):
                rows = [(n, digest(i), digest(d), i) for n, i, d in model.encode(texts)]
                counts, ids, decoded, raw = map(list, zip(*rows))
                fields = [batch.schema.field(0), pa.field("n_tokens", pa.int64())]
                fields += [pa.field("ids_sha256", pa.string()), pa.field("decoded_sha256", pa.string())]
                columns = [batch.column(0).slice(start, len(texts)), counts, ids, decoded]
                if with_tokens:
                    fields.append(pa.field("tokens", pa.list_(pa.int32())))
                    columns.append([np.fromstring(i, np.int32, sep=" ") for i in raw])
                yield record_batch(pa.schema(fields), columns)
                start += len(texts)
            release_memory()

    schema = f"doc_id {id_type(docs, 'doc_id')}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", tokens array<int>" if with_tokens else ""
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table."""
    return encode_documents(documents(spark, source_dir))
