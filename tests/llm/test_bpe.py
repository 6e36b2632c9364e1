"""Encoding against the tokenizer library and a round trip through every stage."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from exposurekit.llm.bpe import TOKENIZER, WordEncoder, encode_documents

tokenizers = pytest.importorskip("tokenizers")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    pools = [[chr(i) for i in range(256)], list("aeiotsSTlLvm'' "), list("aàéßİıŁſKΣσς'’s0٣½²龍 　\t\n,!<|>🎉🏽́한ḀǅǱ")]
    texts = ["".join(rng.choice(pool) for _ in range(rng.randrange(60))) for pool in pools for _ in range(400)]
    texts += ["".join(rng.choice("abcdefghinosté") for _ in range(n)) for n in (64, 65, 66, 5000, 60_000)]
    return [None, "", " ", "a<|endoftext|>b <|startoftext|>'s", "hahahaha " * 3, "hahahaha " * 3, *texts]


def test_same_ids_and_text_as_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    library = tokenizers.Tokenizer.from_file(path)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_tokens")
    got = {r[0]: tuple(r)[1:] for r in encode_documents(docs, path, with_tokens=True).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), digest(" ".join(map(str, ids))), digest(decoded), ids), text
    assert encode_documents(docs.limit(0), path).count() == 0


def test_speculation_equals_exact_merging():
    model = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    rng = random.Random(1)
    words = ["".join(rng.choice("aehinorst") for _ in range(rng.randrange(1, 30))) for _ in range(5000)]
    assert model.encode_words(words) == [model.merge(w) for w in words]
