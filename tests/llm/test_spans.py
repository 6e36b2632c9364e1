"""Personal data and secrets: patterns against plain regular expressions, and what the methods add.

All names, numbers, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from exposurekit.llm import personal_data, secrets
from exposurekit.llm.spans import replaced, uncovered
from exposurekit.llm.tagger import Tagger

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans int"


def plain_personal(text: str) -> list[tuple]:
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [("ip", *m.span())] * all(int(p) <= 255 for p in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        luhn = sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(d)) % 10 == 0
        out += [("card", *m.span())] * (12 <= len(d) <= 19 and luhn)
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [("phone", *m.span())] * (9 <= sum(c.isdigit() for c in m[0]) <= 15)
    return sorted(out)


def plain_secrets(text: str) -> list[tuple]:
    sign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [("assign", *m.span()) for m in re.finditer(sign, text, re.I | re.A) if len(m[2]) >= 12]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(out + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def made_up(pieces: list[str], n: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25))) for _ in range(n)]


PERSONAL = ["a.b", "@", ".", "é", "mail0.example.com", "10", "255", "256", "+", "4", "11 ", "-", " ", "(755)", "x", "\n"]
PERSONAL += ["4111 1111 1111 1111", "1.2.3.4", "+1 755 555 3798", "0", "_", "%"]
SECRETS = ["token", "PassWord", "apikey", "ſecret", "=", ":", " ", "'", '"', "AKIA", "ABCDEFG1234567", "0f", "deadbeef", "é", "+"]


def test_patterns_equal_plain_regular_expressions():
    for text in made_up(PERSONAL, 4000):
        assert sorted(personal_data.pattern_spans(text)) == plain_personal(text), text
    for text in made_up(SECRETS, 4000):
        assert sorted(secrets.pattern_spans(text)) == plain_secrets(text), text


def test_odd_rows_get_counts_digests_and_spans(spark):
    texts = [None, "", "no marks here", "é a.b@mail0.example.com, 10.0.0.1", "é a.b@mail0.example.com, 10.0.0.1"]
    texts += ["1" * 60_000 + "@" + "x" * 60_000, "token = '0123456789abcdef'"]
    docs = spark.createDataFrame([(i, t, None, None, 5, 1) for i, t in enumerate(texts)], SCHEMA)
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    expected = "email:2:23,ip:25:33"
    assert rows[3]["base_sha256"] == rows[4]["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
    assert (rows[3]["n_email"], rows[3]["n_ip"], rows[3]["n_card"]) == (1, 1, 0) and expected in rows[3]["spans"]
    assert all(rows[i]["spans"] == "" for i in (0, 1, 2))
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs).collect()}
    assert found[6] == "assign:0:25,hex:9:25" and len(found) == len(texts)
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in masked.collect()}[3] == ("é [EMAIL], [IP]", 15)
    assert personal_data.find_personal_data(docs.limit(0)).count() == secrets.find_secrets(docs.limit(0)).count() == 0


def test_tagger_gradients_match_differences():
    model, rng = Tagger(5, hidden=4, embedding=3), np.random.default_rng(0)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    codes, tags = rng.integers(0, 129, (3, 7)), rng.integers(0, 5, (3, 7))
    grads = model.gradients(codes, tags)[1]
    for name, values in model.p.items():
        at = (codes[0, 0], 1) if name == "chars" else tuple(rng.integers(0, s) for s in values.shape)
        was, losses = values[at], []
        for step in (1e-3, -1e-3):
            values[at] = was + step
            losses.append(model.gradients(codes, tags)[0])
        values[at] = was
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][at]) < 1e-4


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return personal_data.train_tagger(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("doc_id % 2 = 0"))


def test_tagger_finds_held_out_spans_and_variants(spark, data_dir, trained):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("doc_id % 2 = 1")
    texts = [r["text"] for r in docs.where("text rlike '[0-9@]'").collect()]
    right = known = found = 0
    for text, tagged in zip(texts, personal_data.tagged_spans(texts, trained)):
        base = set(personal_data.pattern_spans(text))
        right, known, found = right + len(base & set(tagged)), known + len(base), found + len(tagged)
    assert right >= 0.9 * known and right >= 0.9 * found
    variant = "The and that (755) 555-3798 he, ingti ornd onines"
    assert personal_data.tagged_spans([variant], trained)[0][0][0] == "phone"


def test_constants_are_traced_to_sensitive_names():
    text = 'first = "Xk29fLq8"\nsecond = "Zr7Tq01v"\ndbPassword := first + second + "!9"\ncolor = "Xk29fLq8aa"\n'
    found = [text[s:e] for _, s, e in secrets.literal_spans(text)]
    assert found == ["Xk29fLq8", "Zr7Tq01v", "!9"]
    quiet = ["signing_key: your_key_here_12", "password = none", "Note: keys are kept safe.", "key = aaaaaaaaaaaa", "url=http://a.b/c"]
    assert [secrets.literal_spans(t) for t in quiet] == [[]] * len(quiet)


def test_long_names_wide_columns_and_many_parts_are_read_whole():
    literals = lambda text: [text[s:e] for _, s, e in secrets.literal_spans(text)]
    assert literals("signing_key" + " " * 25 + "=" + " " * 30 + "Zk39fLq8mmT1") == ["Zk39fLq8mmT1"]
    assert literals("x" * 100 + "_password = Zk39fLq8mmT1") == ["Zk39fLq8mmT1"]
    steps = [f"Zk{n}fLq" for n in range(300)]
    text = 'part = "Xk29fLq8"\n' + "".join(f'part = part + "{s}"\n' for s in steps) + "password = part\n"
    assert literals(text) == ["Xk29fLq8", *steps]
    assert literals("password = " + "a" * 200 + "Zk39fLq8mmT1pQ7rW2xY" * 40) != []
    assert literals('a = "Zk39chan"\npassword = a + "geme"') == []
    assert literals('a = "Zk39fLq8"\n' + "a = a + a\n" * 5000 + "password = a") == ["Zk39fLq8"]


def test_secrets_are_reported_beyond_their_pattern():
    texts = ['session_key = "0123456789abcdef-Zk39fLq8mmT1"', 'password = "Zk39fLq8mmT1!pQ7rW2"']
    for text, (base, added) in zip(texts, secrets.find_spans(texts)):
        assert base and [text[s:e] for _, s, e in added] == [text.split('"')[1]]
        assert not any(part in replaced(text, base + added) for part in ("Zk39", "pQ7rW2"))


def test_span_helpers():
    found = [("a", 0, 5), ("a", 2, 3), ("a", 5, 8), ("a", 7, 12), ("a", 7, 20)]
    assert uncovered(found, [("b", 8, 12), ("b", 2, 3), ("b", 6, 8)]) == [found[0], found[2], found[4]]
    assert uncovered(found, []) == found and uncovered([], found) == []
    assert replaced("abcdefgh", [("x", 1, 3), ("y", 2, 5), ("z", 6, 7)]) == "a[X]f[Z]h"
