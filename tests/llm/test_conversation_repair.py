"""The cheapest edits against a search through all edit sequences, and whole conversations with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from exposurekit.llm.conversation_repair import cheapest_edits, repair_conversations, repaired_turns
from exposurekit.llm.digests import joined_sha256

SOUND = re.compile(r"(s?(ua)+)?")


def search(turns: str, inserts: int) -> tuple[int, str]:
    """The least (cost, edits) over every sequence of edits with at most so many insertions."""
    found = []

    def go(i, left, written, cost, edits):
        if i == len(turns) and SOUND.fullmatch(written):
            found.append((cost, edits))
        if left:
            for role in "ua":
                go(i, left - 1, written + role, cost + 5, edits + "I")
        if i < len(turns):
            go(i + 1, left, written, cost + 2, edits + "D")
            if turns[i] != "-":
                extra = 5 * turns[i].isupper()
                go(i + 1, left, written + turns[i].lower(), cost + extra, edits + "K")
                for role in "ua":
                    go(i + 1, left, written + role, cost + 1 + extra, edits + "R")

    go(0, inserts, "", 0, "")
    return min(found)


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(2)
    for n in range(6):
        for _ in range(60):
            turns = "".join(rng.choices("suaoSUAO-", [4, 6, 6, 1, 1, 2, 2, 1, 2], k=n))
            cost, edits = cheapest_edits(turns)
            assert (cost, edits) == search(turns, 2 if n < 5 else 1), turns
            places, roles = repaired_turns(turns, edits)
            assert SOUND.fullmatch("".join(role[0] if role else turns[p].lower() for p, role in zip(places, roles)))


def test_long_conversations():
    assert cheapest_edits("ua" * 2000) == (0, "K" * 4000)
    assert cheapest_edits("s" + "ua" * 700 + "-" + "ua" * 700) == (2, "K" * 1401 + "D" + "K" * 1400)


# Made-up chat turns for these tests.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi \n"), (1, None, "user", "Me first."),
    (2, 5, "user", "One."), (2, 6, "user", "Two."),
    (3, 0, None, None), (3, 1, "assistant", "\x0b\t "),
    (4, None, "tool", "Done!"), (4, None, "assistant", "Yes."),
]


def test_faults_edits_and_repaired_texts(spark):
    rows = [(*turn, "x", 7) for turn in TURNS]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letters string, place int")
    ids = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    report, repaired = repair_conversations(turns, ids)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, then cost and edits
    assert got == {
        1: (2, 0, 1, 1, 2, *search("usu-A", 1)),
        2: (0, 0, 0, 0, 1, 1, "KR"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 0, 1, *search("ao", 1)),
        5: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 0, ""),
    }
    texts = {(r["conv_id"], r["place"]): (r["role"], r["text"]) for r in repaired.collect()}
    assert {k: v for k, v in texts.items() if k[0] == 2} == {(2, 0): ("user", "One."), (2, 1): ("assistant", "Two.")}
    line = F.concat_ws(":", "role", "text")
    digests = {r["conv_id"]: r["sha256"] for r in joined_sha256(repaired, ["conv_id"], ["place"], line, "\n").collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest() and 3 not in digests
    assert repair_conversations(turns.limit(0)).report.count() == 0
