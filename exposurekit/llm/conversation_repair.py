"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Turns can
be kept, given another role, deleted or inserted. A path through a graph of (turns read, turns inserted, role last
written) stands for a sequence of edits, and its weight is one big integer: the cost in the high digits, and below
them one digit for each edit at the edit's own place, with zeros after the last. The smallest integer is
therefore the cheapest repair and, of several, the one whose letters come first, with a shorter one before its extensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exposurekit.llm.tables import id_type, kept

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: The edits' letters, by digit. Zero is the padding after the last edit.
LETTERS = "DIKR"
DIGIT_BITS = 3
#: From any state, this much is enough to go on as from any other, so paths dearer by more can't win.
SLACK = 2 * INSERT + DELETE
BLANK = " \t\n\x0b\x0c\r"
#: Turns are packed into pieces of this many before a conversation's pieces are joined.
PIECE = 4096

#: Which state an output turn leads to, by state and role: nothing yet, after a system, user or assistant turn.
_NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
_ROLES = {"u": "user", "a": "assistant"}


@lru_cache(maxsize=1 << 12)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation with one letter for each turn.

    ``s``, ``u`` and ``a`` are sound turns of these roles, ``o`` those of others; capitals are truncated turns, and
    ``-`` must be deleted.
    """
    n = len(turns)
    width = DIGIT_BITS * (n + (DELETE * n + SLACK) // INSERT + 1)

    def weight(cost: int, letter: str, place: int) -> int:
        return (cost << width) + ((LETTERS.index(letter) + 1) << (width - DIGIT_BITS * (place + 1)))

    def improve(nodes: dict, node: tuple[int, str], value: int) -> None:
        if node not in nodes or value < nodes[node]:
            nodes[node] = value

    nodes = {(0, ""): 0}
    for i in range(n + 1):
        limit = ((min(nodes.values()) >> width) + SLACK + 1) << width
        # Insertions lead from one number of inserted turns to the next, so that every node is final when it is left.
        inserted = min(k for k, _ in nodes)
        while any(k >= inserted for k, _ in nodes):
            for state in ("", "s", "u", "a"):
                value = nodes.get((inserted, state), limit)
                if value < limit:
                    for role in _ROLES:
                        if (state, role) in _NEXT:
                            new = value + weight(INSERT, "I", i + inserted)
                            if new < limit:
                                improve(nodes, (inserted + 1, _NEXT[state, role]), new)
            inserted += 1
        if i == n:
            break
        after: dict = {}
        own, extra = turns[i].lower(), TRUNCATED * turns[i].isupper()
        for (k, state), value in nodes.items():
            if value >= limit:
                continue
            improve(after, (k, state), value + weight(DELETE, "D", i + k))
            if own == "-":
                continue
            if (state, own) in _NEXT:
                improve(after, (k, _NEXT[state, own]), value + weight(extra, "K", i + k))
            for role in _ROLES:
                if (state, role) in _NEXT:
                    improve(after, (k, _NEXT[state, role]), value + weight(REROLE + extra, "R", i + k))
        nodes = after
    best = min(value for (_, state), value in nodes.items() if state in ("", "a"))
    digits = f"{best & ((1 << width) - 1):o}".zfill(width // DIGIT_BITS).rstrip("0")
    return best >> width, digits.translate({ord(str(i + 1)): letter for i, letter in enumerate(LETTERS)})


def repaired_turns(turns: str, edits: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired conversation its place in ``turns`` and its new role; null if inserted, or kept."""
    places, roles, place, state = [], [], 0, ""
    for edit in edits:
        if edit != "D":
            role = turns[place].lower() if edit == "K" else "a" if state == "u" else "u"
            state = _NEXT[state, role]
            places.append(None if edit == "I" else place)
            roles.append(None if edit == "K" else _ROLES[role])
        place += edit != "I"
    return places, roles


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """Finds faults in conversations and repairs their structure at the lowest cost.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number, nulls first, and those that share one
    by role and text. A turn's first fault counts: blank, duplicate (role and text came before in the conversation) or truncated (it
    ends without ``.``, ``!`` or ``?``). Keeping a turn is free, changing its role to user or assistant costs 1, deleting
    2, inserting an empty one 5, and a truncated turn that stays 5 more; blank turns and duplicates must go. Null roles and texts count as one blank.

    The report has conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose
    roles can't follow each other), cost and edits (D, I, K and R for deleted, inserted, kept and changed turns). The
    repaired turns have conv_id, place (from 0), role and text. ``conversations`` may name, as conv_id, further
    conversations that have no turns; they get zeros and no edits. Rows that share a conv_id are one conversation, also if it is
    null. Other columns are ignored.
    """
    kind = id_type(turns, "conv_id")
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial, end = F.left("role", F.lit(1)), F.rtrim("text", F.lit(BLANK))
    numbered = turns.withColumn("place", F.row_number().over(ordered) - 1)
    numbered = numbered.withColumn("again", F.row_number().over(same) > 1)
    fault = (
        F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated")
    )
    # Written once, so that the texts are neither sorted again for the repaired turns nor after a lost executor.
    numbered = kept(numbered.select("conv_id", "turn", "place", "role", "text", fault.alias("fault")), "conversation-repair")

    by_place = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(F.lag(initial).over(by_place), initial)
    new_number = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by_place))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    light = numbered.select(
        "conv_id", "turn", "place", "fault", letter.alias("letter"), new_number.alias("new"), (~pair.isin("su", "ua", "au")).alias("illegal")
    )
    faults = ("blank", "duplicate", "truncated")
    pieces = light.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("new").alias("numbers"), F.count_if("illegal").alias("illegal"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults],
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "").alias("letters"),
    )
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "letters"))), lambda t: t["letters"]), "")
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long")
    sums = [F.sum(c).alias(c) for c in (*faults, "illegal")]
    whole = pieces.groupBy("conv_id").agg(gaps.alias("gaps"), *sums, letters.alias("letters"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            best = [cheapest_edits(own) for own in letters]
            places, roles = zip(*[repaired_turns(own, edits) for own, (_, edits) in zip(letters, best)]) if best else ((), ())
            costs, edits = [c for c, _ in best], [e for _, e in best]
            more = [(costs, pa.int64()), (edits, pa.string()), (places, pa.list_(pa.int32())), (roles, pa.list_(pa.string()))]
            columns = batch.columns[:-1] + [pa.array(values, to) for values, to in more]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "cost", "edits", "places", "roles"])

    counts = ("gaps", *faults, "illegal", "cost")
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, edits string, places array<int>, roles array<string>"
    plans = kept(whole.mapInArrow(repair, schema), "conversation-repair")

    report = plans.select("conv_id", *counts, "edits")
    if conversations is not None:
        known = conversations.select(F.col("conv_id").alias("known_id")).distinct()
        report = known.join(report, F.col("known_id").eqNullSafe(F.col("conv_id")), "full").select(
            F.coalesce("conv_id", "known_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("edits", F.lit("")).alias("edits")
        )
    new = plans.select(F.col("conv_id").alias("id"), F.posexplode(F.arrays_zip("places", "roles")).alias("new_place", "new"))
    here = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("new.places") == F.col("place"))
    repaired = new.join(numbered, here, "left").select(
        F.col("id").alias("conv_id"), F.col("new_place").alias("place"),
        F.coalesce("new.roles", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return Repair(report, repaired)
