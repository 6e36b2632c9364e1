"""License scans: notices found by voting of shared word runs on where a notice starts.

Every run of words of a text is joined to the places where known notices hold the same run. The difference of the two
places, the diagonal, is where the notice would start in the text. A diagonal's votes show which parts of the notice
stand there; words put in or left out move the rest of a notice to a neighbouring diagonal, so neighbours are merged.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exposurekit.llm.tables import documents

#: A word: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RUN_WORDS = 3
#: Each run has a bit of a long of its own.
MAX_RUNS = 63
#: A notice may start this many words off from one of its parts to the next; short notices allow less.
MAX_SHIFT = 3

#: Phrases that count only where all their words stand together, with their labels.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Wording of common licenses' notices, with their labels.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "under the BSD license"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "under the MIT license"),
    ("mpl", "Mozilla Public License"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)


def _with_runs(texts: DataFrame) -> DataFrame:
    """One row for each word of ``text``: its place and the run from there on, whose last words may be missing."""
    words = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).drop("text")
    later = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))) for i in range(1, RUN_WORDS)]
    others = [c for c in words.columns if c != "words"]
    rows = words.select(*others, F.posexplode(F.arrays_zip("words", *later)).alias("place", "run"))
    names = rows.schema["run"].dataType.names
    return rows.select(*others, "place", *[F.lower(F.col("run")[name]).alias(f"word_{i}") for i, name in enumerate(names)])


def _run_text() -> Column:
    return F.concat(F.concat_ws(" ", *[f"word_{i}" for i in range(RUN_WORDS)]), F.lit(" "))


def _notice_runs(spark: SparkSession, notices: Sequence[tuple[str, str]], phrases: Sequence[tuple[str, str]]) -> DataFrame:
    """The runs of all notices: hash of the first two words, text, place and bit. There are as many as notices have words."""
    rows = []
    for i, (label, text) in enumerate([*phrases, *notices]):
        phrase, size = i < len(phrases), len(re.findall(WORD, text))
        if not 2 <= size < MAX_RUNS + RUN_WORDS:
            raise ValueError(f"a notice has 2 to {MAX_RUNS + RUN_WORDS - 1} words; give longer ones in parts: {text}")
        # A short notice's parts can't be moved apart without reaching into the next notice.
        shift = 0 if phrase else min(MAX_SHIFT, size // 4)
        values = {"notice": i, "label": label, "text": text, "phrase": phrase, "n_words": size, "shift": shift}
        rows.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
    table = spark.range(1).select(F.inline(F.array(*rows)))
    table = table.withColumn("n_runs", F.greatest(F.col("n_words") - RUN_WORDS + 1, F.lit(1)))
    return _with_runs(table).where("place < n_runs").select(
        "notice", "label", "phrase", "n_runs", "shift", F.col("place").alias("notice_place"),
        F.xxhash64("word_0", "word_1").alias("pair"), _run_text().alias("notice_text"),
        F.expr("shiftleft(1L, place)").alias("bit"), F.least("n_words", F.lit(RUN_WORDS)).alias("length"),
    )


def find_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_share: float = 0.75,
) -> DataFrame:
    """Every document with its license notices: doc_id, n_words and ``spans``.

    A span has start and end (words from 0, end exclusive), label, phrase (whether it is one of ``phrases``) and share,
    the part of the notice's word runs that stand there. Phrases count only whole, notices from ``min_share`` on.
    Upper-case ASCII letters equal lower-case ones. Null texts have no words and no spans. Repeated rows and
    rows with a null doc_id each get their own result; other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    known = F.broadcast(_notice_runs(docs.sparkSession, notices, phrases))
    same = (F.xxhash64("word_0", "word_1") == F.col("pair")) & _run_text().startswith(F.col("notice_text"))
    # The Kelvin sign is the only character beyond ASCII with an ASCII letter as its lower case, so another takes its place.
    texts = docs.where("text is not null").withColumn("text", F.replace("text", F.lit("\u212a"), F.lit("\u212b")))
    # Each text's last word stays in as well, as its place tells the number of words.
    hits = _with_runs(texts).join(known, same, "left").where("notice is not null or word_1 is null")
    start = F.col("place") - F.col("notice_place")
    about = ["doc_id", "text_hash", "notice", "label", "phrase", "n_runs", "shift"]
    votes = hits.groupBy(*about, start.alias("diagonal")).agg(
        F.bit_or("bit").alias("found"), F.min("place").alias("start"), F.max(F.col("place") + F.coalesce("length", F.lit(1))).alias("end")
    )
    ordered = Window.partitionBy("doc_id", "text_hash", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > F.col("shift"), F.lit(True))
    votes = votes.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(ordered))
    spans = votes.groupBy(*about, "group").agg(
        F.bit_or("found").alias("found"), F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = spans.withColumn("share", F.bit_count("found") / F.col("n_runs"))
    enough = F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(min_share)
    span = F.when(enough, F.struct("start", "end", "label", "phrase", "share"))
    texts = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.max("end").cast("long").alias("n_words"), F.sort_array(F.collect_list(span)).alias("spans")
    )
    here = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return docs.select("doc_id", "text_hash").join(texts, here, "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("spans", F.array()).alias("spans")
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of the whole ``documents`` table, and where its license phrases stand.

    ``score`` is the largest share of a notice that a document holds, 0 without any.
    """
    found = find_licenses(documents(spark, source_dir))
    phrases = F.filter("spans", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["start"])).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
