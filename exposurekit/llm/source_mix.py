"""Mixing sources to target weights: token budgets handed down a tree of domains, languages and sources.

The budget of the whole mix is split by weight at every level. A source can give each of its
documents a limited number of times; what it cannot fill goes to its siblings first, and
only what a whole branch cannot fill goes to the next branch up. Each source then fills its budget with
whole passes (epochs) over its documents and, in the last one, with a prefix in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exposurekit.llm.tables import documents, kept

LEVELS = ("domain", "lang", "source")
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _share(groups: DataFrame, above: list[str], level: str) -> DataFrame:
    """Splits each parent's ``budget`` among its children by weight, none above its capacity.

    What full children leave goes to the others, in proportion to weight. With the children sorted by capacity per
    weight, those before some place are full and all others get the same number of tokens per unit of weight: the first
    such number that the child at that place can take.
    """
    able = F.col("weight") > 0
    groups = groups.withColumn("capacity", F.when(able, F.col("capacity")).otherwise(0.0))
    groups = groups.withColumn("ratio", F.when(able, F.col("capacity") / F.col("weight")).otherwise(0.0))
    ordered = Window.partitionBy(*above).orderBy("ratio", level)
    full = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    groups = groups.withColumn("each", F.when(open_weight > 0, (F.col("budget") - full) / open_weight))
    fits = F.when(F.col("each") < F.col("ratio"), F.struct("ratio", level, "each"))
    groups = groups.withColumn("each", F.min(fits).over(Window.partitionBy(*above))["each"])
    given = F.least("capacity", F.greatest("each", F.lit(0.0)) * F.col("weight"))
    return groups.withColumn("given", F.when(F.col("each").isNull(), F.col("capacity")).otherwise(given))


def leaf_budgets(leaves: DataFrame, total: float) -> DataFrame:
    """Tokens for every leaf: domain, lang, source, tokens (what it has), weight and capacity become ``given``.

    A branch's weight is the sum of its leaves' weights, its capacity likewise.
    """
    out, above = leaves, []
    for level in LEVELS:
        path = [*above, level]
        groups = leaves.groupBy(*path).agg(F.sum("weight").alias("weight"), F.sum("capacity").alias("capacity"))
        if above:
            groups = groups.join(out.select(*above, F.col("given").alias("budget")), above)
        else:
            groups = groups.withColumn("budget", F.lit(float(total)))
        out = _share(groups, above, level)
        above = path
    return out.select(*LEVELS, "given")


def _rows(docs: DataFrame, domain: Column, seed: int) -> DataFrame:
    """Each row whole in ``row``, with its branch, word count and place in the seeded order."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    return docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(domain, F.lit("")).alias("domain"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n_tokens"),
        order.alias("order"),
        F.pmod(F.shiftright(order, 32), F.lit(BINS)).alias("bin"),
    )


def mix_sources(
    docs: DataFrame,
    domain: Column,
    weights: dict[str, float] | None = None,
    total_share: float = 0.5,
    max_epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """The picked documents, once for each epoch that uses them: row, domain, lang, source, n_tokens and epoch.

    ``row`` holds all columns of ``docs``. ``domain`` gives each row's domain; ``weights`` gives sources their
    weight, 1 if not named. The mix has ``total_share`` of the corpus's tokens (words), and no document comes more
    than ``max_epochs`` times. The last document of a source's prefix may go beyond its budget. A null domain, language or
    source counts as an empty name; documents without words are used like others and cost nothing; repeated rows
    count one by one, and an empty table gives an empty mix.
    """
    rows, keys = _rows(docs, domain, seed), list(LEVELS)
    # Token counts by source and slice of the seeded order stand in for the documents, however many there are.
    bins = kept(rows.groupBy(*keys, "bin").agg(F.sum("n_tokens").alias("tokens")), "source-mix")
    named = [(k, float(v)) for k, v in (weights or {}).items()]
    named = docs.sparkSession.createDataFrame(named, "source string, given_weight double")
    leaves = bins.groupBy(*keys).agg(F.sum("tokens").cast("double").alias("tokens")).join(named, "source", "left")
    leaves = leaves.select(*keys, F.coalesce("given_weight", F.lit(1.0)).alias("weight"), "tokens")
    leaves = kept(leaves.withColumn("capacity", F.col("tokens") * max_epochs), "source-mix")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = leaves.join(leaf_budgets(leaves, total * total_share), keys).where("tokens > 0")
    budgets = budgets.withColumn("passes", F.floor(F.col("given") / F.col("tokens")).cast("int"))
    budgets = budgets.select(*keys, "passes", (F.col("given") - F.col("passes") * F.col("tokens")).alias("rest"))
    # The slice in which a source's prefix ends: those before it are in, and only its own rows need exact order.
    running = Window.partitionBy(*keys).orderBy("bin")
    ends = bins.withColumn("until", F.sum("tokens").over(running)).join(budgets, keys).where("until > rest")
    ends = ends.groupBy(*keys, "passes", "rest").agg(F.min(F.struct("bin", (F.col("until") - F.col("tokens")).alias("before"))).alias("end"))
    ends = kept(ends.select(*keys, "passes", "rest", F.col("end.bin").alias("end"), F.col("end.before").alias("before")), "source-mix")
    rows = rows.join(ends, keys)
    inside = rows.where("bin != end").withColumn("uses", F.col("passes") + (F.col("bin") < F.col("end")).cast("int"))
    last = rows.where("bin = end")
    ahead = Window.partitionBy(*keys).orderBy("order", "row.text").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.col("before") + F.coalesce(F.sum("n_tokens").over(ahead), F.lit(0)) < F.col("rest")
    last = last.withColumn("uses", F.col("passes") + taken.cast("int"))
    picked = inside.unionByName(last).where("uses > 0")
    return picked.select("row", *keys, "n_tokens", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch"))


def by_number(source: str = "source") -> Column:
    """A domain for numbered sources: the first ten are crawled, the others curated."""
    number = F.regexp_extract(source, "([0-9]+)$", 1)
    return F.when(number == "", "other").when(F.length(number) == 1, "crawled").otherwise("curated")


def keep_mixed(docs: DataFrame, total_share: float = 0.9) -> DataFrame:
    """The documents of a mix without repeats, all columns unchanged: sources far above their weight are trimmed."""
    return mix_sources(docs, by_number(), total_share=total_share, max_epochs=1).select("row.*")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents of the whole ``documents`` table the mix uses, and in which epochs."""
    return mix_sources(documents(spark, source_dir), by_number()).select(
        "row.doc_id", "domain", "lang", "source", "n_tokens", "epoch"
    )
