"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.tables import kept


def _with_minimum(edges: DataFrame, job: str) -> DataFrame:
    """Edges (a, b) with ``m``, the smallest b of their a.

    The minima are written first, so that both sides of the join are plain
    shuffles and a node with very many edges can be split over tasks.
    """
    least = kept(edges.groupBy("a").agg(F.min("b").alias("m")), job)
    return edges.join(least, "a")


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Every linked node with the smallest node it is connected to: node, component.

    ``links`` has two columns of ids, in any order, with repeats; links with a
    null and links of a node to itself are ignored. Each round ties the larger
    neighbours of a node to its smallest, then all smaller neighbours to the
    smallest of them, until every component is a star around its minimum. The
    number of rounds grows with the logarithm of a component's diameter.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    edges = kept(edges.where("a != b").distinct(), job)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.groupBy("b").count().select(F.col("b").alias("node"), F.col("b").alias("component")).union(
                edges.select("a", "b")
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _with_minimum(both, job).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = kept(large.distinct(), job)
        small = _with_minimum(large, job)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(small.select("a", "m"))
        edges = kept(small.distinct(), job)
