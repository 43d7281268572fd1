"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest one."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.where(F.col("root") > F.col("node"))
        .join(least, "node")
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    lower = links.join(least, "node").where(F.col("root") > F.col("least"))
    return least.select("node", F.col("least").alias("root")).union(lower.select("root", "least")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``links`` has two columns of one type, in which every row joins two nodes.
    Returns ``node`` and ``root`` for every node that isn't its own root.  The
    number of links never grows, and the passes grow with the logarithm of the
    longest path.
    """
    a, b = links.columns
    links = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "links",
    )
    state, before = None, ()
    while state != before:
        before = state
        links = stored(_small_star(_large_star(links)), "links")
        state = tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())
    return links
