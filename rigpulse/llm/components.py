"""Connected components of a graph given by its edges, as a few Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.session import materialize_table


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``, with the smallest node of its component as root.

    Each pass links a node's larger neighbours to the smallest node next to it and then does the same for its smaller
    neighbours, which keeps all components connected and ends, after about log(n) passes, with one star for each. The
    number of edges never grows. NULLs and edges from a node to itself are left out.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize_table(links, "components")
    before = None
    while (state := _summary(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        links = materialize_table(
            smaller.select("a", F.col("m").alias("b"))
            .unionByName(smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct(),
            "components",
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
