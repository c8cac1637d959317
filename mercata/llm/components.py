"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mercata.llm.storage import written


def star_components(edges: DataFrame) -> DataFrame:
    """The component of each node of a graph given as edges (a, b), as rows (node, component).

    A component is named after its smallest node, which has no row of its own. Nodes link
    again and again to the smallest node they know of, first those larger than
    themselves and then those smaller, until every edge leads to its component's name. The number of rounds grows with the logarithm
    of the graph, and no node's neighbours are ever gathered in one place.
    """
    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    seen = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        outward = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = outward.filter("a > b").distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = written(inward.union(least).distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
