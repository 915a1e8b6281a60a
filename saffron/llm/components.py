"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.session import materialize


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of an ``(a, b)`` edge table; a component is named by its smallest node.

    Alternating star contractions (Kiveris et al. 2014): nodes first hang their
    larger neighbours, then themselves and their smaller ones, on the smallest
    node they see.  Groups are only ever reduced to a minimum, never gathered.
    Rounds grow with the logarithm of the size; each is written to the shared
    checkpoint folder.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                        .filter("node > component").distinct(), name)
    seen = None
    while True:
        both = links.union(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        hung = both.join(least, "node").filter("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        least = hung.groupBy("node").agg(F.min("component").alias("least"))
        links = materialize(hung.join(least, "node").filter("component > least")
                            .select(F.col("component").alias("node"), F.col("least").alias("component"))
                            .union(least).distinct(), name)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 40))).first()
        if state == seen:
            break
        seen = state
    return links.union(links.select("component", "component").distinct())
