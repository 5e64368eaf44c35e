"""Connected components of a link table by alternating large-star and small-star steps.

Each step is a map-side combined aggregate and a join on the node that broadcasts hubs, so a hub with a large
share of all links never gathers in one task, and the number of steps grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.skew import join_groups
from refinery.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).collect()[0]
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row (node, root) for every node but the roots; ``root`` is the
    smallest node reachable.  Repeated links, self links and links with a null end are harmless."""
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"), F.count("*").alias("links"))
        large = join_groups(both.where("other > node"), least, "node", "links", 2 * now[0]).select(F.col("other").alias("node"), "root").distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("lowest"))
        moved = large.join(lowest, "node").where("root <> lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        edges = stored(moved.union(lowest).distinct(), "links")
        before, now = now, _fingerprint(edges)
    return edges
