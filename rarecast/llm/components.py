"""Connected components of a link table, by alternating star contraction.

Every round re-hangs each node's neighbours on the smallest of them, first the
larger neighbours, then the smaller ones, until each node hangs on the
smallest node of its component.  A round is two group minima and joins, so a
node with millions of links is an ordinary skewed join, and the number of
rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.session import write_run_table


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, root) for every linked node, roots included; ``root`` is the component's smallest node.

    Links are undirected; repeated links, self links and links with a null end
    are allowed, the latter two say nothing.  No links give no rows.
    """
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges = write_run_table(edges, "component_links")
    state = None
    while True:
        edges = write_run_table(_small_star(_large_star(edges)), "component_links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
