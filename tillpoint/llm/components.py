"""Connected components of a graph whose links do not fit one machine, by alternating large and small stars.

A large star hangs all larger neighbours of a node on its smallest neighbour, a small star hangs the node and
its smaller neighbours there. Neither tears a component apart, and repeating both turns every component into
one star around its smallest node after few passes, without ever holding a component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import shared_dir


def _pass(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(least.select("u", "m")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that a link (first two columns)
    joins to another one.

    Null ends and links of a node to itself are ignored; no links give no rows. Each pass is checkpointed in
    the shared folder, so a lost executor costs one pass.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(u, v) as decimal(38)))")).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state, edges = now, _pass(edges).checkpoint()
