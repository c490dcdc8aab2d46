"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit import session


def _centred(edges: DataFrame, centre: str, others: str) -> DataFrame:
    """Every node of ``others`` linked to the least node its ``centre`` touches.

    The least node comes from a partial aggregate and a join, not a window, so
    the links of a hub are never gathered in one task.
    """
    least = edges.groupBy(centre).agg(F.least(F.min(others), F.first(centre)).alias("_least"))
    return edges.join(least, centre)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``edges``; the root is the least node of its component.

    Alternates the two star steps of Kiveris et al. (2014) until nothing
    changes, in O(log^2 n) rounds at most.  Each round is stored in the
    checkpoint folder, so lost executors cost one round.  Loops (a = b) are
    kept as single nodes; null ends are left out.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = session.cut_lineage(pairs.distinct(), "links")
    links = pairs.where("u <> v")
    signature = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _centred(both, "u", "v").where("v > u").select(F.col("v").alias("u"), F.col("_least").alias("v"))
        large = large.where("u <> v").distinct()
        small = _centred(large, "u", "v")
        small = small.select(F.col("v").alias("u"), F.col("_least").alias("v")).unionByName(
            small.select("u", F.col("_least").alias("v"))
        )
        links = session.cut_lineage(small.where("u <> v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == signature or not now[0]:
            break
        signature = now
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
