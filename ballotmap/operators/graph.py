"""Connected components of an edge table by alternating star contraction.

Each round first hangs every node under the smallest neighbour of its own
smaller neighbour, then ties a node's remaining smaller neighbours together
under the smallest of them. Trees halve in depth each time, so the number of
rounds grows with the logarithm of a component's diameter, and the loop ends
only when a round changes nothing. Every round's edges are checkpointed to the
shared checkpoint folder, which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.session import checkpoint_root
from ballotmap.sources.store import staged


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for nodes with an edge to another node.

    ``edges`` has columns src, dst (undirected, any orderable type; rows with
    a null end and self-edges are ignored). Returns node, root; a component's
    smallest node itself has no row.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.filter("src <> dst")
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = _signature(links)
    while before[0]:
        # read from files, the parents don't tie the join to their grouping, so Spark can split a node with very many links
        above = staged(links.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("top")), "parents")
        lifted = links.join(above, "lo", "left").select("hi", F.coalesce("top", "lo").alias("lo"))
        lowest = lifted.groupBy("hi").agg(F.min("lo").alias("top"))
        tied = lifted.join(lowest, "hi").filter("lo <> top").select(F.col("lo").alias("hi"), F.col("top").alias("lo"))
        links = lowest.select("hi", F.col("top").alias("lo")).unionByName(tied).distinct().checkpoint(eager=True)
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Label every node with its component's smallest starting label.

    ``edges`` has columns src, dst (undirected); ``labels`` has node, label
    for every node. A null label counts as larger than any other. Returns
    node, label.
    """
    rooted = labels.join(component_roots(edges), "node", "left").select("node", "label", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("label").alias("label"))
    return rooted.select("node", "root").join(smallest, "root").select("node", "label")
