"""Connected components over links or shared identifiers.

Records are linked when they share an identifier (an NPI, an SSN, a source
key).  Rather than emitting every pair of records that share one, which is
quadratic in the size of a shared group, each group becomes a star: every
member is linked to the group's smallest member.

Components are then found by alternating two steps on the set of links
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014):

* large star: each node links its larger neighbours to the smallest node it
  knows;
* small star: each node links itself and its smaller neighbours to the
  smallest of them.

Both keep the components as they are and flatten them quickly, whatever the
order of the ids, until every node is linked to its component's smallest node
only.  The smallest neighbour is an aggregate combined map-side, and it meets
the links again in a join, whose large partitions Spark can split, so a node
with very many links does not land in one task.  Each step's links are written
to the checkpoint folder, which keeps plans short and size estimates real.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldrec.sinks.work import discard, saved


def _towards(links: DataFrame) -> DataFrame:
    """Every link once, from its larger to its smaller end; loops are dropped."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    # A link's smaller end tells its larger end the smallest node it knows.
    return links.join(smallest.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component.

    ``links``: columns ``a`` and ``b``, any one orderable type, in any
    direction, repeats allowed.  Returns ``node``, ``cluster_id`` for every
    node with a link to another node, written to the checkpoint folder.
    """
    now = saved(_towards(links), "links")
    before = _state(now)
    while before[0]:
        large = saved(_towards(_large_star(now)), "links")
        small = saved(_towards(_small_star(large)), "links")
        discard(now)
        discard(large)
        now, after = small, _state(small)
        if after == before:
            break
        before = after
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("cluster_id"))
    return leaves.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("cluster_id")).distinct())


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id (byte order) of each node's component.

    ``nodes``: column ``node`` (every node, linked or not).  ``links``:
    columns ``node`` and ``grp`` (one row per membership).  Returns ``node``,
    ``cluster_id``.
    """
    links = saved(links.select("node", "grp").distinct(), "memberships")
    first = links.groupBy("grp").agg(F.min("node").alias("b"))
    found = components(links.join(first, "grp").select(F.col("node").alias("a"), "b"))
    every = nodes.select("node").distinct().join(found, "node", "left")
    return every.select("node", F.coalesce("cluster_id", "node").alias("cluster_id"))


def with_sizes(clusters: DataFrame) -> DataFrame:
    """Add ``cluster_size``: the count per cluster, joined back by id."""
    clusters = saved(clusters, "clusters")
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("node", "cluster_id", "cluster_size")
