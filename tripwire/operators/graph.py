"""Link graphs: connected components and short-distance exposure.

Account links are kept bipartite (user -- entity), so an entity shared by many
users costs one row per user instead of one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.session import work_root


def shared_entities(edges: DataFrame) -> DataFrame:
    """Distinct (user_id, entity) edges of entities held by two or more users."""
    distinct = edges.select("user_id", "entity").distinct()
    shared = distinct.groupBy("entity").agg(F.count("*").alias("_users")).where(F.col("_users") >= 2)
    return distinct.join(shared.select("entity"), "entity", "left_semi")


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder to keep iterative lineage short."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and order-free checksum of a set of links."""
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
    return row[0], row[1] or 0


def link_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node.

    ``links`` has two columns of one orderable type; rows with a null or with
    equal ends link nothing, and only nodes with a link to another node appear.

    Each round connects every node's larger neighbours to its smallest
    neighbour, then every node's smaller neighbours to the smallest of them.
    Both steps keep components intact and turn them into stars around their
    smallest node in a number of rounds that grows with the logarithm of the
    longest chain.  Links are checkpointed every round; the driver reads one
    count and checksum per round and stops when a round changes nothing.
    """
    a, b = links.columns
    edges = _cut(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        )
        nearest = both.groupBy("node").agg(F.min("other").alias("smallest"))
        large = (
            both.join(nearest, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        edges = _cut(
            large.join(lowest, "high")
            .where(F.col("low") != F.col("root"))
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .unionByName(lowest.select("high", F.col("root").alias("low")))
            .distinct()
        )
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(user_id, component): the smallest user_id connected to each user through
    shared entities.  Only users with at least one edge appear; a user who
    shares nothing is its own component."""
    e = _cut(edges.select("user_id", "entity").dropna().distinct())
    smallest = e.groupBy("entity").agg(F.min("user_id").alias("hub"))
    found = link_components(e.join(smallest, "entity").select("user_id", "hub"))
    return (
        e.select("user_id")
        .distinct()
        .join(found.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("component"))
    )


def hops_from_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(user_id, hops, nearest_source) for users one or two links from a source,
    not sources themselves; ``nearest_source`` is the smallest source at that
    distance."""
    e = edges.select("user_id", "entity").distinct()
    src = sources.select(F.col("user_id")).distinct()
    src_entities = e.join(src, "user_id").groupBy("entity").agg(F.min("user_id").alias("source"))
    hop1 = (
        e.join(src_entities, "entity")
        .join(src, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.min("source").alias("nearest_source"))
    )
    hop1_entities = e.join(hop1, "user_id").groupBy("entity").agg(F.min("nearest_source").alias("source"))
    hop2 = (
        e.join(hop1_entities, "entity")
        .join(src, "user_id", "left_anti")
        .join(hop1.select("user_id"), "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.min("source").alias("nearest_source"))
    )
    return hop1.select("user_id", F.lit(1).alias("hops"), "nearest_source").unionByName(
        hop2.select("user_id", F.lit(2).alias("hops"), "nearest_source")
    )
