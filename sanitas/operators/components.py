"""Connected components of graphs held as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import saved


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``edges`` holds one row per undirected link in two columns of one type.
    Null ends, self-links and repeated links are allowed and change nothing.
    A node without a link to another has no row in the result.

    Alternating star steps rewire each node to the smallest node it can see,
    first for its larger neighbours, then for its smaller ones. Distances
    shrink by a factor each time, so a chain of n nodes needs rounds in
    proportion to log n. The loop ends only when a round changes nothing.
    Minima are aggregates that combine before the shuffle, and no node's
    neighbours are ever gathered, so a node with very many links is safe.

    Returns (node, component).
    """
    a, b = F.col(left), F.col(right)
    links = saved(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _fingerprint(links)
    while state[0]:
        links = saved(_small_star(_large_star(links)))
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def bipartite_components(edges: DataFrame, record: str, key: str) -> DataFrame:
    """Components of records that share keys, transitively.

    Each key links all its records to the smallest of them, so a key shared by
    n records gives n links, not n squared. Returns one row per record:
    (record, component), component being the smallest record reached.
    """
    pairs = edges.where(F.col(record).isNotNull() & F.col(key).isNotNull()).select(record, key).distinct()
    first = pairs.groupBy(key).agg(F.min(record).alias("_first"))
    found = connected_components(pairs.join(first, key), record, "_first")
    everyone = edges.where(F.col(record).isNotNull()).select(record).distinct()
    return everyone.join(found.withColumnRenamed("node", record), record, "left").select(
        record, F.coalesce("component", record).alias("component")
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free digest of the links, to see whether a round changed them."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("_m"))
    moved = links.join(smallest, "u").where(F.col("v") != F.col("_m")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("_m", "v")).distinct()
