"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.operators.components import connected_components
from sanitas.session import saved

#: A tree node with this many points or fewer below it is searched as a whole.
LEAF = 64
#: Points in one tree. Larger shards are cut into blocks, and every two blocks meet in a task.
MAX_TREE = 2048

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    Its features are shingles of ``words`` words, repeats included, hashed by
    XXH64 with seed 42. A bit is 1 if more than half of the hashes have it. A
    shorter text is one shingle, and a text without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, words: int) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return compute(text)


def tree_links(points: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the smallest position reachable over steps of at most
    ``radius`` differing bits.

    The points form a BK-tree: a node's children are keyed by their distance to
    it. By the triangle inequality, a query at distance d from the node only
    follows edges from d - radius to d + radius.
    """
    group = np.arange(len(points))

    def join(a: np.ndarray, b: np.ndarray) -> None:
        apart = group[a] != group[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            while group[i] != i:
                group[i] = i = group[group[i]]
            while group[j] != j:
                group[j] = j = group[group[j]]
            group[max(i, j)] = min(i, j)

    todo = [(np.arange(len(points)), np.arange(len(points)))]
    while todo:
        below, queries = todo.pop()
        if len(below) <= LEAF:
            near = np.bitwise_count(points[below, None] ^ points[None, queries]) <= radius
            at, q = np.nonzero(near & (below[:, None] < queries[None, :]))
            join(below[at], queries[q])
            continue
        node, below = below[0], below[1:]
        far = np.bitwise_count(points[queries] ^ points[node]).astype(int)
        hits = queries[(far <= radius) & (queries != node)]
        join(np.full(len(hits), node), hits)
        edge = np.bitwise_count(points[below] ^ points[node]).astype(int)
        for d in np.unique(edge):
            follow = queries[np.abs(far - d) <= radius]
            if len(follow):
                todo.append((below[edge == d], follow))
    while (group != group[group]).any():
        group = group[group]
    return group


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits, directly or in steps.

    ``prints`` has distinct fingerprints in ``fingerprint``. Two of them that
    differ in at most r bits agree on one of r + 1 bands of the 64 bits, so each
    band value is a shard with a tree of its own, and trees never hold more than
    two blocks of ``MAX_TREE`` points. Trees travel by shuffle rather than by
    broadcast, as their total size grows with the corpus.
    """
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    value = F.col("fingerprint")
    band = [F.struct(F.lit(k).alias("band"), F.shiftrightunsigned(F.shiftleft(value, 64 - b), 64 - b + a).alias("bits")) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    keyed = prints.select("fingerprint", F.explode(F.array(*band)).alias("shard"))
    sizes = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shard", F.ceil(F.col("n") / MAX_TREE).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    block = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))))
    trees = keyed.join(sizes, "shard").select("shard", block.alias("pair"), "fingerprint").groupBy("shard", "pair").agg(F.collect_list("fingerprint").alias("points")).where(F.size("points") > 1)

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def search(shards: pd.Series) -> pd.Series:
        out = []
        for points in shards:
            points = np.sort(np.asarray(points, np.int64))
            first = tree_links(points.view(np.uint64), radius)
            moved = np.flatnonzero(first != np.arange(len(points)))
            out.append([{"a": int(points[i]), "b": int(points[first[i]])} for i in moved])
        return pd.Series(out)

    return trees.select(F.explode(search("points")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, transitively.

    Texts are compared as a whole, with A-Z lower-cased and words split at ASCII
    white space. Null, empty and blank texts have fingerprint 0 and link like
    any other.

    Returns (key, fingerprint, component), a row per row of ``documents``;
    ``component`` is the smallest key of the group.
    """
    prints = saved(documents.select(F.col(key).alias("_key"), simhash(F.col(text), words).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("_key").alias("_first"))
    groups = connected_components(fingerprint_links(first, radius), "a", "b")
    labelled = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = labelled.groupBy("group").agg(F.min("_first").alias("component"))
    named = saved(labelled.join(smallest, "group").select("fingerprint", "component"))
    return prints.join(named, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component")


def keep_one_per_group(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate group, columns as they are."""
    kept = near_duplicates(documents, key, text, words, radius).where(F.col(key) == F.col("component")).select(key).distinct()
    return documents.join(kept, key, "left_semi").select(*documents.columns)
