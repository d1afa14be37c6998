"""All pairs of similar vectors, by an exact metric range join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.operators.components import connected_components
from sanitas.session import saved

#: Numbers in the vectors on each side of one comparison task: every vector goes to as many tasks as there are blocks to meet.
BLOCK = 1 << 21
#: Vectors of a task that are compared at a time.
TILE = 2048


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def is_comparable(vector: Column) -> Column:
    """Whether a vector has a direction: components that are all finite numbers, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def choose_pivots(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """``count`` vectors picked by a hash of their id, as unit vectors by size."""
    rows = vectors.select("id", "vector").orderBy(F.xxhash64("id")).limit(count).collect()
    sizes = {len(r.vector) for r in rows}
    return {d: _unit(pd.Series([r.vector for r in rows if len(r.vector) == d])) for d in sizes}


def assign_cells(vectors: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """The cell of each vector's nearest pivot, and the later cells that it must visit.

    If x lies in pivot q's cell and within r of y, whose nearest pivot is p, then
    the triangle inequality bounds d(y, q) by d(y, p) + 2r, and y lies within r of
    the plane halfway between p and q. Vectors that fail either test don't visit.
    """

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                if size not in pivots:
                    yield part.assign(cells=[[0]] * len(part))
                    continue
                at = pivots[size]
                far = np.sqrt(np.maximum(0, 2 - 2 * _unit(part["vector"]) @ at.T))
                between = np.sqrt(np.maximum(0, 2 - 2 * at @ at.T))
                home = far.argmin(axis=1)
                near = far[np.arange(len(part)), home][:, None]
                reach = (far - near <= 2 * radius + 1e-9) & (far**2 - near**2 <= 2 * radius * between[home] + 1e-9)
                reach &= np.arange(len(at)) > home[:, None]
                yield part.assign(cells=[[int(h), *np.flatnonzero(r).tolist()] for h, r in zip(home, reach, strict=True)])

    return vectors.select("id", "copies", "vector").mapInPandas(assign, "id long, copies long, vector array<double>, cells array<int>")


def _blocks(rows: Column) -> Column:
    return F.ceil(F.count_if(rows) * F.col("size") / BLOCK).cast("int")


def _each(count: Column, make: Callable[[Column], Column]) -> Column:
    """``make`` of 0 to count - 1, as an array."""
    return F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")), make)


def _task(a: Column, b: Column, left: Column, right: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"), left.alias("is_left"), right.alias("is_right"))


def _tasks(cells: DataFrame) -> DataFrame:
    """The comparison tasks (a, b) of each cell that a vector takes part in, and on which sides.

    A cell's own vectors and its visitors are each cut into blocks. Every two
    own blocks meet, a block also itself, and every own block meets every block of visitors.
    """
    visits = cells.select("id", "copies", "vector", F.size("vector").alias("size"), F.posexplode("cells").alias("visit", "cell"))
    sizes = visits.groupBy("size", "cell").agg(_blocks(F.col("visit") == 0).alias("homes"), _blocks(F.col("visit") > 0).alias("visitors"))
    homes, visitors, yes, no = F.col("homes"), F.col("visitors"), F.lit(True), F.lit(False)
    at_home = F.col("visit") == 0
    own = F.pmod(F.xxhash64("id"), F.greatest(F.when(at_home, homes).otherwise(visitors), F.lit(1))).cast("int")
    among = _each(homes, lambda k: _task(F.least(k, own), F.greatest(k, own), own <= k, own >= k))
    hosting = _each(visitors, lambda k: _task(own, -1 - k, yes, no))
    visiting = _each(homes, lambda k: _task(k, -1 - own, no, yes))
    tasks = F.explode(F.when(at_home, F.concat(among, hosting)).otherwise(visiting)).alias("t")
    return visits.join(sizes, ["size", "cell"]).select("id", "copies", "vector", "size", "cell", tasks).select("id", "copies", "vector", "size", "cell", "t.*")


def _connect(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``first``, the smallest row that each row is connected to, once every row of ``a`` is linked to its partner in ``b``."""
    while (apart := first[a] != first[b]).any():
        a, b = first[a[apart]], first[b[apart]]
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(first, nearer := first[first]):
            first = nearer
    return first


def _compare(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links of one task: for each row its links' copies, and a row that it is connected to.

        Single precision tells which rows of a tile may have links at all. Only those are compared in double precision.
        """
        group = group.sort_values("id", ignore_index=True)
        left, right = (np.flatnonzero(group[s].to_numpy()) for s in ("is_left", "is_right"))
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        unit = _unit(group["vector"])
        rough, error = unit.astype(np.float32), (unit.shape[1] + 2) * 2.0**-23
        among = np.array_equal(left, right)
        links, first = np.zeros(len(group), np.int64), np.arange(len(group))
        for start in range(0, len(left), TILE):
            rows = left[start : start + TILE]
            for other in range(start if among else 0, len(right), TILE):
                partners = right[other : other + TILE]
                some = rows[(rough[rows] @ rough[partners].T).max(axis=1) >= similarity - error]
                i, j = np.nonzero(unit[some] @ unit[partners].T >= similarity)
                i, j = some[i], partners[j]
                if among:
                    i, j = i[i < j], j[i < j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                first = _connect(first, i, j)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "first": ids[first[linked]]})

    return compare


def link_similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = 0.9, pivots: int = 32) -> DataFrame:
    """Count each vector's neighbours at cosine ``similarity`` or more, and group them.

    Unit vectors with cosine s are sqrt(2 - 2s) apart, so this is a range join
    over a metric. Pivots split the space into cells, vectors near a boundary
    visit the cells behind it, and cells are compared on their own, cut into
    blocks of bounded size. Equal vectors are compared once and counted by their
    number. No link is missed.

    Returns a row per row of ``vectors``: (key, n_links, component, kept), the
    component being the smallest key reachable over links, kept true where it is
    the row's own. Vectors that are null, empty or zero, or have null or
    non-finite components, link with nothing; so do vectors of different sizes
    with each other.
    """
    value = F.col(vector).cast("array<double>")
    digest = F.struct(F.xxhash64(value), F.xxhash64(F.lit("b"), value))
    keyed = vectors.select(F.col(key).alias("_key"), F.when(is_comparable(value), digest).alias("_same"), value.alias("vector"))
    distinct = saved(keyed.where("_same is not null").groupBy("_same").agg(F.min("_key").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    cells = saved(assign_cells(distinct, choose_pivots(distinct, pivots), float(np.sqrt(2 - 2 * similarity))))

    found = saved(_tasks(cells).groupBy("size", "cell", "a", "b").applyInPandas(_compare(similarity), "id long, links long, first long"))

    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "first").withColumnRenamed("node", "id")
    named = saved(distinct.select("_same", "id", "copies").join(counted, "id", "left").join(groups, "id", "left").select("_same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    out = keyed.select("_key", "_same").join(named, "_same", "left")
    component = F.coalesce("component", "_key")
    return out.select(F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component"), (component == F.col("_key")).alias("kept"))
