"""Distance joins on the sphere without cross products.

Points are bucketed into cubes of Earth-centred x, y, z coordinates whose edge
is the search radius. Two points within ``km`` of each other along the surface
are at most ``km`` apart in a straight line, so they sit in the same or in
neighbouring cubes: one side is exploded to its 27 neighbouring cubes, the
sides are equi-joined on the cube, and the exact haversine test runs on the
survivors. This holds at the poles and across the 180th meridian, and the
result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.session import materialize
from sanitas.functions.geo import (
    MAX_DISTANCE_KM,
    cell_edge_km,
    grid_cell,
    haversine_km,
    neighbour_offsets,
)

DISTANCE_DECIMALS = 6


def _located(df: DataFrame, lat: str, lon: str) -> DataFrame:
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())


def radius_join(
    left: DataFrame,
    right: DataFrame,
    km: float,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    on: Sequence[str] = (),
    distance_col: str = "distance_km",
) -> DataFrame:
    """All (left, right) pairs at most ``km`` apart, boundary included.

    ``right`` is the side that gets exploded into its 27 neighbour cubes;
    pass the smaller one there. ``on`` adds equality keys present on both sides. Rows
    lacking a coordinate never match. Column names other than ``on`` must not
    clash between the sides.
    """
    edge = cell_edge_km(km)
    lcell = grid_cell(left_lat, left_lon, edge)
    rcell = grid_cell(right_lat, right_lon, edge)
    lhs = _located(left, left_lat, left_lon).select(
        "*", lcell["cx"].alias("_cx"), lcell["cy"].alias("_cy"), lcell["cz"].alias("_cz")
    )
    # The cell is computed once per row, then paired with the 27 literal
    # offsets, so the trigonometry is not repeated inside the generator.
    rhs = _located(right, right_lat, right_lon).select(
        "*", rcell["cx"].alias("_gx"), rcell["cy"].alias("_gy"), rcell["cz"].alias("_gz")
    )
    rhs = rhs.select("*", F.explode(neighbour_offsets()).alias("_o"))
    rhs = rhs.select(
        *[c for c in rhs.columns if c not in ("_gx", "_gy", "_gz", "_o")],
        (F.col("_gx") + F.col("_o.dx")).alias("_cx"),
        (F.col("_gy") + F.col("_o.dy")).alias("_cy"),
        (F.col("_gz") + F.col("_o.dz")).alias("_cz"),
    )
    joined = lhs.join(rhs, on=["_cx", "_cy", "_cz", *on], how="inner").drop("_cx", "_cy", "_cz")
    dist = haversine_km(left_lat, left_lon, right_lat, right_lon)
    return joined.withColumn(distance_col, dist).where(F.col(distance_col) <= F.lit(float(km)))


def default_radii(max_km: float | None) -> list[float]:
    """Search radii for a widening nearest-neighbour search, ending at ``max_km``
    (or at half the Earth's circumference, which every pair satisfies)."""
    cap = MAX_DISTANCE_KM * 1.01 if max_km is None else float(max_km)
    steps = [r for r in (50.0, 500.0) if r < cap]
    return steps + [cap]


def k_nearest(
    left: DataFrame,
    right: DataFrame,
    k: int,
    left_key: Sequence[str],
    right_id: str,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    on: Sequence[str] = (),
    max_km: float | None = None,
    radii: Sequence[float] | None = None,
    distance_col: str = "distance_km",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` nearest right rows per left key, ties to the smaller ``right_id``.

    Exact, and never a cross product: round ``i`` looks only within radius
    ``radii[i]``. A left key that finds at least ``k`` candidates is settled,
    because its ``k`` nearest must lie within that radius; the rest go on to
    the next, wider round. The last radius is ``max_km`` (all candidates inside
    it are kept, even fewer than ``k``) or, without a cap, a radius every pair
    meets. Distances are compared rounded to six decimals so last-bit
    differences cannot reorder ties.

    Output: ``left_key`` columns, ``right_id``, ``distance_col``, ``rank_col``
    (1 to k). Left rows without a point, or without candidates, give no rows.
    """
    left_key = list(left_key)
    radii = list(radii) if radii is not None else default_radii(max_km)
    pending = _located(left.select(*left_key, left_lat, left_lon, *[c for c in on if c not in left_key]).distinct(), left_lat, left_lon)
    if len(radii) > 1:
        # Each round refers to the previous one twice; materialising the
        # (small) key table keeps the plans of later rounds small.
        pending = materialize(pending)
    right = right.select(right_id, right_lat, right_lon, *on)
    order = Window.partitionBy(*left_key).orderBy(F.round(F.col(distance_col), DISTANCE_DECIMALS), F.col(right_id))
    found = []
    for i, r in enumerate(radii):
        last = i == len(radii) - 1
        cand = radius_join(pending, right, r, left_lat, left_lon, right_lat, right_lon, on=on, distance_col=distance_col)
        ranked = cand.withColumn(rank_col, F.row_number().over(order)).where(F.col(rank_col) <= k)
        ranked = ranked.select(*left_key, right_id, distance_col, rank_col)
        if len(radii) > 1:
            # Used by this round's result and by the next round, and by every
            # batch of a stream that looks its answers up.
            ranked = materialize(ranked)
        if last:
            found.append(ranked)
            break
        settled = ranked.where(F.col(rank_col) == k).select(*left_key)
        found.append(ranked.join(settled, on=left_key, how="left_semi"))
        pending = pending.join(settled, on=left_key, how="left_anti")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def candidates_in_crowds(
    left: DataFrame,
    right: DataFrame,
    k: int,
    right_id: str,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    max_km: float,
    on: Sequence[str] = (),
    levels: int = 10,
    distance_col: str = "distance_km",
) -> DataFrame:
    """Pairs within ``max_km`` that hold the ``k`` nearest right rows of every left row, and few others.

    A grid of cubes as wide as the radius is divided ``levels`` times, each
    cube into eight. Where a cube holds ``k`` right rows, the ``k`` nearest of a point in it are
    no further away than its diagonal, which is less than the width of the cube
    around it. So a left row only meets the right rows in and next to that one,
    however many the whole city has. Where no cube is so full, it meets all in reach.
    """
    finest = cell_edge_km(max_km) / 2**levels
    lhs = _located(left, left_lat, left_lon).withColumn("_c", grid_cell(left_lat, left_lon, finest))
    rhs = _located(right, right_lat, right_lon).withColumn("_c", grid_cell(right_lat, right_lon, finest))

    def cube(level: int) -> Column:
        return F.struct(F.lit(level).alias("level"), *[F.shiftright(F.col(f"_c.{a}"), levels - level).alias(a) for a in ("cx", "cy", "cz")])

    cubes = F.array(*[cube(level) for level in range(levels + 1)])
    held = rhs.select(right_id, right_lat, right_lon, *on, F.explode(cubes).alias("_cube"))
    full = held.groupBy(*on, "_cube").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k).select(*on, "_cube")
    places = lhs.select(*on, "_c").distinct()
    smallest = places.withColumn("_cube", F.explode(cubes)).join(full, [*on, "_cube"]).groupBy(*on, "_c").agg(F.max("_cube.level").alias("_level"))
    around = F.get(cubes, F.greatest(F.coalesce("_level", F.lit(0)) - 1, F.lit(0)))
    # A thousandth more, as the way along the ground is longer than the diagonal.
    diagonal = F.lit(1.001 * 3**0.5 * finest) * F.pow(F.lit(2.0), levels - F.col("_level"))
    reach = F.least(F.coalesce(diagonal, F.lit(float(max_km))), F.lit(float(max_km)))
    places = places.join(smallest, [*on, "_c"], "left").select(*on, "_c", around.alias("_around"), reach.alias("_reach"))
    next_to = F.transform(neighbour_offsets(), lambda o: F.struct(F.col("_around.level").alias("level"), *[(F.col(f"_around.c{a}") + o[f"d{a}"]).alias(f"c{a}") for a in "xyz"]))
    near = places.select(*on, "_around").distinct().withColumn("_cube", F.explode(next_to)).join(held, [*on, "_cube"]).drop("_cube")
    pairs = lhs.join(places, [*on, "_c"]).join(near, [*on, "_around"]).withColumn(distance_col, haversine_km(left_lat, left_lon, right_lat, right_lon))
    return pairs.where(F.col(distance_col) <= F.col("_reach")).drop("_c", "_around", "_reach")
